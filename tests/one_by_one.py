"""Record-at-a-time reference implementation of the service, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from fleetledger.plans.feeds import REPLAY_CLOCK
from tests.samples import Record, change_json, compact_json, format_rejection_message

_MALFORMED = object()
# Outcome by request type and current holder of the car.
_OUTCOMES = {
    "reserve": {
        "nobody": "RESERVED",
        "user": "ALREADY_YOURS",
        "other": "HELD_BY_OTHER",
    },
    "cancel": {
        "nobody": "NOT_RESERVED",
        "user": "CANCELLED",
        "other": "CANCEL_BY_OTHER",
    },
}


class Decision(NamedTuple):
    cause: str
    seq: int
    car_key: str
    logged_at: datetime
    outcome: str
    user_name: str | None
    request_model: str | None
    car_model: str | None
    renter_name: str | None
    is_reserved: bool | None
    date_time: datetime

    def published(self) -> tuple:
        """Return the decision as an output row, including its destination and JSON payload."""
        if self.outcome in ("RESERVED", "CANCELLED"):
            payload = change_json(
                self.renter_name, self.is_reserved, self.date_time, self.car_model
            )
            return (*self[:3], "rented_cars", payload)
        message = format_rejection_message(
            self.outcome, self.user_name, self.request_model, self.renter_name
        )
        return (
            *self[:3],
            "user_exceptions",
            compact_json(message=message, dateTime=self.date_time),
        )


@dataclass
class Car:
    listed: bool = False
    sender: tuple | None = None
    intent: tuple = (datetime(1970, 1, 1), None)
    state: tuple = (None, None, None, REPLAY_CLOCK)

    def decide(self) -> tuple:
        (user, model), (time, action), (_, renter, is_reserved, _) = (
            self.sender,
            self.intent,
            self.state,
        )
        holder = "nobody" if not is_reserved else "user" if renter == user else "other"
        outcome = _OUTCOMES["reserve" if action == "RESERVE" else "cancel"][holder]
        transitions = {
            "RESERVED": (model, user, True, time),
            "CANCELLED": (model, None, False, time),
        }
        self.state = transitions.get(outcome, self.state)
        return (outcome, user, model, *self.state)


def decide(
    requests: Iterable[Record],
    catalog: Iterable[Record],
    restored_rows: Iterable[dict] = (),
    tidy_times: bool = False,
) -> list[Decision]:
    """Compute decisions from the request and catalog logs, optionally starting from restored car state."""
    cars = defaultdict(
        Car, {row["car_key"]: _restore_car(row) for row in restored_rows}
    )
    feeds = {"request": requests, "catalog": catalog}
    records = {
        (record.seq, feed): record for feed, log in feeds.items() for record in log
    }
    decisions = []
    for (seq, feed), (_, key, payload, logged_at) in sorted(records.items()):
        car, body = cars[key], _load(payload)
        if key is None or body is _MALFORMED:
            continue
        if feed == "catalog":
            car.listed = payload is not None
        elif time := request_time(payload, tidy_times):
            car.sender = (
                _field_as_text(body, "userName"),
                _field_as_text(body, "carModel"),
            )
            car.intent = max(
                car.intent,
                (time, _field_as_text(body, "requiredAction")),
                key=lambda intent: intent[0],
            )
        else:
            continue
        if car.listed and car.sender:
            decisions.append(Decision(feed, seq, key, logged_at, *car.decide()))
    return decisions


def request_time(payload: str | None, tidy: bool = False) -> datetime | None:
    """Parse the request timestamp, or return None if invalid. With ``tidy``, also accept repairable formats."""
    body = _load(payload)
    text = _field_as_text(body, "dateTime") if isinstance(body, dict) else None
    pattern = (
        r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?Z?"
        if tidy
        else r"(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)"
    )
    match = re.fullmatch(pattern, text or "")
    try:
        return datetime.fromisoformat("T".join(match.groups())) if match else None
    except ValueError:
        return None


def _restore_car(row: dict) -> Car:
    car = Car(row["listed"])
    if row["has_request"]:
        car.sender, car.intent = (row["user_name"], row["request_model"]), (
            row["request_time"],
            row["required_action"],
        )
    if row["has_state"]:
        car.state = (
            row["car_model"],
            row["renter_name"],
            row["is_reserved"],
            row["date_time"],
        )
    return car


def _load(payload: str | None) -> object:
    try:
        return None if payload is None else json.loads(payload, parse_constant=int)
    except ValueError:
        return _MALFORMED


def _field_as_text(body: dict, name: str) -> str | None:
    value = body.get(name)
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )
