"""Sample logs and test data helpers. All names, cars and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from time import sleep
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.messages import MESSAGE_TEMPLATES
from fleetledger.sources.exports import (
    BACKUP_LOG,
    CATALOG_LOG,
    CATALOG_TOPIC,
    EXCEPTION_LOG,
    LOG_SCHEMA,
    RENTED_LOG,
    REQUEST_LOG,
    REQUEST_TOPIC,
    table_path,
)

# 30 minutes before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 1, 30)
CANCEL = "CANCEL_RESERVATION"
LISTING = '{"carModel":"Roadster","isReserved":false,"renterName":null}'

_LOG_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "car_key": pa.string(),
        "payload": pa.string(),
        "logged_at": pa.timestamp("us"),
    }
)
_BACKUP_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "store_name": pa.string(),
        "car_key": pa.string(),
        "payload": pa.string(),
    }
)
_TOPIC_SCHEMA = _LOG_SCHEMA.set(0, pa.field("log_offset", pa.int64())).append(
    pa.field("partition_no", pa.int32())
)
TABLE_SCHEMAS = dict.fromkeys(
    [REQUEST_LOG, CATALOG_LOG, RENTED_LOG, EXCEPTION_LOG], _LOG_SCHEMA
)
TABLE_SCHEMAS |= {
    BACKUP_LOG: _BACKUP_SCHEMA,
    REQUEST_TOPIC: _TOPIC_SCHEMA,
    CATALOG_TOPIC: _TOPIC_SCHEMA,
}


class Record(NamedTuple):
    seq: int
    car_key: str | None
    payload: str | None
    logged_at: datetime = START


class BackupEntry(NamedTuple):
    seq: int
    store_name: str
    car_key: str
    payload: str | None


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START``."""
    return START + timedelta(minutes=minutes)


def compact_json(**fields: object) -> str:
    """Serialize the fields as compact JSON, with timestamps in the wire format."""
    return json.dumps(
        fields, separators=(",", ":"), ensure_ascii=False, default=datetime.isoformat
    )


def request_json(
    user: object, action: str | None, time: object, model: str | None = "Roadster"
) -> str:
    return compact_json(
        carModel=model, dateTime=time, userName=user, requiredAction=action
    )


def change_json(
    renter: str | None,
    is_reserved: object,
    time: datetime,
    model: str | None = "Roadster",
) -> str:
    return compact_json(
        carModel=model, renterName=renter, isReserved=is_reserved, dateTime=time
    )


def format_rejection_message(outcome: str, *values: str | None) -> str:
    quoted = [json.dumps(value, ensure_ascii=False) for value in values]
    return MESSAGE_TEMPLATES[outcome] % tuple(
        quoted[: MESSAGE_TEMPLATES[outcome].count("%s")]
    )


def rejection_json(
    outcome: str,
    user: str | None,
    renter: str | None = "holder",
    time: datetime | None = START,
) -> str:
    return compact_json(
        message=format_rejection_message(outcome, user, "Roadster", renter),
        dateTime=time,
    )


def create_log_df(spark: SparkSession, records: Sequence[Record]) -> DataFrame:
    return spark.createDataFrame(_table(records, _LOG_SCHEMA), LOG_SCHEMA)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def write_inbox_file(inbox_dir: Path, records: Sequence[Record]) -> None:
    """Atomically write the records to a new Parquet file in the inbox directory."""
    inbox_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_table(records, _LOG_SCHEMA), inbox_dir / f".{filename}")
    (inbox_dir / f".{filename}").rename(inbox_dir / filename)
    # The file stream source orders files by modification time, so each file needs a distinct one.
    sleep(0.02)


def delete_last_commit(job_dir: Path) -> None:
    """Delete a stopped stream's last checkpoint commit to simulate a crash just before the batch committed."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def _table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


_CAR_KEYS = ["busy"] * 6 + ["van", "van", "Van", " van", "", "ünlisted 🚗", "ｚ"]
_USERS = (
    ["ana"] * 4
    + ["bo"] * 3
    + [
        None,
        None,
        "",
        "null",
        "Ana",
        'a "b"\\\t\n',
        '" already reserved this car "',
        "🙂",
    ]
)
_MODELS = ["Roadster"] * 5 + [" ROADSTER ", "Coupé", "COUPÉ", 'Wagon 19"', "", None]
_ACTIONS = ["RESERVE"] * 6 + [CANCEL] * 6 + ["reserve", "", None]
_STEPS_IN_MINUTES = [0, 0, 0.0125, 1, 1, 2, 5, 30, 30, 31, 240, 1440, 2000]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "oops",
    "null",
    "{}",
    "[]",
    "7",
    '{"carModel":"Ro',
    "{'carModel':'Van'}",
    '{"a":1,}',
    '{"a":NaN}',
]
_INVALID_TIME_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.250Z",
    "%Y-%m-%dT%H:%M",
    "%Y-02-30T%H:%M:%S",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all seven tables with one hot car key, ties, duplicates, nulls and malformed payloads."""
    rng = random.Random(seed)
    pick = rng.choice
    tables: dict[str, list] = {
        name: [] for name in (REQUEST_LOG, CATALOG_LOG, RENTED_LOG, EXCEPTION_LOG)
    }

    def maybe_mutate(payload: str) -> str | None:
        variants = [
            pick(_MALFORMED_PAYLOADS),
            f"{payload} x",
            f' {payload[:-1]}, "extra": {{"a": [1]}}}}\n',
        ]
        variants += [
            '{"userName":"first","isReserved":"true",' + payload[1:],
            json.dumps(json.loads(payload)),
        ]
        return pick(variants) if rng.random() < 0.2 else payload

    def maybe_append(
        table_name: str, probability: float, key: str | None, payload: str | None
    ) -> None:
        if rng.random() < probability:
            logged_at = now - timedelta(minutes=pick([0] * 8 + [45, 3000]))
            tables[table_name] += [Record(seq, key, payload, logged_at)] * pick(
                [1] * 9 + [2]
            )

    now = START
    for seq in range(-30, 870, 3):
        now += timedelta(minutes=pick(_STEPS_IN_MINUTES))
        time = now.replace(microsecond=0) + timedelta(
            minutes=pick([0] * 9 + [-10, -2000, 31, 3000])
        )
        car = pick(_CAR_KEYS)
        is_reserved = rng.random() < 0.55
        key = None if rng.random() < 0.03 else car
        request_time = pick(
            [time] * 20
            + [datetime(1970, 1, 1), None, 5]
            + [time.strftime(pick(_INVALID_TIME_FORMATS))] * 2
        )
        resent_records = tables[REQUEST_LOG][-1:] if rng.random() < 0.1 else []
        new_request = key, maybe_mutate(
            request_json(
                pick([*_USERS, 7]), pick(_ACTIONS), request_time, pick(_MODELS)
            )
        )
        request = resent_records[0][1:3] if resent_records else new_request
        maybe_append(REQUEST_LOG, 0.9, *request)
        reserved_flag = pick([True, True, False, "true", 0])
        listing = compact_json(
            carModel=pick(_MODELS), isReserved=reserved_flag, renterName=pick(_USERS)
        )
        maybe_append(
            CATALOG_LOG,
            0 if "listed" in car else 0.3,
            key,
            pick([None, LISTING, LISTING, maybe_mutate(listing), listing]),
        )
        state_change = change_json(
            pick(_USERS) if is_reserved else None,
            pick([is_reserved] * 20 + ["true"]),
            time,
            pick(_MODELS),
        )
        maybe_append(RENTED_LOG, 0.7, car, maybe_mutate(state_change) or "")
        maybe_append(
            EXCEPTION_LOG,
            0.8,
            car,
            maybe_mutate(
                rejection_json(
                    pick(list(MESSAGE_TEMPLATES)), pick(_USERS), pick(_USERS), time
                )
            )
            or "",
        )
    for i in range(70):
        seq, car = 1000 + 3 * i, f"{pick('aZｚ🚗')} spare {i}"
        tables[CATALOG_LOG].append(Record(seq, car, pick([LISTING] * 5 + ["{}"]), now))
        for step, action in enumerate(
            pick([[], [CANCEL], ["RESERVE", CANCEL]]), start=1
        ):
            tables[REQUEST_LOG].append(
                Record(
                    seq + step,
                    car,
                    request_json("bo", action, at(step * pick([2, 3]))),
                    now,
                )
            )
    for records in tables.values():
        rng.shuffle(records)

    backup_entries = []
    for seq in rng.sample(range(1000), 45):
        time = pick([at(-60), at(600), datetime(1969, 12, 31)])
        payloads = {
            "catalog": LISTING,
            "last_request": request_json(pick(_USERS), pick(_ACTIONS), time),
            "car_state": change_json(
                pick(_USERS), pick([True, True, False, None, "true"]), time
            ),
            "other": LISTING,
        }
        store = pick(list(payloads))
        backup_entries.append(
            BackupEntry(
                seq,
                store,
                pick(sorted({*_CAR_KEYS, "idle"})),
                maybe_mutate(payloads[store]),
            )
        )
    for topic, log in {REQUEST_TOPIC: REQUEST_LOG, CATALOG_TOPIC: CATALOG_LOG}.items():
        tables[topic] = [
            (*record, _assign_partition(record, topic)) for record in tables[log]
        ]
    return tables | {BACKUP_LOG: backup_entries}


def _assign_partition(record: Record, topic: str) -> int:
    """Partition by key, deliberately misrouting a different subset of records in each topic."""
    is_misrouted = record.seq % (7 if topic == REQUEST_TOPIC else 5) == 0
    return (record.seq if is_misrouted else len(record.car_key or "")) % 4
