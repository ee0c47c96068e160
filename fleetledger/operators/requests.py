"""Merge each car's requests into a single stored request.

The merge is not simply last-write-wins. The user and model come from the latest *arrival*, while the
action and timestamp come from the request with the latest *event time*, with ties going to the earliest
arrival. A late request is therefore never dropped: it repeats the stored action under its own user name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    when,
)

from fleetledger.functions.times import EPOCH, seconds_between, time_literal
from fleetledger.operators.timeline import Timeline, preceding_max, running_max

REQUEST_COLUMNS = ("car_model", "date_time", "user_name", "required_action")
_BEFORE_ANY_SEQ = 2**63 - 1


def intent() -> Column:
    """Pack a request's event time and action into a sortable struct whose maximum is the one to store.

    A row with a null ``seq`` represents a previously stored request and wins ties.
    """
    precedence = coalesce(bitwise_not("seq"), lit(_BEFORE_ANY_SEQ))
    return struct("date_time", precedence.alias("precedence"), "required_action")


def supersedes_default(max_intent: Column) -> Column:
    """Check whether an :func:`intent` overrides a new car's defaults: the epoch and a null action."""
    return max_intent["date_time"] > time_literal(EPOCH)


def stored_intent(
    max_intent: Column, is_effective: Column | None = None
) -> dict[str, Column]:
    """Derive the stored ``date_time`` and ``required_action`` from the maximum :func:`intent` so far."""
    is_effective = (
        supersedes_default(max_intent) if is_effective is None else is_effective
    )
    return {
        "date_time": when(is_effective, max_intent["date_time"]).otherwise(
            time_literal(EPOCH)
        ),
        "required_action": when(is_effective, max_intent["required_action"]),
    }


def mark_freshness(requests: DataFrame, timeline: Timeline) -> DataFrame:
    """Deduplicate requests and add ``prior_time``, ``is_fresh`` and ``seconds_behind``.

    A request is fresh if its event time is after the epoch and after that of every earlier arrival for its car.
    """
    event_time = col("date_time")
    scanned = timeline.scan_distinct(requests, _highest=preceding_max(event_time))
    prior_time = greatest("_highest", time_literal(EPOCH))
    seconds_behind = greatest(seconds_between(event_time, prior_time), lit(0))
    freshness_cols = {
        "prior_time": prior_time,
        "is_fresh": event_time > prior_time,
        "seconds_behind": seconds_behind,
    }
    return scanned.withColumns(freshness_cols).drop("_highest")


def merge_request_history(requests: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the stored request after each arrival."""
    scanned = timeline.scan_distinct(requests, _strongest=running_max(intent()))
    return scanned.withColumns(stored_intent(col("_strongest"))).select(
        "seq", "car_key", *REQUEST_COLUMNS
    )


def merge_requests(requests: DataFrame) -> DataFrame:
    """Return each car's final stored request, with the ``seq`` of its latest arrival.

    This is a single aggregation unaffected by duplicates or row order, so it also supports streaming input.
    """
    merged = requests.groupBy("car_key").agg(
        F.max(struct("seq", "user_name", "car_model")).alias("last"),
        F.max(intent()).alias("strongest"),
    )
    flattened = merged.select("*", "last.*").withColumns(
        stored_intent(col("strongest"))
    )
    return flattened.select("car_key", "seq", *REQUEST_COLUMNS)
