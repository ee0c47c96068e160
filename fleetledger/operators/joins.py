"""Join stored requests to the catalog, either as a snapshot or as a changelog.

The catalog only determines whether a car is listed. Its payload columns are not added to joined requests.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from fleetledger.functions.outcomes import CATALOG, REQUEST, is_request, is_flag_set
from fleetledger.operators.requests import (
    REQUEST_COLUMNS,
    supersedes_default,
    intent,
    stored_intent,
)
from fleetledger.operators.timeline import (
    RunningAggregate,
    Timeline,
    latest,
    running_count,
    running_max,
)

# ``seq`` is comparable across both feeds, and catalog records sort first on ties.
ARRIVAL_ORDER = ("seq", "feed")


def join_requests_to_catalog(
    stored_requests: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the stored request for each currently listed car."""
    return stored_requests.join(listings, "car_key", "left_semi").select(
        "car_key", *REQUEST_COLUMNS
    )


def asof_join_feeds(
    events: DataFrame, timeline: Timeline, with_openings: bool = False
) -> DataFrame:
    """Deduplicate events from both feeds and add the car's listing and request status after each one.

    This is a bidirectional as-of join. It adds:

    * ``listed``, null until the car's first catalog record;
    * ``stored``, a struct with the car's stored request, null until its first request;
    * ``is_fresh``, whether the record is a request whose own timestamp and action were stored;
    * ``triggers``, whether the record triggers a decision on the stored request. Listings also
      trigger decisions, even when they change nothing.

    If ``with_openings`` is set, a row with a null ``feed`` seeds its car's initial listing and request.
    """
    filled = timeline.scan_distinct(events, **_forward_fill_specs(with_openings))
    return filled.withColumns(_car_status_columns(with_openings)).drop(
        "_sender", "_strongest", "_restored"
    )


def triggered_requests(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Emit the stored request each time either feed updates a car that is both listed and requested."""
    triggered = asof_join_feeds(events, timeline).where("triggers")
    return triggered.select(col("feed").alias("cause"), "seq", "car_key", "stored.*")


def order_by_log_time(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Assign a total order per car across two feeds whose ``seq`` values are not comparable.

    ``merge_time`` is the running maximum of ``logged_at`` in the record's own feed, so it never decreases
    and preserves each feed's order. ``position`` is the 1-based row number by that time, catalog first on ties.
    """
    max_times = {
        f"_{feed}_time": running_max(when(col("feed") == feed, col("logged_at")))
        for feed in (CATALOG, REQUEST)
    }
    merge_time = when(is_request(), col(f"_{REQUEST}_time")).otherwise(
        col(f"_{CATALOG}_time")
    )
    scanned = timeline.scan_distinct(events, **max_times)
    with_merge_time = timeline.staged(
        scanned.select(*events.columns, merge_time.alias("merge_time"))
    )
    merged_timeline = timeline.reorder(with_merge_time, ("merge_time", "feed", "seq"))
    return merged_timeline.scan(with_merge_time, position=running_count()).select(
        *with_merge_time.columns, "position"
    )


@cache
def _forward_fill_specs(with_openings: bool) -> dict[str, RunningAggregate]:
    has_request = col("date_time").isNotNull()
    aggregates = {
        "listed": latest(~col("deleted")),
        "_sender": latest(when(has_request, struct("user_name", "car_model"))),
        "_strongest": running_max(when(has_request, intent())),
    }
    if with_openings:
        aggregates["_restored"] = latest(when(has_request & col("feed").isNull(), True))
    return aggregates


@cache
def _car_status_columns(with_openings: bool) -> dict[str, Column]:
    sender = col("_sender")
    max_intent = col("_strongest")
    is_effective = (
        supersedes_default(max_intent) | is_flag_set("_restored")
        if with_openings
        else supersedes_default(max_intent)
    )
    fields = stored_intent(max_intent, is_effective) | {
        "user_name": sender["user_name"],
        "car_model": sender["car_model"],
    }
    return {
        "stored": when(
            sender.isNotNull(),
            struct(*(fields[name].alias(name) for name in REQUEST_COLUMNS)),
        ),
        "is_fresh": max_intent.eqNullSafe(intent()) & is_effective,
        "triggers": is_flag_set("listed") & sender.isNotNull(),
    }
