"""Build rental intervals by pairing each published reservation with the change that ends it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from fleetledger.functions.times import seconds_between
from fleetledger.operators.timeline import Timeline, following

OPEN = "open"
RELEASED = "released"
REPLACED = "replaced"

CHANGE_SCHEMA = "car_key string, seq long, car_model string, renter_name string, is_reserved boolean, date_time timestamp_ntz"


def pair_rentals(changes: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one rental per reservation, ending at the car's next change but never before its start.

    A rental covers the half-open interval ``[start_time, end_time)``; ``end_time`` is null while it is
    open. A rental followed by another reservation is missing its release event and is marked as replaced.
    """
    paired = timeline.scan(
        timeline.distinct(changes), next=following(struct("is_reserved", "date_time"))
    )
    start = col("date_time")
    next_change = col("next")
    end = when(next_change.isNotNull(), greatest(start, next_change["date_time"]))
    return paired.where("is_reserved").select(
        "seq",
        "car_key",
        "car_model",
        "renter_name",
        start.alias("start_time"),
        end.alias("end_time"),
        when(next_change.isNull(), OPEN)
        .when(next_change["is_reserved"], REPLACED)
        .otherwise(RELEASED)
        .alias("ending"),
        seconds_between(start, end).alias("held_seconds"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each car's latest change by ``seq``, which identifies its current holder."""
    latest_change = F.max(
        struct("seq", "car_model", "renter_name", "is_reserved", "date_time")
    )
    return (
        changes.groupBy("car_key")
        .agg(latest_change.alias("change"))
        .select("car_key", "change.*")
    )
