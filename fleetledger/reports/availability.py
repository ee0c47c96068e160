"""Availability of other cars of the same model when a request was rejected because of a hold conflict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from fleetledger.functions.outcomes import (
    HELD_BY_OTHER,
    has_outcome,
    is_accepted,
    is_catalog,
    is_request,
    is_flag_set,
)
from fleetledger.operators.decisions import JournalExtensions
from fleetledger.operators.timeline import Timeline, latest, preceding, running_sum
from fleetledger.plans.feeds import Feeds
from fleetledger.sources.workspace import materialize


def availability_at_rejections(feeds: Feeds) -> DataFrame:
    """Return each ``HELD_BY_OTHER`` request with the listed and free car counts for its catalog model at that time.

    Each state change emits a -1 delta for the car's previous state and a +1 delta for its new state.
    A model's inventory is the running sum of these deltas, which avoids joining requests to cars.
    """
    listing = when(is_catalog(), struct((~col("deleted")).alias("listed"), "car_model"))
    journal = feeds.journal(
        extras=JournalExtensions(
            [{"before": preceding(listing), "after": latest(listing)}]
        )
    )
    is_held = is_flag_set("is_reserved")
    is_conflict = is_request() & has_outcome(HELD_BY_OTHER)
    was_held = is_held != is_accepted()
    deltas = when(is_conflict, array(_inventory_delta("after", is_held, 0))).when(
        is_accepted() | ~col("before").eqNullSafe(col("after")),
        array(
            _inventory_delta("before", was_held, -1),
            _inventory_delta("after", is_held, 1),
        ),
    )
    rejected = when(is_conflict, struct("car_key", "user_name")).alias("rejected")
    deltas = materialize(
        journal.select("seq", "feed", rejected, inline(deltas)).where("listed")
    )
    inventory = Timeline.plan(deltas, ["car_model"], ["seq", "feed"]).scan(
        deltas, listed_cars=running_sum(col("cars")), free_cars=running_sum(col("free"))
    )
    avoidable = (col("free_cars") > 0).alias("avoidable")
    return inventory.where(col("rejected").isNotNull()).select(
        "seq", "rejected.*", "car_model", "listed_cars", "free_cars", avoidable
    )


def avoidable_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cars of the same model were free at the time of each hold conflict."""
    return availability_at_rejections(Feeds.read(spark, data_dir))


def _inventory_delta(entry: str, is_held: Column, cars: int) -> Column:
    free_delta = when(is_held, 0).otherwise(cars)
    return struct(
        f"{entry}.listed",
        f"{entry}.car_model",
        lit(cars).alias("cars"),
        free_delta.alias("free"),
    )
