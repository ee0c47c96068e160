"""Rental reports derived from the published changes: duration, overlap, utilization and retention.

The *horizon* is the observation cutoff: the time up to which open rentals are known to have been active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping,
    inline,
    lead,
    lit,
    min_by,
    product,
    sequence,
    struct,
    when,
)

from fleetledger.functions.times import day_of, epoch_micros, seconds_between, week_of
from fleetledger.operators.rentals import OPEN, RELEASED
from fleetledger.operators.timeline import Timeline, running_min, running_sum
from fleetledger.plans.published import read_changes, read_horizon, read_rentals
from fleetledger.sources.tables import save_table
from fleetledger.sources.workspace import materialize

_DAY_SECONDS = 86_400
_HOUR_SECONDS = 3_600


def utilization_by_day(rentals: DataFrame, horizon: Column) -> DataFrame:
    """Compute rented seconds and utilization per day and model, relative to all cars ever rented as that model.

    Each rental emits deltas only at its start and end, and running sums fill in the days between. The cost
    per rental is therefore independent of its duration, and every window is bounded by the number of days.
    """
    end = coalesce("end_time", horizon).alias("end")
    intervals = materialize(rentals.select("car_key", "car_model", "start_time", end))
    car_window, model_window = (
        Window.partitionBy(*keys).orderBy("day")
        for keys in (["car_model", "car_key"], ["car_model"])
    )
    active_rentals = F.sum("rentals").over(car_window)
    measures = ("held_seconds", "rentals", "cars")
    daily_usage = (
        intervals.where(col("end") > col("start_time"))
        .select("car_key", "car_model", inline(_daily_deltas()))
        .groupBy("car_model", "car_key", "day")
        .agg(
            F.sum("held_seconds").alias("held_seconds"),
            F.sum("rentals").alias("rentals"),
        )
        .withColumn(
            "cars",
            (active_rentals > 0).cast("int")
            - (active_rentals > col("rentals")).cast("int"),
        )
        .groupBy("car_model", "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(model_window) for name in measures})
        .withColumn("lasts", datediff(lead("day").over(model_window), "day"))
        .where(col("rentals") > 0)
        .withColumn("offset", explode(sequence(lit(0), col("lasts") - 1)))
        .select(date_add("day", "offset").alias("day"), "car_model", *measures)
    )
    fleet_sizes = intervals.groupBy(col("car_model").alias("fleet")).agg(
        count_distinct("car_key").alias("fleet_cars")
    )
    return (
        daily_usage.join(fleet_sizes, col("car_model").eqNullSafe(col("fleet")))
        .drop("fleet")
        .withColumn(
            "utilization", col("held_seconds") / (col("fleet_cars") * _DAY_SECONDS)
        )
    )


def find_peak_concurrency(rentals: DataFrame) -> DataFrame:
    """Find the peak number of concurrent rentals and when it was first reached, per model and fleet-wide."""
    boundary_events = array(_sweep_event("start_time", 1), _sweep_event("end_time", -1))
    scope = when(grouping("car_model") == 1, "fleet").otherwise("model")
    deltas = materialize(
        rentals.where(_is_nonempty_rental())
        .select("car_model", inline(boundary_events))
        .where(col("time").isNotNull())
        .groupingSets([["time", "car_model"], ["time"]], "time", "car_model")
        .agg(scope.alias("scope"), F.sum("step").alias("step"))
    )
    concurrency = Timeline.plan(deltas, ["scope", "car_model"], ["time"]).scan(
        deltas, running=running_sum(col("step"))
    )
    return concurrency.groupBy("scope", "car_model").agg(
        F.max("running").alias("peak_rentals"),
        min_by("time", struct(-col("running"), "time")).alias("peak_time"),
    )


def find_overlaps(rentals: DataFrame) -> DataFrame:
    """Find rentals that started while the renter had others active, with their count and earliest start time.

    A single sweep over each renter's starts and ends, in reverse time order, avoids a self-join:
    the rentals active at an instant are those that end after it, minus those that start after it.
    """
    # Each rental enters the sweep at its end and leaves at its start, where a probe event (step 0) reads the count.
    rental_events = array(
        _sweep_event("end_time", 1),
        _sweep_event("start_time", -1),
        _sweep_event("start_time", 0),
    )
    step = col("step")
    events = materialize(
        rentals.where(col("renter_name").isNotNull())
        .select(
            "seq",
            "car_key",
            "renter_name",
            "start_time",
            _is_nonempty_rental().alias("runs"),
            inline(rental_events),
        )
        .where(col("runs") | (step == 0))
        .withColumns({"backwards": -epoch_micros(col("time")), "is_edge": step != 0})
    )
    # An open rental's end is null and sorts first. Probes sort before boundary events with the same timestamp.
    scanned = Timeline.plan(
        events, ["renter_name"], ["backwards", "is_edge", "seq"]
    ).scan(
        events,
        running=running_sum(step),
        oldest_start=running_min(when(step == 1, col("start_time"))),
    )
    overlap_count = col("running") - col("runs").cast("long")
    return scanned.where((step == 0) & (overlap_count > 0)).select(
        "seq",
        "car_key",
        "renter_name",
        "start_time",
        overlap_count.alias("other_rentals"),
        "oldest_start",
    )


def weekly_cohorts(changes: DataFrame) -> DataFrame:
    """Group renters into cohorts by the week of their first reservation and compute retention by ``weeks_later``."""
    # Both the collected set and the window hold at most one entry per calendar week.
    renters = (
        changes.where(col("is_reserved") & col("renter_name").isNotNull())
        .groupBy("renter_name")
        .agg(collect_set(week_of("date_time")).alias("weeks"))
    )
    return (
        renters.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("renters"))
        .withColumn(
            "cohort_size", F.max("renters").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("renters") / col("cohort_size"))
    )


def kaplan_meier(rentals: DataFrame, horizon: Column) -> DataFrame:
    """Estimate rental ``survival`` per model at each duration (in hours, rounded up) at which a release occurred.

    Open rentals are right-censored at the horizon. Replaced rentals are excluded because their end is unknown.
    """
    seconds = seconds_between(col("start_time"), coalesce("end_time", horizon))
    duration_counts = (
        rentals.where(col("ending").isin(RELEASED, OPEN))
        .withColumn("hours", ceil(seconds / _HOUR_SECONDS))
        .groupBy("car_model", "hours")
        .agg(
            count("*").alias("rentals"),
            count_if(col("ending") == RELEASED).alias("released"),
        )
    )
    # Each model's window holds one row per duration in whole hours, regardless of the number of rentals.
    model_window = Window.partitionBy("car_model")
    survival = product(1 - col("released") / col("at_risk")).over(
        model_window.orderBy("hours")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("rentals").over(model_window.orderBy(desc("hours")))
        )
        .where(col("released") > 0)
        .select("car_model", "hours", "at_risk", "released", survival.alias("survival"))
    )


def rental_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the rentals table, which pairs each published reservation with the change that ends it."""
    return save_table(read_rentals(spark, data_dir), output)


def daily_model_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily utilization of each car model."""
    return utilization_by_day(
        read_rentals(spark, data_dir), read_horizon(spark, data_dir)
    )


def peak_concurrent_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent rentals, per model and fleet-wide."""
    return find_peak_concurrency(read_rentals(spark, data_dir))


def overlapping_user_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rentals that a user started while holding other cars, which per-car rules cannot prevent."""
    return find_overlaps(read_rentals(spark, data_dir))


def renter_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each week's new renters return in later weeks."""
    return weekly_cohorts(read_changes(spark, data_dir))


def hold_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per model, the probability that a car is still reserved after a given number of hours."""
    return kaplan_meier(read_rentals(spark, data_dir), read_horizon(spark, data_dir))


def _is_nonempty_rental() -> Column:
    """Return whether a rental is open or has a nonzero duration."""
    return ~col("held_seconds").eqNullSafe(0)


def _daily_deltas() -> Column:
    """Return the deltas whose running sums give a rental's contribution to daily rented seconds and rental counts."""
    start_day = day_of("start_time")
    end_day = day_of("end")
    start_offset = seconds_between(start_day.cast("timestamp_ntz"), col("start_time"))
    end_offset = seconds_between(end_day.cast("timestamp_ntz"), col("end"))
    active_on_end_day = (end_offset > 0).cast("int")
    deltas = [
        (start_day, _DAY_SECONDS - start_offset, lit(1)),
        (date_add(start_day, 1), start_offset, lit(0)),
        (end_day, end_offset - _DAY_SECONDS, active_on_end_day - 1),
        (date_add(end_day, 1), -end_offset, -active_on_end_day),
    ]
    field_names = ("day", "held_seconds", "rentals")
    return array(
        *(
            struct(*(value.alias(name) for name, value in zip(field_names, delta)))
            for delta in deltas
        )
    )


def _sweep_event(time_col: str, step: int) -> Column:
    """Build a sweep-line event that changes the active rental count by ``step`` at the time in ``time_col``."""
    return struct(col(time_col).alias("time"), lit(step).alias("step"))
