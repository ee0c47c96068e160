"""Current and historical reports on listed, held and free cars.

Window functions in this module run over rows pre-aggregated by day or month, so window partition
size is bounded by the date range regardless of how many records a car has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    struct,
    trunc,
    when,
)

from fleetledger.functions.outcomes import (
    is_accepted,
    is_catalog,
    is_decided,
    is_rejected,
    is_flag_set,
)
from fleetledger.functions.times import day_of
from fleetledger.operators.catalog import catalog_versions
from fleetledger.operators.decisions import STATE_COLUMNS
from fleetledger.operators.timeline import Timeline, following, running_count
from fleetledger.plans.feeds import Feeds, car_timeline, valid_catalog
from fleetledger.plans.stages import car_state, catalog_table, reservation_decisions
from fleetledger.sources.exports import CATALOG_LOG, read_table
from fleetledger.sources.tables import save_table
from fleetledger.sources.workspace import materialize


def rank_free_cars(listed: DataFrame, states: DataFrame) -> DataFrame:
    """Rank the listed, unreserved cars within each model, longest idle first.

    Cars that were never reserved have a null ``free_since`` and rank first.
    """
    free_since = when(~col("state.is_reserved"), col("state.date_time"))
    free_cars = materialize(
        _join_car_state(listed, states)
        .where(~is_flag_set("state.is_reserved"))
        .select("car_key", "car_model", free_since.alias("free_since"))
    )
    ranked = Timeline.plan(free_cars, ["car_model"], ["free_since", "car_key"]).scan(
        free_cars, idle_rank=running_count()
    )
    return ranked.select(*free_cars.columns, "idle_rank")


def count_by_model(listed: DataFrame, states: DataFrame) -> DataFrame:
    """Count listed, held and free cars and distinct non-null renters per catalog model."""
    is_held = is_flag_set("state.is_reserved")
    return (
        _join_car_state(listed, states)
        .groupBy("car_model")
        .agg(
            count("*").alias("listed_cars"),
            count_if(is_held).alias("held_cars"),
            count_if(~is_held).alias("free_cars"),
            count_distinct(when(is_held, col("state.renter_name"))).alias("renters"),
        )
        .withColumn("held_share", col("held_cars") / col("listed_cars"))
    )


def find_drift(listed: DataFrame, states: DataFrame) -> DataFrame:
    """Return the cars whose reserved flag or renter in the catalog differs from the reservation state."""
    is_held = is_flag_set("state.is_reserved")
    is_held_in_catalog = is_flag_set("is_reserved")
    finding = (
        when(is_held & col("seq").isNull(), "held_but_deleted")
        .when(is_held & ~is_held_in_catalog, "held_but_shown_free")
        .when(~is_held & is_held_in_catalog, "free_but_shown_reserved")
        .when(
            is_held & ~col("renter_name").eqNullSafe(col("state.renter_name")),
            "other_renter",
        )
    )
    return (
        _join_car_state(listed, states, how="full")
        .select(
            "car_key",
            finding.alias("finding"),
            col("renter_name").alias("catalog_renter"),
            col("state.renter_name").alias("state_renter"),
            when(is_held, col("state.date_time")).alias("held_since"),
        )
        .where(col("finding").isNotNull())
    )


def daily_fleet_counts(journal: DataFrame) -> DataFrame:
    """Compute end-of-day fleet counts for each day with activity, from a journal that includes ``listed``.

    The counts are running sums of per-car daily deltas, so inactive cars do not have to be
    forward-filled across days.
    """
    car_days = journal.groupBy("car_key", day_of("logged_at").alias("day")).agg(
        F.max(when(is_catalog(), struct("seq", "listed"))).alias("listing"),
        F.max(when(is_decided(), struct("seq", "feed", "is_reserved"))).alias(
            "decision"
        ),
    )
    car_window = Window.partitionBy("car_key").orderBy("day")
    is_listed = is_flag_set("listing.listed")
    is_held = is_flag_set("decision.is_reserved")
    metrics = {
        "listed_cars": is_listed,
        "held_cars": is_held,
        "free_cars": is_listed & ~is_held,
        "stranded_cars": is_held & ~is_listed,
    }
    daily_deltas = (
        car_days.withColumns(
            {name: F.max(name).over(car_window) for name in ("listing", "decision")}
        )
        .withColumns(
            {name: condition.cast("long") for name, condition in metrics.items()}
        )
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(car_window)
                for name in metrics
            }
        )
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in metrics}
    )


def month_end_states(decisions: DataFrame) -> DataFrame:
    """Return every car's state at the end of each month with decisions, forward-filling inactive cars."""
    car_months = materialize(
        decisions.groupBy(
            "car_key", trunc(day_of("logged_at"), "month").alias("active")
        ).agg(
            F.max(struct("seq", "cause", *STATE_COLUMNS)).alias("last"),
            count("*").alias("decisions"),
        )
    )
    car_window = Window.partitionBy("car_key").orderBy("active")
    intervals = car_months.withColumns(
        {
            "last": F.max("last").over(car_window),
            "next": lead("active").over(car_window),
        }
    )
    intervals = intervals.withColumn(
        "months", car_months.agg(collect_set("active")).scalar()
    )
    start_month = col("active")
    end_month = col("next")
    covered_months = F.filter(
        "months",
        lambda month: (month >= start_month)
        & (end_month.isNull() | (month < end_month)),
    )
    return intervals.withColumn("month", explode(covered_months)).select(
        "month",
        "car_key",
        *(f"last.{name}" for name in ("seq", *STATE_COLUMNS)),
        when(col("month") == start_month, col("decisions"))
        .otherwise(0)
        .alias("decisions_in_month"),
    )


def state_versions(decisions: DataFrame, timeline: Timeline) -> DataFrame:
    """Build an SCD Type 2 history: one row per accepted change, with its validity range and rejection count."""
    versioned = timeline.scan(
        decisions,
        version=running_count(is_accepted()),
        valid_to=following(when(is_accepted(), col("date_time"))),
    )
    # Rejections carry the same state as their version, so the state columns are safe to use as grouping keys.
    return (
        versioned.where(col("version") > 0)
        .groupBy("car_key", "version", *STATE_COLUMNS, "valid_to")
        .agg(F.min("seq").alias("seq"), count_if(is_rejected()).alias("rejections"))
        .select("car_key", "version", "seq", *STATE_COLUMNS, "valid_to", "rejections")
        .withColumnRenamed("date_time", "valid_from")
    )


def free_cars_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently available cars, ranked in the order they should be offered."""
    return rank_free_cars(catalog_table(spark, data_dir), car_state(spark, data_dir))


def fleet_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current utilization of each model's listed cars."""
    return count_by_model(catalog_table(spark, data_dir), car_state(spark, data_dir))


def catalog_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog against the reservation state, including cars deleted while held."""
    return find_drift(catalog_table(spark, data_dir), car_state(spark, data_dir))


def daily_fleet_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed, held, free and stranded (held but unlisted) cars at the end of each day."""
    return daily_fleet_counts(Feeds.read(spark, data_dir).journal(listed=col("listed")))


def month_end_car_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save month-end snapshots of every car, partitioned by month."""
    return save_table(
        month_end_states(reservation_decisions(spark, data_dir)),
        output,
        partition_by=["month"],
    )


def car_state_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each car's reservation history as an SCD Type 2 table."""
    feeds = Feeds.read(spark, data_dir)
    decisions = (
        feeds.journal()
        .where(is_decided())
        .drop("logged_at", "user_name", "request_model")
    )
    return save_table(
        state_versions(feeds.timeline.staged(decisions), feeds.timeline), output
    )


def catalog_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the catalog history as an SCD Type 2 table, collapsing consecutive unchanged listings."""
    records = read_table(spark, data_dir, CATALOG_LOG)
    return save_table(
        catalog_versions(valid_catalog(records), car_timeline(records)), output
    )


def _join_car_state(
    listed: DataFrame, states: DataFrame, how: str = "left"
) -> DataFrame:
    """Join catalog rows to their reservation ``state`` struct, which is null for cars without a decision."""
    return listed.join(
        states.select("car_key", struct(*STATE_COLUMNS).alias("state")), "car_key", how
    )
