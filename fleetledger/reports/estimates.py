"""Approximate statistics for the request feed, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetledger.functions.times import day_of, seconds_between
from fleetledger.plans.feeds import read_requests
from fleetledger.sources.tables import save_table

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# A frequent-items sketch of this size has an error below 0.03% of the total count.
_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 256


def daily_user_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of users per day and model, skipping null users."""
    # Hash user names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_name"), _REGISTER_BITS)
    return (
        requests.where(col("user_name").isNotNull())
        .groupBy(day_of("logged_at").alias("day"), "car_model")
        .agg(count("*").alias("requests"), sketch.alias("users"))
    )


def active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per day and over a trailing window of ``days``, using only the daily sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "age").alias("day"), "car_model")
        .agg(
            F.max(when(is_current_day, col("requests"))).alias("requests"),
            F.max(when(is_current_day, hll_sketch_estimate("users"))).alias(
                "users_day"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias(f"users_{days}d"),
        )
        .where(col("requests").isNotNull())
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily user sketches per model and use them to estimate daily and weekly active users."""
    return active_users(
        save_table(daily_user_sketches(read_requests(spark, data_dir)), output)
    )


def approx_request_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in seconds from event time to log time, per day and overall (null ``day``)."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    lags = read_requests(spark, data_dir).select(
        day_of("logged_at").alias("day"),
        seconds_between(col("date_time"), col("logged_at")).alias("lag"),
    )
    return (
        lags.rollup("day")
        .agg(
            count("*").alias("requests"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            percentile_approx("lag", list(quantiles.values()), _RANK_ACCURACY).alias(
                "percentiles"
            ),
        )
        .where(col("requests") > 0)
        .withColumns(
            {name: col("percentiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("percentiles")
    )


def heavy_hitters(requests: DataFrame, share: float = 0.005) -> DataFrame:
    """Return the cars and users that account for at least ``share`` of all requests, with estimated counts.

    The reporting threshold is 90% of ``share`` so that estimation error does not cause false negatives.
    """
    threshold = 0.9 * share
    dimensions = requests.select(
        col("car_key").alias("car"),
        col("user_name").alias("user"),
        spark_partition_id().alias("task"),
    )
    items = dimensions.unpivot("task", ["car", "user"], "dimension", "item")
    # Merge the per-partition sketches in two stages so that no single task has to merge all of them.
    sketches = (
        items.groupBy("dimension", pmod("task", lit(_MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(item, {_TRACKED_ITEMS})").alias("summary"),
            count("*").alias("rows"),
        )
        .groupBy("dimension")
        .agg(
            expr("approx_top_k_combine(summary)").alias("summary"),
            F.sum("rows").alias("total_requests"),
        )
    )
    max_items = int(1 / threshold) + 1
    return (
        sketches.select(
            "*", inline(expr(f"approx_top_k_estimate(summary, {max_items})"))
        )
        .where(
            col("item").isNotNull()
            & (col("count") >= threshold * col("total_requests"))
        )
        .select(
            "dimension",
            "item",
            col("count").alias("estimated_requests"),
            "total_requests",
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Report the most frequent cars and users in the request feed."""
    return heavy_hitters(read_requests(spark, data_dir), share)
