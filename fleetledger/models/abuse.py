"""Anomaly scores for user accounts, used to prioritize manual review.

Each signal counts one event type per user and compares it with the expected count for an average
user with the same number of requests. The score is the square root of the Poisson deviance: it can
be read like a z-score, but stays small for users with very few requests.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from fleetledger.functions.outcomes import (
    ALREADY_YOURS,
    CANCEL_BY_OTHER,
    HELD_BY_OTHER,
    count_cars_held,
    has_outcome,
    is_request,
)
from fleetledger.functions.times import floor_time
from fleetledger.plans.stages import reservation_decisions
from fleetledger.sources.workspace import materialize

# Maps each abuse type to the column that counts its events.
SIGNALS = {
    "hammering": "rapid_retries",
    "hoarding": "cars_held",
    "foreign_cancelling": "foreign_cancels",
}
_RETRY_PERIOD = timedelta(minutes=10)


def compute_user_signals(decisions: DataFrame) -> DataFrame:
    """Count decisions and abuse signal events for each non-null user name.

    ``rapid_retries`` counts requests for held cars, excluding the user's first in each ten-minute window.
    Rejections triggered by a listing are not user-initiated and do not count toward any signal.
    """
    is_user_request = is_request("cause")
    held_car_attempts = count_if(
        is_user_request & has_outcome(HELD_BY_OTHER, ALREADY_YOURS)
    )
    period_counts_df = (
        decisions.where(col("user_name").isNotNull())
        .groupBy("user_name", floor_time(col("logged_at"), _RETRY_PERIOD))
        .agg(
            count("*").alias("decisions"),
            greatest(held_car_attempts - 1, lit(0)).alias("rapid_retries"),
            count_cars_held().alias("cars_held"),
            count_if(is_user_request & has_outcome(CANCEL_BY_OTHER)).alias(
                "foreign_cancels"
            ),
        )
    )
    return period_counts_df.groupBy("user_name").agg(
        *(F.sum(name).alias(name) for name in ("decisions", *SIGNALS.values()))
    )


def score_signals(signals_df: DataFrame, threshold: float) -> DataFrame:
    """Add each user's highest anomaly ``score``, with its abuse type as ``reason`` if it reaches ``threshold``."""
    rate_exprs = [
        (F.sum(name) / F.sum("decisions")).alias(name) for name in SIGNALS.values()
    ]
    baseline_rates = signals_df.agg(struct(*rate_exprs)).scalar()
    anomaly_scores = [
        struct(_compute_anomaly_score(name).alias("score"), lit(reason).alias("reason"))
        for reason, name in SIGNALS.items()
    ]
    top_signal = col("worst")
    return (
        signals_df.withColumn("rates", baseline_rates)
        .withColumn("worst", greatest(*anomaly_scores))
        .select(
            *signals_df.columns,
            "worst.score",
            when(top_signal["score"] >= threshold, top_signal["reason"]).alias(
                "reason"
            ),
        )
    )


def abusive_user_scores(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score each user for rapid retries on held cars, car hoarding and attempts to cancel others' reservations."""
    return score_signals(
        materialize(compute_user_signals(reservation_decisions(spark, data_dir))),
        threshold,
    )


def _compute_anomaly_score(signal: str) -> Column:
    observed = col(signal)
    expected = col("rates")[signal] * col("decisions")
    deviance = 2 * (
        observed * log(try_divide(observed, expected)) - (observed - expected)
    )
    return when(observed > expected, sqrt(greatest(deviance, lit(0.0)))).otherwise(0.0)
