"""Predict the probability that a reservation attempt conflicts with another user's hold.

Attempts are scored weeks ahead, using car and user profiles snapshotted at a cutoff. To account for
profile staleness, the logistic regression is trained under the same conditions: on the last weeks
before the cutoff, with profiles snapshotted at the start of those weeks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    least,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from fleetledger.functions.outcomes import (
    HELD_BY_OTHER,
    RESERVED,
    has_outcome,
    is_accepted,
    is_request,
)
from fleetledger.functions.times import is_weekend, seconds_between, time_literal
from fleetledger.models.reporting import report_quality
from fleetledger.plans.stages import reservation_decisions
from fleetledger.sources.tables import load_table, save_table
from fleetledger.sources.workspace import materialize, create_temp_folder

DEFAULT_FITTING_PERIOD = timedelta(weeks=3)
# A hold this old is probably abandoned and will keep blocking its car.
_STALE_HOLD_AGE = timedelta(weeks=2)
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class ConflictModel:
    """Car and user profiles, plus the logistic regression weights with the intercept first."""

    cars: DataFrame
    users: DataFrame
    weights: list[float]

    @classmethod
    def fit(
        cls,
        decisions: DataFrame,
        cutoff: datetime,
        fitting_period: timedelta = DEFAULT_FITTING_PERIOD,
    ) -> ConflictModel:
        """Train on the decisions logged before ``cutoff``.

        Profiles use the full history. Weights are fitted on the attempts in the last ``fitting_period``.
        """
        start = cutoff - fitting_period
        logged_at = col("logged_at")
        recent_df = label_attempts(decisions).where(
            (logged_at >= time_literal(start)) & (logged_at < time_literal(cutoff))
        )
        train_df = _join_profiles(
            recent_df, *map(materialize, _build_profiles(decisions, start))
        )
        return cls(*_build_profiles(decisions, cutoff), _fit_weights(train_df))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ConflictModel:
        """Load the model most recently saved in ``folder``."""
        cars_df, users_df, weights_df = (
            load_table(spark, f"{folder}/{name}")
            for name in ("cars", "users", "weights")
        )
        return cls(cars_df, users_df, weights_df.first().weights)

    def save(self, folder: str) -> None:
        """Save the profiles and the weights as tables."""
        weights_df = self.cars.sparkSession.range(1, numPartitions=1).select(
            lit(self.weights).alias("weights")
        )
        for name, df in {
            "cars": self.cars,
            "users": self.users,
            "weights": weights_df,
        }.items():
            save_table(df, f"{folder}/{name}")

    def score(self, attempts_df: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with ``car_key``, ``user_name`` and ``logged_at``."""
        intercept, *coefficients = self.weights
        log_odds = sum(
            (coef * feature for coef, feature in zip(coefficients, _build_features())),
            lit(intercept),
        )
        probability = F.round(1 / (1 + exp(-log_odds)), _ROUNDING_DIGITS)
        enriched_df = _join_profiles(attempts_df, self.cars, self.users)
        return enriched_df.select(
            *attempts_df.columns, probability.alias("probability")
        )


def label_attempts(decisions: DataFrame) -> DataFrame:
    """Return the requests that reserved a car (``label`` 0) or found it held by another user (``label`` 1)."""
    attempts_df = decisions.where(
        is_request("cause") & has_outcome(RESERVED, HELD_BY_OTHER)
    )
    label = has_outcome(HELD_BY_OTHER).cast("int")
    return attempts_df.select(
        "seq", "car_key", "user_name", "logged_at", label.alias("label")
    )


def compute_ranking_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute the count, ROC AUC and Brier score of the scored attempts."""
    # Probabilities are rounded, which bounds the row count of the unpartitioned window.
    label_counts_df = scored_df.groupBy("probability").agg(
        F.sum("label").alias("ones"), F.sum(1 - col("label")).alias("zeros")
    )
    probability = col("probability")
    positives = col("ones")
    negatives = col("zeros")
    negatives_below = F.sum(negatives).over(Window.orderBy(probability)) - negatives / 2
    return label_counts_df.withColumn("outranked", negatives_below).agg(
        F.sum(positives + negatives).alias("attempts"),
        try_divide(
            try_divide(F.sum(positives * col("outranked")), F.sum(positives)),
            F.sum(negatives),
        ).alias("area_under_roc"),
        (
            F.sum(positives * (1 - probability) ** 2 + negatives * probability**2)
            / F.sum(positives + negatives)
        ).alias("brier_score"),
    )


def predict_reservation_conflict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 6, 10),
    fitting_period: timedelta = DEFAULT_FITTING_PERIOD,
) -> DataFrame:
    """Train on data before ``cutoff``, save the model, then reload it and score all later attempts."""
    output = output or create_temp_folder(spark, "conflicts")
    decisions = materialize(
        reservation_decisions(spark, data_dir).select(
            "cause", "seq", "car_key", "user_name", "logged_at", "outcome"
        )
    )
    ConflictModel.fit(decisions, cutoff, fitting_period).save(f"{output}/model")
    holdout_df = label_attempts(decisions).where(
        col("logged_at") >= time_literal(cutoff)
    )
    scored_df = ConflictModel.load(spark, f"{output}/model").score(holdout_df)
    predictions_df = save_table(
        scored_df.select("seq", "car_key", "label", "probability"),
        f"{output}/predictions",
    )
    report_quality(compute_ranking_metrics(predictions_df), output)
    return predictions_df


def _build_profiles(
    decisions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build point-in-time car and user profiles from the decisions logged before ``cutoff``."""
    history_df = decisions.where(col("logged_at") < time_literal(cutoff))
    conflicts, successes = (
        count_if(is_request("cause") & has_outcome(name))
        for name in (HELD_BY_OTHER, RESERVED)
    )
    # Laplace smoothing shrinks sparse histories toward even odds, the default for an unseen key.
    log_odds = log((conflicts + 1) / (successes + 1))
    hold_seconds = when(
        has_outcome(RESERVED), seconds_between(col("logged_at"), time_literal(cutoff))
    )
    cars_df = history_df.groupBy("car_key").agg(
        log_odds.alias("car_log_odds"),
        max_by(hold_seconds, when(is_accepted(), struct("seq", "cause"))).alias(
            "hold_seconds"
        ),
    )
    users_df = (
        history_df.where(col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(log_odds.alias("user_log_odds"))
    )
    return cars_df, users_df


def _join_profiles(
    attempts_df: DataFrame, cars: DataFrame, users: DataFrame
) -> DataFrame:
    """Left-join the car and user profiles. Both are materialized, so AQE can split skewed join keys."""
    return attempts_df.join(cars, "car_key", "left").join(users, "user_name", "left")


def _build_features() -> list[Column]:
    hold_seconds = col("hold_seconds")
    return [
        coalesce("car_log_odds", lit(0.0)),
        coalesce("user_log_odds", lit(0.0)),
        hold_seconds.isNotNull().cast("double"),
        least(
            coalesce(hold_seconds, lit(0)) / _STALE_HOLD_AGE.total_seconds(), lit(1.0)
        ),
        is_weekend("logged_at").cast("double"),
    ]


def _fit_weights(train_df: DataFrame) -> list[float]:
    """Fit on distinct examples weighted by count. With fewer than two classes, fall back to the car's log-odds."""
    features = _build_features()
    weighted_df = materialize(
        train_df.groupBy(array(*features).alias("features"), "label").count()
    )
    if weighted_df.select("label").distinct().count() < 2:
        return [0.0, 1.0] + [0.0] * (len(features) - 1)
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    return [
        round(float(weight), _ROUNDING_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    ]
