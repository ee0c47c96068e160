"""Predict at reservation time how long a car will be held.

The model is additive on the ln(1 + hours) scale: an overall mean plus effects for car model,
weekday, car and renter. Effects are stored in a table rather than a coefficient vector, so the
model scales to any number of cars and renters.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    weekday,
)

from fleetledger.functions.json_text import quote
from fleetledger.functions.times import day_of, time_literal
from fleetledger.models.reporting import report_quality
from fleetledger.operators.rentals import RELEASED
from fleetledger.plans.published import read_rentals
from fleetledger.sources.tables import save_table
from fleetledger.sources.workspace import materialize, create_temp_folder

_OVERALL = "overall"
# Factors in fitting order, each with the pseudo-count of average rentals added to every level.
# This shrinks the effects of rare levels toward zero.
_PRIOR_RENTALS = {
    _OVERALL: 0,
    "car_model": 1,
    "weekday": 20,
    "car_key": 10,
    "renter_name": 4,
}


def fit_effects(rentals_df: DataFrame) -> DataFrame:
    """Fit an ``effect`` per ``factor`` and ``level`` on the residuals of the preceding factors."""
    effect_dfs = []
    estimates_df = rentals_df.withColumn("estimate", lit(0.0))
    for factor, prior_count in _PRIOR_RENTALS.items():
        # Decimal sums are exact, so the effects do not depend on row order.
        residual = (log1p(_held_hours()) - col("estimate")).cast("decimal(8, 5)")
        effect = F.sum(residual).cast("double") / (count("*") + prior_count)
        by_level = estimates_df.groupBy(
            lit(factor).alias("factor"), _encode_level(factor).alias("level")
        )
        effect_dfs.append(materialize(by_level.agg(effect.alias("effect"))))
        estimates_df = _add_effect(estimates_df, effect_dfs[-1], factor)
    return reduce(DataFrame.union, effect_dfs)


def predict_hours(rentals_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` from the stored effects. Unseen levels have zero effect."""
    estimates_df = rentals_df.withColumn("estimate", lit(0.0))
    for factor in _PRIOR_RENTALS:
        estimates_df = _add_effect(estimates_df, effects_df, factor)
    return estimates_df.select(
        *rentals_df.columns,
        greatest(expm1("estimate"), lit(0.0)).alias("predicted_hours"),
    )


def predict_hold_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2023, 12, 4),
) -> DataFrame:
    """Train on rentals released before ``cutoff``, save the effects, and predict the duration of later rentals."""
    output = output or create_temp_folder(spark, "holds")
    rentals_df = materialize(
        read_rentals(spark, data_dir).where(col("ending") == RELEASED)
    )
    effects_df = save_table(
        fit_effects(rentals_df.where(col("end_time") < time_literal(cutoff))),
        f"{output}/model",
    )
    scored_df = predict_hours(
        rentals_df.where(col("start_time") >= time_literal(cutoff)), effects_df
    )
    predictions_df = save_table(
        scored_df.select(
            "seq", "car_key", _held_hours().alias("actual_hours"), "predicted_hours"
        ),
        f"{output}/predictions",
    )
    log_actual = log1p("actual_hours")
    errors_df = predictions_df.select(
        F.abs(log_actual - log1p("predicted_hours")).alias("log_error"),
        F.abs(log_actual - _overall_mean(effects_df)).alias("baseline_log_error"),
    )
    mean_errors = [avg(name).alias(name) for name in errors_df.columns]
    report_quality(errors_df.agg(count("*").alias("rentals"), *mean_errors), output)
    return predictions_df


def _held_hours() -> Column:
    return col("held_seconds") / 3_600


def _encode_level(factor: str) -> Column:
    """Encode a rental's factor level as JSON text, so that null is treated as its own level."""
    derived_levels = {_OVERALL: lit(""), "weekday": weekday(day_of("start_time"))}
    return quote(derived_levels.get(factor, col(factor)))


def _overall_mean(effects_df: DataFrame) -> Column:
    return effects_df.where(col("factor") == _OVERALL).agg(F.max("effect")).scalar()


def _add_effect(rows: DataFrame, effects_df: DataFrame, factor: str) -> DataFrame:
    if factor == _OVERALL:
        with_effect_df = rows.withColumn("effect", _overall_mean(effects_df))
    else:
        factor_effects_df = effects_df.where(col("factor") == factor)
        with_effect_df = rows.withColumn("level", _encode_level(factor)).join(
            factor_effects_df, "level", "left"
        )
    return with_effect_df.withColumn(
        "estimate", col("estimate") + coalesce("effect", lit(0.0))
    ).select(*rows.columns)
