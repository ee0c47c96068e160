"""Forecast daily reserve requests per car model from fleet-wide trend and weekly seasonality.

Demand for most car models is too sparse to fit individually, so the forecast is top-down: a linear
trend times a weekday factor is fitted to total demand, then allocated by each model's historical share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from fleetledger.functions.outcomes import is_reserve_action
from fleetledger.functions.times import day_of
from fleetledger.models.reporting import report_quality
from fleetledger.plans.feeds import read_requests
from fleetledger.sources.tables import save_table
from fleetledger.sources.workspace import materialize, create_temp_folder


def compute_daily_demand(requests: DataFrame) -> DataFrame:
    """Count reserve requests as ``demand`` per non-null car model and day. Days without requests are omitted."""
    reserve_requests_df = requests.where(
        is_reserve_action() & col("car_model").isNotNull()
    )
    return reserve_requests_df.groupBy(
        "car_model", day_of("logged_at").alias("day")
    ).agg(count("*").alias("demand"))


def forecast_demand(history_df: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return each car model's ``forecast`` for ``days`` days from ``first_day``, with its daily mean as ``baseline``."""
    curve_df = _forecast_total_curve(history_df, first_day, days)
    curve_points = curve_df.agg(collect_list(struct(*curve_df.columns))).scalar()
    return (
        history_df.groupBy("car_model")
        .agg(F.sum("demand").alias("demand"))
        .withColumn("future", curve_points)
        .select("*", inline("future"))
        .select(
            "car_model",
            "day",
            *(
                (col(name) * col("demand")).alias(name)
                for name in ("forecast", "baseline")
            ),
        )
    )


def forecast_model_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date(2024, 6, 17),
    days: int = 14,
) -> DataFrame:
    """Forecast each car model's demand from the history before ``first_day`` and join the ``actual`` demand."""
    output = output or create_temp_folder(spark, "forecast")
    demand_df = materialize(compute_daily_demand(read_requests(spark, data_dir)))
    forecast_df = forecast_demand(
        demand_df.where(col("day") < first_day), first_day, days
    )
    comparison_df = save_table(
        forecast_df.join(demand_df, ["car_model", "day"], "left").select(
            "car_model",
            "day",
            coalesce("demand", lit(0)).alias("actual"),
            "forecast",
            "baseline",
        ),
        f"{output}/forecast",
    )
    squared_errors = [
        F.sum((col(name) - col("actual")) ** 2).alias(f"{name}_squared_error")
        for name in ("forecast", "baseline")
    ]
    report_quality(comparison_df.agg(*squared_errors), output)
    return comparison_df.drop("baseline")


def _forecast_total_curve(
    history_df: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Return each future day's forecast and baseline as fractions of total historical demand.

    All windows operate on just one row per day.
    """
    day, total = col("day"), col("total")
    offsets = sequence(datediff(F.min("day"), lit(first_day)), lit(days - 1))
    calendar_df = (
        history_df.agg(offsets.alias("offsets"))
        .select(explode("offsets").alias("offset"))
        .withColumn("day", date_add(lit(first_day), "offset"))
        .join(
            history_df.groupBy("day").agg(F.sum("demand").alias("total")), "day", "left"
        )
        .withColumn("total", when(day < first_day, coalesce(total, lit(0))))
    )
    global_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = avg(total).over(global_window)
    seasonal_factor = coalesce(
        avg(total).over(Window.partitionBy(weekday(day))) / mean, lit(1.0)
    )
    deseasonalized = try_divide(total, "rhythm")
    intercept, slope = (
        regr_func(deseasonalized, "offset").over(global_window)
        for regr_func in (regr_intercept, regr_slope)
    )
    trend = intercept + slope * col("offset")
    expected = greatest(coalesce(trend, mean), lit(0.0)) * col("rhythm")
    historical_total = F.sum(total).over(global_window)
    return (
        calendar_df.withColumn("rhythm", seasonal_factor)
        .select(
            "day",
            (expected / historical_total).alias("forecast"),
            (mean / historical_total).alias("baseline"),
        )
        .where(day >= first_day)
    )
