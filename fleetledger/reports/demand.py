"""Demand reports: requests and their outcomes by day, car and user."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    struct,
    when,
)

from fleetledger.functions.outcomes import (
    ACCEPTED,
    HELD_BY_OTHER,
    REJECTED,
    RESERVED,
    count_cars_held,
    has_outcome,
    is_accepted,
    is_catalog,
    is_decided,
    is_rejected,
    is_request,
)
from fleetledger.functions.times import (
    day_of,
    interval_literal,
    seconds_between,
    week_of,
)
from fleetledger.operators.ranking import top_n_per_group
from fleetledger.operators.timeline import Timeline, following
from fleetledger.plans.feeds import Feeds
from fleetledger.plans.published import read_rejections
from fleetledger.plans.stages import reservation_decisions
from fleetledger.sources.workspace import materialize


def roll_up_outcomes(decisions: DataFrame) -> DataFrame:
    """Count decisions by outcome at three ``level`` values: per day and requested model, per day, and overall."""
    # Pre-aggregate because the rollup triples its input rows.
    counts = decisions.groupBy(
        day_of("logged_at").alias("day"), "request_model", "outcome"
    ).count()

    def count_outcomes(*outcomes: str) -> Column:
        return F.sum(when(has_outcome(*outcomes), col("count")).otherwise(0))

    level = (
        when(grouping("day") == 1, "total")
        .when(grouping("request_model") == 1, "day")
        .otherwise("day_model")
    )
    rollup = counts.rollup("day", "request_model").agg(
        level.alias("level"),
        F.sum("count").alias("decisions"),
        *(
            count_outcomes(outcome).alias(outcome.lower())
            for outcome in ACCEPTED + REJECTED
        ),
        (count_outcomes(*REJECTED) / F.sum("count")).alias("rejection_rate"),
    )
    return rollup.where(col("decisions") > 0).select(
        "level", *rollup.drop("level").columns
    )


def rank_contention(decisions: DataFrame, cars_per_week: int) -> DataFrame:
    """Return each week's top cars by distinct users rejected because another user held the car."""
    contention = (
        decisions.where(_is_hold_conflict())
        .groupBy(week_of("logged_at").alias("week"), "car_key")
        .agg(count_distinct("user_name").alias("users"), count("*").alias("rejections"))
    )
    ranked = top_n_per_group(
        contention,
        ["week"],
        [desc("users"), desc("rejections"), "car_key"],
        cars_per_week,
    )
    return ranked.select("week", "rank", "car_key", "users", "rejections")


def summarize_users(journal: DataFrame) -> DataFrame:
    """Aggregate requests, outcomes and currently held cars per user from a complete journal."""
    is_user_request = is_request()
    return (
        journal.where(is_user_request | is_decided())
        .groupBy("user_name")
        .agg(
            count_if(is_user_request).alias("requests"),
            count_distinct(when(is_user_request, col("car_key"))).alias("cars"),
            F.min(when(is_user_request, col("logged_at"))).alias("first_seen"),
            F.max(when(is_user_request, col("logged_at"))).alias("last_seen"),
            count_if(is_user_request & is_accepted()).alias("accepted"),
            count_if(is_user_request & is_rejected()).alias("rejected"),
            count_if(~is_decided()).alias("unanswered"),
            count_if(is_catalog()).alias("catalog_decisions"),
            count_cars_held().alias("cars_held"),
        )
    )


def find_recoveries(decisions: DataFrame, within: timedelta) -> DataFrame:
    """Match each hold conflict to the user's next reservation ``within`` the time limit, skipping null users."""
    attempts = materialize(
        decisions.where(
            col("user_name").isNotNull() & (_is_hold_conflict() | has_outcome(RESERVED))
        ).select(
            "user_name",
            "logged_at",
            _is_hold_conflict().alias("turned_away"),
            "seq",
            "cause",
            "car_key",
            "request_model",
        )
    )
    # Reservations sort first on timestamp ties, so the one following a rejection is strictly later.
    user_timeline = Timeline.plan(
        attempts, ["user_name"], ["logged_at", "turned_away", "seq", "cause"]
    )
    reservation = when(
        ~col("turned_away"), struct("logged_at", "car_key", "request_model")
    )
    next_reservation = col("next")
    is_same_car = next_reservation["car_key"] == col("car_key")
    return (
        user_timeline.scan(attempts, next=following(reservation))
        .where("turned_away")
        .withColumn(
            "next",
            when(
                next_reservation["logged_at"] - col("logged_at")
                <= interval_literal(within),
                next_reservation,
            ),
        )
        .select(
            "seq",
            "car_key",
            "user_name",
            when(next_reservation.isNull(), "none")
            .when(is_same_car, "same_car")
            .otherwise("other_car")
            .alias("result"),
            next_reservation["car_key"].alias("next_car_key"),
            next_reservation["request_model"].alias("next_model"),
            seconds_between(col("logged_at"), next_reservation["logged_at"]).alias(
                "wait_seconds"
            ),
        )
    )


def latest_rejections(rejections: DataFrame, per_user: int) -> DataFrame:
    """Return each non-null user's latest parsed rejections, ranked by ``position``, with their total count."""
    user_rejections = materialize(
        rejections.where(col("user_name").isNotNull()).drop("renter_name", "date_time")
    )
    totals = user_rejections.groupBy("user_name").agg(
        count("*").alias("total_rejections")
    )
    ranked = top_n_per_group(
        user_rejections,
        ["user_name"],
        [desc("logged_at"), desc("seq")],
        per_user,
        rank="position",
    )
    return ranked.join(totals, "user_name").select(
        "user_name",
        "position",
        "seq",
        "car_key",
        "logged_at",
        "outcome",
        "request_model",
        "total_rejections",
    )


def daily_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decisions by outcome for each day and model, with daily and overall totals."""
    return roll_up_outcomes(reservation_decisions(spark, data_dir))


def top_contended_cars(
    spark: SparkSession, data_dir: str, cars_per_week: int = 20
) -> DataFrame:
    """Report each week's most contended cars, to show where the fleet needs more capacity."""
    return rank_contention(reservation_decisions(spark, data_dir), cars_per_week)


def user_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's requests, outcomes and currently held cars."""
    return summarize_users(Feeds.read(spark, data_dir).journal())


def rejection_recovery(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Report whether a user reserved the same car, another car or none after each hold conflict."""
    return find_recoveries(reservation_decisions(spark, data_dir), within)


def user_exception_inbox(
    spark: SparkSession, data_dir: str, per_user: int = 10
) -> DataFrame:
    """Regroup the published rejections, which are keyed by car, into the latest rejections per user."""
    return latest_rejections(read_rejections(spark, data_dir), per_user)


def _is_hold_conflict() -> Column:
    """Match user requests rejected because another user held the car, excluding catalog-triggered replays."""
    return is_request("cause") & has_outcome(HELD_BY_OTHER)
