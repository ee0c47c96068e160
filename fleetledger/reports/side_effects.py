"""Audits of merge and join side effects: unanswered, delayed, repeated and inverted requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fleetledger.functions.outcomes import (
    CANCELLED,
    RESERVED,
    is_accepted,
    is_catalog,
    is_decided,
    is_rejected,
    is_request,
    is_flag_set,
    is_reserve_action,
)
from fleetledger.functions.times import interval_literal, seconds_between
from fleetledger.operators.decisions import JournalExtensions, holder_token
from fleetledger.operators.requests import mark_freshness
from fleetledger.operators.swaps import CompareAndSwap, replay_swaps
from fleetledger.operators.timeline import following, latest, preceding, running_count
from fleetledger.plans.feeds import Feeds, car_timeline, valid_requests
from fleetledger.sources.exports import REQUEST_LOG, read_table
from fleetledger.sources.workspace import materialize


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that got no response because their car was not listed, and report their final status.

    Such a request is ``superseded`` by the car's next request, ``decided`` by its next listing, or
    still ``waiting``.
    """
    is_listing = is_catalog() & is_flag_set("listed")
    is_unanswered = is_request() & ~is_flag_set("listed")
    is_relevant = is_request() | is_listing
    unanswered_request = when(is_unanswered, struct("seq", "user_name", "was_listed"))
    neighbour_scans = {
        "previous": preceding(
            when(is_relevant, struct(unanswered_request.alias("unanswered")))
        ),
        "is_followed": following(when(is_relevant, True)),
    }
    extensions = JournalExtensions(
        [{"was_listed": latest(when(is_listing, True))}, neighbour_scans]
    )
    journal = (
        Feeds.read(spark, data_dir)
        .journal(extras=extensions, listed=col("listed"))
        .where(is_relevant)
    )
    # Outcomes are only known after the fold, so each request is emitted from the next record's row, if there is one.
    resolved = struct(
        col("previous.unanswered").alias("request"),
        struct("feed", "seq", "outcome").alias("next"),
    )
    pending = struct(
        when(col("is_followed").isNull(), unanswered_request).alias("request"),
        lit(None).alias("next"),
    )
    unanswered = journal.select("car_key", inline(array(resolved, pending))).where(
        col("request").isNotNull()
    )
    next_is_listing = is_catalog("next.feed")
    return unanswered.select(
        "request.seq",
        "car_key",
        "request.user_name",
        when(col("request.was_listed"), "delisted")
        .otherwise("unknown_car")
        .alias("reason"),
        when(col("next").isNull(), "waiting")
        .when(next_is_listing, "decided")
        .otherwise("superseded")
        .alias("fate"),
        col("next.seq").alias("next_seq"),
        when(next_is_listing, col("next.outcome")).alias("outcome"),
    )


def late_request_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late requests whose reserve was applied as a cancel, or vice versa, and the effect on the car's state."""
    action_columns = {
        "asked_action": col("required_action"),
        "asked_time": col("date_time"),
        "applied_action": col("stored.required_action"),
        "applied_time": col("stored.date_time"),
    }
    journal = Feeds.read(spark, data_dir).journal(**action_columns)
    inverted = journal.where(
        is_request()
        & (is_reserve_action("asked_action") != is_reserve_action("applied_action"))
    )
    return inverted.select(
        "seq",
        "car_key",
        "user_name",
        *action_columns,
        "outcome",
        is_accepted().alias("state_changed"),
    )


def catalog_replay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each decision triggered by a listing back to the earlier request that it evaluates or re-evaluates.

    ``attempt`` counts that request's decisions so far; 1 means that it was waiting for a listing.
    """
    decision_count = col("decisions")
    triggers_decision = col("triggers")
    request = struct(
        "seq",
        "logged_at",
        (decision_count - triggers_decision.cast("long")).alias("decisions_before"),
    )
    scans = [
        {"decisions": running_count(triggers_decision)},
        {"request": latest(when(is_request(), request))},
    ]
    journal = Feeds.read(spark, data_dir).journal(
        extras=JournalExtensions(scans, stamp=["decisions"])
    )
    attempt = decision_count - col("request.decisions_before")
    # Unless the previous attempt was accepted, it ran against the same state as this one and had the same outcome.
    accepted_outcome = when(col("is_reserved"), RESERVED).otherwise(CANCELLED)
    previous_outcome = when(
        col("accepted.decisions") == decision_count - 1, accepted_outcome
    ).otherwise(col("outcome"))
    return journal.where(is_catalog() & is_decided()).select(
        "seq",
        "car_key",
        "user_name",
        "outcome",
        col("request.seq").alias("request_seq"),
        attempt.alias("attempt"),
        when(attempt > 1, previous_outcome).alias("previous_outcome"),
        seconds_between(col("request.logged_at"), col("logged_at")).alias(
            "age_seconds"
        ),
    )


def event_time_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's actual final state with a replay of its decided requests in event-time order.

    In the replay, every request keeps its own user and action, and listings do not trigger decisions.
    """
    feeds = Feeds.read(spark, data_dir)
    journal = feeds.journal(
        asked_time=col("date_time"), asks_reserve=is_reserve_action()
    )
    decisions = materialize(
        journal.where(is_decided()).drop(
            "logged_at", "request_model", "car_model", "date_time"
        )
    )
    actual_state = decisions.groupBy("car_key").agg(
        count_if(is_accepted()).alias("actual_accepted"),
        max_by("renter_name", struct("seq", "feed")).alias("actual_renter"),
    )

    requests = decisions.where(is_request())
    user = col("user_name")
    is_reserve = col("asks_reserve")
    swap = CompareAndSwap(
        holder_token(~is_reserve, user),
        leaves=holder_token(is_reserve, user),
        value=when(is_reserve, user),
    )
    replayed = replay_swaps(
        requests, feeds.timeline.reorder(requests, ["asked_time", "seq"]), swap
    )
    replay_state = replayed.groupBy("car_key").agg(
        count_if("applied").alias("replay_accepted"),
        max_by("current", struct("asked_time", "seq")).alias("replay_renter"),
    )

    # A car starts unreserved and each accepted change toggles its state, so an odd count means it is reserved.
    sides = ("replay", "actual")
    comparison = replay_state.join(actual_state, "car_key").withColumns(
        {f"{side}_held": col(f"{side}_accepted").bitwiseAND(1) == 1 for side in sides}
    )
    differs = struct("replay_held", "replay_renter") != struct(
        "actual_held", "actual_renter"
    )
    output_columns = [
        f"{side}_{suffix}"
        for side in sides
        for suffix in ("accepted", "held", "renter")
    ]
    return comparison.select("car_key", *output_columns, differs.alias("differs"))


def future_dated_requests(
    spark: SparkSession, data_dir: str, ahead: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find fresh requests that are future-dated due to clock skew, and count the later requests they override.

    Such a request pins its car's action until a request with an even later event time arrives.
    """
    records = read_table(spark, data_dir, REQUEST_LOG)
    timeline = car_timeline(records)
    is_fresh = col("is_fresh")
    is_future_dated = col("date_time") - col("logged_at") > interval_literal(ahead)
    scanned = timeline.scan(
        mark_freshness(valid_requests(records), timeline),
        ruling=latest(
            when(
                is_fresh,
                struct(
                    "seq",
                    "user_name",
                    "date_time",
                    "logged_at",
                    is_future_dated.alias("ahead"),
                ),
            )
        ),
        next_fresh_seq=following(when(is_fresh, col("seq"))),
    )
    return (
        scanned.where("ruling.ahead")
        .groupBy(
            "ruling.seq",
            "car_key",
            "ruling.user_name",
            "ruling.date_time",
            "ruling.logged_at",
            "next_fresh_seq",
        )
        .agg(
            count_if(~is_fresh).alias("overruled_requests"),
            count_distinct(when(~is_fresh, col("user_name"))).alias("overruled_users"),
        )
    )


def resent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that a client sent more than once, and count the extra decisions caused by the duplicates."""
    journal = Feeds.read(spark, data_dir).journal(
        asked_time=col("date_time"), asked_action=col("required_action")
    )
    outcome_flags = {
        "extra_accepted": is_accepted().cast("long"),
        "extra_rejected": is_rejected().cast("long"),
    }
    return (
        journal.where(is_request())
        .groupBy("car_key", "request_model", "asked_time", "user_name", "asked_action")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("sends"),
            *(
                (F.sum(flag) - min_by(flag, "seq")).alias(name)
                for name, flag in outcome_flags.items()
            ),
        )
        .where(col("sends") > 1)
        .withColumnRenamed("asked_time", "date_time")
        .select(
            "first_seq",
            "last_seq",
            "car_key",
            "user_name",
            "date_time",
            "sends",
            *outcome_flags,
        )
    )
