"""Apply the reservation rule to each car's events in arrival order.

=======  ============  ================  ====================
request  car is free   held by the user  held by someone else
=======  ============  ================  ====================
reserve  RESERVED      ALREADY_YOURS     HELD_BY_OTHER
cancel   NOT_RESERVED  CANCELLED         CANCEL_BY_OTHER
=======  ============  ================  ====================

A request is a compare-and-swap on the car's holder: a reserve replaces "free" with its user, and a
cancel replaces its user with "free". A rejection leaves the state unchanged, including the timestamp
of the last accepted change, which defaults to ``clock``. Deleting a car does not end its rental.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from fleetledger.functions import outcomes
from fleetledger.functions.messages import rejection_message
from fleetledger.functions.outcomes import is_decided, is_rejected, is_reserve_action
from fleetledger.functions.times import time_literal
from fleetledger.operators.joins import asof_join_feeds
from fleetledger.operators.swap_passes import INITIAL_TOKEN
from fleetledger.operators.swaps import CompareAndSwap, replay_swaps
from fleetledger.operators.timeline import (
    RunningAggregate,
    Timeline,
    following,
    running_count,
    running_sum,
)

STATE_COLUMNS = ("car_model", "renter_name", "is_reserved", "date_time")
DECISION_COLUMNS = (
    "cause",
    "seq",
    "car_key",
    "logged_at",
    "outcome",
    "user_name",
    "request_model",
    *STATE_COLUMNS,
)
DECISION_SCHEMA = (
    "cause string, seq long, car_key string, logged_at timestamp_ntz, outcome string, user_name string, "
    "request_model string, car_model string, renter_name string, is_reserved boolean, date_time timestamp_ntz"
)


@dataclass(frozen=True)
class JournalExtensions:
    """Extra journal columns for reports, computed during the replay to avoid a second shuffle.

    :param scans: sets of running aggregates, applied in order to the joined events and added as columns.
    :param stamp: columns captured from the latest accepted decision into the ``accepted`` struct.
    """

    scans: Sequence[Mapping[str, RunningAggregate]] = ()
    stamp: Sequence[str] = ()


def holder_token(is_held: Column, user: Column) -> Column:
    """Encode a car's holder as a string. Null users share one token, distinct from every named user's."""
    return when(is_held, coalesce(concat(lit("="), user), lit("?"))).otherwise(
        INITIAL_TOKEN
    )


def build_journal(
    events: DataFrame,
    timeline: Timeline,
    clock: datetime,
    opening_snapshot: DataFrame | None = None,
    keep: Mapping[str, Column] | None = None,
    extras: JournalExtensions = JournalExtensions(),
) -> DataFrame:
    """Replay the valid records of both feeds into a *journal* with one row per distinct record.

    Each row has the record's ``feed``, ``seq``, ``car_key`` and ``logged_at``; the ``outcome``, null if
    the record triggers no decision; the stored request's ``user_name`` and ``request_model``; and
    the car's resulting state. ``keep`` adds columns computed from the output of
    :func:`~fleetledger.operators.joins.asof_join_feeds`.

    Cars start free, unlisted and without a request, unless they have a row in ``opening_snapshot``,
    which has the schema returned by :func:`fleetledger.operators.memory.build_closing_snapshot`.
    """
    if opening_snapshot is not None:
        events = events.unionByName(
            _opening_events(opening_snapshot, timeline.keys), allowMissingColumns=True
        )
    return timeline.apart(
        events,
        lambda subset, subset_timeline: _replay_events(
            subset,
            subset_timeline,
            clock,
            opening_snapshot is not None,
            keep or {},
            extras,
        ),
    )


def select_decisions(journal: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter the journal to decisions, renaming the triggering ``feed`` to ``cause``."""
    decisions = journal.where(is_decided())
    return decisions.withColumnRenamed("feed", "cause").select(
        *DECISION_COLUMNS, *extra_columns
    )


def numbering_extensions() -> JournalExtensions:
    """Number each car's decisions: ``turn`` within the journal, ``decision`` continuing from the opening snapshot."""
    is_decision = col("triggers") & col("feed").isNotNull()
    increment = coalesce("_opening_decisions", is_decision.cast("long"))
    return JournalExtensions(
        [{"turn": running_count(is_decision), "decision": running_sum(increment)}]
    )


def last_decision_extensions() -> JournalExtensions:
    """Return the journal extensions required by :func:`current_states`."""
    return JournalExtensions(
        [{"decided_again": following(when(col("triggers"), True))}]
    )


def current_states(journal: DataFrame) -> DataFrame:
    """Return each car's state after its latest decision, with the rejection message if it was rejected."""
    latest_decisions = journal.where(is_decided() & col("decided_again").isNull())
    return latest_decisions.select(
        "car_key", "seq", *STATE_COLUMNS, rejection_message().alias("message")
    )


def streak_extensions() -> JournalExtensions:
    """Return the journal extensions required by :func:`link_rejections`."""
    return JournalExtensions(
        [{"decisions": running_count(col("triggers"))}], stamp=["seq", "decisions"]
    )


def link_rejections(journal: DataFrame) -> DataFrame:
    """Return each rejection with the preceding ``accepted_seq`` and its position in the ``streak`` since then."""
    return journal.where(is_rejected()).select(
        col("feed").alias("cause"),
        "seq",
        "car_key",
        col("accepted.seq").alias("accepted_seq"),
        *STATE_COLUMNS,
        (col("decisions") - coalesce("accepted.decisions", lit(0))).alias("streak"),
    )


def _replay_events(
    events: DataFrame,
    timeline: Timeline,
    clock: datetime,
    with_openings: bool,
    keep: Mapping[str, Column],
    extras: JournalExtensions,
) -> DataFrame:
    joined = asof_join_feeds(events, timeline, with_openings)
    swap = _holder_swap(with_openings)
    for aggregates in extras.scans:
        joined = timeline.scan(joined, **aggregates)
    if extras.stamp:
        swap = replace(
            swap, value=swap.value.withField("accepted", struct(*extras.stamp))
        )
    scan_cols = [name for aggregates in extras.scans for name in aggregates]
    record_cols = list(
        dict.fromkeys(
            [
                "feed",
                "seq",
                "car_key",
                "logged_at",
                *timeline.keys,
                *timeline.order,
                *scan_cols,
            ]
        )
    )
    request_cols = {
        "user_name": col("stored.user_name"),
        "request_model": col("stored.car_model"),
        **keep,
    }
    is_reserve = when(col("triggers"), is_reserve_action("stored.required_action"))
    enriched = joined.withColumns(request_cols | {"reserves": is_reserve})
    replayed = replay_swaps(
        enriched, timeline, swap, carry=[*record_cols, *request_cols, "reserves"]
    )
    return replayed.where("feed IS NOT NULL").select(
        *record_cols,
        _outcome().alias("outcome"),
        *request_cols,
        "current.car_model",
        "current.renter_name",
        "current.is_reserved",
        coalesce("current.date_time", time_literal(clock)).alias("date_time"),
        *(["current.accepted"] if extras.stamp else []),
    )


@cache
def _holder_swap(with_openings: bool) -> CompareAndSwap:
    """Build the compare-and-swap for a joined event. Its value is the car's state if the swap succeeds."""
    user = col("stored.user_name")
    is_reserve = is_reserve_action("stored.required_action")
    expected_token = when(col("triggers"), holder_token(~is_reserve, user))
    renter = when(is_reserve, user).alias("renter_name")
    state = struct(
        "stored.car_model", renter, is_reserve.alias("is_reserved"), "stored.date_time"
    )
    if with_openings:
        expected_token = when(col("feed").isNull(), INITIAL_TOKEN).otherwise(
            expected_token
        )
        state = coalesce("_opening_state", state)
    return CompareAndSwap(
        expected_token,
        leaves=holder_token(state["is_reserved"], state["renter_name"]),
        value=state,
    )


@cache
def _outcome() -> Column:
    """Derive a decision's outcome from whether its swap was applied and from the resulting state."""
    is_applied = col("applied")
    is_reserve = col("reserves")
    state = col("current")
    return (
        when(is_reserve.isNull(), None)
        .when(
            is_applied,
            when(is_reserve, outcomes.RESERVED).otherwise(outcomes.CANCELLED),
        )
        .when(~state["is_reserved"].eqNullSafe(True), outcomes.NOT_RESERVED)
        .when(~is_reserve, outcomes.CANCEL_BY_OTHER)
        .when(state["renter_name"].eqNullSafe(col("user_name")), outcomes.ALREADY_YOURS)
        .otherwise(outcomes.HELD_BY_OTHER)
    )


def _opening_events(opening_snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the snapshot to one seed event per car, which sorts first because it has no ordering values."""
    return opening_snapshot.select(
        *keys,
        (~col("listed")).alias("deleted"),
        "user_name",
        col("request_model").alias("car_model"),
        col("request_time").alias("date_time"),
        "required_action",
        struct(*STATE_COLUMNS).alias("_opening_state"),
        col("decisions").alias("_opening_decisions"),
    )
