"""Per-car snapshots persisted between runs: listing status, stored request and reservation state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from fleetledger.functions.messages import rejection_message
from fleetledger.functions.outcomes import is_decided, is_flag_set
from fleetledger.operators.decisions import STATE_COLUMNS

# ``listed`` is null for a car that has never appeared in the catalog.
SNAPSHOT_SCHEMA = (
    "car_key string, listed boolean, has_request boolean, user_name string, request_model string, "
    "request_time timestamp_ntz, required_action string, has_state boolean, car_model string, renter_name string, "
    "is_reserved boolean, date_time timestamp_ntz, message string, decisions long"
)
_REQUEST_COLUMNS = ("user_name", "request_model", "request_time", "required_action")


def snapshot_columns() -> dict[str, Column]:
    """Return the journal ``keep`` columns required by :func:`build_closing_snapshot`."""
    return {
        "listed": col("listed"),
        "request_time": col("stored.date_time"),
        "required_action": col("stored.required_action"),
    }


def build_closing_snapshot(
    journal: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    opening_snapshot: DataFrame,
) -> DataFrame:
    """Build the final snapshot of each car in ``journal``, which was replayed in ``order`` from ``opening_snapshot``."""
    is_decision = is_decided()
    per_car = journal.groupBy(*keys).agg(
        F.max(struct(*order, "listed", *_REQUEST_COLUMNS, *STATE_COLUMNS)).alias(
            "last"
        ),
        F.max(
            when(
                is_decision,
                struct(*order, "outcome", "user_name", "request_model", "renter_name"),
            )
        ).alias("said"),
        count_if(is_decision).alias("new_decisions"),
    )
    previous = opening_snapshot.select(
        *keys, struct("has_state", "message", "decisions").alias("earlier")
    )
    has_new_decisions = col("new_decisions") > 0
    has_state = has_new_decisions | is_flag_set("earlier.has_state")
    return (
        per_car.select("*", "said.*")
        .join(previous, list(keys), "left")
        .select(
            *keys,
            "last.listed",
            col("last.request_time").isNotNull().alias("has_request"),
            *(f"last.{name}" for name in _REQUEST_COLUMNS),
            has_state.alias("has_state"),
            *(
                when(has_state, col(f"last.{name}")).alias(name)
                for name in STATE_COLUMNS
            ),
            when(has_new_decisions, rejection_message())
            .otherwise(col("earlier.message"))
            .alias("message"),
            (col("new_decisions") + coalesce("earlier.decisions", lit(0))).alias(
                "decisions"
            ),
        )
    )
