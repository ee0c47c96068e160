"""Constants and column expressions for reservation feeds, actions and the six outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

# Feed names. "catalog" sorts before "request", which is also the tie-break order for equal ``seq``.
CATALOG = "catalog"
REQUEST = "request"

# Actions that clients are expected to send.
RESERVE = "RESERVE"
CANCEL = "CANCEL_RESERVATION"

RESERVED = "RESERVED"
CANCELLED = "CANCELLED"
NOT_RESERVED = "NOT_RESERVED"
ALREADY_YOURS = "ALREADY_YOURS"
HELD_BY_OTHER = "HELD_BY_OTHER"
CANCEL_BY_OTHER = "CANCEL_BY_OTHER"

ACCEPTED = (RESERVED, CANCELLED)
REJECTED = (NOT_RESERVED, ALREADY_YOURS, HELD_BY_OTHER, CANCEL_BY_OTHER)


def is_request(column: str = "feed") -> Column:
    """Check whether a row comes from, or was triggered by, the request feed."""
    return col(column) == REQUEST


def is_catalog(column: str = "feed") -> Column:
    """Check whether a row comes from, or was triggered by, the catalog feed."""
    return col(column) == CATALOG


def is_reserve_action(column: str = "required_action") -> Column:
    """Check whether the action is exactly ``RESERVE``. Any other action, including null, is treated as a cancel."""
    return col(column).eqNullSafe(RESERVE)


def has_outcome(*outcomes: str) -> Column:
    """Check whether the ``outcome`` column is in ``outcomes``; false for rows without a decision."""
    return col("outcome").isin(*outcomes).eqNullSafe(True)


def is_decided() -> Column:
    """Check whether a journal row has a decision."""
    return col("outcome").isNotNull()


def is_accepted() -> Column:
    """Check whether the request was accepted, changing the car's state."""
    return has_outcome(*ACCEPTED)


def is_rejected() -> Column:
    """Check whether the request was rejected."""
    return has_outcome(*REJECTED)


def count_cars_held() -> Column:
    """Count the cars a user holds by aggregating all their decisions. This works because only the holder can cancel."""
    return count_if(has_outcome(RESERVED)) - count_if(has_outcome(CANCELLED))


def is_flag_set(column: str) -> Column:
    """Read a nullable flag, such as ``is_reserved`` or ``listed``, treating null as false."""
    return col(column).eqNullSafe(True)
