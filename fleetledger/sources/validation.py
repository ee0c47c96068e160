"""Decoding and validation of the two input feeds."""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from fleetledger.functions.json_text import is_json, read_boolean
from fleetledger.functions.outcomes import CATALOG, REQUEST
from fleetledger.functions.times import parse_wire_time, tidy_wire_time
from fleetledger.sources.decoding import select_decoded, with_payload_fields
from fleetledger.sources.workspace import NO_DICTIONARY_OPTIONS, materialize

# The payload fields of the two feeds.
REQUEST_FIELDS = ("carModel", "dateTime", "userName", "requiredAction")
CATALOG_FIELDS = ("carModel", "isReserved", "renterName")

NULL_KEY = "null_key"
NULL_PAYLOAD = "null_payload"
BAD_JSON = "bad_json"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"
# These fail the job in strict mode. Records with the other two reasons are only skipped.
FATAL_REASONS = (BAD_JSON, MISSING_TIME, BAD_TIME)

QUARANTINE_SCHEMA = "feed string, seq long, car_key string, payload string, logged_at timestamp_ntz, reason string, fatal boolean"
_RECORD_COLUMNS = ("seq", "car_key", "payload", "logged_at")
_BAD_RECORD_MESSAGE = "unreadable record in feed %s at seq %s: %s"


class BadRecordError(Exception):
    """Raised in strict mode when a record cannot be parsed."""

    def __init__(self, feed: str, seq: int, reason: str) -> None:
        super().__init__(_BAD_RECORD_MESSAGE % (feed, seq, reason))
        self.feed = feed
        self.seq = seq
        self.reason = reason

    @classmethod
    def behind(cls, error: Exception) -> BadRecordError | None:
        """Reconstruct this error from a failed job or streaming query, which only propagates the message."""
        match = re.search(
            _BAD_RECORD_MESSAGE % (r"(\w+)", r"(-?\d+)", r"(\w+)"), str(error)
        )
        return cls(match[1], int(match[2]), match[3]) if match else None

    def is_preceded_by(self) -> Column:
        """Return a predicate for rows of either feed that arrive before the bad record."""
        return (col("seq") < self.seq) | (
            (col("seq") == self.seq) & (col("feed") < self.feed)
        )


def check_requests(
    records: DataFrame, tidy_times: bool = False, in_bulk: bool = False
) -> DataFrame:
    """Decode and validate request records. ``reason`` holds the validation error, or null for a valid record.

    With ``tidy_times``, misformatted timestamps are normalized before parsing. For ``in_bulk``, see
    :func:`~fleetledger.sources.decoding.with_payload_fields`.
    """
    df = with_payload_fields(records, REQUEST_FIELDS, in_bulk)
    if tidy_times:
        df = df.withColumn(
            "date_time", parse_wire_time(tidy_wire_time(col("fields.dateTime")))
        )
    return select_decoded(df, records.columns, _decoded_request()).select(
        lit(REQUEST).alias("feed"), "*"
    )


def check_catalog(records: DataFrame) -> DataFrame:
    """Decode and validate catalog records. A null payload is a tombstone, and JSON of any type upserts the car."""
    df = with_payload_fields(records, CATALOG_FIELDS)
    return select_decoded(df, records.columns, _decoded_catalog_record()).select(
        lit(CATALOG).alias("feed"), "*"
    )


def validate_feeds(
    requests: DataFrame, catalog: DataFrame, in_bulk: bool = False
) -> DataFrame:
    """Decode, validate and union both feeds. Columns specific to one feed are null in the other feed's rows."""
    return check_requests(requests, in_bulk=in_bulk).unionByName(
        check_catalog(catalog), allowMissingColumns=True
    )


def parse_once(validated_df: DataFrame) -> DataFrame:
    """Materialize records partitioned by validity, so that each downstream step reads only the partition it needs.

    Only the quarantine needs the raw payload, so it is set to null for valid records.
    """
    is_valid = col("reason").isNull()
    flagged_df = validated_df.withColumns(
        {"payload": when(~is_valid, col("payload")), "valid": is_valid}
    )
    materialized_df = materialize(flagged_df, ["valid"], **NO_DICTIONARY_OPTIONS)
    # The optimizer sees that ``reason`` is always null in one branch and never in the other, so a filter prunes a scan.
    valid_df = materialized_df.where("valid").withColumn(
        "reason", lit(None).cast("string")
    )
    invalid_df = materialized_df.where("NOT valid").withColumn(
        "reason", coalesce("reason", lit(""))
    )
    return valid_df.union(invalid_df).drop("valid")


def is_fatal() -> Column:
    """Return a predicate for records whose validation error fails the job in strict mode."""
    return col("reason").isin(*FATAL_REASONS).eqNullSafe(True)


def first_fatal_error(validated_df: DataFrame) -> BadRecordError | None:
    """Return the error for the earliest fatal record, or ``None`` if there is none."""
    (earliest,) = (
        validated_df.where(is_fatal())
        .agg(F.min(struct("seq", "feed", "reason")))
        .first()
    )
    return (
        BadRecordError(earliest.feed, earliest.seq, earliest.reason)
        if earliest
        else None
    )


def valid_records(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records, including duplicates. With ``strict``, a fatal record fails the job."""
    is_valid = col("reason").isNull()
    if strict:
        error = raise_error(format_string(_BAD_RECORD_MESSAGE, "feed", "seq", "reason"))
        is_valid = when(is_valid, True).when(is_fatal(), error).otherwise(False)
    return validated_df.where(is_valid).drop("payload", "reason")


def invalid_records(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated raw records that :func:`valid_records` filters out."""
    invalid_df = validated_df.where(col("reason").isNotNull())
    return invalid_df.select(
        "feed", *_RECORD_COLUMNS, "reason", is_fatal().alias("fatal"), *extra_columns
    ).distinct()


@cache
def _decoded_request() -> Column:
    payload = col("payload")
    fields = col("fields")
    reason = (
        when(col("car_key").isNull(), NULL_KEY)
        .when(col("date_time").isNotNull(), None)
        .when(payload.isNull(), NULL_PAYLOAD)
        .when(~is_json(payload), BAD_JSON)
        .when(fields["dateTime"].isNull(), MISSING_TIME)
        .otherwise(BAD_TIME)
    )
    return struct(
        reason.alias("reason"),
        fields["carModel"].alias("car_model"),
        "date_time",
        fields["userName"].alias("user_name"),
        fields["requiredAction"].alias("required_action"),
    )


@cache
def _decoded_catalog_record() -> Column:
    payload = col("payload")
    fields = col("fields")
    is_malformed = payload.isNotNull() & fields.isNull() & ~is_json(payload)
    return struct(
        when(col("car_key").isNull(), NULL_KEY)
        .when(is_malformed, BAD_JSON)
        .alias("reason"),
        payload.isNull().alias("deleted"),
        fields["carModel"].alias("car_model"),
        read_boolean(payload, fields, "isReserved").alias("is_reserved"),
        fields["renterName"].alias("renter_name"),
    )
