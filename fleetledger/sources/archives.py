"""Decoders for the two published feeds, in the format that downstream consumers receive."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from fleetledger.functions.json_text import read_boolean
from fleetledger.functions.messages import (
    match_message_outcome,
    extract_message_values,
    extract_message_template,
)
from fleetledger.sources.decoding import select_decoded, with_payload_fields

# The payload fields of the two outputs.
RENTED_FIELDS = ("carModel", "renterName", "isReserved", "dateTime")
EXCEPTION_FIELDS = ("message", "dateTime")

UNPARSED = "UNPARSED"


def decode_changes(records: DataFrame) -> DataFrame:
    """Decode published changes, marking those with non-null ``is_reserved`` and ``date_time`` as ``readable``."""
    changes = select_decoded(
        with_payload_fields(records, RENTED_FIELDS), records.columns, _decoded_change()
    )
    return changes.withColumn(
        "readable", col("is_reserved").isNotNull() & col("date_time").isNotNull()
    )


def filter_readable_changes(decoded_changes: DataFrame) -> DataFrame:
    """Filter decoded changes to the readable rows, keeping only the typed columns."""
    return decoded_changes.where("readable").drop("payload", "readable")


def parse_changes(records: DataFrame) -> DataFrame:
    """Return the readable reservations and releases, including duplicates."""
    return filter_readable_changes(decode_changes(records))


def parse_rejections(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Extract outcome, user, model and renter from published rejections, including duplicates.

    A record whose message does not fully match a known template gets the outcome ``UNPARSED``.
    """
    df = with_payload_fields(records, EXCEPTION_FIELDS)
    for columns in _message_parsing_steps():
        df = df.withColumns(columns)
    rejections = select_decoded(df, records.columns, _decoded_rejection())
    return rejections if with_payload else rejections.drop("payload")


@cache
def _decoded_change() -> Column:
    fields = col("fields")
    return struct(
        fields["carModel"].alias("car_model"),
        fields["renterName"].alias("renter_name"),
        read_boolean(col("payload"), fields, "isReserved").alias("is_reserved"),
        "date_time",
    )


@cache
def _message_parsing_steps() -> list[dict[str, Column]]:
    message = col("fields.message")
    return [
        {
            "_wording": extract_message_template(message),
            "_values": extract_message_values(message),
        },
        {"_outcome": match_message_outcome(col("_wording"), col("_values"))},
    ]


@cache
def _decoded_rejection() -> Column:
    outcome = col("_outcome")
    indexed_fields = enumerate(("user_name", "request_model", "renter_name"))
    return struct(
        coalesce(outcome, lit(UNPARSED)).alias("outcome"),
        *(
            when(outcome.isNotNull(), get("_values", index)).alias(name)
            for index, name in indexed_fields
        ),
        "date_time",
    )
