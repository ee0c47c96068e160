"""Conversion between the backup log of the service's three state stores and one typed row per car."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, monotonically_increasing_id, struct, when

from fleetledger.functions.json_text import (
    is_json,
    is_object,
    build_json_object,
    read_boolean,
    read_fields,
)
from fleetledger.functions.outcomes import is_flag_set
from fleetledger.functions.times import parse_wire_time
from fleetledger.sources.archives import RENTED_FIELDS
from fleetledger.sources.decoding import select_decoded
from fleetledger.sources.outputs import state_fields
from fleetledger.sources.validation import REQUEST_FIELDS

CATALOG_STORE = "catalog"
REQUEST_STORE = "last_request"
STATE_STORE = "car_state"


def restore_cars(backup: DataFrame) -> DataFrame:
    """Return one row for each car that has a live entry in any store.

    Only the latest version of an entry is used. If it is null or malformed, it is treated as a
    tombstone, with no fallback to an older version.
    """
    latest_entries = backup.groupBy("car_key").agg(
        *(
            max_by("payload", when(col("store_name") == store, col("seq"))).alias(store)
            for store in (CATALOG_STORE, REQUEST_STORE, STATE_STORE)
        )
    )
    request, state = col("request"), col("state")
    parsed_entries = (
        latest_entries.withColumn(
            "request", read_fields(col(REQUEST_STORE), REQUEST_FIELDS)
        )
        .withColumn("state", read_fields(col(STATE_STORE), (*RENTED_FIELDS, "message")))
        .withColumns(
            {
                "request": _fields_if_valid(REQUEST_STORE, request),
                "state": _fields_if_valid(STATE_STORE, state),
            }
        )
    )
    car = struct(
        is_json(col(CATALOG_STORE)).alias("listed"),
        request.isNotNull().alias("has_request"),
        request["userName"].alias("user_name"),
        request["carModel"].alias("request_model"),
        parse_wire_time(request["dateTime"]).alias("request_time"),
        request["requiredAction"].alias("required_action"),
        state.isNotNull().alias("has_state"),
        state["carModel"].alias("car_model"),
        state["renterName"].alias("renter_name"),
        read_boolean(col(STATE_STORE), state, "isReserved").alias("is_reserved"),
        parse_wire_time(state["dateTime"]).alias("date_time"),
        state["message"].alias("message"),
    )
    return select_decoded(parsed_entries, ["car_key"], car).where(
        "listed OR has_request OR has_state"
    )


def back_up_cars(cars: DataFrame) -> DataFrame:
    """Build a compacted backup log from which :func:`restore_cars` can reconstruct ``cars``.

    Decisions only check whether a car is listed, so its catalog entry is saved as an empty object.
    Each entry is written once, so ``seq`` only has to be unique.
    """
    request_payload = build_json_object(
        userName=col("user_name"),
        carModel=col("request_model"),
        dateTime=col("request_time"),
        requiredAction=col("required_action"),
    )
    entries = cars.select(
        "car_key",
        when(is_flag_set("listed"), "{}").alias(CATALOG_STORE),
        when(col("has_request"), request_payload).alias(REQUEST_STORE),
        when(col("has_state"), state_payload()).alias(STATE_STORE),
    ).unpivot("car_key", None, "store_name", "payload")
    return entries.where(col("payload").isNotNull()).select(
        monotonically_increasing_id().alias("seq"), "store_name", "car_key", "payload"
    )


def state_payload() -> Column:
    """Serialize a car's state in the state store's JSON format, including ``message`` only after a rejection."""
    message = col("message")
    with_message = build_json_object(**state_fields(), message=message)
    return when(message.isNull(), build_json_object(**state_fields())).otherwise(
        with_message
    )


def _fields_if_valid(store: str, fields: Column) -> Column:
    return when(
        is_object(col(store), fields) & parse_wire_time(fields["dateTime"]).isNotNull(),
        fields,
    )
