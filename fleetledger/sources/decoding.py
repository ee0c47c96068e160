"""Shared helpers for the payload decoders.

Building a column expression takes one JVM call per operation, so the decoders cache their larger
expressions per process and reuse them for every query and micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when

from fleetledger.functions import flat_json
from fleetledger.functions.json_text import is_object, read_fields
from fleetledger.functions.times import parse_wire_time

# Serialize the parser module with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(flat_json)


def with_payload_fields(
    records: DataFrame, names: tuple[str, ...], in_bulk: bool = False
) -> DataFrame:
    """Add a ``fields`` column with the named payload fields as strings, plus ``date_time`` if ``dateTime`` is included.

    ``fields`` is null unless the payload is a strict JSON object.

    Spark creates a JSON parser for every row. With ``in_bulk``, flat payloads are parsed by a vectorized Arrow UDF
    and the rest fall back to Spark. The result is the same, but faster in jobs that already start Python workers.
    """
    if in_bulk:
        records = records.withColumn("_flat", _parse_flat_json(names))
    for name, column in _field_parsing_steps(names, in_bulk).items():
        records = records.withColumn(name, column)
    return records


def select_decoded(
    df: DataFrame, passthrough_cols: Sequence[str], decoded: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and the fields of the expensive ``decoded`` struct, evaluating it once per row.

    Predicate pushdown inlines an ordinary column's expression into every filter pushed past it, which
    would parse a payload several times. Spark does not push down filters on a generator's output,
    while filters on the passthrough columns still reach the scan.
    """
    return df.select(*passthrough_cols, decoded.alias("_decoded")).selectExpr(
        *passthrough_cols, "inline_outer(array(_decoded))"
    )


def _parse_flat_json(names: tuple[str, ...]) -> Column:
    read_flat_objects = flat_json.read_flat_objects

    def parse_batch(payloads: pa.Array) -> pa.Array:
        return read_flat_objects(payloads, names)

    return arrow_udf(parse_batch, ", ".join(f"{name} string" for name in names))(
        "payload"
    )


@cache
def _field_parsing_steps(names: tuple[str, ...], in_bulk: bool) -> dict[str, Column]:
    payload = col("payload")
    parsed = col("_parsed")
    steps = {
        "_parsed": read_fields(payload, names),
        "fields": when(is_object(payload, parsed), parsed),
    }
    if in_bulk:
        steps["_parsed"] = when(col("_flat").isNull(), steps["_parsed"])
        fallback_fields = struct(*(parsed[name].alias(name) for name in names))
        steps["fields"] = coalesce(
            "_flat", when(is_object(payload, parsed), fallback_fields)
        )
    if "dateTime" in names:
        steps["date_time"] = parse_wire_time(col("fields.dateTime"))
    return steps
