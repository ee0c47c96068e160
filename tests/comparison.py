"""Helpers for comparing query results with expected rows and reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from fleetledger.sources.exports import table_path
from tests.samples import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement over a data folder and return its schema, with Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(statement: str, data_dir: str) -> list[dict]:
    """Run a statement and return its rows as dictionaries."""
    columns, rows = run_sql(statement, data_dir)
    return [dict(zip(dict(columns), row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, counting duplicates, ignoring order and comparing floats to ten significant digits."""
    actual_counts = _count_normalized_rows(actual)
    expected_counts = _count_normalized_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} extra rows {extra[:3]}, {len(missing)} missing rows {missing[:3]}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the result of a SQL statement."""
    columns, rows = run_sql(statement, data_dir)
    assert actual.dtypes == columns, f"{actual.dtypes} are not {columns}"
    assert_same_rows(actual, rows)


def _count_normalized_rows(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    # Scale by an irrational factor to move simple fractions away from rounding boundaries.
    return Counter(
        tuple(
            f"{cell * math.pi:.9e}" if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )
