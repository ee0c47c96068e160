"""Tests that computing a batch's decisions avoids redundant scans and Spark jobs."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest, lit

from fleetledger.operators import swap_passes
from fleetledger.operators.swap_passes import (
    EXPECTED_TOKEN,
    NEW_TOKEN,
    INITIAL_TOKEN,
    VALUE,
)
from fleetledger.operators.timeline import SLICE, Timeline, latest, running_count
from fleetledger.sources.tables import KeyedTable
from fleetledger.sources.workspace import materialize


def test_scan_distinct_deduplicates_in_single_window(spark, capsys):
    df = spark.createDataFrame(
        [("a", step, "x") for step in (None, None, 1, 1, 2)],
        "key string, step int, v string",
    )
    scanned_df = Timeline(("key",), ("step",)).scan_distinct(df, seen=latest(col("v")))
    scanned_df.explain()
    assert capsys.readouterr().out.count("Window [") == 1
    assert [row.step for row in scanned_df.orderBy("step").collect()] == [None, 1, 2]


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 6])
def test_unsliced_histories_do_not_require_entry_columns(batch_rows):
    keys = [None, None, "", "", "a", "a"]
    table = pa.table(
        {
            "key": keys,
            EXPECTED_TOKEN: [
                INITIAL_TOKEN,
                INITIAL_TOKEN,
                "x",
                INITIAL_TOKEN,
                INITIAL_TOKEN,
                "x",
            ],
            NEW_TOKEN: ["x"] * 6,
            VALUE: range(6),
        }
    )
    result = pa.Table.from_batches(
        swap_passes.forward_pass(table.to_batches(batch_rows), ["key"])
    ).to_pydict()
    assert result == {
        "key": keys,
        "applied": [True, False, False, True, True, True],
        "current": [0, 0, None, 3, 4, 5],
    }


@pytest.mark.usefixtures("small_slices")
def test_long_histories_are_materialized_with_slice_column(spark):
    df = spark.range(300).withColumn("key", greatest("id", lit(289)))
    has_slice_column = []

    def add_running_count(subset_df, timeline):
        has_slice_column.append(SLICE in subset_df.columns)
        return timeline.scan(subset_df, place=running_count())

    counted_df = Timeline.plan(df, ["key"], ["id"]).apart(df, add_running_count)
    assert has_slice_column == [False, True]
    assert [row.place for row in counted_df.orderBy("id").collect()] == [
        *range(1, 291),
        *[1] * 10,
    ]


def test_key_filter_applies_only_to_small_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.upsert(spark.range(-2, 2, numPartitions=1), 0)
    assert sorted(table.covering(materialize(spark.range(1))).collect()) == [(0,)]
    assert sorted(table.covering(materialize(spark.range(100_000))).collect()) == [
        (-2,),
        (-1,),
        (0,),
        (1,),
    ]
