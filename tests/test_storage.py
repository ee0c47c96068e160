"""Test that table writes are atomic and intermediate data goes to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from fleetledger.sources import lookups, tables
from fleetledger.sources.folders import Folder
from fleetledger.sources.tables import BatchTable, KeyedTable, load_table, save_table
from fleetledger.sources.workspace import (
    materialize,
    checkpoint_root,
    short_lived_steps,
)
from tests.comparison import assert_same_rows

SCHEMA = "key string, value long"


def test_already_committed_batch_is_skipped(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    table.commit(spark.range(2), 0)
    table.commit(spark.range(5), 0)
    assert_same_rows(table.read(), [(0,), (1,)])
    table.add(spark.range(7, 8), note={"upto": 7})
    assert_same_rows(table.read(), [(0,), (1,), (7,)])
    assert table.latest_note() == {"upto": 7}


def test_failed_write_is_not_visible_to_plain_parquet_reader(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    table.add(spark.range(1))
    failing_df = spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.add(failing_df)
    assert table.numbers() == [0]
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_save_table_overwrites_previous_contents(spark, tmp_path):
    for rows in ([("a", 1), ("b", 2)], [("a", 3)], []):
        saved_df = save_table(
            spark.createDataFrame(rows, SCHEMA), str(tmp_path), partition_by=["key"]
        )
        assert_same_rows(saved_df, rows)
        assert_same_rows(load_table(spark, str(tmp_path)), rows)


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {None: 3}, {"a": None}, {"c": 5}]
    ):
        table.upsert(spark.createDataFrame(changes.items(), SCHEMA), batch_id)
        assert_same_rows(table.read(before=batch_id), expected.items())
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    lookup_keys_df = spark.createDataFrame(
        [(None,), (None,), ("c",), ("z",)], "key string"
    )
    assert_same_rows(table.read(matching=lookup_keys_df), [(None, 3), ("c", 5)])


def test_small_batch_avoids_full_scan_and_rewrite_of_large_table(
    spark, tmp_path, monkeypatch
):
    def count_scanned_rows(plan):
        if plan.nodeName().endswith("QueryStage"):
            return count_scanned_rows(plan.plan())
        if plan.nodeName().startswith("Scan parquet"):
            return plan.metrics().apply("numOutputRows").value()
        return sum(
            count_scanned_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    monkeypatch.setattr(tables, "BYTES_PER_LISTED_BUCKET", 1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_id, num_rows in enumerate([300_000, 1, 1, 1]):
        table.upsert(
            spark.range(num_rows).selectExpr(
                "string(id) AS key", f"bigint({batch_id}) AS value"
            ),
            batch_id,
        )
    assert spark.read.parquet(str(tmp_path / "snapshots" / "version=3")).count() == 1

    for num_keys in (1, 15):
        matched_df = table.read(
            matching=spark.range(num_keys).selectExpr("string(id) AS key")
        )
        assert_same_rows(
            matched_df, [(str(key), 0 if key else 3) for key in range(num_keys)]
        )
        assert (
            num_keys
            <= count_scanned_rows(
                matched_df._jdf.queryExecution().executedPlan().executedPlan()
            )
            <= 2500 * num_keys
        )


def test_sole_writer_lists_table_directory_only_once(spark, tmp_path, monkeypatch):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    table = BatchTable(spark, str(tmp_path), "id long")
    listing_cache = {}
    for batch_id in range(30):
        with tables.sole_writer(listing_cache):
            assert table.latest_note().get("next", 0) == table.next_number() == batch_id
            table.commit(None, batch_id, note={"next": batch_id + 1})
    assert listed_paths == [str(tmp_path)]


def test_bitmap_prefilter_preserves_semi_join_result(spark, monkeypatch, capsys):
    monkeypatch.setattr(lookups, "PREFILTER_FROM_BYTES", 0)
    table_df = spark.range(200_000).select(
        nullif("id", lit(0)).cast("string").alias("key"), "id"
    )
    lookup_df = table_df.where(col("id") < 50_000)
    matched_df = lookups.semi_join_on_keys(
        table_df, lookup_df.union(lookup_df), ["key"]
    )
    matched_df.explain()
    assert "bit_or" in capsys.readouterr().out
    assert_same_rows(matched_df, lookup_df)


def test_only_temporary_checkpoints_are_deleted_on_context_exit(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_paths = get_input_paths(materialize(spark.range(3)))
    with short_lived_steps():
        temp_paths = get_input_paths(materialize(spark.range(3)))
        assert all(
            path.is_relative_to(urlparse(checkpoint_root(spark)).path) and path.exists()
            for path in temp_paths
        )
    assert all(path.exists() for path in retained_paths)
    assert not any(path.exists() for path in temp_paths)


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
