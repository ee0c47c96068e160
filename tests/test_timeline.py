"""Tests that running values are independent of slice boundaries and that slice sizes stay bounded."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from fleetledger.operators import timeline as timelines
from fleetledger.operators.timeline import SLICE_ROWS_SETTING, Timeline
from fleetledger.session import session_settings
from tests.comparison import assert_same_rows

# Reference implementation of each running value, given the non-null values of the preceding, current and following rows.
REFERENCE_LOOKUPS = {
    "latest": lambda before, current, after: next(reversed(before + current), None),
    "preceding": lambda before, current, after: next(reversed(before), None),
    "following": lambda before, current, after: next(iter(after), None),
    "running_max": lambda before, current, after: max(before + current, default=None),
    "preceding_max": lambda before, current, after: max(before, default=None),
    "running_min": lambda before, current, after: min(before + current, default=None),
    "running_sum": lambda before, current, after: sum(before + current),
}


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 10_000])
def test_running_values_match_sequential_reference(spark, slice_rows):
    rng = random.Random(1)
    rows_per_key = {"long": 150, None: 80, "": 2, "short": 1}
    rows = [
        (key, step, rng.randint(-50, 50) if rng.random() < 0.2 else None)
        for key, row_count in rows_per_key.items()
        for step in [None, *range(row_count - 1)]
    ]
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        history = list(group)
        for index, row in enumerate(history):
            frames = history[:index], [row], history[index + 1 :]
            frame_values = [
                [value for *_, value in frame if value is not None] for frame in frames
            ]
            expected.append(
                (
                    *row,
                    *(
                        reference_fn(*frame_values)
                        for reference_fn in REFERENCE_LOOKUPS.values()
                    ),
                    index + 1,
                )
            )

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step int, value long"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        timeline = Timeline.plan(df, ["key"], ["step"])
    running_values = {
        name: getattr(timelines, name)(col("value")) for name in REFERENCE_LOOKUPS
    } | {"number": timelines.running_count()}
    assert (timeline.cuts is None) == (slice_rows > len(rows))
    assert_same_rows(
        timeline.scan(df, **running_values).select(*df.columns, *running_values),
        expected,
    )


@pytest.fixture
def slices_of_a_thousand(spark):
    settings = {
        SLICE_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def max_group_size(df, *groups):
    return df.groupBy(*groups).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("slices_of_a_thousand")
def test_skewed_key_is_spread_across_partitions(spark):
    key = when(col("id").between(30_000, 59_999), -1).otherwise(col("id") % 5_000)
    df = spark.range(90_000).withColumn("key", key).repartition("key")
    timeline = Timeline.plan(df, ["key"], ["id"])
    scanned_df = timeline.scan(df, number=timelines.running_count()).where("number > 0")
    assert max_group_size(scanned_df, *timeline.groups) < 2_000
    assert max_group_size(scanned_df, spark_partition_id()) < 10_000


@pytest.mark.usefixtures("slices_of_a_thousand")
def test_short_histories_are_not_split(spark):
    assert (
        Timeline.plan(
            spark.range(50_000).withColumn("key", col("id") % 500), ["key"], ["id"]
        ).cuts
        is None
    )


@pytest.mark.parametrize(("task_shares", "is_cut"), [(0.5, False), (2, True)])
def test_default_plan_splits_only_keys_exceeding_average_rows_per_task(
    spark, monkeypatch, task_shares, is_cut
):
    monkeypatch.setattr(timelines, "DEFAULT_SLICE_ROWS", 1_000)
    num_tasks = max(8, spark.sparkContext.defaultParallelism)
    df = spark.range(10_000 * num_tasks).withColumn(
        "key", greatest("id", lit(int(10_000 * task_shares)))
    )
    assert (Timeline.plan(df, ["key"], ["id"]).cuts is not None) == is_cut


@pytest.mark.usefixtures("slices_of_a_thousand")
def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(30_000).select(
        lit("car").alias("key"), greatest("id", lit(10_000)).alias("seq")
    )
    timeline = Timeline.plan(df, ["key"], ["seq"])
    assert timeline.cuts.heavy_copies
    assert timeline.distinct(df).count() == 20_000


@pytest.mark.usefixtures("slices_of_a_thousand")
def test_split_point_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(timelines, "MAX_SLICES", 10)
    df = spark.range(100_000).withColumn("key", lit("car"))
    assert 5 <= Timeline.plan(df, ["key"], ["id"]).cuts.count <= 12
