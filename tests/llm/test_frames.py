"""Tests for the DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark import TaskContext

from fleetledger.llm.frames import compute_bucket_count, group_by_bucket


def test_one_task_per_bucket_in_single_shuffle_when_bucket_count_equals_partition_count(
    spark, capsys
):
    def summarize_bucket(bucket):
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "rows": [len(bucket)]}
        )

    num_buckets = compute_bucket_count(spark, entries=0, per_bucket=1)
    df = spark.range(10 * num_buckets).selectExpr(f"int(id % {num_buckets}) AS bucket")
    tasks_df = group_by_bucket(df, "bucket").applyInArrow(
        summarize_bucket, "task long, rows long"
    )
    tasks_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(tasks_df.collect()) == [(task, 10) for task in range(num_buckets)]
