"""Helpers for materializing intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetledger.session import session_settings
from fleetledger.sources.folders import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A Parquet row group is read by a single task, so small row groups let all cores decode a large file in parallel.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2 << 20)}
# Most record columns have high cardinality, so dictionary encoding only slows down the writer.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

_scoped_temp_folders: ContextVar[list[TempFolder]] = ContextVar("steps_in_scope")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetledger-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage and return its path. It is deleted on application exit."""
    return TempFolder(spark, checkpoint_root(spark), label).path


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For file-backed data, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, optionally partitioned, and read them back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream, and gives
    Spark a measured size for choosing broadcast joins. ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    folder = TempFolder(spark, checkpoint_root(spark), "step")
    _scoped_temp_folders.get([]).append(folder)
    path = f"{folder.path}/rows"
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each write's shuffle files as soon as the write finishes."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete what :func:`materialize` wrote in the block, so long jobs do not accumulate temporary files."""
    temp_folders: list[TempFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
