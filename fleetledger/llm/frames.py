"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    first,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from fleetledger.llm.arrays import CHUNK_BYTES
from fleetledger.session import session_settings
from fleetledger.sources.lookups import split_by_key_bitmap
from fleetledger.sources.workspace import materialize, create_temp_folder

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
KEY_FIELD = f"key {_KEY_TYPE}"

# Shuffle files are never read again once a result is materialized, so they can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def document_key() -> Column:
    """Build a composite ``key`` that distinguishes documents with null or duplicate IDs. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text")).cast(_KEY_TYPE).alias("key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside an array lambda."""
    return transform(array(value), body)[0]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at ``CHUNK_BYTES`` to limit buffering in the JVM and Python."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result that is deleted when the enclosing ``short_lived_steps`` block exits."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def lasting(df: DataFrame) -> DataFrame:
    """Materialize a result for the lifetime of the application so its upstream intermediates can be deleted."""
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'result')}/rows"
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table and clean up the shuffle files produced by the write."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)


def compute_bucket_count(
    spark: SparkSession, entries: int | None, per_bucket: int
) -> int:
    """Return a bucket count targeting ``per_bucket`` entries per bucket, with at least one bucket per shuffle partition."""
    return max((entries or 0) // per_bucket + 1, _get_shuffle_partitions(spark))


def group_by_bucket(df: DataFrame, bucket_col: str) -> GroupedData:
    """Group by an integer bucket column, assigning buckets to shuffle partitions round-robin.

    With about as many buckets as partitions, hash partitioning would cause skew: a third of the
    partitions would be empty while others would get several buckets.
    """
    return df.repartitionById(
        _get_shuffle_partitions(df.sparkSession), bucket_col
    ).groupBy(bucket_col)


def join_sparse(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a wide DataFrame on ``key`` to a materialized lookup table that matches a minority of its rows.

    Only rows that may have a match are shuffled. ``how`` must be ``inner``, ``left`` or ``left_anti``.
    """
    candidates_df, unmatched_df = split_by_key_bitmap(df, lookup_df, ["key"])
    joined_df = candidates_df.join(lookup_df, "key", how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def filter_kept_documents(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one document, with all input columns, for each ``key`` flagged as ``kept``."""
    key_stats_df = flags_df.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys_df = lasting(key_stats_df.where(~col("kept") | (col("rows") > 1)))
    keyed_df = docs_df.select(struct("*").alias("row"), document_key())
    deduplicated_df = (
        join_sparse(keyed_df, affected_keys_df.where("kept"))
        .groupBy("key")
        .agg(first("row").alias("row"))
    )
    return (
        join_sparse(keyed_df, affected_keys_df, "left_anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
