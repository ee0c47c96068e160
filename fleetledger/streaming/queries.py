"""Helpers for configuring and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetledger.functions.times import interval_literal, to_instant
from fleetledger.session import session_settings
from fleetledger.sources.tables import KeyedTable, ListingCache, sole_writer
from fleetledger.sources.workspace import cached, short_lived_steps

# Allowed lateness: how far out of log-time order the records of a live feed may arrive.
DEFAULT_LATENESS = timedelta(hours=1)
LOG_INSTANT = "logged_instant"
# Spark's watermark starts at the Unix epoch and would drop older records, so timestamps are shifted past it.
_INSTANT_SHIFT = timedelta(days=730_000)
_AQE_SETTING = "spark.sql.adaptive.enabled"


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{duration // timedelta(seconds=1)} seconds"


def start_query(
    writer: DataStreamWriter, folder: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Start or resume a query that is checkpointed under ``folder``.

    Runs a micro-batch every ``trigger_interval``. If that is None, processes the available data and stops.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": format_duration(trigger_interval)}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that caches table listings across batches. ``handler`` must be the only writer of the tables it uses."""
    listing_cache: ListingCache = {}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with sole_writer(listing_cache):
            handler(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def batch_name(batch: DataFrame, batch_id: int) -> str | None:
    """Return an idempotency key for a micro-batch that is stable across restarts and unique across checkpoints."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return query_id and f"{query_id}/{batch_id}"


def batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that caches each non-empty micro-batch and passes it to ``handler`` with its batch ID."""
    # Spark disables adaptive query execution in stateful streams, but the batch jobs in ``handler`` need it.
    aqe_settings = {_AQE_SETTING: stream.sparkSession.conf.get(_AQE_SETTING)}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_steps(), cached(batch):
            # The count also advances the streaming state when ``handler`` skips a replayed batch.
            if batch.count():
                with session_settings(batch.sparkSession, aqe_settings):
                    handler(batch, batch_id)

    return for_each_batch(stream, process_batch)


def upsert_writer(aggregate: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            # This batch is a replay, and the aggregation state only advances if the batch is consumed.
            updates.count()
        table.upsert(updates, batch_id)

    return for_each_batch(aggregate, upsert_batch).outputMode("update")


def with_log_watermark(records: DataFrame, lateness: timedelta) -> DataFrame:
    """Add ``LOG_INSTANT``, with a watermark that still accepts a record that is exactly ``lateness`` behind."""
    timestamped = records.withColumn(
        LOG_INSTANT, to_instant(col("logged_at") + interval_literal(_INSTANT_SHIFT))
    )
    return timestamped.withWatermark(
        LOG_INSTANT, format_duration(lateness + timedelta(seconds=1))
    )
