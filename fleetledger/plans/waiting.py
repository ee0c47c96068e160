"""Watermark-based alignment of the two feeds when one is delivered ahead of the other.

A record is buffered until the other feed catches up, because an earlier record may still arrive on
that feed. This makes decisions independent of batch sizes and of which feed is ahead.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, greatest, lit, try_element_at

from fleetledger.functions.outcomes import CATALOG, REQUEST, is_catalog, is_request
from fleetledger.functions.times import epoch_micros
from fleetledger.operators.timeline import Timeline, running_max
from fleetledger.plans.ledger import Ledger
from fleetledger.sources.exports import LOG_SCHEMA
from fleetledger.sources.record_logs import source_partition_name, scoped_schema
from fleetledger.sources.tables import BatchTable
from fleetledger.sources.validation import validate_feeds
from fleetledger.sources.workspace import (
    SMALL_ROW_GROUP_OPTIONS,
    materialize,
    short_lived_steps,
)


class _ArrivalRange(NamedTuple):
    """The min and max ``arrival`` of one source partition (``lane``) in one stored batch."""

    batch: int
    lane: str
    first: int
    last: int


class ReorderBuffer:
    """Forwards raw records to a ledger in merged order, buffering early records on disk.

    Each source partition must be delivered in ``seq`` order. Feeds are merged by ``seq``. For a
    partitioned ledger, topics are merged per partition by each source partition's running max log time.
    Catalog records sort first on ties. Buffered records are written once and read back when ready.
    """

    def __init__(self, ledger: Ledger) -> None:
        self._ledger, self._scope = ledger, ledger.scope
        schema = scoped_schema(f"feed string, arrival long, {LOG_SCHEMA}", ledger.scope)
        self._table = BatchTable(
            ledger.spark,
            f"{ledger.folder}/waiting",
            schema,
            options=SMALL_ROW_GROUP_OPTIONS,
        )

    def admit(self, records: DataFrame) -> None:
        """Ingest a batch of raw records with a ``feed`` column, process all ready records and buffer the rest.

        The ledger commits before the buffer, and deduplicates the batch if it is redelivered after a crash.
        """
        state = self._table.latest_note()
        max_seqs = state.get("seqs", {})
        watermarks = state.get("fronts", {})
        pending = [_ArrivalRange(*fields) for fields in state.get("waiting", [])]
        batch_id = self._table.next_number()
        previous_limits = self._limits(watermarks)
        with short_lived_steps():
            records = self._with_arrival(records, max_seqs, watermarks).select(
                *self._table.columns
            )
            partition_stats = records.groupBy(source_partition_name(self._scope)).agg(
                F.min("arrival"), F.max("arrival"), F.max("seq")
            )
            new_ranges = []
            for partition, min_arrival, max_arrival, seq in partition_stats.collect():
                new_ranges.append(
                    _ArrivalRange(batch_id, partition, min_arrival, max_arrival)
                )
                max_seqs[partition], watermarks[partition] = max(
                    seq, max_seqs.get(partition, seq)
                ), max(max_arrival, watermarks.get(partition, max_arrival))
            limits = self._limits(watermarks)
            advanced_limits = {
                partition: limit
                for partition, limit in limits.items()
                if limit != previous_limits.get(partition)
            }
            ready_ranges = [
                r
                for r in pending
                if r.lane in advanced_limits and r.first <= advanced_limits[r.lane]
            ]
            self._decide(
                records.union(self._stored(ready_ranges, previous_limits)).where(
                    self._is_due(limits)
                )
            )

            pending = [
                r
                for r in pending + new_ranges
                if r.lane not in limits or r.last > limits[r.lane]
            ]
            new_state = {"seqs": max_seqs, "fronts": watermarks, "waiting": pending}
            self._table.commit(
                records.where(~self._is_due(limits)), batch_id, new_state
            )

    def finish(self) -> None:
        """Flush all buffered records to the ledger. Call this once both feeds have ended."""
        state = self._table.latest_note()
        if pending := [_ArrivalRange(*fields) for fields in state.get("waiting", [])]:
            self._decide(self._stored(pending, self._limits(state["fronts"])))
            self._table.commit(None, self._table.next_number(), state | {"waiting": []})

    def is_empty(self) -> bool:
        """Return whether all ingested records have been processed."""
        return not self._table.latest_note().get("waiting")

    def _decide(self, records: DataFrame) -> None:
        requests, catalog = (
            records.where(feed_filter).drop("feed")
            for feed_filter in (is_request(), is_catalog())
        )
        self._ledger.apply(validate_feeds(requests, catalog, in_bulk=True))

    def _stored(
        self, ranges: list[_ArrivalRange], limits: Mapping[str, int]
    ) -> DataFrame:
        """Read the batches referenced by ``ranges``, excluding records already released under ``limits``."""
        return self._table.read(sorted({r.batch for r in ranges})).where(
            ~self._is_due(limits)
        )

    def _with_arrival(
        self,
        records: DataFrame,
        max_seqs: Mapping[str, int],
        watermarks: Mapping[str, int],
    ) -> DataFrame:
        if not self._scope:
            return records.withColumn("arrival", col("seq"))
        new_records = records.where(
            ~(col("seq") <= self._by_lane(max_seqs)).eqNullSafe(True)
        )
        timeline = Timeline.plan(new_records, ["feed", *self._scope], ["seq"])
        with_arrival = timeline.scan_distinct(
            new_records, arrival=running_max(epoch_micros(col("logged_at")))
        )
        arrival = greatest("arrival", self._by_lane(watermarks))
        return materialize(
            with_arrival.withColumn("arrival", arrival), **SMALL_ROW_GROUP_OPTIONS
        )

    def _limits(self, watermarks: Mapping[str, int]) -> dict[str, int]:
        """Return the max ``arrival`` per source partition that no future record of the other feed can precede."""
        limits = {}
        for partition, watermark in watermarks.items():
            if partition.startswith(REQUEST):
                limits[partition.replace(REQUEST, CATALOG)] = watermark
            else:
                # Unlike ``seq``, log times can repeat, and a catalog record with the same time would sort first.
                limits[partition.replace(CATALOG, REQUEST)] = (
                    watermark - 1 if self._scope else watermark
                )
        return limits

    def _is_due(self, limits: Mapping[str, int]) -> Column:
        return (col("arrival") <= self._by_lane(limits)).eqNullSafe(True)

    def _by_lane(self, values: Mapping[str, int]) -> Column:
        return try_element_at(
            from_json(lit(json.dumps(values)), "map<string, long>"),
            source_partition_name(self._scope),
        )
