"""Append-only tables that store each feed record exactly once, despite duplicate or late delivery."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from fleetledger.sources.tables import BatchTable
from fleetledger.sources.validation import QUARANTINE_SCHEMA, invalid_records
from fleetledger.sources.workspace import materialize


def source_partition_name(scope: Sequence[str] = ()) -> Column:
    """Return a record's source partition name. ``scope`` holds the partition column if ``seq`` is per partition."""
    return concat_ws(":", "feed", *scope)


def scoped_schema(schema: str, scope: Sequence[str]) -> str:
    """Append the ``scope`` columns to a DDL schema as integers."""
    return ", ".join([schema, *(f"{name} int" for name in scope)])


@dataclass(frozen=True)
class OffsetRanges:
    """An input batch's minimum and maximum ``seq`` per source partition, and its total and invalid row counts.

    A *source partition* (the ``lane`` column) is a whole feed, or one partition of it, within which
    ``seq`` increases in arrival order.
    """

    lowest: dict[str, int]
    highest: dict[str, int]
    rows: int
    unusable: int

    @classmethod
    def of(cls, validated_df: DataFrame, scope: Sequence[str] = ()) -> OffsetRanges:
        """Compute the ranges and counts of a validated batch, collecting only one row per source partition."""
        aggregates = {
            "lowest": F.min("seq"),
            "highest": F.max("seq"),
            "rows": count("*"),
            "bad": count("reason"),
        }
        columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        partition_stats = (
            validated_df.groupBy(source_partition_name(scope).alias("lane"))
            .agg(*columns)
            .collect()
        )
        return cls(
            lowest={row.lane: row.lowest for row in partition_stats},
            highest={row.lane: row.highest for row in partition_stats},
            rows=sum(row.rows for row in partition_stats),
            unusable=sum(row.bad for row in partition_stats),
        )


class RecordLog:
    """A log keyed by source partition and ``seq``. Each batch's metadata records the high-water marks.

    The high-water marks identify which stored batches could contain a duplicate of an incoming record.
    For in-order input there are none, so deduplication scans no stored data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, scope: Sequence[str] = ()
    ) -> None:
        self.table = BatchTable(spark, path, scoped_schema(schema, scope))
        self._scope = scope

    def progress(self) -> dict[str, int]:
        """Return the high-water mark (the highest ``seq`` received) of each source partition."""
        return self.table.latest_note().get("progress", {})

    def batch_id(self, batch_number: int) -> str:
        """Return a batch's ID, which is unique across all logs."""
        return self.table.note(batch_number)["id"]

    def unseen(self, df: DataFrame, offsets: OffsetRanges) -> DataFrame:
        """Deduplicate an input batch against the log, returning only the rows that are not stored yet."""

        def may_overlap_input(batch_number: int) -> bool:
            progress = self.table.note(batch_number)["progress"]
            return any(
                source in progress and progress[source] >= seq
                for source, seq in offsets.lowest.items()
            )

        batch_numbers = self.table.numbers()
        candidate_batches = batch_numbers[
            bisect_left(batch_numbers, True, key=may_overlap_input) :
        ]
        if not candidate_batches:
            return df
        join_keys = ["feed", *self._scope, "seq"]
        # Late records are usually few. Materializing them lets Spark broadcast them instead of shuffling the log.
        is_late = (col("seq") <= max(self.progress().values())).eqNullSafe(True)
        late_df = materialize(df.where(is_late))
        stored_df = self.table.read(candidate_batches).join(
            late_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        # Materialize so the log is scanned once, however often the result is read. Newer records bypass the join.
        return df.where(~is_late).unionByName(
            materialize(late_df.join(stored_df, join_keys, "left_anti"))
        )

    def ends_with(self, delivery: str) -> bool:
        """Return whether the latest batch was appended with this ``delivery`` ID."""
        return self.table.latest_note().get("delivery") == delivery

    def append(
        self,
        df: DataFrame,
        offsets: OffsetRanges,
        batch_number: int,
        after: Callable[[], object] | None = None,
        delivery: str | None = None,
    ) -> None:
        """Append the result of :meth:`unseen` as a new batch, which becomes visible once ``after`` returns."""
        progress = self.progress()
        progress |= {
            source: max(seq, progress.get(source, seq))
            for source, seq in offsets.highest.items()
        }
        self.table.commit(
            df,
            batch_number,
            {"progress": progress, "id": uuid.uuid4().hex, "delivery": delivery},
            after,
        )


class Quarantine(RecordLog):
    """A dead-letter table for the invalid records of all input batches."""

    def __init__(
        self, spark: SparkSession, path: str, scope: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, QUARANTINE_SCHEMA, scope)

    def set_aside(self, df: DataFrame, offsets: OffsetRanges) -> None:
        """Append the invalid records of a validated batch, skipping those that are already quarantined."""
        if offsets.unusable:
            self.append(
                self.unseen(invalid_records(df, *self._scope), offsets),
                offsets,
                self.table.next_number(),
            )
