"""File-based tables with atomic commits.

Every write goes to a hidden staging directory that is then renamed to ``batch=<number>`` or
``version=<number>``, so a failed write is invisible and a retry is idempotent. Nothing is overwritten
or deleted: expiring old versions is left to the storage retention policy. A table supports one writer
at a time, and its file system must provide atomic renames, as streaming checkpoints also require.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from fleetledger.sources.folders import Folder
from fleetledger.sources.lookups import semi_join_on_keys
from fleetledger.sources.workspace import estimated_bytes, create_temp_folder

_METADATA_FILE = "_note.json"

# Below this many table bytes per lookup bucket, a full scan is faster than filtering by bucket.
BYTES_PER_LISTED_BUCKET = 1 << 20
# Read the whole table when the batch is at least this many times its size.
_COMPACTION_RATIO = 4
_BUCKET = "_bucket"
_MAX_FILTER_BUCKETS = 2_000
# Parquet skips pages by each value of an IN list up to this size, but only by the min and max of a longer one.
_MAX_IN_LIST_SIZE = 10
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

ListingCache = dict[str, list[int]]
_listing_cache: ContextVar[ListingCache] = ContextVar("listings")


@contextmanager
def sole_writer(listings: ListingCache) -> Iterator[None]:
    """Cache batch numbers in ``listings`` so each table is listed once. The job must be the tables' only writer."""
    token = _listing_cache.set(listings)
    try:
        yield
    finally:
        _listing_cache.reset(token)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of numbered batches. Any Parquet or JSON reader can read its directory."""

    LABEL: ClassVar[str] = "batch"

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def create(self) -> None:
        """Create the table directory if needed, so that consumers can start before any data is written."""
        Folder(self.spark, self.path).create()

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order, optionally only those below ``before``."""
        listings = _listing_cache.get({})
        if self.path not in listings:
            name_parts = (
                name.partition("=") for name in Folder(self.spark, self.path).names()
            )
            listings[self.path] = sorted(
                int(number) for label, _, number in name_parts if label == self.LABEL
            )
        numbers = listings[self.path]
        return numbers[: None if before is None else bisect_left(numbers, before)]

    def next_number(self) -> int:
        """Return the next batch number."""
        return max(self.numbers()[-1:], default=-1) + 1

    def has(self, number: int) -> bool:
        """Return whether the given batch is committed."""
        return self._folder(number).exists()

    def commit(
        self,
        rows: DataFrame | None,
        number: int,
        note: dict | None = None,
        after: Callable[[], object] | None = None,
    ) -> None:
        """Atomically commit ``rows``, if any, with small ``note`` metadata. Do nothing if the batch exists.

        ``after`` is a pre-commit callback: the batch becomes visible only once it returns.
        """
        if self.has(number):
            return
        staging = Folder(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        if rows is not None:
            rows = rows.selectExpr(*self.columns)
            if self.partition_by:
                rows = rows.hint("rebalance", *self.partition_by)
            rows.write.format(self.file_format).partitionBy(*self.partition_by).save(
                staging.path, **self.options
            )
        if note is not None:
            staging.write_text(_METADATA_FILE, json.dumps(note))
        if after:
            after()
        staging.rename_to(self._folder(number))
        insort(_listing_cache.get({}).get(self.path, []), number)

    def add(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Commit ``rows`` as the next batch and read it back."""
        number = self.next_number()
        self.commit(rows, number, note)
        return self.read([number])

    def note(self, number: int) -> dict:
        """Return the metadata committed with a batch."""
        return json.loads(self._folder(number).read_text(_METADATA_FILE))

    def latest_note(self, before: int | None = None) -> dict:
        """Return the metadata of the batch that :meth:`latest` reads, or an empty dict if there is no such batch."""
        numbers = self.numbers(before)
        return self.note(numbers[-1]) if numbers else {}

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        numbers = self.numbers() if numbers is None else numbers
        if len(numbers) > 1:
            return self.read_numbered(numbers).drop(self.LABEL)
        return self._load(numbers, self.schema).selectExpr(*self.columns)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest below ``before``. The result is empty if there is none."""
        return self.read(self.numbers(before)[-1:])

    def read_numbered(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch number as a column."""
        df = self._load(
            numbers, f"{self.schema}, {self.LABEL} long", basePath=self.path
        )
        return df.selectExpr(*self.columns, self.LABEL)

    def _load(self, numbers: Sequence[int], schema: str, **options: str) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(schema)
        if not numbers:
            return reader.load([]).limit(0)
        return reader.load(
            [f"{self.path}/{self.LABEL}={number}" for number in numbers],
            mode="FAILFAST",
            **options,
        )

    def _folder(self, number: int) -> Folder:
        return Folder(self.spark, f"{self.path}/{self.LABEL}={number}")


class VersionedTable(BatchTable):
    """A table where each write is a full replacement, so only :meth:`latest` is current."""

    LABEL = "version"

    def hide_superseded(self) -> None:
        """Rename older versions with a leading underscore, so that direct readers of the directory skip them."""
        for number in self.numbers()[:-1]:
            self._folder(number).rename_to(
                Folder(self.spark, f"{self.path}/_superseded-{number}")
            )
        _listing_cache.get({}).pop(self.path, None)


class KeyedTable:
    """A merge-on-read table with one current row per key. Batches write only changed rows. Null is a valid key.

    Lookups use the ``lookup`` columns, which default to the keys. Files are sorted by a hash bucket of
    those columns, so Parquet statistics let a lookup skip pages that hold none of its buckets.

    Readers merge the change batches with the snapshots. Every ``snapshot_every`` batches, the changes are
    compacted into a snapshot, together with only those older snapshots that are not much larger. With this
    size-tiered compaction, a small batch never rewrites a large table and the snapshot count stays logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        lookup: Sequence[str] | None = None,
    ) -> None:
        stored_schema = f"{schema}, {_BUCKET} int"
        self.changes = BatchTable(
            spark, f"{path}/changes", stored_schema, options=_SMALL_PAGE_OPTIONS
        )
        self._snapshots = VersionedTable(
            spark, f"{path}/snapshots", stored_schema, options=_SMALL_PAGE_OPTIONS
        )
        self._keys = list(keys)
        self._lookup = list(lookup or keys)
        self._snapshot_every = snapshot_every

    def upsert(
        self,
        rows: DataFrame,
        number: int,
        note: dict | None = None,
        after: Callable[[], object] | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, as batch ``number``; see :meth:`BatchTable.commit`."""
        self.changes.commit(
            rows.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(_BUCKET),
            number,
            note,
            after,
        )
        snapshots, changes = self._parts(before=number + 1)
        if len(changes) >= self._snapshot_every:
            self._take_snapshot(snapshots, changes)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of just before batch ``before``.

        If ``matching`` is given, return only rows whose lookup keys occur in it.
        """
        snapshots, changes = self._parts(before)
        versions = self._stack(snapshots, changes)
        if matching is not None and snapshots + changes:
            versions = semi_join_on_keys(
                self._in_buckets_of(matching, versions), matching, self._lookup
            )
        return (
            self._merge(versions) if len(snapshots + changes) > 1 else versions
        ).drop(BatchTable.LABEL, _BUCKET)

    def covering(self, batch_df: DataFrame) -> DataFrame:
        """Read the rows matching a materialized batch, or all rows if that is cheaper than extracting its keys."""
        is_small = estimated_bytes(
            self._stack(*self._parts(None))
        ) * _COMPACTION_RATIO <= estimated_bytes(batch_df)
        return self.read(matching=None if is_small else batch_df)

    def changed_by(self, number: int) -> DataFrame:
        """Read the rows upserted by one batch."""
        return self.changes.read([number]).drop(_BUCKET)

    def _bucket(self) -> Column:
        return F.hash(*self._lookup)

    def _in_buckets_of(self, matching: DataFrame, versions: DataFrame) -> DataFrame:
        """Push a bucket filter down to the scan, unless the lookup has too many buckets to benefit."""
        limit = min(
            estimated_bytes(versions) // BYTES_PER_LISTED_BUCKET, _MAX_FILTER_BUCKETS
        )
        if (
            not limit
            or len(
                buckets := matching.select(self._bucket()).distinct().take(limit + 1)
            )
            > limit
        ):
            return versions
        return versions.where(
            _bucket_predicate(sorted(bucket for (bucket,) in buckets))
        )

    def _take_snapshot(self, snapshots: list[int], changes: list[int]) -> None:
        merged_bytes = estimated_bytes(self.changes.read(changes))
        retained = list(snapshots)
        while (
            retained
            and (snapshot_bytes := estimated_bytes(self._snapshots.read(retained[-1:])))
            <= 2 * merged_bytes
        ):
            merged_bytes += snapshot_bytes
            retained.pop()
        merged_df = self._merge(self._stack(snapshots[len(retained) :], changes))
        self._snapshots.commit(
            merged_df.orderBy(_BUCKET), changes[-1], note={"beneath": retained}
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        row = struct(*self.changes.columns)
        return (
            versions.groupBy(*self._keys)
            .agg(max_by(row, BatchTable.LABEL).alias("row"))
            .select("row.*")
        )

    def _stack(self, snapshots: list[int], changes: list[int]) -> DataFrame:
        versions = self.changes.read_numbered(changes)
        return (
            versions.union(self._snapshots.read_numbered(snapshots))
            if snapshots
            else versions
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the numbers of the active snapshots, oldest first, and of the change batches that follow them."""
        latest = self._snapshots.numbers(before)[-1:]
        changes = self.changes.numbers(before)
        if not latest:
            return [], changes
        return (
            self._snapshots.note(*latest)["beneath"] + latest,
            changes[bisect_right(changes, *latest) :],
        )


def _bucket_predicate(buckets: list[int]) -> str:
    """Build a SQL predicate for sorted buckets, as a binary search tree with short IN lists at its leaves."""
    if len(buckets) <= _MAX_IN_LIST_SIZE:
        return f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
    mid = len(buckets) // 2
    lower = _bucket_predicate(buckets[:mid])
    upper = _bucket_predicate(buckets[mid:])
    return f"({_BUCKET} < {buckets[mid]} AND {lower} OR {_BUCKET} >= {buckets[mid]} AND {upper})"


def save_table(
    rows: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save ``rows`` as the latest version of the table at ``path`` and read it back.

    Without a path, the table is written to a temporary directory that lasts until the application exits.
    """
    spark = rows.sparkSession
    schema = rows.schema.toNullable().toDDL()
    table = VersionedTable(
        spark, path or create_temp_folder(spark, "table"), schema, partition_by
    )
    return table.add(rows, note={"schema": schema})


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest version of a table written by :func:`save_table`."""
    metadata = VersionedTable(spark, path, schema="").latest_note()
    if not metadata:
        raise FileNotFoundError(f"no table has been saved at {path}")
    return VersionedTable(spark, path, metadata["schema"]).latest()
