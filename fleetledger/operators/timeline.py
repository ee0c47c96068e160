"""Skew-resistant running aggregates over each key's ordered history.

A window partitioned by car or user sends all rows of a hot key to a single task. A :class:`Timeline`
splits skewed keys into slices of similar size instead. Each slice is a regular window partition, and
the contribution of the other slices comes from one pre-aggregated summary row per slice. When no
key is skewed, the plan is a plain window. The choice of split points never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from fleetledger.sources.workspace import materialize

SLICE_ROWS_SETTING = "spark.fleetledger.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
# Slices of a skewed key are smaller than the row limit by this factor, so they distribute evenly across tasks.
_SLICE_GRANULARITY = 4
# Beyond this count, slices grow in size instead, which bounds the number of split points and summary rows.
MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 32
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

SLICE = "_slice"
SLICE_ID = "_slice_id"


def slice_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows of a single key per task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


class WindowFrame(Enum):
    """The rows that a running aggregate covers, relative to the current row."""

    SO_FAR = "up to and including this row"
    BEFORE = "before this row"
    AFTER = "after this row"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate definition. Null inputs are ignored, so ``F.when`` can filter the contributing rows.

    If ``aggregate`` is set, it is applied over the frame given by ``reach``, and ``merge`` must combine two
    partial results in the same way. Otherwise, the non-null value nearest to the current row is used.
    """

    value: Column
    reach: WindowFrame
    aggregate: Callable[[str], Column] | None = None
    merge: Callable[[Column, Column], Column] = coalesce


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(value, WindowFrame.SO_FAR)


def preceding(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, WindowFrame.BEFORE)


def following(value: Column) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(value, WindowFrame.AFTER)


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum up to and including the current row."""
    return RunningAggregate(value, WindowFrame.SO_FAR, F.max, greatest)


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum before the current row."""
    return RunningAggregate(value, WindowFrame.BEFORE, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum up to and including the current row."""
    return RunningAggregate(value, WindowFrame.SO_FAR, F.min, least)


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum up to and including the current row, treating null as 0."""
    return RunningAggregate(
        coalesce(value, lit(0)),
        WindowFrame.SO_FAR,
        F.sum,
        lambda slice_sum, carry: coalesce(slice_sum + carry, slice_sum),
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count the matching rows up to and including the current row. Without a condition, this is the row number."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


@dataclass(frozen=True)
class SplitPoints:
    """The slice boundaries for the skewed keys of a table.

    :param points: a constant, sorted array of the keys and positions at which a slice starts.
    :param count: the length of ``points``.
    :param is_long: whether a row belongs to a skewed key, i.e. one that is split.
    :param most_slices: the maximum number of slices for a single key.
    :param heavy_copies: whether any position has enough duplicates to fill a slice.
    """

    points: Column
    count: int
    is_long: Column
    most_slices: int
    heavy_copies: bool


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first. Null is a valid key."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SplitPoints | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
    ) -> Timeline:
        """Detect the skewed keys in ``rows`` and choose their split points.

        Only the key and order columns are read, but they are read twice, so pass a cheap input: a
        materialized table, or the raw records before decoding. If an upper bound on the row count
        is known, pass it as ``at_most`` to skip the count.
        """
        total = rows.count() if at_most is None else at_most
        return cls(
            tuple(keys),
            tuple(order),
            _choose_split_points(rows.select(*keys, *order), keys, order, total),
        )

    def reorder(self, rows: DataFrame, order: Sequence[str]) -> Timeline:
        """Return a timeline with the same keys and a new sort order. Only skewed keys need to be resampled."""
        if self.cuts is None:
            return Timeline(self.keys, tuple(order))
        return Timeline.plan(rows.where(self.cuts.is_long), self.keys, order)

    @property
    def groups(self) -> tuple[str, ...]:
        """The columns that identify a slice in the output of :meth:`sliced`."""
        return (*self.keys, SLICE) if self.cuts else self.keys

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice number by binary search over the split points, unless it already has one."""
        if self.cuts is None or SLICE in rows.columns:
            return rows
        points = self.cuts.points
        position = struct(*self.keys, *self.order)
        strides = lit(
            [1 << bit for bit in reversed(range(self.cuts.count.bit_length()))]
        )

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(points, index + stride) <= position, index + stride
            ).otherwise(index)

        return rows.withColumn(
            SLICE,
            when(
                self.cuts.is_long, F.aggregate(strides, lit(0), search_step)
            ).otherwise(0),
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice and sort within partitions. This adds no cost directly after a scan."""
        return (
            self.sliced(rows)
            .repartition(*self.groups)
            .sortWithinPartitions(*self.groups, *self.order)
        )

    def staged(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if any key is skewed, because each scan reads skewed keys twice."""
        return materialize(rows) if self.cuts else rows

    def apart(
        self, rows: DataFrame, job: Callable[[DataFrame, Timeline], DataFrame]
    ) -> DataFrame:
        """Run ``job`` separately on the non-skewed and skewed keys, and union the results.

        Non-skewed keys use a plain window, so only skewed keys are joined to the slice summaries.
        Their rows are materialized with their slice numbers because each scan reads them twice.
        """
        if self.cuts is None:
            return job(rows, self)
        non_skewed_result_df = job(
            rows.where(~self.cuts.is_long), Timeline(self.keys, self.order)
        )
        skewed_df = materialize(self.sliced(rows.where(self.cuts.is_long)))
        return non_skewed_result_df.union(job(skewed_df, self).drop(SLICE))

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns, sharing the shuffle that subsequent scans need."""
        if self.cuts and self.cuts.heavy_copies:
            # Duplicates cannot be split across slices, so reduce large groups of them before the shuffle.
            return rows.dropDuplicates([*self.keys, *self.order])
        # Ranking functions need no input column, so Spark evaluates them in the same pass as an adjacent scan.
        is_duplicate = row_number().over(self._window()) > rank().over(self._window())
        return (
            self._by_slice(self.sliced(rows))
            .withColumn("_copy", is_duplicate)
            .where(~col("_copy"))
            .drop("_copy")
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates as columns.

        Consecutive scans share one shuffle and one sort. To allow this, the result keeps the ``SLICE``
        column if any key is skewed; drop it before switching to another timeline.
        """
        input_columns = {name: f"_input_{name}" for name in aggregates}
        rows = self.sliced(rows).withColumns(
            {input_columns[name]: running.value for name, running in aggregates.items()}
        )
        window = self._window()
        result_df = self._by_slice(rows).withColumns(
            {
                name: _apply_window(window, input_columns[name], running, running.reach)
                for name, running in aggregates.items()
            }
        )
        if self.cuts:
            other_slices_df = self._other_slices(
                rows,
                {input_columns[name]: running for name, running in aggregates.items()},
            )
            merged_columns = {
                name: aggregates[name].merge(
                    col(name), col("_others")[input_columns[name]]
                )
                for name in aggregates
            }
            result_df = (
                self.attach(result_df, other_slices_df)
                .withColumns(merged_columns)
                .drop("_others")
            )
        return result_df.drop(*input_columns.values())

    def scan_distinct(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Deduplicate and add running aggregates in one window pass. They must be duplicate-insensitive (no sums)."""
        if self.cuts and self.cuts.heavy_copies:
            return self.scan(self.distinct(rows), **aggregates)
        return self.distinct(self.scan(rows, **aggregates))

    def slice_id(self) -> Column:
        """Return a null-safe join key that identifies each slice."""
        return struct(*self.groups)

    def attach(self, rows: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left join a table with one row per ``SLICE_ID`` to the rows of each slice.

        The table is materialized first. Spark broadcasts it if its measured size allows, and otherwise
        shuffles by slice, which avoids skew.
        """
        return rows.join(
            materialize(per_slice_df), self.slice_id() == col(SLICE_ID), "left"
        ).drop(SLICE_ID)

    def _by_slice(self, rows: DataFrame) -> DataFrame:
        """Force a shuffle by slice, since a window alone would accept input partitioned only by key."""
        return rows.repartition(*self.groups) if self.cuts else rows

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def _other_slices(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a skewed key, compute the aggregates over the preceding or following slices."""
        position = struct(*self.order)
        summaries_df = (
            rows.where(self.cuts.is_long)
            .groupBy(*self.groups)
            .agg(
                *(
                    _slice_aggregate(column, running, position).alias(column)
                    for column, running in aggregates.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        cross_slice_columns = [
            _apply_window(
                window,
                column,
                running,
                (
                    WindowFrame.AFTER
                    if running.reach is WindowFrame.AFTER
                    else WindowFrame.BEFORE
                ),
            ).alias(column)
            for column, running in aggregates.items()
        ]
        return summaries_df.select(
            self.slice_id().alias(SLICE_ID),
            struct(*cross_slice_columns).alias("_others"),
        )


def _apply_window(
    window: WindowSpec, column: str, running: RunningAggregate, frame: WindowFrame
) -> Column:
    if frame is WindowFrame.AFTER:
        # An unbounded following frame is recomputed for every row, whereas lead runs in linear time.
        return expr(f"lead({column}) IGNORE NULLS").over(window)
    framed_window = window.rowsBetween(
        Window.unboundedPreceding,
        -1 if frame is WindowFrame.BEFORE else Window.currentRow,
    )
    return (
        running.aggregate(column)
        if running.aggregate
        else last(column, ignorenulls=True)
    ).over(framed_window)


def _slice_aggregate(
    column: str, running: RunningAggregate, position: Column
) -> Column:
    if running.aggregate:
        return running.aggregate(column)
    select_nearest = min_by if running.reach is WindowFrame.AFTER else max_by
    return select_nearest(column, when(col(column).isNotNull(), position))


def _skew_threshold(spark: SparkSession, total: int) -> float:
    """Return the average rows per task, up to which a key is not worth splitting, or 0 if a slice size is configured."""
    if spark.conf.get(SLICE_ROWS_SETTING, None):
        return 0
    return total / max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _choose_split_points(
    positions_df: DataFrame, keys: Sequence[str], order: Sequence[str], total: int
) -> SplitPoints | None:
    """Sample the rows and split each frequently sampled key at evenly spaced samples.

    The sample only affects partitioning. Its size is bounded by ``MAX_SLICES`` times
    ``_SAMPLES_PER_SLICE``, regardless of the table size.
    """
    spark = positions_df.sparkSession
    if total <= slice_rows(spark):
        return None
    rows_per_slice = math.ceil(
        max(slice_rows(spark) / _SLICE_GRANULARITY, total / MAX_SLICES)
    )
    samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
    sample_threshold = samples_per_slice * max(
        _SLICE_GRANULARITY, _skew_threshold(spark, total) / rows_per_slice
    )
    key_window = Window.partitionBy(*keys)
    sample_index = col("_earlier")
    key_hash = f"xxhash64({', '.join(keys)})"
    split_stats = (
        positions_df.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_earlier", row_number().over(key_window.orderBy(*order)) - 1)
        .withColumn("_probes", F.count("*").over(key_window))
        .where(
            (col("_probes") > sample_threshold)
            & (sample_index > 0)
            & (sample_index % samples_per_slice == 0)
        )
        .agg(
            collect_set(struct(*keys, *order)).alias("points"),
            F.count("*").alias("cuts"),
            collect_set(expr(key_hash)).alias("key_hashes"),
            F.max(sample_index).alias("last_cut"),
        )
        .withColumns(
            {
                "points": to_json("points", _MICROSECOND_TIMESTAMP_OPTIONS),
                "distinct_cuts": size("points"),
            }
        )
        .first()
    )
    if not split_stats.cuts:
        return None
    return SplitPoints(
        points=sort_array(
            from_json(
                lit(split_stats.points),
                ArrayType(positions_df.schema),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        ),
        count=split_stats.distinct_cuts,
        is_long=expr(
            f"{key_hash} IN ({', '.join(f'{value}L' for value in split_stats.key_hashes)})"
        ),
        most_slices=split_stats.last_cut // samples_per_slice + 1,
        heavy_copies=split_stats.distinct_cuts < split_stats.cuts,
    )
