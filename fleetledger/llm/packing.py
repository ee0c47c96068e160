"""Best-fit bin packing of documents into training sequences, in bulk-synchronous rounds.

Document pieces are range-partitioned and ranked by length, and gaps (the free space in open
sequences) by size. In each round, pending pieces are matched, longest first, to the smallest gap
that fits. Pieces competing for gaps of the same size are assigned in rank order, and any left over
move on to the next larger size. The gaps are then updated and ranked again for the next round.

The matching is distributed like a prefix sum. Tasks summarize their sorted partitions as runs of
equal size, the driver maps those runs (at most ``capacity`` of them) to rank ranges, and tasks match
their own gaps within those ranges. No single task has to process all pieces of one length or all
gaps of one size. Every open sequence can grow in every round, so the number of rounds does not
increase with corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from fleetledger.llm.arrays import iter_chunks, build_binary_array, expand_ranges
from fleetledger.llm.frames import (
    doc_id,
    lasting,
    limit_arrow_batch_size,
    step,
    sanitize_text,
)
from fleetledger.llm.tokenizer import TextEncoder
from fleetledger.sources.workspace import short_lived_steps

# monotonically_increasing_id() stores the row number in the lower bits and the partition ID in the upper bits.
_ROW_BITS = 33


class GapAllocation(NamedTuple):
    """An allocation of ``per_gap`` consecutive equal-length pieces to each of ``gaps`` consecutive gaps of size ``free``."""

    free: int
    first_gap: int
    gaps: int
    length: int
    first_piece: int
    per_gap: int


class _GapHistogram:
    """Gap counts by size."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self._counts = Counter(counts)
        self._sizes = sorted(counts)

    def successor(self, length: int) -> int | None:
        index = bisect_left(self._sizes, length)
        return self._sizes[index] if index < len(self._sizes) else None

    def add(self, size: int, count: int) -> None:
        if not self._counts[size]:
            insort(self._sizes, size)
        self._counts[size] += count

    def take(self, size: int, requested: int) -> int:
        taken = min(requested, self._counts[size])
        self._counts[size] -= taken
        if not self._counts[size]:
            self._sizes.remove(size)
        return taken


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``capacity`` tokens. Only piece 0 can be shorter.

    The output columns are ``doc_id``, ``piece``, ``start`` (the piece's token offset in the document),
    ``length`` and ``packed_ids``. A null or empty text yields one piece containing only ``end_id``.
    Rows with null or duplicate IDs are split like any other.
    """
    split_batches = partial(
        _encode_and_split,
        encoder=TextEncoder(docs.sparkSession, tokenizer_path, end_id),
        capacity=capacity,
    )
    schema = "doc_id long, piece int, start long, length long, packed_ids binary"
    return docs.select(doc_id(), sanitize_text()).mapInArrow(split_batches, schema)


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. A new sequence is opened only
    when a piece fits in no existing one. Ties are broken by a row hash, so the result does not depend
    on partitioning. All input columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are overwritten. Raises ``ValueError`` if any length is null or not between 1
    and ``capacity``.
    """
    spark = pieces.sparkSession
    with short_lived_steps():
        row_struct = struct("*").alias("row")
        row_id = monotonically_increasing_id().alias("number")
        with limit_arrow_batch_size(spark):
            rows = step(
                pieces.select(row_struct, row_id).withColumn(
                    "tie", xxhash64(col("row").cast("string"))
                )
            )
        # Rows may be wide, so sort only their keys. The unique row ID prevents skew when many rows are identical.
        sort_keys = rows.select("row.length", "tie", "number")
        ranked, size_counts = _rank_by_size(
            sort_keys, -col("length"), col("tie"), col("number")
        )
        if not all(size is not None and 1 <= -size <= capacity for size in size_counts):
            raise ValueError(f"every length must be between 1 and {capacity}")
        placements = _compute_placements(
            spark,
            Counter({-size: count for size, count in size_counts.items()}),
            capacity,
        )
        placed_row = (
            col("row")
            .withField("sequence_id", col("sequence_id"))
            .withField("offset", col("offset"))
        )
        # Use a shuffle hash join to stream the rows; a sort-merge join would buffer and sort them.
        placements = step(
            ranked.join(placements, "rank").select("number", "sequence_id", "offset")
        ).hint("shuffle_hash")
        return lasting(
            rows.join(placements, "number")
            .select(placed_row.alias("row"))
            .select("row.*")
        )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``packed_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "packed_ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.packed_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("packed_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def allocate_gaps(
    waiting: Counter[int],
    next_piece_rank: Mapping[int, int],
    gap_counts: Counter[int],
    capacity: int,
) -> list[GapAllocation]:
    """Allocate gaps to pending pieces for one round, given piece counts by length and gap counts by size.

    Each gap is allocated at most once per round. Unmatched pieces are deferred to a later round if
    they fit in the space remaining in the allocated gaps. Only the rest open new sequences, which are
    treated as gaps of size ``capacity`` ranked after all others. ``next_piece_rank`` maps each length
    to the rank of its first pending piece.
    """
    sizes = sorted(gap_counts)
    next_gap_rank = dict(
        zip(
            [*sizes, capacity],
            accumulate((gap_counts[size] for size in sizes), initial=0),
        )
    )
    available_gaps = _GapHistogram(gap_counts)
    deferred_gaps = _GapHistogram({})
    new_gaps = _GapHistogram({capacity: waiting.total()})
    allocations = []
    for length, count in sorted(waiting.items(), reverse=True):
        piece_rank = next_piece_rank[length]
        while count:
            pool = next(
                pool
                for pool in (available_gaps, deferred_gaps, new_gaps)
                if pool.successor(length)
            )
            gap_size = pool.successor(length)
            per_gap = min(gap_size // length, count)
            n_gaps = pool.take(gap_size, count // per_gap)
            deferred_gaps.add(gap_size - per_gap * length, n_gaps)
            count -= n_gaps * per_gap
            if pool is not deferred_gaps:
                allocations.append(
                    GapAllocation(
                        gap_size,
                        next_gap_rank[gap_size],
                        n_gaps,
                        length,
                        piece_rank,
                        per_gap,
                    )
                )
                next_gap_rank[gap_size] += n_gaps
                piece_rank += n_gaps * per_gap
    return allocations


def _compute_placements(
    spark: SparkSession, waiting: Counter[int], capacity: int
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` for each piece ``rank``, given piece counts by length."""
    rank, free, length, per_gap, slot = map(
        col, ("rank", "free", "length", "per_gap", "slot")
    )
    empty_df = spark.range(0).select(
        col("id").alias("rank"), col("id").alias("sequence_id")
    )
    placements = [empty_df.withColumn("offset", rank)]
    gaps = empty_df.withColumn("free", rank)
    gap_counts = Counter()
    n_sequences = 0
    lengths = sorted(waiting, reverse=True)
    next_piece_rank = dict(
        zip(lengths, accumulate((waiting[size] for size in lengths), initial=0))
    )
    while waiting:
        allocations = allocate_gaps(waiting, next_piece_rank, gap_counts, capacity)
        n_new_sequences = sum(
            allocation.gaps for allocation in allocations if allocation.free == capacity
        )
        new_gaps = spark.range(n_new_sequences).select(
            (col("id") + gap_counts.total()).alias("rank"),
            (col("id") + n_sequences).alias("sequence_id"),
            lit(capacity).cast("long").alias("free"),
        )
        allocations_df = _create_broadcast_table(
            spark, allocations, GapAllocation._fields
        ).withColumnRenamed("free", "size")
        gap_index = rank - col("first_gap")
        is_allocated = (
            (free == col("size")) & (gap_index >= 0) & (gap_index < col("gaps"))
        )
        matched = gaps.unionByName(new_gaps).join(allocations_df, is_allocated, "left")
        placements.append(
            matched.withColumn("slot", explode(sequence(lit(0), per_gap - 1))).select(
                (col("first_piece") + gap_index * per_gap + slot).alias("rank"),
                "sequence_id",
                (capacity - free + slot * length).alias("offset"),
            )
        )
        for allocation in allocations:
            waiting[allocation.length] -= allocation.gaps * allocation.per_gap
            next_piece_rank[allocation.length] += allocation.gaps * allocation.per_gap
        waiting, n_sequences = +waiting, n_sequences + n_new_sequences
        if waiting:
            remaining_gaps = matched.select(
                "sequence_id", (free - coalesce(per_gap * length, lit(0))).alias("free")
            )
            gaps, gap_counts = _rank_by_size(
                remaining_gaps.where(free >= min(waiting)), free, col("sequence_id")
            )
    return reduce(DataFrame.unionByName, placements)


def _rank_by_size(
    rows: DataFrame, size: Column, *tiebreakers: Column
) -> tuple[DataFrame, Counter[int]]:
    """Range-partition, sort and materialize rows. Return them with a zero-based ``rank``, plus row counts by size."""
    ordered = rows.repartitionByRange(size, *tiebreakers).sortWithinPartitions(
        size, *tiebreakers
    )
    materialized = step(ordered.withColumn("rank", monotonically_increasing_id()))
    materialized = materialized.withColumn("part", shiftright("rank", _ROW_BITS))
    # Partition ranges do not overlap, so this collects at most (partitions + distinct sizes) rows.
    rank_offsets = {}
    size_counts = Counter()
    preceding_rows = 0
    for partition_id, run_size, count in sorted(
        materialized.groupBy("part", size).count().collect(), key=lambda run: run[0]
    ):
        rank_offsets.setdefault(
            partition_id, preceding_rows - (partition_id << _ROW_BITS)
        )
        size_counts[run_size] += count
        preceding_rows += count
    with_offsets = materialized.join(
        _create_broadcast_table(
            rows.sparkSession, list(rank_offsets.items()), ("part", "shift")
        ),
        "part",
    )
    return (
        with_offsets.withColumn("rank", col("rank") + col("shift")).drop(
            "part", "shift"
        ),
        size_counts,
    )


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple[int, ...]], names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(names, columns)))))


def _encode_and_split(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        token_ids, doc_offsets = encoder.encode(chunk["text"])
        extra_piece_counts = (np.diff(doc_offsets) - 1) // capacity
        doc_indices, piece_indices = expand_ranges(
            np.zeros(len(chunk), np.int64), extra_piece_counts + 1
        )
        piece_offsets = np.append(
            0,
            doc_offsets[1:][doc_indices]
            - (extra_piece_counts[doc_indices] - piece_indices) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "packed_ids": build_binary_array(token_ids, piece_offsets),
            }
        )
    # The Python worker is reused after this task and would otherwise hold unused Arrow memory during packing.
    pa.default_memory_pool().release_unused()
