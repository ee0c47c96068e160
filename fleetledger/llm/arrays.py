"""NumPy and Arrow helpers for vectorized word processing over batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of multiple texts, flattened into one array.

    Word ``i`` is ``distinct[codes[i]]``, and text ``t`` spans positions ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive). Two codes are equal if and only if their words are equal.
    """

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``CHUNK_BYTES`` of ``column`` each, exceeding it by at most one row."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = (
                values.value_lengths().to_numpy().astype(np.int64)
                * values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).to_numpy()
        for start, stop in iter_chunk_ranges(sizes):
            yield batch.slice(start, stop - start)


def iter_chunk_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges of consecutive rows whose byte sizes sum to about ``CHUNK_BYTES``."""
    starts = np.flatnonzero(
        changes(sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // CHUNK_BYTES)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def enumerate_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and start position of every sliding window that fits within one segment."""
    return expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by doubling: ``combine`` merges the results of two halves, which may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = (left * _HASH_MULTIPLIER + right) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dense-rank ordered pairs of integers in [0, 2**31 - 1]. Ranks are equal if and only if the pairs are."""
    return np.unique((left.astype(np.int64) << 32) | right, return_inverse=True)[1]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def concatenate_parts(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive offsets."""
    data, byte_offsets = flatten_binary_array(values)
    return build_binary_array(data, byte_offsets[offsets])


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group values into one row of arrays per ``bucket``, which shuffles much faster than individual rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(buckets[order]))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **list_columns}
    )


def flatten_array_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten the named array columns, such as those from :func:`pack_by_bucket`, into NumPy arrays."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]
