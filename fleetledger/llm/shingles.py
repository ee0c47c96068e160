"""Executor-side word shingling for the Jaccard join: hashed sets for candidate filtering, exact sets for verification."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.arrays import (
    sizes_to_offsets,
    changes,
    hash_pairs,
    expand_ranges,
    rank_pairs,
    reduce_windows,
    split_words,
    enumerate_windows,
)

_MAX_MATRIX_CELLS = 1 << 22


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as 64-bit hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    hashes, offsets = _pad_short_texts(words.hashes(), words.bounds, width)
    hashes = reduce_windows(hashes, width, hash_pairs).view(np.int64)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        sorted_hashes = np.sort(hashes[start : max(stop - width + 1, start)])
        shingle_sets.append(
            np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )
    return shingle_sets


def compute_similarity_mask(
    texts: pa.Array, width: int, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the text pairs in a small batch that meet the Jaccard threshold, comparing words rather than hashes."""
    words = split_words(pc.ascii_lower(texts))
    codes, offsets = _pad_short_texts(words.codes + 1, words.bounds, width)
    text_indices, positions = enumerate_windows(offsets, width)
    overlaps = count_pairwise_overlaps(
        text_indices, reduce_windows(codes, width, rank_pairs)[positions], len(texts)
    )
    sizes = overlaps.diagonal()
    return (
        overlaps * (threshold.denominator + threshold.numerator)
        >= (sizes[:, None] + sizes) * threshold.numerator
    )


def count_pairwise_overlaps(
    set_indices: np.ndarray, tokens: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes for a small number of token sets by multiplying blocks of their incidence matrix."""
    order = np.argsort(tokens)
    set_indices = set_indices[order]
    columns = np.cumsum(changes(tokens[order])) - 1
    block_width = min(max(_MAX_MATRIX_CELLS // num_sets, 1), columns[-1] + 1)
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(changes(columns // block_width)), len(columns)]
    ):
        incidence = np.zeros((num_sets, block_width), np.float32)
        incidence[set_indices[start:stop], columns[start:stop] % block_width] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return overlaps


def _pad_short_texts(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad non-empty texts with fewer than ``width`` words so that each produces one shingle."""
    sizes = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.where(sizes > 0, np.maximum(sizes, width), 0))
    padded_values = np.zeros(padded_offsets[-1], values.dtype)
    padded_values[expand_ranges(padded_offsets[:-1], sizes)[1]] = values
    return padded_values, padded_offsets
