"""Key lookups against a stored table that may be far larger than the incoming batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fleetledger.sources.workspace import estimated_bytes

# Below this size, shuffling the table is faster than building the bitmap.
PREFILTER_FROM_BYTES = 256 << 20
# Caps the bitmap at this many rows of two longs (64 MiB of data), regardless of the number of keys.
_BITMAP_WORDS = 1 << 22


def semi_join_on_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join keys occur in ``keys_df``, using null-safe equality.

    A large table is prefiltered in the scan stage, so few non-matching rows are shuffled. The
    semi join then removes the false positives.
    """
    if estimated_bytes(df) >= PREFILTER_FROM_BYTES:
        df, _ = split_by_key_bitmap(df, keys_df, keys)
    key = struct(*keys)
    return df.join(
        keys_df.select(key.alias("_wanted")).distinct(),
        key == col("_wanted"),
        "left_semi",
    )


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may occur in ``keys_df`` and rows whose keys definitely do not.

    Broadcasts a bitmap of the key hashes in ``keys_df`` to avoid shuffling ``df``.
    """
    key = struct(*keys)
    bitmap = keys_df.groupBy(_word(key).alias("_word")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )
    is_bit_set = (_word(key) == col("_word")) & (
        _bit_mask(key).bitwiseAND(col("_bits")) != 0
    )
    candidate_df, unmatched_df = (
        df.join(broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )
    return candidate_df, unmatched_df


def _word(key: Column) -> Column:
    return xxhash64(key).bitwiseAND(_BITMAP_WORDS - 1)


def _bit_mask(key: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the top six bits of the key's hash."""
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        shiftrightunsigned(xxhash64(key), 58).cast("int"),
    )
