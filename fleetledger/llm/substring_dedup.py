"""Cross-document substring deduplication using sharded Aho-Corasick automata.

1. Each word window is assigned an *anchor* (a minimizer): the minimum hash of its short n-grams.
   Identical windows share an anchor and adjacent windows usually do, so a document splits into a few
   *spans* (the ``stretch`` column). Spans whose anchor occurs in only one document are pruned.
2. The remaining spans are partitioned into shards by anchor. Each document is therefore scanned only
   by the automata that can match it, and no automaton needs to be broadcast.
3. Each shard finds the passages that recur across documents, compiles them into an automaton and
   scans its spans with it. Hashes only generate candidates; the automaton matches the exact words.

Skewed anchors are salted across consecutive shards. The spans containing the first occurrences of a
shard's windows are then replicated to that shard, so the result is the same as without salting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fleetledger.llm.arrays import (
    EncodedWords,
    changes,
    iter_chunks,
    hash_pairs,
    pack_by_bucket,
    reduce_windows,
    split_words,
    flatten_array_columns,
    enumerate_windows,
)
from fleetledger.llm.frames import (
    KEY_FIELD,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    compute_bucket_count,
    document_key,
    group_by_bucket,
    join_sparse,
    lasting,
    let,
    step,
    sanitize_text,
)
from fleetledger.sources.workspace import short_lived_steps

SHARD_WORDS = 1 << 18
_SALTS_PER_SHARD = 8
_ANCHOR_WORDS = 12


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, so first occurrences and repeats within a single
    id are preserved. Every row is returned with ``doc_id``, the remaining ``text``, ``n_words`` before
    removal, ``n_removed`` and the ``removed`` ranges of word positions. Text with nothing to remove
    is unchanged, even if null; otherwise the remaining words keep their trailing whitespace. Rows
    with a null id are excluded from matching. ``shard_words`` is the approximate number of words used
    to build each automaton and does not affect the result.
    """
    joined_df = join_sparse(
        docs.select(document_key(), "text"),
        _find_repeated_ranges(docs, window, shard_words),
        "left",
    )
    removed_ranges = coalesce("removed", array())
    return joined_df.select(
        "key.doc_id",
        _strip_removed_ranges(col("text")).alias("text"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("n_words"),
        aggregate(
            removed_ranges, lit(0).cast("long"), lambda acc, x: acc + x.stop - x.start
        ).alias("n_removed"),
        removed_ranges.alias("removed"),
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Clean ``text`` as in :func:`remove_repeated_spans`, preserving all columns and dropping rows whose words are all removed."""
    df = docs.select(struct("*").alias("row"), document_key())
    df = join_sparse(df, _find_repeated_ranges(docs, window, shard_words), "left")
    text = col("row.text")
    first_range = col("removed")[0]
    should_keep = (
        first_range.isNull()
        | (first_range.start > 0)
        | (first_range.stop < regexp_count(text, lit(WORD_PATTERN)))
    )
    cleaned_row = col("row").withField("text", _strip_removed_ranges(text))
    return df.where(should_keep).select(cleaned_row.alias("row")).select("row.*")


def _strip_removed_ranges(text: Column) -> Column:
    removed_ranges = col("removed")

    def get_remaining_words(words: Column) -> Column:
        starts = array_prepend(removed_ranges["stop"], 0)
        stops = array_append(removed_ranges["start"], F.size(words))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    cleaned_text = array_join(
        let(
            regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
            get_remaining_words,
        ),
        "",
    )
    return when(removed_ranges.isNull(), text).otherwise(cleaned_text)


def _find_repeated_ranges(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the sorted, disjoint ``removed`` ranges for each ``key`` that has words to remove."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts_df = docs.where(col("doc_id").isNotNull()).select(
        document_key(), sanitize_text()
    )
    with short_lived_steps():
        spans_df, num_shards = _find_shared_spans(texts_df, window, shard_words)
        sharded_df = spans_df.unionByName(
            _replicate_first_occurrences(spans_df.where("salted"), window, num_shards)
        )
        matches = group_by_bucket(
            sharded_df.select("shard", "key", "start", "text"), "shard"
        )
        matches = matches.applyInArrow(
            lambda shard: _locate_repeats(shard, window),
            f"{KEY_FIELD}, start int, stop int",
        )
        window_spec = Window.partitionBy("key").orderBy("start", "stop")
        prev_max_stop = F.max("stop").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        ranges_df = matches.distinct().withColumn("reached", prev_max_stop)
        ranges_df = ranges_df.withColumn(
            "range", count_if(col("start") > col("reached")).over(window_spec)
        )
        merged_df = ranges_df.groupBy("key", "range").agg(
            F.min("start").alias("start"), F.max("stop").alias("stop")
        )
        removed_ranges = sort_array(collect_list(struct("start", "stop")))
        return lasting(merged_df.groupBy("key").agg(removed_ranges.alias("removed")))


def _find_shared_spans(
    texts_df: DataFrame, window: int, shard_words: int
) -> tuple[DataFrame, int]:
    """Return the spans whose anchor occurs in multiple documents, each with an id and ``shard``, and the shard count."""
    schema = f"{KEY_FIELD}, anchor long, start int, size int"
    anchors_df = step(
        texts_df.mapInArrow(partial(_extract_anchor_spans, window=window), schema)
    )
    anchor_stats_df = anchors_df.groupBy("anchor").agg(
        (F.min("key.doc_id") < F.max("key.doc_id")).alias("recurs"),
        F.sum("size").alias("volume"),
    )
    shared_anchors_df = step(anchor_stats_df.where("recurs").drop("recurs"))
    num_shards = compute_bucket_count(
        texts_df.sparkSession,
        shared_anchors_df.agg(F.sum("volume")).first()[0],
        shard_words,
    )
    num_salts = ceil(col("volume") * _SALTS_PER_SHARD / shard_words)
    salt = pmod(xxhash64("key", "start"), num_salts)
    shard = ((pmod(xxhash64("anchor"), lit(num_shards)) + salt) % num_shards).cast(
        "int"
    )
    span = struct(
        shard.alias("shard"), (num_salts > 1).alias("salted"), "start", "size"
    )
    candidates_df = step(
        anchors_df.join(shared_anchors_df, "anchor")
        .groupBy("key")
        .agg(collect_set(span).alias("stretches"))
    )
    words_df = join_sparse(texts_df, candidates_df).withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    spans_df = words_df.select("key", "words", inline("stretches")).select(
        monotonically_increasing_id().alias("stretch"),
        "shard",
        "salted",
        "key",
        "start",
        array_join(F.slice("words", col("start") + 1, col("size")), " ").alias("text"),
    )
    return step(spans_df), num_shards


def _replicate_first_occurrences(
    salted_df: DataFrame, window: int, buckets: int
) -> DataFrame:
    """Replicate the span containing each window's first occurrence to the other shards that contain that window."""
    reports = group_by_bucket(salted_df, "shard").applyInArrow(
        lambda shard: _bucket_window_hashes(shard, window, buckets),
        "bucket long, hash array<long>, doc_id array<long>, stretch array<long>, shard array<int>",
    )
    replica_targets_df = reports.groupBy("bucket").applyInArrow(
        _resolve_first_occurrences, "stretch long, shard int"
    )
    return salted_df.drop("shard").join(step(replica_targets_df.distinct()), "stretch")


def _extract_anchor_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = min(_ANCHOR_WORDS, (window + 1) // 2)
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        doc_indices, positions = enumerate_windows(words.bounds, window)
        anchors = reduce_windows(
            reduce_windows(words.hashes(), ngram_size, hash_pairs),
            window - ngram_size + 1,
            np.minimum,
        )[positions]
        span_starts = np.flatnonzero(changes(doc_indices, anchors))
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices[span_starts]),
                "anchor": anchors[span_starts].view(np.int64),
                "start": (
                    positions[span_starts] - words.bounds[doc_indices[span_starts]]
                ).astype(np.int32),
                "size": (
                    np.diff(span_starts, append=len(positions)) + window - 1
                ).astype(np.int32),
            }
        )


def _hash_shard_windows(
    shard: pa.Table, words: EncodedWords, window: int
) -> tuple[np.ndarray, ...]:
    """Return the span index, position, hash and document id of each window in a shard."""
    span_indices, positions = enumerate_windows(words.bounds, window)
    hashes = reduce_windows(words.hashes(), window, hash_pairs)[positions].view(
        np.int64
    )
    return (
        span_indices,
        positions,
        hashes,
        pc.struct_field(shard["key"], "doc_id").to_numpy()[span_indices],
    )


def _find_earliest_indices(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each window, return the index of the first window with the same hash, ordered by document id and then index."""
    order = np.lexsort((doc_ids, hashes))
    is_first = changes(hashes[order])
    earliest = np.empty_like(order)
    earliest[order] = order[is_first][np.cumsum(is_first) - 1]
    return earliest


def _bucket_window_hashes(shard: pa.Table, window: int, buckets: int) -> pa.Table:
    span_indices, _, hashes, doc_ids = _hash_shard_windows(
        shard, split_words(shard["text"].combine_chunks()), window
    )
    first_indices = np.flatnonzero(
        _find_earliest_indices(hashes, doc_ids) == np.arange(len(hashes))
    )
    locations = {
        name: shard[name].to_numpy()[span_indices[first_indices]]
        for name in ("stretch", "shard")
    }
    return pa.table(
        pack_by_bucket(
            hashes[first_indices] % buckets,
            hash=hashes[first_indices],
            doc_id=doc_ids[first_indices],
            **locations,
        )
    )


def _resolve_first_occurrences(reports: pa.Table) -> pa.Table:
    hashes, doc_ids, span_ids, shard_ids = flatten_array_columns(
        reports, "hash", "doc_id", "stretch", "shard"
    )
    earliest = _find_earliest_indices(hashes, doc_ids)
    is_duplicate = doc_ids > doc_ids[earliest]
    span_ids = span_ids[earliest[is_duplicate]]
    shard_ids = shard_ids[is_duplicate]
    return pa.table({"stretch": span_ids, "shard": shard_ids})


def _find_recurring_passages(
    span_indices: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last window indices of the earliest occurrence of each passage that recurs in a later document.

    A passage is a maximal run of windows that always occur together. An occurrence of any of its
    windows therefore implies the whole passage, and each passage has a single earliest document.
    """
    num_windows = len(hashes)
    earliest = _find_earliest_indices(hashes, doc_ids)
    is_recurring = (
        np.bincount(earliest[doc_ids > doc_ids[earliest]], minlength=num_windows) > 0
    )
    counts = np.bincount(earliest, minlength=num_windows)
    is_contiguous = (span_indices[1:] == span_indices[:-1]) & (
        earliest[1:] == earliest[:-1] + 1
    )
    pair_counts = np.bincount(earliest[:-1][is_contiguous], minlength=num_windows)[:-1]
    is_boundary = np.concatenate(
        [[True], (pair_counts != counts[:-1]) | (pair_counts != counts[1:]), [True]]
    )
    return np.flatnonzero(is_recurring & is_boundary[:-1]), np.flatnonzero(
        is_recurring & is_boundary[1:]
    )


def _locate_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Find all occurrences of a shard's recurring passages, excluding those in each passage's earliest document."""
    words = split_words(shard["text"].combine_chunks())
    span_indices, positions, hashes, doc_ids = _hash_shard_windows(shard, words, window)
    first_indices, last_indices = _find_recurring_passages(
        span_indices, hashes, doc_ids
    )
    codes = tuple(words.codes.tolist())
    offsets = words.bounds.tolist()
    sizes = positions[last_indices] - positions[first_indices] + window
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id, (start, size) in enumerate(
        zip(positions[first_indices].tolist(), sizes.tolist())
    ):
        automaton.add_word(codes[start : start + size], passage_id)
    automaton.make_automaton()
    rows = range(len(shard) if len(automaton) else 0)
    raw_matches = [
        (row, *match)
        for row in rows
        for match in automaton.iter(codes[offsets[row] : offsets[row + 1]])
    ]
    row_indices, end_positions, passage_ids = (
        np.array(raw_matches, np.int64).reshape(-1, 3).T
    )
    stop = shard["start"].to_numpy()[row_indices] + end_positions + 1
    start = stop - sizes[passage_ids]
    matches = pa.table(
        {
            "key": shard["key"].take(row_indices),
            "start": start.astype(np.int32),
            "stop": stop.astype(np.int32),
        }
    )
    return matches.filter(
        pc.struct_field(matches["key"], "doc_id").to_numpy()
        > doc_ids[first_indices][passage_ids]
    )
