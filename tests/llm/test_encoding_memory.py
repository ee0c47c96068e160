"""Tests that encoding limits the number and memory footprint of an executor's Python workers."""

import pickle
import tracemalloc

import pyarrow as pa
import pytest

from fleetledger.llm import bpe
from fleetledger.llm.arrays import CHUNK_BYTES
from tests.llm.corpus import make_documents_df, generate_prose


def distinct_words(start, stop):
    return "".join(f" w{i}" for i in range(start, stop))


def loaded_bytes(value):
    """Return the peak memory, in bytes, that a worker needs to deserialize a broadcast value."""
    pickled = pickle.dumps(value)
    tracemalloc.start()
    try:
        pickle.loads(pickled)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("broadcast_words", [10, bpe.MAX_BROADCAST_WORDS])
def test_uses_one_python_worker_per_task_regardless_of_rare_word_count(
    spark, tokenizer_path, capsys, broadcast_words
):
    text = generate_prose(1, 200)
    encoded = bpe.encode(
        make_documents_df(spark, [(1, text)]),
        tokenizer_path,
        broadcast_words,
        round_trip=True,
    )
    assert [row.decoded for row in encoded.collect()] == [text]
    encoded.explain()
    _, plan_between_udfs, _ = (
        capsys.readouterr().out.split("Initial Plan")[0].split("MapInArrow")
    )
    assert "Exchange hashpartitioning" in plan_between_udfs


def test_frequent_word_broadcast_has_low_memory_overhead(
    spark, tokenizer_path, monkeypatch
):
    n_words = 200_000
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    bpe.encode(
        make_documents_df(spark, [(1, distinct_words(0, n_words))]), tokenizer_path
    )
    assert max(map(loaded_bytes, broadcast_values)) < 40 * n_words


def test_word_count_input_batches_are_bounded_in_size(
    spark, tokenizer_path, monkeypatch
):
    oversized_batches = spark.sparkContext.accumulator(0)
    original_count_words = bpe._count_words

    def track_oversized(batches):
        for batch in batches:
            oversized_batches.add(int(batch.nbytes > 2 * CHUNK_BYTES))
            yield batch

    monkeypatch.setattr(
        bpe,
        "_count_words",
        lambda batches: original_count_words(track_oversized(batches)),
    )
    docs = spark.range(100, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    bpe.encode(docs, tokenizer_path)
    assert oversized_batches.value == 0


def test_word_count_flushes_partial_counts_within_a_large_batch():
    n_words = 1_000_000
    texts = [distinct_words(start, start + 1000) for start in range(0, n_words, 1000)]
    partial_counts = list(bpe._count_words([pa.record_batch({"text": texts * 2})]))
    counts = pa.Table.from_batches(partial_counts)
    assert len(counts) > n_words
    totals = counts.group_by("word").aggregate([("count", "sum")])
    assert totals["count_sum"].to_pylist() == [2] * n_words
