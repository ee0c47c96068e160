"""Tests for automaton-based substring deduplication against a brute-force index of all word windows."""

import random

from fleetledger.llm.queries import repeated_passages
from fleetledger.llm.statements import REPEATED_PASSAGES_SQL
from fleetledger.llm.substring_dedup import (
    remove_repeated_spans,
    deduplicate_substrings,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    make_documents_df,
    edge_case_documents,
    generate_prose,
    corpus_sql_rows,
    with_colliding_columns,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        )
        yield doc_id, remaining_words, len(split_words(text)), len(removed_positions)


def assert_matches_brute_force(spark, rows, window, **kwargs):
    actual = remove_repeated_spans(
        with_colliding_columns(make_documents_df(spark, rows)), window, **kwargs
    ).collect()
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.n_words, row.n_removed)
        for row in actual
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))


def test_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = split_words(generate_prose(40, 120))
    rows = edge_case_documents() + [
        (40, " ".join(passage)),
        (41, f"before {' '.join(passage[10:59])} after"),
        (42, f"prior {'  '.join(passage[10:60])} later"),
        (43, " ".join([*passage[70:], "between", *passage[:55]])),
        (44, " ".join(["prior", *passage[10:59]])),
        (45, " ".join(split_words(generate_prose(12, 30_000))[5_000:25_000])),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_salting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(150), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(200)
    ]
    rows += [
        (200 + i, f"own{i} {generate_prose(1, 20)} end{i % 7}") for i in range(100)
    ]
    assert_matches_brute_force(spark, rows, 8, shard_words=400)


def test_deduplicate_substrings_preserves_columns_and_whitespace(spark):
    rows = [(1, "a b c d"), (2, "x\ny a b c\tz\n"), (3, " b c d "), (4, None), (5, " ")]
    deduplicated_df = deduplicate_substrings(
        with_colliding_columns(make_documents_df(spark, rows)), window=3
    )
    expected = [(1, "a b c d"), (2, "x\ny z\n"), (4, None), (5, " ")]
    assert_same_rows(deduplicated_df, [(*row, *COLLIDING_COLUMNS) for row in expected])


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        repeated_passages(spark, small_dir),
        corpus_sql_rows(REPEATED_PASSAGES_SQL, small_dir),
    )
