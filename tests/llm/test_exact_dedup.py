"""Tests for exact deduplication against a dict-based reference, and for the radix trie on keys with shared prefixes."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from fleetledger.llm.queries import exact_copy_groups
from fleetledger.llm.radix_trie import Terminal, merge_duplicate_keys
from fleetledger.llm.statements import EXACT_COPY_GROUPS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    ascii_lower,
    make_documents_df,
    edge_case_documents,
    corpus_sql_rows,
    with_colliding_columns,
)

ROWS = edge_case_documents()
ROWS += [(100 + i, "A hot text" if i % 2 else f"text {i % 40}") for i in range(300)]


def expected_dedup_rows(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), sha256(
                text.encode()
            ).hexdigest()


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.text("ab", max_size=6), st.integers(-9, 9))),
    st.sampled_from([0, 2000, 10**9]),
)
def test_trie_merges_duplicate_keys_at_any_spill_threshold(
    tmp_path_factory, entries, max_bytes
):
    spill_dir = tmp_path_factory.mktemp("spill")
    merged = merge_duplicate_keys(
        (Terminal(key.encode(), doc_id, 1) for key, doc_id in entries),
        max_bytes,
        spill_dir.as_uri(),
    )
    groups = defaultdict(list)
    for key, doc_id in entries:
        groups[key.encode()].append(doc_id)
    expected = [(key, min(doc_ids), len(doc_ids)) for key, doc_ids in groups.items()]
    assert_same_rows(
        [(terminal.content, terminal.smallest, terminal.copies) for terminal in merged],
        expected,
    )
    if max_bytes == 0 and len({key[:1] for key in groups}) > 1:
        assert any(spill_dir.iterdir())


@pytest.mark.parametrize(
    ("keep", "choose", "trie_bytes"),
    [("smallest", min, 1 << 20), ("largest", max, 1000)],
)
def test_edge_case_rows(spark, keep, choose, trie_bytes):
    result_df = find_exact_duplicates(
        with_colliding_columns(make_documents_df(spark, ROWS)), keep, trie_bytes
    )
    assert_same_rows(result_df, expected_dedup_rows(ROWS, choose))


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "Same"),
        (2, "same"),
        (2, "same"),
        (2, "other"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = drop_exact_duplicates(
        with_colliding_columns(make_documents_df(spark, rows)), keep="largest"
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *COLLIDING_COLUMNS)
            for row in [(2, "same"), (2, "other"), (None, "alone"), (4, "")]
        ],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        exact_copy_groups(spark, medium_dir),
        corpus_sql_rows(EXACT_COPY_GROUPS_SQL, medium_dir),
    )
