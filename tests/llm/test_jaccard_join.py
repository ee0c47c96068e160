"""Tests for the filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from fleetledger.llm import jaccard_join
from fleetledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from fleetledger.llm.queries import near_copy_groups
from fleetledger.llm.statements import NEAR_COPY_GROUPS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    ascii_lower,
    make_documents_df,
    replace_words,
    edge_case_documents,
    generate_prose,
    corpus_sql_rows,
    with_colliding_columns,
    split_words,
)


def brute_force_jaccard_join(rows, width, threshold_percent):
    word_lists = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in word_lists
    ]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    for (doc_id, _), shingles, component, link_count in zip(
        rows, shingle_sets, components, link_counts
    ):
        ids = [rows[index][0] for index in component if rows[index][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), link_count


def test_edge_case_rows_transitive_chains_and_pairs_at_threshold(spark):
    words = [f"w{i}" for i in range(400)]
    rows = edge_case_documents() + [
        (30, replace_words(generate_prose(12, 30_000), 7, 20_000))
    ]
    rows += [
        (40, " ".join(words[:102])),
        (41, " ".join(words[:92])),
        (42, " ".join(words[11:102])),
    ]
    rows += [(90 - i, " ".join(words[200 + 5 * i : 302 + 5 * i])) for i in range(12)]
    result_df = find_jaccard_components(
        with_colliding_columns(make_documents_df(spark, rows)), SimilarityConfig(3, 0.9)
    )
    assert_same_rows(result_df, brute_force_jaccard_join(rows, 3, 90))


@pytest.mark.parametrize("count_links", [True, False])
def test_skewed_group_is_split_into_cells_without_losing_links(spark, count_links):
    rng = random.Random(4)
    original = generate_prose(50, 40)
    rows = [
        (i, replace_words(original, *rng.sample(range(40), rng.randrange(4))))
        for i in range(120)
    ]
    rows += [
        (200 + i, " ".join(rng.choices("abcd", k=rng.randrange(25))))
        for i in range(180)
    ]
    result_df = find_jaccard_components(
        make_documents_df(spark, rows),
        SimilarityConfig(2, 0.7, orders=4, cell_shingles=300),
        count_links,
    )
    assert_same_rows(
        result_df,
        [
            row if count_links else row[:-1]
            for row in brute_force_jaccard_join(rows, 2, 70)
        ],
    )


def test_skips_pairs_within_component_but_finds_bridge_edge(spark, monkeypatch):
    words = [f"w{i}" for i in range(46)]
    # Two groups of 190 sets, each set missing two words, are too dissimilar to link. Only their full sets link them.
    groups = [words[:42], words[4:]]
    optional_words = words[10:30]
    word_sets = [
        [word for word in group if word not in omitted]
        for group in groups
        for omitted in combinations(optional_words, 2)
    ]
    rows = list(enumerate(map(" ".join, word_sets + groups)))
    expected = [row[:-1] for row in brute_force_jaccard_join(rows, 1, 82)]
    assert {row[2] for row in expected} == {0} and len(
        {row[2] for row in brute_force_jaccard_join(rows[:-1], 1, 82)}
    ) == 2

    verified_counts = []
    original_cell_pairs = jaccard_join._cell_pairs

    def spy_cell_pairs(candidates_df, orders):
        pairs_df = original_cell_pairs(candidates_df, orders)
        verified_counts.append(pairs_df.where("cell = left").count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_cell_pairs", spy_cell_pairs)
    docs_df = make_documents_df(spark, rows)
    config = SimilarityConfig(1, 0.82, cell_shingles=200)
    assert_same_rows(
        find_jaccard_components(docs_df, config, count_links=False), expected
    )
    num_cells = sum(map(len, word_sets)) / config.cell_shingles
    assert (
        len(verified_counts) == 2 and sum(verified_counts) < num_cells * num_cells / 2
    )

    verified_counts.clear()
    single_group_df = find_jaccard_components(
        make_documents_df(spark, rows[:190]), config, count_links=False
    )
    assert_same_rows(single_group_df, expected[:190])
    assert sum(verified_counts) < 4 * num_cells / 2


def test_template_variants_link_directly_or_only_through_third_set(spark):
    def make_variants(template, num_unique_words, count):
        return [
            f"{template} {' '.join(f'{template[:3]}{i}.{j}' for j in range(num_unique_words))}"
            for i in range(count)
        ]

    direct_template, transitive_template, unlinked_template = (
        " ".join(f"{letter}{i}" for i in range(20)) for letter in "abc"
    )
    texts = (
        make_variants(direct_template, 2, 400)
        + make_variants(direct_template, 2, 5)
        + make_variants(transitive_template, 4, 30)
        + make_variants(unlinked_template, 4, 9)
    )
    rows = list(enumerate([*texts, transitive_template]))
    assert_same_rows(
        find_jaccard_components(
            make_documents_df(spark, rows), SimilarityConfig(1, 0.8)
        ),
        brute_force_jaccard_join(rows, 1, 80),
    )


def test_drop_near_duplicates_keeps_first_full_row_per_component(spark):
    original = generate_prose(1, 200)
    expected = [
        (1, replace_words(original, 9)),
        (1, generate_prose(2, 200)),
        (4, None),
        (5, ""),
        (None, "no id"),
    ]
    rows = [*expected, expected[0], (2, original), (None, original)]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(deduplicated_df, [(*row, *COLLIDING_COLUMNS) for row in expected])


def test_empty_input(spark):
    assert find_jaccard_components(make_documents_df(spark, [])).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        near_copy_groups(spark, medium_dir),
        corpus_sql_rows(NEAR_COPY_GROUPS_SQL, medium_dir),
    )
