"""Tests for the line rules on handwritten cases, and for the document metrics against a pure-Python reference."""

from collections import Counter

from fleetledger.llm.quality_rules import clean_documents, evaluate_documents
from fleetledger.llm.queries import quality_verdicts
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

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_for_edge_case_rows(spark):
    unique_words = [f"w{i}" for i in range(50)]
    rows = edge_case_documents() + [
        (30, "a b c a b c\n\n \na b c a b c\n \n<#*$%&|>"),
        (31, "a a a a"),
        (32, " ".join(unique_words[:49])),
        (33, " ".join(unique_words)),
        (34, " ".join(unique_words[:25] + ["z"] * 25)),
        (35, " ".join(unique_words[:25] + ["z"] * 26)),
    ]
    evaluated_df = evaluate_documents(
        with_colliding_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        evaluated_df.select(METRIC_COLUMNS), [expected_metrics(*row) for row in rows]
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    word_a, word_b, *_ = spark.sql(
        "SELECT collect_list(word) AS words FROM (SELECT md5(string(id)) AS word FROM range(300000)) "
        "GROUP BY hash(word, 'x', 'y') HAVING count(*) > 1"
    ).first()["words"]
    rows = [
        (1, f"{word_a} x y {word_b} x y"),
        (2, f"{word_a} x y {word_b} x y {word_a} x y"),
    ]
    assert_same_rows(
        evaluate_documents(make_documents_df(spark, rows)).select(
            "doc_id", "n_repeat_words"
        ),
        [(1, 0), (2, 6)],
    )


def test_reports_rule_violation_per_line(spark):
    expected_violations = {
        "A plain sentence ends here.": None,
        'She asked: "is this one too?"': None,
        "It costs $5 & is 10% off, which is fair.": None,
        "句子在这里结束。": None,
        "": None,
        "a line that never ends": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "words### between$$$ symbols.%%% Yes.": "punctuation",
        "Home | News | Sport | Weather.": "navigation",
        "Read more »": "navigation",
        "All rights reserved.": "boilerplate",
        "The terms of use " + "were argued over at length " * 8 + "in court.": None,
    }
    result = evaluate_documents(
        make_documents_df(spark, [(1, "\n".join(expected_violations))])
    ).first()
    assert dict(zip(expected_violations, result.line_faults)) == expected_violations


def test_cleaning_removes_bad_lines_and_drops_documents_that_lose_too_much_text(spark):
    clean_text = generate_prose(1, 80)
    text_at_threshold = f"{clean_text}\n{'x' * (len(clean_text) + 1)}"
    rows = [
        (1, clean_text),
        (2, f"Menu\n{clean_text}\nAll rights reserved."),
        (3, text_at_threshold),
        (4, text_at_threshold + "x"),
    ]
    cleaned_df = clean_documents(
        with_colliding_columns(
            make_documents_df(spark, [*rows, (5, None), (6, "Too short.")])
        )
    )
    assert_same_rows(
        cleaned_df, [(doc_id, clean_text, *COLLIDING_COLUMNS) for doc_id in (1, 2, 3)]
    )


def test_empty_input(spark):
    assert evaluate_documents(make_documents_df(spark, [])).count() == 0


def test_query_has_no_python_udf_or_shuffle_and_agrees_with_labels(spark, medium_dir):
    result_df = quality_verdicts(spark, medium_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    rows = result_df.collect()
    texts = corpus_sql_rows("SELECT doc_id, text FROM documents", medium_dir)
    assert_same_rows(
        [row[: len(METRIC_COLUMNS)] for row in rows],
        [expected_metrics(*row) for row in texts],
    )
    labels = dict(corpus_sql_rows("SELECT doc_id, quality FROM labels", medium_dir))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.93 * len(label_matches)
