"""Tests that each pipeline stage handles the defect injected for it and leaves clean documents unchanged."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetledger.llm.packing import assemble_sequences
from fleetledger.llm.queries import read_documents
from fleetledger.sources.exports import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    make_documents_df,
    replace_words,
    generate_prose,
    with_colliding_columns,
)

PASSAGE = " ".join(generate_prose(9, 60).split())
TEXTS = {
    1: generate_prose(1, 200),
    2: generate_prose(1, 200).replace("Lo", "lo"),
    3: generate_prose(3, 300),
    4: replace_words(generate_prose(3, 300), 100),
    5: f"{generate_prose(5, 80)}\n{PASSAGE}",
    6: f"{PASSAGE}\n{generate_prose(6, 80)}",
    7: f"Home | News | Sport\n{generate_prose(7, 90)}",
    8: "spam " * 100,
    9: None,
    10: " ".join(generate_prose(3, 300).split()[:64]),
}


def test_each_stage_consumes_previous_stage_output(
    spark, tokenizer, tmp_path, monkeypatch
):
    rows = [
        {"doc_id": doc_id, "text": text, "source": "made up", "n_chars": 0}
        for doc_id, text in TEXTS.items()
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[2]]), table_path(str(tmp_path), "documents")
    )
    stage_inputs = {}

    def with_input_capture(name, stage):
        def run_stage(spark, docs_df, sf_dir):
            assert docs_df.schema == read_documents(spark, sf_dir).schema
            stage_inputs[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
            return stage(spark, docs_df, sf_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [with_input_capture(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    pieces = packed_df.collect()

    assert {
        name: [row.doc_id for row in docs] for name, docs in stage_inputs.items()
    } == {
        "quality_rules": [1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10],
        "exact_dedup": [1, 2, 3, 3, 4, 5, 6, 7, 10],
        "ngram_jaccard_join": [2, 3, 4, 5, 6, 7, 10],
        "substring_dedup": [2, 3, 5, 6, 7, 10],
        "best_fit_packing": [2, 3, 5, 6, 7],
    }
    expected_texts = {
        2: TEXTS[2],
        3: TEXTS[3],
        5: TEXTS[5],
        6: generate_prose(6, 80),
        7: generate_prose(7, 90),
    }
    packing_input = [
        (row.text, row.n_chars) for row in stage_inputs["best_fit_packing"]
    ]
    assert packing_input == [(text, len(text)) for text in expected_texts.values()]
    expected_lengths = {
        doc_id: len(tokenizer.encode(text).ids) + 1
        for doc_id, text in expected_texts.items()
    }
    assert {piece.doc_id: piece.length for piece in pieces} == expected_lengths
    sequences = {
        row.sequence_id: np.frombuffer(row.packed_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert ids.tolist() == [*tokenizer.encode(expected_texts[piece.doc_id]).ids, 0]


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [3, 3, None]),
        ("exact_dedup", [2, 3, None]),
        ("ngram_jaccard_join", [1, 2, 3, None]),
        ("substring_dedup", [1, 2, 3, 3, None]),
        ("best_fit_packing", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, staying):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(3, 60)),
        (3, generate_prose(3, 60)),
        (None, generate_prose(4, 20_000)),
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "string(NULL) AS `a.b c`"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, docs_df.limit(0), "").count() == 0
    result_df = stage(spark, docs_df, "")
    if name == "best_fit_packing":
        assert_same_rows(result_df.where("piece = 0").select("doc_id"), zip(staying))
    else:
        assert_same_rows(
            result_df.drop("text"),
            [(doc_id, *COLLIDING_COLUMNS, None) for doc_id in staying],
        )
