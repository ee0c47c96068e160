"""Tests for the quality classifier's held-out recall and its handling of edge-case rows and labels."""

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from fleetledger.llm.queries import quality_scores
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_prose,
    corpus_sql_rows,
    with_colliding_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 12, shard_documents=20, updates=600)


def make_labels_df(spark, rows):
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def sample_text(doc_id):
    """Return prose for odd IDs and junk for even IDs. Junk words are unique to a document, so only n-grams detect them."""
    text = generate_prose(doc_id, 60)
    return (
        text if doc_id % 2 else " ".join(f"{word}{doc_id}$$$" for word in text.split())
    )


def test_subword_features_generalize_to_unseen_words(spark):
    rows = edge_case_documents() + [
        (doc_id, sample_text(doc_id)) for doc_id in range(100, 200)
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 160)]
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (3, 0),
        (4, None),
        (5, 7),
        (12, 1),
        (20, 1),
        (20, 0),
        (21, 1),
        (999, 1),
    ]
    model = train_quality_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels), SMALL_TRAINING_CONFIG
    )
    retrained_model = train_quality_model(
        make_documents_df(spark, rows[::-1]),
        make_labels_df(spark, edge_case_labels + labels),
        SMALL_TRAINING_CONFIG,
    )
    assert all(np.array_equal(*arrays) for arrays in zip(model, retrained_model))

    scores = score_quality(docs_df, QualityModel.from_bytes(model.to_bytes())).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(round(dict(scores)[doc_id]) == doc_id % 2 for doc_id in range(160, 200))
    single_doc_score = (
        score_quality(make_documents_df(spark, [(0, sample_text(170))]), model)
        .first()
        .score
    )
    assert single_doc_score == pytest.approx(dict(scores)[170])


def test_model_trained_without_labels_scores_one_half(spark):
    model = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, []), SMALL_TRAINING_CONFIG
    )
    assert score_quality(make_documents_df(spark, []), model).count() == 0
    assert dict(
        score_quality(
            make_documents_df(spark, [(1, "text"), (2, None)]), model
        ).collect()
    ) == {1: 0.5, 2: 0.5}


def test_held_out_recall(spark, medium_dir):
    labels = dict(corpus_sql_rows("SELECT doc_id, quality FROM labels", medium_dir))
    held_out = [
        row
        for row in quality_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.7), (1, 0.95)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )
