"""Tests that sequence packing is lossless, contiguous and about as tight as sequential best-fit decreasing."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import packing
from fleetledger.llm.packing import assemble_sequences, pack_best_fit, split_into_pieces
from fleetledger.llm.queries import packed_pieces
from fleetledger.session import session_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    make_documents_df,
    edge_case_documents,
    with_colliding_columns,
)


def reference_bin_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def assert_tightly_packed(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.005 * reference_bin_count([piece.length for piece in pieces], capacity) + 1
    )


def test_edge_case_rows_are_split_packed_and_assembled(
    spark, tokenizer, tokenizer_path
):
    capacity = 64
    rows = edge_case_documents() + [(30, " a" * 63), (31, " a" * 64), (32, " a" * 127)]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        stops = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece_index, start, stop - start, ids[start:stop].tobytes())
            )

    packed_df = pack_best_fit(
        split_into_pieces(
            with_colliding_columns(make_documents_df(spark, rows)),
            tokenizer_path,
            capacity,
        ),
        capacity,
    )
    pieces = packed_df.collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert_tightly_packed(pieces, capacity)
    sequences = {
        row.sequence_id: row.packed_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id].startswith(piece.packed_ids, 4 * piece.offset)
        for piece in pieces
    )


def test_skewed_lengths_across_many_partitions(spark):
    rng = random.Random(3)
    lengths = [37] * 700 + [rng.randint(1, 100) for _ in range(1400)]
    pieces_df = with_colliding_columns(
        spark.createDataFrame(pa.table({"length": lengths, "offset": lengths}))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed = pack_best_fit(pieces_df, 100)
    assert packed.columns == ["length", "offset", *COLLIDING_COLUMNS, "sequence_id"]
    packed = packed.collect()
    assert sorted(piece.length for piece in packed) == sorted(lengths)
    assert_tightly_packed(packed, 100)


def test_token_ids_are_shuffled_once_and_never_sorted(spark, monkeypatch, capsys):
    plans = []

    def with_plan_capture(materialize):
        def wrapper(df):
            if "packed_ids" in df.schema.simpleString():
                df.explain()
                plans.append(capsys.readouterr().out)
            return materialize(df)

        return wrapper

    for name in ("step", "lasting"):
        monkeypatch.setattr(packing, name, with_plan_capture(getattr(packing, name)))
    pieces_df = spark.createDataFrame(
        pa.table({"length": [6, 4, 7], "packed_ids": [b"a", b"b", b"c"]})
    )
    assert_same_rows(
        pack_best_fit(pieces_df, 10),
        [(7, b"c", 0, 0), (6, b"a", 1, 0), (4, b"b", 1, 6)],
    )
    assert not any("Sort" in plan for plan in plans)
    assert ["Exchange" in plan for plan in plans] == [False, True]


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(spark.createDataFrame(pa.table({"length": [3, length]})), 10)


def test_empty_input(spark, tokenizer_path):
    assert (
        pack_best_fit(
            split_into_pieces(make_documents_df(spark, []), tokenizer_path)
        ).count()
        == 0
    )


def test_query_output_is_tightly_packed(spark, medium_dir):
    assert_tightly_packed(packed_pieces(spark, medium_dir).collect(), 2048)
