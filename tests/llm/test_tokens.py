"""Tests for the word lookup table, the decoder and the token files against the reference tokenizer run on full texts."""

import random
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import bpe
from fleetledger.llm.queries import token_file_index, token_round_trip
from fleetledger.llm.token_files import read_token_files, write_token_files
from fleetledger.llm.tokenizer import (
    TextEncoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from fleetledger.session import session_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    corpus_sql_rows,
    with_colliding_columns,
)

FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0 \u180e \u3000aZéß日7٣.,!?:'<|\u0301🙂\U0001e4d0"
]
FRAGMENTS += ["'s", "'ll", "<|endoftext|>"]


def random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_encodes_edge_case_rows(spark, tokenizer, tokenizer_path, broadcast_words):
    rows = edge_case_documents() + list(enumerate(random_texts(1500), 100))
    encoded = bpe.encode(
        with_colliding_columns(make_documents_df(spark, rows)),
        tokenizer_path,
        broadcast_words,
    ).collect()
    assert all(row.packed_ids == pack_token_ids(row.ids) for row in encoded)
    expected = [
        (doc_id, pack_token_ids(encode_token_ids(tokenizer, text)))
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.packed_ids) for row in encoded], expected)


def test_decodes_arbitrary_ids(spark, tokenizer, tokenizer_path):
    rng = random.Random(1)
    id_lists = [
        [],
        [50256],
        [99_999, 11],
        *(rng.choices(range(400), k=12) for _ in range(200)),
    ]
    ids_df = spark.createDataFrame(
        pa.table(
            {"row": range(len(id_lists) + 2), "ids": [*id_lists, None, [None, 11]]}
        )
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, [], [11]]
    ]
    assert_same_rows(bpe.decode(ids_df, tokenizer_path), enumerate(expected))


def test_round_trip_query(spark, tokenizer, medium_dir):
    texts = corpus_sql_rows("SELECT doc_id, text FROM documents", medium_dir)
    encoded = [
        (doc_id, text, encode_token_ids(tokenizer, text)) for doc_id, text in texts
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(token_round_trip(spark, medium_dir), expected)


def test_word_cache_does_not_change_token_ids(spark, tokenizer, tokenizer_path):
    encoder = TextEncoder(spark, tokenizer_path, end_id=7)
    for texts in ([""], ["a"], ["", " "], random_texts(3000), random_texts(50)):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [[*encode_token_ids(tokenizer, text), 7] for text in texts]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_rejects_context_dependent_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_form_flat_array_ordered_by_doc_id(
    spark, tokenizer, tokenizer_path, tmp_path, end_id, id_type
):
    rows = edge_case_documents()
    output_dir = tmp_path / "a corpus"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_colliding_columns(make_documents_df(spark, rows)),
            str(output_dir),
            tokenizer_path,
            end_id,
        )
    shards = sorted((output_dir / "shards").glob("*.tokens"))
    flat_ids = np.concatenate([np.memmap(shard, id_type, "r") for shard in shards])
    # Simulate an orphaned file left by a failed task attempt.
    (output_dir / "shards" / "000000-lost.tokens").write_bytes(b"\xff" * 10)

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, pack_token_ids([*encode_token_ids(tokenizer, text), end_id]))
        for doc_id, text in rows
    ]
    assert len(shards) > 1
    assert_same_rows([(row.doc_id, row.packed_ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    assert b"".join(row.packed_ids for row in actual) == pack_token_ids(flat_ids)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows), str(output_dir), tokenizer_path
        )


def test_token_file_index_query(spark, tokenizer, small_dir):
    expected, start = [], 0
    for doc_id, text in corpus_sql_rows(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", small_dir
    ):
        ids = [*encode_token_ids(tokenizer, text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(token_file_index(spark, small_dir), expected)


def test_empty_input(spark, tokenizer_path, tmp_path):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer_path), tokenizer_path
        ).count()
        == 0
    )
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer_path)
    assert read_token_files(spark, str(tmp_path)).count() == 0
