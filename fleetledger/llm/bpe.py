"""BPE encoding and decoding using joins against lookup tables.

Tasks split the texts into words, each distinct word in the corpus is tokenized once, and the token
ids are joined back to the word positions. A bounded table of frequent words is broadcast, which
also keeps hot keys out of the shuffle; the long tail uses a shuffle join. Decoding joins the token
ids to a broadcast table of vocabulary pieces.

Both broadcast joins probe whole Arrow arrays inside the tasks, because creating a Spark row per word
and token costs several times more than all the other work combined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    length,
    lit,
    log2,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.types import BinaryType, StructType

from fleetledger.llm.arrays import (
    EncodedWords,
    sizes_to_offsets,
    iter_chunk_ranges,
    iter_chunks,
    concatenate_parts,
    flatten_binary_array,
)
from fleetledger.llm.frames import (
    KEY_FIELD,
    document_key,
    lasting,
    limit_arrow_batch_size,
    step,
    sanitize_text,
)
from fleetledger.llm.tokenizer import (
    ID_TYPE,
    encode_words,
    load_tokenizer,
    split_for_tokenizer,
)
from fleetledger.sources.workspace import short_lived_steps

MAX_BROADCAST_WORDS = 500_000
_MAX_BROADCAST_WORD_BYTES = 32
_COUNT_MERGE_THRESHOLD = 400_000
_RARE_WORD_INDEX = 0
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` in the documents as bytes, with its ``count`` and ``packed_ids``."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    counts_df = docs.select(sanitize_text()).mapInArrow(
        _count_words, "word binary, count long"
    )
    counts_df = counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    schema = "word binary, count long, packed_ids binary"
    return counts_df.mapInArrow(
        partial(_encode_distinct_words, tokenizer=tokenizer), schema
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, token ``ids`` and their binary form, ``packed_ids``.

    No special tokens are added, but any that appear literally in the text get their ids. Null or empty
    text produces no tokens. Rows with a null or duplicate ``doc_id`` are encoded like any other.
    ``max_broadcast_words`` limits the broadcast part of the word table and does not affect the result.
    ``round_trip`` adds a ``decoded`` column, like :func:`decode` but without a second Python worker per task.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = docs.select(document_key(), sanitize_text())
    with short_lived_steps(), limit_arrow_batch_size(docs.sparkSession):
        words_df = step(build_word_table(docs, tokenizer_path))
        is_frequent = _is_among_most_frequent(words_df, max_broadcast_words)
        frequent_table = (
            words_df.where(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        frequent_words = sc.broadcast(frequent_table["word"].combine_chunks())
        extract_rare_words = partial(_extract_rare_words, frequent_words=frequent_words)
        positions_df = texts_df.mapInArrow(
            extract_rare_words, f"{KEY_FIELD}, position int, word binary"
        )
        matched_df = step(
            positions_df.join(words_df.where(~is_frequent), "word").select(
                "key", "position", "packed_ids"
            )
        )
        # A document's words are spread across partitions here, so map-side aggregation would not help.
        ordered_ids = sort_array(collect_set(struct("position", "packed_ids")))[
            "packed_ids"
        ]
        rare_ids_df = lasting(
            matched_df.repartition("key").groupBy("key").agg(ordered_ids.alias("rare"))
        )
    # Convert documents to word indices, which are smaller than the text, before joining the rare words' ids.
    indexed_df = texts_df.mapInArrow(
        partial(_index_words, frequent_words=frequent_words),
        f"{KEY_FIELD}, numbers binary",
    )
    assemble_token_ids = partial(
        _assemble_token_ids,
        frequent_ids=sc.broadcast(frequent_table["packed_ids"].combine_chunks()),
        pieces=sc.broadcast(build_piece_table(tokenizer_path)) if round_trip else None,
    )
    # A broadcast join would put both Python steps in one task, doubling the Python workers per executor.
    joined_df = indexed_df.join(rare_ids_df.hint("merge"), "key", "left").select(
        "key.doc_id", "numbers", "rare"
    )
    encoded_df = joined_df.mapInArrow(
        assemble_token_ids,
        "doc_id long, ids array<int>, packed_ids binary, decoded binary",
    )
    return (
        encoded_df.withColumn("decoded", _to_utf8_string("decoded"))
        if round_trip
        else encoded_df.drop("decoded")
    )


def build_piece_table(tokenizer_path: str) -> pa.RecordBatch:
    """Build a lookup table from each vocabulary ``id`` to the bytes of its ``piece``."""
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable_bytes)
    }
    vocabulary = load_tokenizer(tokenizer_path).get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    return pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces}
    )


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` array with its decoded ``text``, keeping the other columns.

    Special tokens are included, unknown and null ids are skipped, invalid UTF-8 becomes replacement
    characters, and a null array decodes to an empty string. An existing ``text`` column is overwritten.
    """
    pieces = rows.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer_path))
    passthrough_struct = struct("*").withField("text", lit("")).dropFields("ids")
    rows = rows.select(
        passthrough_struct.alias("row"), coalesce("ids", array()).alias("ids")
    )
    schema = StructType([rows.schema["row"]]).add("bytes", BinaryType())
    decoded_df = rows.mapInArrow(partial(_decode_rows, pieces=pieces), schema)
    return decoded_df.select(
        col("row").withField("text", _to_utf8_string("bytes")).alias("row")
    ).select("row.*")


def _to_utf8_string(column: str) -> Column:
    return make_valid_utf8(col(column).cast("string"))


def _is_among_most_frequent(words_df: DataFrame, limit: int) -> Column:
    """Build a filter for at most ``limit`` of the most frequent short words, using a histogram of up to 512 bins."""
    is_short = length("word") <= _MAX_BROADCAST_WORD_BYTES
    frequency_bin = floor(8 * log2("count"))
    for current_bin, word_count in sorted(
        words_df.where(is_short).groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= word_count
        if limit < 0:
            return is_short & (frequency_bin > current_bin)
    return is_short


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = []
    for chunk in iter_chunks(batches):
        words = split_for_tokenizer(chunk["text"])
        counts.append(
            pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
        )
        if sum(map(len, counts)) >= _COUNT_MERGE_THRESHOLD:
            yield from _sum_counts(counts)
            counts = []
    if counts:
        yield from _sum_counts(counts)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"}).to_batches()


def _encode_distinct_words(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word.decode() for word in batch["word"].to_numpy(zero_copy_only=False)]
        yield batch.append_column("packed_ids", encode_words(tokenizer.value, words))


def _lookup_word_indices(words: EncodedWords, frequent_words: Broadcast) -> np.ndarray:
    """Return each word's 1-based index in ``frequent_words``, or ``_RARE_WORD_INDEX`` if it is not found."""
    # Build the hash table from the chunk's words, so a worker retains only the bytes of the frequent words.
    codes = pc.index_in(frequent_words.value, words.distinct).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(codes >= 0)
    word_indices = np.full(len(words.distinct), _RARE_WORD_INDEX, np.int32)
    word_indices[codes[matched_indices]] = matched_indices + 1
    return word_indices[words.codes]


def _extract_rare_words(
    batches: Iterable[pa.RecordBatch], frequent_words: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_for_tokenizer(chunk["text"])
        rare_positions = np.flatnonzero(
            _lookup_word_indices(words, frequent_words) == _RARE_WORD_INDEX
        )
        doc_indices = np.searchsorted(words.bounds, rare_positions, "right") - 1
        doc_positions = (rare_positions - words.bounds[doc_indices]).astype(np.int32)
        rare_words = words.distinct.take(words.codes[rare_positions])
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices),
                "position": doc_positions,
                "word": rare_words,
            }
        )


def _index_words(
    batches: Iterable[pa.RecordBatch], frequent_words: Broadcast
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for chunk in iter_chunks(batches):
        words = split_for_tokenizer(chunk["text"])
        indices_per_doc = np.split(
            _lookup_word_indices(words, frequent_words), words.bounds[1:-1]
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "numbers": [compress(indices.tobytes()) for indices in indices_per_doc],
            }
        )


def _assemble_token_ids(
    batches: Iterable[pa.RecordBatch], frequent_ids: Broadcast, pieces: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        zstd_frames = batch["numbers"].to_pylist()
        sizes = np.array(list(map(zstandard.frame_content_size, zstd_frames)))
        # Estimate the output size at about two token ids per word.
        for start, stop in iter_chunk_ranges(2 * sizes):
            chunk = batch[start:stop]
            word_indices = np.frombuffer(
                b"".join(map(decompress, zstd_frames[start:stop])), np.int32
            )
            ids_per_word = frequent_ids.value.take(
                pa.array(word_indices - 1, mask=word_indices == _RARE_WORD_INDEX)
            )
            # Fill the unmatched positions with the rare words' ids, which are already in position order.
            ids_per_word = pc.replace_with_mask(
                ids_per_word, word_indices == _RARE_WORD_INDEX, chunk["rare"].flatten()
            )
            packed_ids = concatenate_parts(
                ids_per_word,
                sizes_to_offsets(sizes[start:stop]) // word_indices.itemsize,
            )
            data, byte_offsets = flatten_binary_array(packed_ids)
            ids = pa.ListArray.from_arrays(
                pa.array(byte_offsets // ID_TYPE.itemsize, pa.int32()), data.view("<i4")
            )
            decoded = (
                _join_pieces(ids, pieces.value)
                if pieces
                else pa.nulls(len(ids), pa.binary())
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "packed_ids": packed_ids,
                    "decoded": decoded,
                }
            )


def _decode_rows(
    batches: Iterable[pa.RecordBatch], pieces: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "ids"):
        yield pa.record_batch(
            {"row": chunk["row"], "bytes": _join_pieces(chunk["ids"], pieces.value)}
        )


def _join_pieces(ids: pa.ListArray, pieces: pa.RecordBatch) -> pa.Array:
    """Hash-join the token ids to the piece table and concatenate the pieces of each list."""
    matched_pieces = (
        pieces["piece"].take(pc.index_in(ids.flatten(), pieces["id"])).fill_null(b"")
    )
    return concatenate_parts(
        matched_pieces, sizes_to_offsets(ids.value_lengths().to_numpy())
    )
