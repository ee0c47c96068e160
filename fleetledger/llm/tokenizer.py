"""Load byte-level BPE tokenizers from the ``tokenizers`` library and apply them in Spark tasks.

These tokenizers never merge across word boundaries, so the token IDs of a text are the concatenated
IDs of its words. IDs are *packed* into binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetledger.llm.arrays import (
    EncodedWords,
    sizes_to_offsets,
    concatenate_parts,
    build_binary_array,
    flatten_binary_array,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 4096
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 32


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Reject it unless it encodes words independently."""
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_on_word_boundaries = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
    )
    has_context_dependent_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,]", token["content"])
        for token in config.get("added_tokens", [])
    )
    if has_context_dependent_tokens or not splits_on_word_boundaries:
        raise ValueError(
            f"{path} is not a byte-level tokenizer that encodes each word on its own"
        )
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_for_tokenizer(texts: pa.Array) -> EncodedWords:
    """Losslessly split texts into dictionary-encoded binary words at guaranteed token boundaries.

    Splits occur before a space or newline that follows visible ASCII, before a space that precedes
    visible ASCII or a character in U+00C0 to U+07FF, and between an ASCII letter and a period or comma.
    """
    data, text_offsets = flatten_binary_array(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    lowercased = data[:-1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & (
        is_visible[1:] | ((data[1:] >= 0xC3) & (data[1:] <= 0xDF))
    )
    is_boundary[1:-1] |= (
        (lowercased >= ord("a"))
        & (lowercased <= ord("z"))
        & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = build_binary_array(data, word_offsets).dictionary_encode()
    return EncodedWords(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(word_offsets, text_offsets),
    )


def encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    """Return the packed token IDs of each word."""
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_chunks = [np.empty(0, ID_TYPE)]
    token_counts = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            words[start : start + _WORDS_PER_CALL], add_special_tokens=False
        )
        ids_per_word = [encoding.ids for encoding in encodings]
        id_chunks.append(np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE))
        token_counts.extend(map(len, ids_per_word))
    return build_binary_array(np.concatenate(id_chunks), sizes_to_offsets(token_counts))


class TextEncoder:
    """Encodes texts in Spark tasks, calling the tokenizer only for words missing from the worker's cache."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        tokenizer = load_tokenizer(tokenizer_path)
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        # Each Python worker reuses its copy of a broadcast across tasks, so the word cache persists too.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, with ``end_id`` after each text, and the offsets of the texts."""
        words = split_for_tokenizer(texts)
        packed_ids = self._look_up(words.distinct.to_numpy(zero_copy_only=False)).take(
            words.codes
        )
        ids, offsets = flatten_binary_array(concatenate_parts(packed_ids, words.bounds))
        offsets //= ID_TYPE.itemsize
        return np.insert(
            ids.view(ID_TYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _look_up(self, words: Sequence[bytes]) -> pa.Array:
        tokenizer, cache = self._shared.value
        packed_ids = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = encode_words(tokenizer, [words[i].decode() for i in miss_indices])
        for i, ids in zip(miss_indices, encoded.to_numpy(zero_copy_only=False)):
            packed_ids[i] = ids
        cacheable = (
            (words[i], packed_ids[i])
            for i in miss_indices
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES
        )
        cache.update(islice(cacheable, _MAX_CACHED_WORDS - len(cache)))
        return pa.array(packed_ids, pa.binary())
