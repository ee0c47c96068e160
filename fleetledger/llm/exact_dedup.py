"""Exact deduplication using radix (Patricia) tries.

Texts are partitioned by length and content hash. Each partition inserts the full text bytes into
a radix trie whose terminal nodes store the smallest document ID. The hash is only used for
partitioning; the trie determines equality. Duplicates are also combined map-side, so a very frequent
text is shuffled about once per task. Rows are then joined to their duplicate group on the text's SHA-256.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, islice
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
)

from fleetledger.llm.arrays import iter_chunks
from fleetledger.llm.frames import (
    KEY_FIELD,
    doc_id,
    document_key,
    filter_kept_documents,
    step,
    sanitize_text,
)
from fleetledger.llm.radix_trie import (
    HASH_BYTES,
    RadixTrie,
    Terminal,
    from_batch,
    merge_duplicate_keys,
    to_batch,
)
from fleetledger.sources.folders import TempFolder
from fleetledger.sources.workspace import checkpoint_root, short_lived_steps

KeepPolicy = Literal["smallest", "largest"]

MAX_TRIE_BYTES = 64 << 20
_GROUPS_PER_BATCH = 10_000


def find_exact_duplicates(
    docs_df: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Assign each row to a group of texts that are identical after ASCII lowercasing.

    Returns ``doc_id``, ``keep_id`` (the group's smallest or largest ID), ``group_size``, ``kept``
    and ``text_sha256`` (of the lowercased text). Null and empty texts form a single group.
    Exactly one row per group is kept, even if its ID is duplicated. A null ID is kept only if the
    group has no non-null ID. ``trie_bytes`` limits trie memory per task and does not affect the result.
    """
    return _flag_duplicates(docs_df, keep, trie_bytes).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all input columns."""
    with short_lived_steps():
        return filter_kept_documents(
            docs_df, _flag_duplicates(docs_df, keep, trie_bytes)
        )


def _flag_duplicates(
    docs_df: DataFrame, keep: KeepPolicy, trie_bytes: int
) -> DataFrame:
    canonical_df = _select_canonical_docs(docs_df, keep, trie_bytes)
    hashed_df = docs_df.select(document_key(), sanitize_text()).mapInArrow(
        _hash_texts, f"{KEY_FIELD}, text_sha256 string"
    )
    numbered_df = step(hashed_df.withColumn("row", monotonically_increasing_id()))
    # Use the row number to break ties between rows with the same text and ID.
    first_rows_df = numbered_df.groupBy(
        "text_sha256", struct("key.doc_id").alias("owner")
    ).agg(F.min("row").alias("stays"))
    groups_df = step(canonical_df.join(first_rows_df, ["text_sha256", "owner"]))
    return numbered_df.join(groups_df, "text_sha256").withColumns(
        {"keep_id": col("owner.doc_id"), "kept": col("row") == col("stays")}
    )


def _select_canonical_docs(
    docs_df: DataFrame, keep: KeepPolicy, trie_bytes: int
) -> DataFrame:
    """Return the canonical document (``owner``) and ``group_size`` for each distinct text."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Flipping all bits reverses the ID order without overflow, and flipping again restores the ID.
    xor_mask = lit(-1 if keep == "largest" else 0).cast("long")
    combined_df = docs_df.select(
        doc_id().bitwiseXOR(xor_mask).alias("identifier"), sanitize_text()
    ).mapInArrow(
        partial(_combine_map_side, trie_bytes=trie_bytes),
        "content binary, smallest long, copies long",
    )
    partitioned_df = combined_df.repartition(
        length("content"), substring("content", 1, HASH_BYTES)
    )
    spill_dir = TempFolder(
        docs_df.sparkSession, checkpoint_root(docs_df.sparkSession), "subtrees"
    )
    groups_df = partitioned_df.mapInArrow(
        partial(_merge_partition, trie_bytes=trie_bytes, spill_uri=spill_dir.uri),
        "text_sha256 string, smallest long, group_size long",
    )
    canonical_doc = struct(col("smallest").bitwiseXOR(xor_mask).alias("doc_id"))
    try:
        return step(
            groups_df.select("text_sha256", canonical_doc.alias("owner"), "group_size")
        )
    finally:
        spill_dir.remove()


def _normalize_texts(chunk: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(chunk["text"]).cast(pa.binary()).to_pylist()


def _hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        digests = [sha256(text).hexdigest() for text in _normalize_texts(chunk)]
        yield pa.record_batch({"key": chunk["key"], "text_sha256": digests})


def _combine_map_side(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates within an input partition, flushing the largest subtrees to the shuffle when the trie is full."""
    trie = RadixTrie()
    for chunk in iter_chunks(batches):
        for identifier, text in zip(
            chunk["identifier"].to_pylist(), _normalize_texts(chunk)
        ):
            trie.insert(Terminal(xxhash.xxh3_64_digest(text) + text, identifier, 1))
        while trie.total_bytes > trie_bytes:
            [(edge, _)] = trie.subtree_bytes.most_common(1)
            yield to_batch(trie.pop(edge))
    for edge in list(trie.subtree_bytes):
        yield to_batch(trie.pop(edge))


def _merge_partition(
    batches: Iterable[pa.RecordBatch], trie_bytes: int, spill_uri: str
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(map(from_batch, iter_chunks(batches, "content")))
    groups = (
        (
            sha256(terminal.content[HASH_BYTES:]).hexdigest(),
            terminal.smallest,
            terminal.copies,
        )
        for terminal in merge_duplicate_keys(entries, trie_bytes, spill_uri)
    )
    while rows := list(islice(groups, _GROUPS_PER_BATCH)):
        digests, min_ids, group_sizes = zip(*rows)
        yield pa.record_batch(
            {
                "text_sha256": digests,
                "smallest": pa.array(min_ids, "int64"),
                "group_size": group_sizes,
            }
        )
