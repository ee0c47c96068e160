"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

A corpus directory contains a Parquet ``manifest`` with one row per shard, and three files per shard:

``shards/NAME.tokens``
    The documents' concatenated token ids, as little-endian unsigned integers of ``id_bytes`` bytes.
``shards/NAME.offsets``
    Each document's starting token offset, followed by the final end offset, as unsigned 64-bit integers.
``shards/NAME.doc_ids``
    The document ids as signed 64-bit integers. The first ``unnamed`` documents have null ids.

A shard's ``token_base`` is the total token count of all preceding shards, so tasks can write
independently. Each task attempt uses a unique file name, and only attempts that Spark commits are
recorded in the manifest; orphaned files from other attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, xxhash64

from fleetledger.llm.arrays import iter_chunk_ranges, iter_chunks, build_binary_array
from fleetledger.llm.frames import doc_id, step, sanitize_text, write_table
from fleetledger.llm.tokenizer import ID_TYPE, TextEncoder
from fleetledger.sources.folders import Folder
from fleetledger.sources.workspace import short_lived_steps


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write a new corpus in ascending ``doc_id`` order.

    Null or empty text is encoded as just ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by text hash. Token ids use two bytes if the vocabulary fits.
    """
    spark = docs.sparkSession
    corpus_dir = Folder(spark, folder)
    if (corpus_dir / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    (corpus_dir / "shards").create()
    # The source partition id is a tiebreaker that lets the range partitioner split large groups of identical rows.
    sort_keys = [col("doc_id"), xxhash64("text"), col("origin")]
    df = docs.select(doc_id(), "text", spark_partition_id().alias("origin"))
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text())
    )
    write_partition = partial(
        _write_shard,
        encoder=TextEncoder(spark, tokenizer_path, end_id),
        uri=(corpus_dir / "shards").uri,
    )
    schema = "part long, name string, id_bytes long, n_docs long, unnamed long, n_tokens long"
    window_spec = Window.orderBy("part")
    with short_lived_steps():
        manifest_df = step(sorted_df.mapInArrow(write_partition, schema)).withColumns(
            {
                "shard": row_number().over(window_spec) - 1,
                "doc_base": F.sum("n_docs").over(window_spec) - col("n_docs"),
                "token_base": F.sum("n_tokens").over(window_spec) - col("n_tokens"),
            }
        )
        write_table(manifest_df.drop("part"), (corpus_dir / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``packed_ids``."""
    corpus_dir = Folder(spark, folder)
    manifest_df = spark.read.parquet((corpus_dir / "manifest").path)
    return manifest_df.repartitionById(max(manifest_df.count(), 1), "shard").mapInArrow(
        partial(_read_shards, uri=(corpus_dir / "shards").uri),
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, uri: str
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard_name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    n_docs = n_null_ids = n_tokens = 0
    fs, path = FileSystem.from_uri(f"{uri}/{shard_name}")
    with (
        fs.open_output_stream(f"{path}.tokens") as tokens_file,
        fs.open_output_stream(f"{path}.offsets") as offsets_file,
        fs.open_output_stream(f"{path}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            token_ids, chunk_offsets = encoder.encode(chunk["text"])
            tokens_file.write(token_ids.astype(f"<u{id_bytes}"))
            offsets_file.write((n_tokens + chunk_offsets[1:]).astype("<u8"))
            doc_ids_file.write(chunk["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs += len(chunk)
            n_null_ids += chunk["doc_id"].null_count
            n_tokens += len(token_ids)
    manifest_row = dict(
        part=partition_id,
        name=shard_name,
        id_bytes=id_bytes,
        n_docs=n_docs,
        unnamed=n_null_ids,
        n_tokens=n_tokens,
    )
    yield pa.RecordBatch.from_pylist([manifest_row])


def _read_shards(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard_uri = f"{uri}/{shard['name']}"
        id_bytes = shard["id_bytes"]
        with (
            _open_memory_mapped(f"{shard_uri}.tokens") as tokens_file,
            _open_memory_mapped(f"{shard_uri}.offsets") as offsets_file,
            _open_memory_mapped(f"{shard_uri}.doc_ids") as doc_ids_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
            doc_ids = np.frombuffer(doc_ids_file.read_buffer(), "<i8")
            if {len(offsets) - 1, len(doc_ids)} != {
                shard["n_docs"]
            } or tokens_file.size() != shard["n_tokens"] * id_bytes:
                raise ValueError(
                    f"the files of {shard_uri} do not have the sizes that the manifest gives"
                )
            for start, stop in iter_chunk_ranges(np.diff(offsets) * id_bytes):
                chunk_offsets = offsets[start : stop + 1]
                tokens_file.seek(chunk_offsets[0] * id_bytes)
                token_ids = np.frombuffer(
                    tokens_file.read_buffer(
                        (chunk_offsets[-1] - chunk_offsets[0]) * id_bytes
                    ),
                    f"<u{id_bytes}",
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids[start:stop],
                            mask=np.arange(start, stop) < shard["unnamed"],
                        ),
                        "start": shard["token_base"] + chunk_offsets[:-1],
                        "n_tokens": np.diff(chunk_offsets),
                        "packed_ids": build_binary_array(
                            token_ids.astype(ID_TYPE), chunk_offsets - chunk_offsets[0]
                        ),
                    }
                )


def _open_memory_mapped(uri: str) -> pa.NativeFile:
    """Memory-map a local or mounted file, falling back to range reads on remote filesystems."""
    fs, path = FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )
