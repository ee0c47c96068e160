"""Write web archives as WACZ packages (ZIP files) and read them without extraction.

A package contains WARC files as *stored* (uncompressed) members under ``archive/``, with each record
gzipped individually, and CDXJ indexes under ``indexes/``. The reader parses the ZIP central
directories, loads the indexes into a DataFrame of byte ranges, and fetches only the ranges that pass
the caller's filters.

Each task attempt writes packages under unique names, and only the attempts that Spark commits are
recorded in the folder's Parquet ``manifest``.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.arrays import iter_chunk_ranges, iter_chunks
from fleetledger.llm.frames import join_sparse, step, sanitize_text, write_table
from fleetledger.llm.warc_records import (
    GZIP_BITS,
    format_record,
    parse_record,
    build_record_headers,
)
from fleetledger.llm.zip_directory import (
    STORED,
    get_data_offset,
    read_directory,
    read_member,
)
from fleetledger.sources.folders import Folder
from fleetledger.sources.workspace import short_lived_steps

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ENTRIES_PER_BATCH = 10_000
_INDEX_SCHEMA = pa.schema(
    dict(
        package="string",
        offset="int64",
        length="int64",
        url="string",
        timestamp="string",
        mime="string",
    )
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_id": "string",
        "record_type": "string",
        "refers_to": "int64",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "payload": "binary",
    }
)


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_package: int = 100_000,
) -> None:
    """Write a new archive to ``folder`` with one record per row and the UTF-8 encoded HTML as payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest
    ``page_id`` become responses and the rest become revisits. A row with a null ID revisits a
    duplicate that has an ID, if one exists. Null HTML becomes an empty payload. URLs are
    percent-encoded as needed, and a null or empty URL becomes ``about:blank``.
    """
    target = Folder(pages_df.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    (target / "packages").create()
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    payloads_df = payloads_df.withColumn("key", sha2("payload", 256))
    canonical_page = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "url"))
    ).alias("original")
    groups_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(canonical_page, count("*").alias("rows"))
    )
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    write_partition = partial(
        _write_partition,
        uri=(target / "packages").uri,
        captured_at=(captured_at or datetime.now()).astimezone(UTC),
        records_per_package=records_per_package,
    )
    with short_lived_steps():
        records_df = join_sparse(
            payloads_df, step(groups_df.where(col("rows") > 1)), "left"
        )
        records_df = records_df.select(
            "page_id", "url", "payload", original.alias("original")
        )
        write_table(
            records_df.mapInArrow(write_partition, "name string, n_records long"),
            (target / "manifest").path,
        )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI of each ``package`` committed by :func:`write_packages`, roughly one per partition."""
    source = Folder(spark, folder)
    manifest_df = spark.read.parquet((source / "manifest").path)
    uri = concat(lit(f"{(source / 'packages').uri}/"), "name")
    return manifest_df.select(uri.alias("package")).repartition(
        max(manifest_df.count(), 1)
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Read the index entries of each ``package`` URI, with ``offset`` and ``length`` as a byte range in that file.

    Entries also include ``url``, ``timestamp`` and ``mime`` for filtering.
    """
    return packages_df.select("package").mapInArrow(
        _read_indexes, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the WARC record for each entry returned by :func:`read_index`.

    For a response, ``payload_bytes`` and ``payload_digest`` are computed from its ``payload``.
    A revisit has no payload, so both come from its headers, and ``refers_to`` is the ``page_id`` of
    the original response. A corrupt record fails the job with an error naming the package and offset.
    """
    ranges_df = index_df.select("package", "offset", "length").sortWithinPartitions(
        "package", "offset"
    )
    return ranges_df.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    captured_at: datetime,
    records_per_package: int,
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
    )
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        fs, path = FileSystem.from_uri(f"{uri}/{name}")
        with fs.open_output_stream(path, buffer_size=1 << 20) as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            n_records = _write_package(
                package,
                chain([first_page], islice(pages, records_per_package - 1)),
                captured_at,
            )
        yield pa.record_batch({"name": [name], "n_records": [n_records]})


def _write_package(
    package: zipfile.ZipFile, pages: Iterable[dict], captured_at: datetime
) -> int:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    warc_size = 0
    checksum = hashlib.sha256()
    filename = posixpath.basename(_WARC_MEMBER)
    with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
        for page in pages:
            headers = build_record_headers(page, date)
            record = zlib.compress(
                format_record(headers, page["payload"]), 1, GZIP_BITS
            )
            member.write(record)
            checksum.update(record)
            url, mime = headers["WARC-Target-URI"], (
                "warc/revisit" if page["original"] else "text/html"
            )
            entry = {
                "url": url,
                "mime": mime,
                "status": 200,
                "digest": headers["WARC-Payload-Digest"],
            }
            entry |= {"offset": warc_size, "length": len(record), "filename": filename}
            index_lines.append(f"{_to_surt_key(url)} {timestamp} {json.dumps(entry)}\n")
            warc_size += len(record)
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, 1)
    members = [
        (_WARC_MEMBER, warc_size, checksum),
        (_INDEX_MEMBER, len(index), hashlib.sha256(index)),
    ]
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": length,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for path, length, digest in members
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT key that indexes are sorted by, with the host reversed: ``org,example)/page``."""
    host, _, path = url.lower().split("//", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path.partition('#')[0]}"


def _read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["package"].to_pylist() for batch in batches):
        with _open_input_file(uri) as file:
            entries = _iter_index_entries(file, uri)
            while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _iter_index_entries(file: pa.NativeFile, uri: str) -> Iterator[dict]:
    members = read_directory(file)
    warc_ranges = {
        member.name.removeprefix("archive/"): (
            get_data_offset(file, member),
            member.size,
        )
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for member in members
        if member.name.startswith("indexes/") and member.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise ValueError(f"{uri} has no index")
    for index in indexes:
        blocks = read_member(file, index)
        for line in _iter_lines(
            _gunzip(blocks) if index.name.endswith(".gz") else blocks
        ):
            if line.strip() and not line.startswith(b"!meta "):
                _, timestamp, entry_json = line.decode().split(" ", 2)
                entry = json.loads(entry_json)
                start, size = warc_ranges.get(entry["filename"], (0, 0))
                offset = int(entry["offset"])
                length = int(entry["length"])
                if not 0 <= offset < offset + length <= size:
                    raise ValueError(
                        f"{uri} has no stored member that holds the index entry {entry_json}"
                    )
                yield entry | {
                    "package": uri,
                    "offset": start + offset,
                    "length": length,
                    "timestamp": timestamp,
                }


def _gunzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(GZIP_BITS)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_BITS)


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, entries in groupby(
            zip(*batch.to_pydict().values()), key=lambda entry: entry[0]
        ):
            offsets, lengths = np.array([entry[1:] for entry in entries]).T
            with _open_input_file(uri) as file:
                for start, stop in iter_chunk_ranges(lengths):
                    records = _fetch_records(
                        file, uri, offsets[start:stop], lengths[start:stop]
                    )
                    yield pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)


def _fetch_records(
    file: pa.NativeFile, uri: str, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[dict]:
    """Parse the records at ascending byte ranges, coalescing adjacent ranges into a single read."""
    ends = offsets + lengths
    for start, stop in pairwise(
        [0, *np.flatnonzero(offsets[1:] != ends[:-1]) + 1, len(offsets)]
    ):
        base_offset = offsets[start]
        data = file.read_at(ends[stop - 1] - base_offset, base_offset)
        for offset, end in zip(offsets[start:stop], ends[start:stop]):
            try:
                yield parse_record(data[offset - base_offset : end - base_offset])
            except (KeyError, ValueError, zlib.error) as exc:
                raise ValueError(
                    f"damaged record at byte {offset} of {uri}: {exc}"
                ) from exc


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
