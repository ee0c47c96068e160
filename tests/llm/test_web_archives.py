"""Tests for web archive round trips, and for ZIP directory parsing on files written by the standard library."""

import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest

from fleetledger.llm.queries import archived_pages
from fleetledger.llm.warc_records import (
    format_record,
    parse_record,
    build_record_headers,
)
from fleetledger.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from fleetledger.llm.zip_directory import read_directory, read_member
from tests.comparison import assert_same_rows
from tests.llm.corpus import pages, corpus_sql_rows, with_colliding_columns

# The URLs, and the payload that mimics a WARC record, are synthetic test data.
ROWS = [
    (5, "https://a.example/five", "<p>same</p>"),
    (3, "https://a.example/three", "<p>same</p>"),
    (3, "https://a.example/three", "<p>same</p>"),
    (None, "https://a.example/none", "<p>same</p>"),
    (None, None, "only without an id"),
    (
        7,
        "https://b.example/é x\r\nWARC-Type: revisit",
        "grüße\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (8, "", None),
    (9, None, ""),
    (10, "https://b.example/long", "long " * 700_000),
]


def expected_archive_rows(rows, revisit_from_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= revisit_from_bytes and original_id not in (
            None,
            page_id,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def make_warc_record(page_id, payload):
    page = {
        "page_id": page_id,
        "url": f"https://c.example/{page_id}",
        "payload": payload,
        "original": None,
    }
    return format_record(build_record_headers(page, "2024-01-01T00:00:00Z"), payload)


@pytest.mark.parametrize("revisit_from_bytes", [0, 11])
def test_edge_case_rows_round_trip(spark, tmp_path, revisit_from_bytes):
    write_packages(
        with_colliding_columns(pages(spark, ROWS)),
        str(tmp_path),
        revisit_from_bytes,
        records_per_package=2,
    )
    for package in (tmp_path / "packages").iterdir():
        assert zipfile.ZipFile(package).testzip() is None
    # Simulate an orphaned file left by a failed task attempt.
    (tmp_path / "packages" / "lost.wacz").write_bytes(b"PK")
    records_df = read_records(read_index(list_packages(spark, str(tmp_path))))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(
        records_df.select(columns), expected_archive_rows(ROWS, revisit_from_bytes)
    )


def test_reads_only_selected_byte_ranges_of_third_party_package(spark, tmp_path):
    # The second record is deliberately corrupted, so reading it would fail.
    members = {
        "a.warc": [
            make_warc_record(1, b"one"),
            b"garbage",
            make_warc_record(3, b"three"),
        ],
        "b.warc.gz": [gzip.compress(make_warc_record(4, b""))],
    }
    index_lines = []
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as package:
        for name, records in members.items():
            package.writestr(f"archive/{name}", b"".join(records))
            for i, record in enumerate(records):
                offset = str(sum(map(len, records[:i])))
                entry = {
                    "url": f"{name}/{i}",
                    "filename": name,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    gzip.compress(f"key 20240101000000 {json.dumps(entry)}\n".encode())
                )
        package.writestr("indexes/index.cdx.gz", b"".join(index_lines))
    index_df = read_index(
        spark.createDataFrame(
            pa.table({"package": [(tmp_path / "foreign.wacz").as_uri()]})
        )
    )
    records = read_records(index_df.where("url != 'a.warc/1'"))
    assert_same_rows(
        records.select("page_id", "payload"), [(1, b"one"), (3, b"three"), (4, b"")]
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_central_directory(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {"first": b"x" * 100, "empty": b"", "ünï/côde": bytes(range(256)) * 9000}
    with zipfile.ZipFile(tmp_path / "file.zip", "w") as package:
        package.comment = b"a comment with the signature PK\x05\x06 of an end record, and some more text"
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if i else zipfile.ZIP_STORED
            )
    assert (b"PK\x06\x06" in (tmp_path / "file.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "file.zip")) as file:
        assert {
            member.name: b"".join(read_member(file, member))
            for member in read_directory(file)
        } == contents


def test_rejects_corrupt_input():
    # All three inputs are deliberately corrupted.
    with pytest.raises(ValueError, match="no end record"):
        read_directory(pa.BufferReader(b"PK\x03\x04 cut off"))
    with pytest.raises(ValueError, match="digest"):
        parse_record(make_warc_record(1, b"payload").replace(b"payload", b"PAYLOAD"))
    with pytest.raises(ValueError, match="cut off"):
        parse_record(make_warc_record(1, b"payload")[:-8])


def test_empty_input(spark, tmp_path):
    write_packages(pages(spark, []), str(tmp_path))
    assert read_records(read_index(list_packages(spark, str(tmp_path)))).count() == 0


def test_query_matches_reference(spark, medium_dir):
    rows = corpus_sql_rows("SELECT page_id, url, html FROM pages", medium_dir)
    assert_same_rows(
        archived_pages(spark, medium_dir),
        [row[:5] for row in expected_archive_rows(rows)],
    )
