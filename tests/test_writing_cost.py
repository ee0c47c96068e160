"""Tests that decoding, storage and rejection message formatting avoid unnecessary per-record overhead."""

import random
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import array, col, concat, count, lit, to_json

from fleetledger.functions.flat_json import read_flat_objects
from fleetledger.functions.json_text import quote
from fleetledger.functions.messages import rejection_message
from fleetledger.sources.validation import check_requests, parse_once
from tests.samples import Record, create_log_df


def test_decoded_records_are_stored_without_dictionary_encoding(spark):
    validated_df = spark.range(1_000).selectExpr(
        "id AS seq", "'{}' AS payload", "IF(id < 9, 'bad_time', NULL) AS reason"
    )
    stored_df = parse_once(validated_df.withColumn("car_key", lit("car")))
    assert stored_df.agg(count("*"), count("reason"), count("payload")).first() == (
        1_000,
        9,
        9,
    )
    for file in stored_df.inputFiles():
        row_group = pq.read_metadata(urlparse(file).path).row_group(0)
        assert not any(
            row_group.column(index).has_dictionary_page
            for index in range(row_group.num_columns)
        )


def test_bulk_parser_accepts_only_flat_objects():
    # Synthetic payloads, some of them deliberately malformed.
    unsupported_payloads = [
        None,
        "",
        '{"a":1}',
        '{"a":"x","a":"y"}',
        '{"\\u0061":"x"}',
        '{"a":"\\ud83d"}',
        '{"a":"x"}\n',
        '{"a":"x"',
    ]
    payloads = pa.array(
        ['{"b":"y", "a": "\\"\\u00e9"}', *unsupported_payloads, '{"a":null}']
    )
    assert read_flat_objects(payloads, ["a"]).to_pylist() == [
        {"a": '"é'},
        *[None] * len(unsupported_payloads),
        {"a": None},
    ]
    assert read_flat_objects(payloads[1:3], ["a"]).to_pylist() == [None, None]
    assert read_flat_objects(
        pa.array([b'{"a":"\xed\xa0\x80"}']).view(pa.string()), ["a"]
    ).to_pylist() == [None]


def test_bulk_request_decoding_matches_per_row_decoding(spark, awkward):
    # Fuzz the decoder with synthetic payloads corrupted by random edits.
    base_payload = r'{"carModel":"V\"é}🙂","dateTime":"2024-01-01T10:00:00", "userName":null,"requiredAction":"\\\/"}'
    mutations = [
        *'{}[]",:\\ \n\x0c\x7f﻿0.-eu',
        "",
        r"\u0000",
        r"\ud83d",
        r"￿",
        '"userName":"b",',
        '"n":1.50,',
    ]
    rng = random.Random(5)
    records = list(awkward["car_requests"])
    for seq in range(20_000):
        chars = list(base_payload)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(mutations)
        records.append(Record(seq, "car", "".join(chars)))
    log_df = create_log_df(spark, records)
    assert (
        check_requests(log_df, in_bulk=True).collect()
        == check_requests(log_df).collect()
    )


def test_rejection_message_plan_serializes_each_value_once(spark, capsys):
    columns = ["outcome", "user_name", "request_model", "renter_name"]
    spark.createDataFrame([("RESERVED", "ana", "Van", "ana")], columns).select(
        rejection_message().alias("m")
    ).explain()
    assert capsys.readouterr().out.count("StructsToJson") == 3


def test_quote_matches_to_json_escaping(spark):
    code_points = [*range(0x300), 0x2028, 0x2029, 0xFEFF, 0xFFFF, 0x1F642]
    text_df = spark.createDataFrame(
        [(f"a{chr(code_point)}",) for code_point in code_points], "text string"
    )
    json_array = concat(lit("["), quote(col("text")), lit("]"))
    assert text_df.where(json_array == to_json(array("text"))).count() == len(
        code_points
    )
    assert text_df.select(quote(lit(3))).first() == ("3",)
