"""Tests for the JSON, timestamp and rejection message column expressions."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, sort_array, struct

from fleetledger.functions import json_text, times
from fleetledger.functions.messages import MESSAGE_TEMPLATES, rejection_message
from fleetledger.sources.archives import parse_rejections
from tests.samples import (
    START,
    Record,
    compact_json,
    create_log_df,
    format_rejection_message,
)

# Synthetic names that are hard to escape or to distinguish from the surrounding message template.
EDGE_CASE_NAMES = [
    None,
    "",
    "null",
    '"',
    "\\",
    "a\tb\r\n\x00\x1f\x7f",
    "é/\u2028🙂",
    "%s",
    "[]",
]
EDGE_CASE_NAMES += ['" already reserved this car "']


def evaluate_expression(spark, values, expression, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(col("value"))).collect()]


def assert_maps(spark, expected, expression):
    assert (
        dict(zip(expected, evaluate_expression(spark, expected, expression)))
        == expected
    )


def test_is_json_requires_single_strict_value(spark):
    valid = [
        "{}",
        " [1, {}] \n",
        "null",
        "7",
        '"text"',
        '{"a":1,"a":2}',
        json.dumps({"long": "x\\" * 100_000}),
    ]
    # Synthetic, deliberately malformed inputs.
    invalid = [
        None,
        "",
        " ",
        "{'a':1}",
        '{"a":1',
        '{"a":1}x',
        "{}{}",
        "{},{}",
        "{}]",
        "1,2]",
        "[1,]",
        "NaN",
        "01",
        '"\t"',
    ]
    assert_maps(
        spark,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
        json_text.is_json,
    )


def test_is_object_requires_single_complete_object(spark):
    expected = {
        "{}": True,
        '{"a":"}"} ': True,
        '{"a":{}}': True,
        "{}}": False,
        "{} x": False,
        "[{}]": False,
        "": False,
    }
    assert_maps(
        spark,
        expected,
        lambda text: json_text.is_object(text, json_text.read_fields(text, ["a"])),
    )


def test_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    # Generate synthetic corrupted payloads by applying random edits to valid JSON.
    rng = random.Random(4)
    valid_payload = r'{"a":"x\"\u00e9}","b":[1,-2.5e3,null],"c":{"a":true},"a":0}'
    payloads = set()
    while len(payloads) < 3_000:
        chars = list(rng.choice([valid_payload, '{"a":"x"}']))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 2)] = rng.choice(
                [*'{}[]",:\\ \n\x0c0.-+e/', ""]
            )
        payloads.add("".join(chars))

    def validate_with_python(text):
        try:
            value = json.loads(text)
        except ValueError:
            return False, False, None
        return (
            (True, True, sorted(value))
            if isinstance(value, dict)
            else (True, False, None)
        )

    def validate_with_spark(text):
        field_names = json_text.get_member_types(
            json_text.read_members(json_text.blank_strings(text))
        )["field_name"]
        is_object = json_text.is_object(text, json_text.read_fields(text, ["a"]))
        return struct(json_text.is_json(text), is_object, sort_array(field_names))

    assert_maps(
        spark,
        {text: validate_with_python(text) for text in payloads},
        validate_with_spark,
    )


def test_read_fields_returns_strings(spark):
    expected = {
        '{"a":"\\u00e9 "}': "é ",
        '{"a":7}': "7",
        '{"a": {"z": [1, true], "b": null}}': '{"z":[1,true],"b":null}',
        '{"a":"first","a":"last"}': "last",
        '{"a":"first","a":null}': None,
        '{"A":"x","b":{"a":"x"}}': None,
    }
    assert_maps(spark, expected, lambda text: json_text.read_fields(text, ["a"])["a"])


def test_read_fields_preserves_number_formatting(spark):
    numbers = [
        "12345678.5",
        "1.50",
        "1e400",
        "-0",
        "-0.0E+07",
        "12345678901234567890.1",
        "12345678901234567890.2",
    ]
    expected = {f'{{"b":"x\\"1.0", "a" : {number} }}': number for number in numbers} | {
        '{"a": [1.50, "2.50", {"k:1.0": -1E2}, true, false, null]}': '[1.50,"2.50",{"k:1.0":-1E2},true,false,null]',
        '{"a":"\\"[1.50\\u00e9","b":2.0}': '"[1.50é',
        '{"a":1.50,"a":null}': None,
    }
    assert_maps(spark, expected, lambda text: json_text.read_fields(text, ["a"])["a"])
    # Only the first input is a valid JSON object; the rest are deliberately not.
    expected_is_object = {
        '{"a":1.5}': True,
        '{"a":1.}': False,
        '{"a":01.5}': False,
        '{"a":1.5} x': False,
        "[1.5]": False,
    }
    assert_maps(
        spark,
        expected_is_object,
        lambda text: json_text.is_object(text, json_text.read_fields(text, ["a"])),
    )


def test_read_boolean_accepts_only_json_booleans(spark):
    expected = {
        '{"a":true}': True,
        '{"a":false,"b":"\\u00e9"}': False,
        '{"a":"false","a":true}': True,
        '{"a":"true"}': None,
        '{"a":"\\u0074rue"}': None,
        '{"a":1}': None,
    }
    assert_maps(
        spark,
        expected,
        lambda text: json_text.read_boolean(
            text, json_text.read_fields(text, ["a"]), "a"
        ),
    )


def test_quoting_escapes_only_what_json_requires(spark):
    expected = {
        None: "null",
        "": '""',
        '[/é🙂"\\]': '"[/é🙂\\"\\\\]"',
        "\b\t\n\f\r\x1f\x7f": '"\\b\\t\\n\\f\\r\\u001F\x7f"',
    }
    assert_maps(spark, expected, json_text.quote)


def test_parse_wire_time_requires_exact_format_and_valid_timestamp(spark):
    valid = [
        "2024-02-29T23:59:59",
        "2024-03-10T02:30:00",
        "1500-01-01T00:00:00",
        "9999-12-31T23:59:59",
    ]
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "0000-01-01T00:00:00",
        "2024-01-01",
    ]
    invalid += [f"2024-01-01T00:00:00{suffix}" for suffix in ("Z", ".0", " ", "\n")] + [
        "2024-01-01 00:00:00",
        "2024-1-1T0:0:0",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, expected, times.parse_wire_time)


def test_time_normalization_fixes_only_separator_fraction_and_utc_suffix(spark):
    normalized = "2024-01-01T10:00:00"
    expected = dict.fromkeys(
        ["2024-01-01 10:00:00", f"{normalized}Z", "2024-01-01 10:00:00.25Z"], normalized
    )
    expected |= {
        f"{normalized}ZZ": f"{normalized}Z",
        f"{normalized}Z.5": f"{normalized}Z",
        f"{normalized}.": f"{normalized}.",
        f"{normalized}.1.2": f"{normalized}.1",
    }
    assert_maps(spark, expected, times.tidy_wire_time)


def test_time_arithmetic_ignores_session_time_zone(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    timestamps = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23, 59, 59, 500)]

    def evaluate(expression):
        return evaluate_expression(spark, timestamps, expression, "timestamp_ntz")

    assert evaluate(lambda ts: times.from_instant(times.to_instant(ts))) == timestamps
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        evaluate(lambda ts: times.floor_time(ts, timedelta(hours=1))) == expected_hours
    )
    expected_seconds = [(ts - START) // timedelta(seconds=1) for ts in timestamps]
    assert (
        evaluate(lambda ts: times.seconds_between(times.time_literal(START), ts))
        == expected_seconds
    )


def test_rejection_messages_round_trip(spark):
    names = [*EDGE_CASE_NAMES, '\\"' * 20_000]
    rows = [
        (outcome, name, names[i - 1], names[i - 2])
        for outcome in MESSAGE_TEMPLATES
        for i, name in enumerate(names)
    ]
    decisions_df = spark.createDataFrame(
        rows, ["outcome", "user_name", "request_model", "renter_name"]
    )
    published_df = decisions_df.select(
        json_text.build_json_object(message=rejection_message()).alias("payload")
    )
    expected = [
        (*row[:3], row[3] if row[0].endswith("BY_OTHER") else None, None)
        for row in rows
    ]
    assert parse_rejections(published_df).collect() == expected


def test_unrecognized_messages_are_marked_unparsed(spark):
    valid_message = format_rejection_message("ALREADY_YOURS", "ana", "Van")
    # Synthetic, deliberately malformed messages.
    messages = [
        f"{valid_message} ",
        f"{valid_message}\n",
        valid_message.lower(),
        None,
        7,
        MESSAGE_TEMPLATES["ALREADY_YOURS"],
    ]
    messages += [
        valid_message.replace('"ana"', value)
        for value in ("ana", "7", '"\\q"', '"a""b"', "%s")
    ]
    records = [
        Record(seq, "car", compact_json(message=message, dateTime=START))
        for seq, message in enumerate(messages)
    ]
    parsed_df = parse_rejections(create_log_df(spark, records)).drop(
        "seq", "car_key", "logged_at"
    )
    assert parsed_df.collect() == [("UNPARSED", None, None, None, START)] * len(records)
