"""Strict JSON parsing and compact serialization using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    format_string,
    from_json,
    lit,
    map_entries,
    md5,
    octet_length,
    regexp_replace,
    reverse,
    struct,
    substring_index,
    to_json,
    transform,
    typeof,
    when,
    xxhash64,
)

from fleetledger.functions.times import WIRE_TIME_FORMAT

# Possessive quantifiers keep the JVM's regex matcher from recursing on very long strings.
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
JSON_STRING = f'"{_STRING_BODY}"'
# Spark parses these numbers as doubles and reformats them. A false positive inside a string is harmless.
_LOSSY_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_NEXT_NUMBER = rf'\G((?:{JSON_STRING}|[^"\d-]++)*+)([\d.eE+-]++)'
_NEEDS_ESCAPE = r'["\\\x00-\x1f]'

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_array_items(items: Column) -> Column:
    """Parse comma-separated JSON values into a string array, or return null if any is malformed."""
    return from_json(
        concat(lit("["), items, lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )


def is_json(payload: Column) -> Column:
    """Check whether ``payload`` is exactly one strict JSON value of any type.

    Spark ignores anything after the first value, so the payload is parsed as an array item followed by
    a sentinel (its own hash). The sentinel is the second item only if there is no trailing content.
    """
    sentinel = xxhash64(payload).cast("string")
    items = parse_json_array_items(concat(payload, lit(","), sentinel))
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def read_fields(payload: Column, names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a struct of strings, valid only if :func:`is_object` is true.

    Missing and null fields are null. Other non-string values are returned as compact JSON with their
    original number formatting. For duplicate keys, the last value is used.
    """
    has_lossy_number = payload.rlike(_LOSSY_NUMBER) & is_json(payload)
    return _parse_fields(
        when(has_lossy_number, _stringify_members(payload)).otherwise(payload), names
    )


def is_object(payload: Column, fields: Column) -> Column:
    """Check whether ``payload`` is a strict JSON object, given its ``fields`` from :func:`read_fields`."""
    # Fast path: most payloads end at their only closing brace, so the second parse can be skipped.
    ends_at_first_brace = octet_length(
        substring_index(payload, "}", 1)
    ) + 1 == octet_length(payload)
    return (
        fields.isNotNull()
        & fields[_CORRUPT_RECORD_COLUMN].isNull()
        & (ends_at_first_brace | is_json(payload))
    )


def read_boolean(payload: Column, fields: Column, name: str) -> Column:
    """Return the field ``name`` if it is a JSON boolean, or null otherwise, even for the string ``"true"``."""
    text = fields[name]
    could_be_string = payload.rlike(r'"true"|"false"|\\u')
    is_string = _parse_fields(blank_strings(payload), [name])[name] == ""
    return when(
        text.isin("true", "false") & ~(could_be_string & is_string), text == "true"
    )


def blank_strings(payload: Column) -> Column:
    """Replace every string value with an empty string, preserving keys, types and any syntax errors."""
    return regexp_replace(
        payload, rf'"(?:({_STRING_BODY})(?="\s*+:)|{_STRING_BODY})"', '"$1"'
    )


def read_members(blanked_payload: Column) -> Column:
    """Return a blanked payload's top-level members, including duplicate keys, or null if it is not a strict object."""
    return when(
        is_json(blanked_payload),
        map_entries(
            from_json(blanked_payload, "map<string, string>", _STRICT_JSON_OPTIONS)
        ),
    )


def get_member_types(members: Column) -> Column:
    """Return an array of ``(field_name, json_type)``, using the last value's type for duplicate keys."""
    reversed_members = reverse(members)

    def build_type_entry(name: Column) -> Column:
        value = element_at(
            reversed_members, array_position(reversed_members["key"], name).cast("int")
        )["value"]
        return struct(
            name.alias("field_name"), _infer_json_type(value).alias("json_type")
        )

    return transform(array_distinct(members["key"]), build_type_entry)


def quote(text: Column) -> Column:
    """Serialize ``text`` as a JSON string or the literal ``null``. Strings use ``to_json`` only if they need escaping."""
    serialized = btrim(to_json(array(text)), lit("[]"))
    quoted = coalesce(concat(lit('"'), text, lit('"')), lit("null"))
    return when(
        (typeof(text) != "string") | text.rlike(_NEEDS_ESCAPE), serialized
    ).otherwise(quoted)


def build_json_object(**fields: Column) -> Column:
    """Serialize the fields as a compact JSON object, preserving their order and including nulls."""
    members = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(
        members, {"ignoreNullFields": "false", "timestampNTZFormat": WIRE_TIME_FORMAT}
    )


def _parse_fields(payload: Column, names: Iterable[str]) -> Column:
    return from_json(
        payload,
        ", ".join(f"{name} string" for name in (*names, _CORRUPT_RECORD_COLUMN)),
        _STRICT_JSON_OPTIONS,
    )


def _stringify_members(payload: Column) -> Column:
    """Convert each member value of a valid JSON object to a string; return null for any other JSON.

    To preserve their formatting, numbers are quoted and wrapped in sentinels before parsing, then unwrapped.
    """
    sentinel = md5(payload)
    wrapped = regexp_replace(
        payload, lit(_NEXT_NUMBER), format_string('$1"<%s$2>%s"', sentinel, sentinel)
    )
    flattened = to_json(from_json(wrapped, "map<string, string>", _STRICT_JSON_OPTIONS))
    return regexp_replace(
        flattened,
        format_string(r'(?:\\")?<%s([^>]++)>%s(?:\\")?', sentinel, sentinel),
        lit("$1"),
    )


def _infer_json_type(blanked_value: Column) -> Column:
    return (
        when(blanked_value.isNull(), "null")
        .when(blanked_value == "", "string")
        .when(blanked_value.startswith("{"), "object")
        .when(blanked_value.startswith("["), "array")
        .when(blanked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
