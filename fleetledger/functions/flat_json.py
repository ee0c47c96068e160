"""Vectorized parsing of flat JSON payloads over Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pj

# Escaped surrogates are excluded because JSON parsers handle unpaired surrogates inconsistently.
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-cA-CefEF][0-9a-fA-F]{3})*"'
_MEMBER = rf' *"(?:[A-Za-z]\w{{0,99}})": *(?:{_STRING}|null)'
_FLAT_OBJECT = rf"\A\{{{_MEMBER}(?:,{_MEMBER})*\}}\z"


def read_flat_objects(payloads: pa.Array, names: Sequence[str]) -> pa.Array:
    """Parse the named fields from single-line JSON objects that contain only strings and nulls.

    Other payloads, and those that repeat a requested field, return null. This does not imply invalid JSON.
    """
    fields = [(name, pa.string()) for name in names]
    payloads = payloads.cast(pa.string())
    has_duplicate_keys = pc.match_substring_regex(
        payloads, "|".join(f'"{name}".*"{name}"' for name in names)
    )
    is_flat = pc.and_not(
        pc.match_substring_regex(payloads, _FLAT_OBJECT), has_duplicate_keys
    ).fill_null(False)
    flat_payloads = payloads.filter(is_flat)
    if not len(flat_payloads) or not _is_utf8(flat_payloads):
        return pa.nulls(len(payloads), pa.struct(fields))
    json_lines = pc.binary_join(
        pa.ListArray.from_arrays([0, len(flat_payloads)], flat_payloads), "\n"
    )[0].as_buffer()
    table = pj.read_json(
        pa.BufferReader(json_lines),
        pj.ReadOptions(use_threads=False, block_size=json_lines.size + 1),
        pj.ParseOptions(pa.schema(fields), unexpected_field_behavior="ignore"),
    )
    is_parsed = is_flat.to_numpy(zero_copy_only=False)
    return (
        table.to_struct_array()
        .combine_chunks()
        .take(pa.array(is_parsed.cumsum() - 1, mask=~is_parsed))
    )


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True
