"""Forward and backward passes for :mod:`fleetledger.operators.swaps`. Both run in Python workers in linear time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

INITIAL_TOKEN = ""

EXPECTED_TOKEN = "_expects"
NEW_TOKEN = "_leaves"
VALUE = "_value"
ENTRY_TOKEN = "_entry_token"
ENTRY_VALUE = "_entry_value"
SECTION = "_section"
INPUT_COLUMNS = (EXPECTED_TOKEN, NEW_TOKEN, VALUE, ENTRY_TOKEN, ENTRY_VALUE)


def forward_pass(
    batches: Iterable[pa.RecordBatch], groups: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Apply the swaps in a sorted partition, keeping one Arrow batch in memory at a time.

    If the entry token and entry value columns are absent, every group starts with ``INITIAL_TOKEN`` and a null value.
    """
    previous = token = last_value = None
    for batch in batches:
        num_rows = batch.num_rows
        null_value = pa.nulls(1, batch[VALUE].type)
        starts = _group_starts(batch, previous, groups)
        if ENTRY_TOKEN in batch.schema.names:
            entry_tokens = batch[ENTRY_TOKEN].take(starts)
            entry_values = batch[ENTRY_VALUE].take(starts)
        else:
            entry_tokens = pa.nulls(len(starts), batch[NEW_TOKEN].type)
            entry_values = pa.nulls(len(starts), null_value.type)
        applied, token = _apply_swaps(
            batch, starts, [token, *entry_tokens.fill_null(INITIAL_TOKEN).to_pylist()]
        )
        # ``source_indices`` points into: this batch's values, the previous batch's last value, then the entry values.
        candidates = pa.concat_arrays(
            [
                batch[VALUE],
                null_value if last_value is None else last_value,
                entry_values,
            ]
        )
        row_indices = np.arange(num_rows)
        source_indices = np.full(num_rows, num_rows)
        source_indices[starts] = num_rows + 1 + np.arange(len(starts))
        source_indices[applied] = row_indices[applied]
        current = candidates.take(
            source_indices[
                np.maximum.accumulate(
                    np.where(source_indices == num_rows, 0, row_indices)
                )
            ]
        )
        previous, last_value = batch, current[-1:]
        result = batch.select(
            [name for name in batch.schema.names if name not in INPUT_COLUMNS]
        )
        yield result.append_column("applied", pa.array(applied)).append_column(
            "current", current
        )


def section_exits(
    batches: Iterable[pa.RecordBatch],
    groups: Sequence[str],
    order: Sequence[str],
    section_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Run the backward pass on a sorted partition, keeping one section of a slice in memory at a time."""
    for (_, section), chunks in groupby(
        _split_batches(batches, groups, section_rows), key=lambda chunk: chunk[0]
    ):
        exit_states = backward_pass(
            pa.Table.from_batches(batch for _, batch in chunks), order
        )
        yield from exit_states.append_column(
            SECTION, pa.array(np.full(len(exit_states), section))
        ).to_batches()


def backward_pass(rows: pa.Table, order: Sequence[str]) -> pa.Table:
    """For each expected token in a section, return the last row applied if the section starts with that token."""
    rows = rows.sort_by([(column, "descending") for column in order]).drop_columns(
        list(order)
    )
    last_applied: dict[str | None, int] = {}
    index = 0
    for batch in rows.to_batches(max_chunksize=1 << 16):
        for expected_token, new_token in zip(
            *_columns_to_lists(batch, (EXPECTED_TOKEN, NEW_TOKEN))
        ):
            last_applied[expected_token] = last_applied.get(new_token, index)
            index += 1
    exit_states = rows.take(list(last_applied.values())).drop_columns([EXPECTED_TOKEN])
    return exit_states.append_column(
        ENTRY_TOKEN, pa.array(list(last_applied), rows[EXPECTED_TOKEN].type)
    )


def _apply_swaps(
    batch: pa.RecordBatch, starts: np.ndarray, entries: list[str | None]
) -> tuple[np.ndarray, str | None]:
    """Return a mask of the applied rows and the final token.

    ``entries`` holds the token carried over from the previous batch, then the entry token for each group start.
    """
    swaps = zip(*_columns_to_lists(batch, (EXPECTED_TOKEN, NEW_TOKEN)))
    applied = []
    for token, group_size in zip(
        entries, np.diff(starts, prepend=0, append=batch.num_rows).tolist()
    ):
        for expected_token, new_token in islice(swaps, group_size):
            applied.append(expected_token == token)
            if expected_token == token:
                token = new_token
    return np.array(applied, bool), token


def _group_starts(
    batch: pa.RecordBatch, previous: pa.RecordBatch | None, groups: Sequence[str]
) -> np.ndarray:
    """Return the indices where a new group starts in a sorted batch, given the previous batch. Nulls compare equal."""
    is_start = np.zeros(batch.num_rows, bool)
    is_start[0] = previous is None or any(
        previous[name][-1] != batch[name][0] for name in groups
    )
    for name in groups:
        previous_keys = batch[name][:-1]
        current_keys = batch[name][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous_keys, current_keys),
            pc.xor(previous_keys.is_null(), current_keys.is_null()),
        )
        is_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_start)


def _split_batches(
    batches: Iterable[pa.RecordBatch], groups: Sequence[str], section_rows: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at slice and section boundaries, keying each chunk by its group and section number."""
    current_group, rows_seen = None, 0
    for batch in batches:
        start = 0
        for group, rows in groupby(zip(*_columns_to_lists(batch, groups))):
            stop = start + sum(1 for _ in rows)
            if group != current_group:
                current_group, rows_seen = group, 0
            while start < stop:
                size = min(stop - start, section_rows - rows_seen % section_rows)
                yield (group, rows_seen // section_rows), batch.slice(start, size)
                start, rows_seen = start + size, rows_seen + size


def _columns_to_lists(batch: pa.RecordBatch, columns: Sequence[str]) -> list[list]:
    return [batch[column].to_numpy(zero_copy_only=False).tolist() for column in columns]
