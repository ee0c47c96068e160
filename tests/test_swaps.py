"""Tests that compare-and-swap replay matches a sequential reference, with and without slicing."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetledger.operators import swap_passes
from fleetledger.operators.swap_passes import (
    ENTRY_TOKEN,
    ENTRY_VALUE,
    EXPECTED_TOKEN,
    NEW_TOKEN,
    INITIAL_TOKEN,
    VALUE,
)
from fleetledger.operators.swaps import CompareAndSwap, replay_swaps
from fleetledger.operators.timeline import SLICE_ROWS_SETTING, Timeline
from fleetledger.session import session_settings
from tests.comparison import assert_same_rows

TOKENS = [INITIAL_TOKEN, "a", "b", "c"]
swap_lists = st.lists(
    st.tuples(st.sampled_from([*TOKENS, None]), st.sampled_from(TOKENS)),
    min_size=1,
    max_size=30,
)


def apply_swaps_sequentially(swaps, token=INITIAL_TOKEN, last_applied=None):
    """For each swap, yield whether it was applied and the index of the most recently applied swap."""
    for index, (expected_token, new_token) in enumerate(swaps):
        if expected_token == token:
            token, last_applied = new_token, index
        yield last_applied == index, last_applied


def to_arrow_table(swaps, **constants):
    expected_tokens, new_tokens = (
        pa.array(tokens, pa.string()) for tokens in zip(*swaps)
    )
    columns = {name: [value] * len(swaps) for name, value in constants.items()}
    return pa.table(
        {
            "step": range(len(swaps)),
            EXPECTED_TOKEN: expected_tokens,
            NEW_TOKEN: new_tokens,
            VALUE: range(len(swaps)),
            **columns,
        }
    )


@settings(deadline=None)
@given(swap_lists, swap_lists, st.sampled_from(TOKENS), st.integers(1, 8))
def test_forward_pass_keeps_state_across_batches_and_resets_per_group(
    first_swaps, second_swaps, entry_token, batch_size
):
    entry_state = {ENTRY_TOKEN: entry_token, ENTRY_VALUE: -1}
    table = pa.concat_tables(
        [
            to_arrow_table(first_swaps, key=1, **entry_state),
            to_arrow_table(second_swaps, key=2, **entry_state),
        ]
    ).combine_chunks()
    result = pa.Table.from_batches(
        swap_passes.forward_pass(table.to_batches(batch_size), ["key"])
    ).to_pydict()
    assert list(zip(result["applied"], result["current"])) == [
        *apply_swaps_sequentially(first_swaps, entry_token, -1),
        *apply_swaps_sequentially(second_swaps, entry_token, -1),
    ]


@settings(deadline=None)
@given(swap_lists, st.sampled_from(TOKENS))
def test_backward_pass_computes_final_value_for_any_entry_token(swaps, entry_token):
    exit_states = swap_passes.backward_pass(to_arrow_table(swaps), ["step"]).to_pydict()
    *_, (_, last_applied) = apply_swaps_sequentially(swaps, entry_token)
    assert (
        dict(zip(exit_states[ENTRY_TOKEN], exit_states[VALUE])).get(entry_token)
        == last_applied
    )


def test_large_slice_is_buffered_one_section_at_a_time():
    table = to_arrow_table([(str(step), INITIAL_TOKEN) for step in range(100)], key=1)
    batches = iter(table.to_batches(4))
    exit_states = swap_passes.section_exits(batches, ["key"], ["step"], section_rows=10)
    assert sorted(next(exit_states)[VALUE].to_pylist()) == list(range(10))
    assert len(list(batches)) == 22


@pytest.mark.parametrize(
    ("slice_rows", "section_rows"), [(1, 100), (16, 100), (60, 3), (10_000, 100)]
)
def test_replay_matches_sequential_reference(
    spark, monkeypatch, slice_rows, section_rows
):
    monkeypatch.setattr("fleetledger.operators.swaps.SECTION_ROWS", section_rows)
    rng = random.Random(3)
    swaps_by_key = {
        "random": [
            (rng.choice([*TOKENS, None]), rng.choice(TOKENS)) for _ in range(120)
        ],
        None: [(rng.choice(TOKENS), rng.choice(TOKENS)) for _ in range(50)],
        "every row applies": [(INITIAL_TOKEN, "a"), ("a", INITIAL_TOKEN)] * 64
        + [(INITIAL_TOKEN, "a")],
        "held across slices": [
            (INITIAL_TOKEN, "a"),
            *[("b", INITIAL_TOKEN), (INITIAL_TOKEN, "b")] * 40,
            ("a", INITIAL_TOKEN),
            (INITIAL_TOKEN, "c"),
        ],
        "silent slices": [(INITIAL_TOKEN, "a"), *[(None, "b")] * 60],
        "never starts": [("a", "b")] * 40,
        "single": [(INITIAL_TOKEN, "a")],
    }
    rows = [
        (key, step, *swap)
        for key, swaps in swaps_by_key.items()
        for step, swap in enumerate(swaps)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "key string, step int, expects string, leaves string",
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        timeline = Timeline.plan(df, ["key"], ["step"])
    replayed_df = replay_swaps(
        df, timeline, CompareAndSwap(col("expects"), col("leaves"), col("step"))
    )
    expected = [
        (key, step, *result)
        for key, swaps in swaps_by_key.items()
        for step, result in enumerate(apply_swaps_sequentially(swaps))
    ]
    assert_same_rows(replayed_df.select("key", "step", "applied", "current"), expected)
