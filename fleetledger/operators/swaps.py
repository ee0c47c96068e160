"""Replay compare-and-swap operations in parallel, even within a single key.

Each key holds a token, initially ``INITIAL_TOKEN``. A row is applied if its *expected* token matches
the key's current token, which is then replaced by the row's *new* token. The outcome depends on all
preceding rows and cannot be expressed as a window function, so a small Python loop processes each slice.

To process the slices of a skewed key without waiting for the preceding ones:

1. a single backward pass computes each slice's exit state for every possible entry token;
2. each exit state is linked to the exit state of the next slice that expects its token;
3. pointer jumping (Wyllie, 1979) resolves the chain of links from ``INITIAL_TOKEN`` with a number
   of joins that is logarithmic in the number of slices;
4. a forward pass replays each slice from its actual entry state.

Slices grow with very large tables, so the first three steps operate on *sections* of a slice, which
have a fixed maximum size. Neither pass keeps more than one section in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    last,
    lit,
    shiftleft,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from fleetledger.operators import swap_passes
from fleetledger.operators.swap_passes import (
    ENTRY_TOKEN,
    ENTRY_VALUE,
    EXPECTED_TOKEN,
    INPUT_COLUMNS,
    NEW_TOKEN,
    SECTION,
    INITIAL_TOKEN,
    VALUE,
)
from fleetledger.operators.timeline import SLICE, SLICE_ID, Timeline
from fleetledger.sources.workspace import materialize

# Pickle the module by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(swap_passes)

SECTION_ROWS = 250_000
_SECTION_BITS = 32
_BEFORE_FIRST_SLICE = -1


@dataclass(frozen=True)
class CompareAndSwap:
    """Column expressions that define a row's compare-and-swap operation.

    :param expects: the expected token, or null if the row is never applied.
    :param leaves: the new token to set when the row is applied.
    :param value: the value to set when the row is applied.
    """

    expects: Column
    leaves: Column
    value: Column


def replay_swaps(
    df: DataFrame, timeline: Timeline, swap: CompareAndSwap, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``applied`` flag and ``current`` value, which is the value of the last applied row.

    The result also includes the timeline's columns and those in ``carry``; no other columns pass
    through Python. Tokens must be strings, and the input must already be deduplicated.
    """
    passthrough_columns = dict.fromkeys([*timeline.groups, *timeline.order, *carry])
    input_df = timeline.sliced(df).withColumns(
        {EXPECTED_TOKEN: swap.expects, NEW_TOKEN: swap.leaves, VALUE: swap.value}
    )
    value_type = input_df.schema.toNullable()[VALUE].dataType
    swaps_df = input_df.selectExpr(
        *passthrough_columns,
        EXPECTED_TOKEN,
        NEW_TOKEN,
        f"CAST({VALUE} AS {value_type.simpleString()}) AS {VALUE}",
    )
    if timeline.cuts:
        swaps_df = timeline.attach(
            swaps_df,
            _slice_entry_states(_slice_exit_states(swaps_df, timeline), timeline),
        )
    groups = timeline.groups
    forward_pass = swap_passes.forward_pass
    schema = (
        StructType(swaps_df.drop(*INPUT_COLUMNS).schema.fields)
        .add("applied", "boolean")
        .add("current", value_type)
    )
    return timeline.arranged(swaps_df).mapInArrow(
        lambda batches: forward_pass(batches, groups), schema
    )


def _slice_exit_states(swaps_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the exit token and value for each section of a skewed key and each possible ``ENTRY_TOKEN``."""
    groups, order = timeline.groups, timeline.order
    skewed_df = swaps_df.where(timeline.cuts.is_long).select(
        *groups, *order, EXPECTED_TOKEN, NEW_TOKEN, VALUE
    )
    schema = skewed_df.select(
        *groups, NEW_TOKEN, VALUE, col(EXPECTED_TOKEN).alias(ENTRY_TOKEN)
    ).schema.add(SECTION, "long")
    compute_exits = partial(
        swap_passes.section_exits, groups=groups, order=order, section_rows=SECTION_ROWS
    )
    return materialize(timeline.arranged(skewed_df).mapInArrow(compute_exits, schema))


def _slice_entry_states(exits_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Resolve the actual entry token and value for each slice of a skewed key."""
    max_sections = timeline.cuts.most_slices * (
        1 + (exits_df.agg(F.max(SECTION)).first()[0] or 0)
    )
    # From here on, treat each section as a separate slice.
    exits_df = exits_df.withColumn(
        SLICE, shiftleft(col(SLICE).cast("long"), _SECTION_BITS) + col(SECTION)
    )
    links_df = materialize(_build_slice_links(exits_df, timeline))
    reachable_exits_df = links_df.join(
        _find_reachable_nodes(links_df, max_sections), "node", "left_semi"
    ).select("target.*", struct("target.token", "value").alias("ending"))
    slices_df = exits_df.select(*timeline.groups).unionByName(
        reachable_exits_df.drop("token"), allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices_df.groupBy(*timeline.groups)
        .agg(F.max("ending").alias("ending"))
        .withColumn("entry", last("ending", ignorenulls=True).over(preceding_window))
        .where(col(SLICE) % (1 << _SECTION_BITS) == 0)
        .withColumn(SLICE, shiftright(SLICE, _SECTION_BITS).cast("int"))
        .withColumn(SLICE_ID, timeline.slice_id())
        .select(
            SLICE_ID,
            col("entry.token").alias(ENTRY_TOKEN),
            col("entry.value").alias(ENTRY_VALUE),
        )
    )


def _build_slice_links(exits_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Link each ``node`` (a slice and its exit token) to its successor node."""
    keys = timeline.keys
    target = struct(*keys, SLICE, col(NEW_TOKEN).alias("token")).alias("target")
    transitions_df = exits_df.select(
        *keys,
        SLICE,
        col(ENTRY_TOKEN).alias("token"),
        struct(target, col(VALUE).alias("value")).alias("link"),
    )
    start_nodes_df = exits_df.select(
        *keys, lit(_BEFORE_FIRST_SLICE).alias(SLICE), lit(INITIAL_TOKEN).alias("token")
    )
    nodes_df = (
        exits_df.select(target)
        .select("target.*")
        .unionByName(start_nodes_df)
        .withColumn("is_node", lit(True))
    )
    # After the aggregation, each window partition has at most one row per slice.
    token_window = Window.partitionBy(*keys, "token").orderBy(SLICE)
    return (
        transitions_df.unionByName(nodes_df, allowMissingColumns=True)
        .groupBy(*keys, SLICE, "token")
        .agg(F.max("link").alias("link"), F.max("is_node").alias("is_node"))
        .withColumn("link", expr("lead(link) IGNORE NULLS").over(token_window))
        .where(col("is_node") & col("link").isNotNull())
        .select(struct(*keys, SLICE, "token").alias("node"), "link.*")
    )


def _find_reachable_nodes(links_df: DataFrame, max_chain_length: int) -> DataFrame:
    """Find the nodes reachable from each key's start node by pointer jumping."""
    reachable_df = links_df.where(col("node")[SLICE] == _BEFORE_FIRST_SLICE).select(
        "node"
    )
    jumps_df = links_df.select("node", "target")
    jump_length = 1
    while True:
        reached_node = explode(array_compact(array("node", "target")))
        reachable_df = reachable_df.join(jumps_df, "node", "left").select(
            reached_node.alias("node")
        )
        jump_length *= 2
        if jump_length >= max_chain_length:
            return reachable_df
        next_jumps_df = jumps_df.toDF("via", "target")
        jumps_df = materialize(
            jumps_df.toDF("node", "via")
            .join(next_jumps_df, "via")
            .select("node", "target")
        )
