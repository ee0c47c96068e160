"""User graph reports derived from the published rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetledger.functions.outcomes import CANCEL_BY_OTHER, HELD_BY_OTHER, has_outcome
from fleetledger.operators.graphs import (
    symmetrize_edges,
    connected_components,
    page_rank,
)
from fleetledger.plans.published import read_rejections
from fleetledger.sources.workspace import materialize


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that try to cancel each other's bookings, which may indicate households, aliases or abuse.

    Each group is a connected component of the graph of such attempts, labeled with its minimum user name.
    """
    edges = materialize(
        symmetrize_edges(_user_to_renter_edges(spark, data_dir, CANCEL_BY_OTHER))
    )
    degrees = edges.groupBy(col("source").alias("vertex")).agg(
        count("*").alias("linked_users")
    )
    members = materialize(connected_components(edges).join(degrees, "vertex"))
    groups = members.groupBy("component").agg(
        F.min("vertex").alias("group_name"), count("*").alias("group_size")
    )
    # Materializing the groups leaves a plain join, so adaptive query execution can split a skewed component.
    return members.join(materialize(groups), "component").select(
        col("vertex").alias("user_name"), "group_name", "group_size", "linked_users"
    )


def blocking_user_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Use PageRank to score renters by how much they block other users' reservations, directly or transitively."""
    rejections = _user_to_renter_edges(spark, data_dir, HELD_BY_OTHER)
    weighted_edges = rejections.groupBy("source", "target").agg(
        count("*").alias("weight")
    )
    return page_rank(materialize(weighted_edges), iterations).select(
        col("vertex").alias("user_name"),
        "score",
        col("in_weight").alias("blocked_others"),
        col("out_weight").alias("was_blocked"),
    )


def _user_to_renter_edges(
    spark: SparkSession, data_dir: str, outcome: str
) -> DataFrame:
    """Return an edge from the rejected user to the car's renter for each rejection with the given outcome."""
    return (
        read_rejections(spark, data_dir)
        .where(has_outcome(outcome) & (col("user_name") != col("renter_name")))
        .select(col("user_name").alias("source"), col("renter_name").alias("target"))
    )
