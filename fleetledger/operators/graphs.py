"""Connected components and PageRank over edge tables with the columns ``source`` and ``target``.

No step collects a vertex's adjacency list. Edges are only aggregated, with a map-side combine, or
joined to materialized tables, where adaptive query execution splits partitions skewed by
high-degree vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetledger.operators.timeline import slice_rows
from fleetledger.sources.workspace import cached, materialize

_MIN_EDGES_PER_TASK = 50_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops and duplicates."""
    forward = struct("source", "target")
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    return (
        edges.where(col("source") != col("target"))
        .select(inline(array(forward, reverse)))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``vertex`` in the materialized output of :func:`symmetrize_edges`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex maps to the member of
    its neighbourhood with the smallest hash, which shrinks the graph by a constant factor on average,
    so even a long chain needs only a logarithmic number of iterations. Alternate iterations use the
    smallest vertex ID instead, which immediately collapses a group adjacent to its smallest member.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        source, target = (
            struct(_priority(endpoint, len(mappings)), col(endpoint).alias("to"))
            for endpoint in edges.columns
        )
        representative = F.min(least(source, target))["to"]
        mapping = materialize(
            edges.groupBy(col("source").alias("vertex")).agg(representative.alias("to"))
        )
        canonical_edges = edges.where(col("source") < col("target"))
        edges = materialize(
            symmetrize_edges(
                _relabel_vertices(
                    _relabel_vertices(canonical_edges, "source", mapping),
                    "target",
                    mapping,
                )
            )
        )
        mappings.append(mapping)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_vertices(mapping, "to", labels)
    return labels.select("vertex", col("to").alias("component"))


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank, returning each ``vertex`` with its ``in_weight``, ``out_weight`` and ``score``.

    ``edges`` must be materialized and have an integer ``weight``. Scores start uniform and always sum
    to 1; the score of a dangling vertex (one with no outgoing edges) is redistributed over all vertices.

    Edges are partitioned once, with hub vertices salted to limit skew, so they are not reshuffled
    in each iteration.
    """
    vertices = materialize(_vertex_weights(edges))
    num_vertices, num_dangling = vertices.agg(
        count("*"), count_if(col("out_weight") == 0)
    ).first()
    if not num_vertices:
        return vertices.withColumn("score", lit(0.0))

    spark = edges.sparkSession
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        edges.count() // _MIN_EDGES_PER_TASK + 2,
    )
    num_salts = floor(col("out_weight") / slice_rows(spark)) + 1
    links = edges.join(vertices, col("source") == col("vertex")).select(
        "vertex",
        pmod(xxhash64("target"), num_salts).alias("part"),
        "target",
        (col("weight") / col("out_weight")).alias("share"),
    )
    salts = explode(sequence(lit(0), num_salts - 1))
    contribution_cols = [
        col("target").alias("vertex"),
        (col("score") * col("share")).alias("received"),
    ]
    dangling_sum = F.sum(
        when(col("out_weight") == 0, col("score")).otherwise(0.0)
    ).alias("spread")
    zero_contributions = vertices.withColumn("received", lit(0.0))

    scores = vertices.withColumn("score", lit(1 / num_vertices))
    dangling_mass = num_dangling / num_vertices
    with cached(
        links.repartition(num_partitions, "vertex", "part").sortWithinPartitions(
            "vertex", "part"
        )
    ) as links:
        for _ in range(iterations):
            contributions = (
                scores.withColumn("part", salts)
                .join(links, ["vertex", "part"])
                .select(*contribution_cols)
            )
            score = (
                1 - damping + damping * dangling_mass
            ) / num_vertices + damping * F.sum("received")
            by_vertex = zero_contributions.unionByName(
                contributions, allowMissingColumns=True
            ).groupBy("vertex")
            observation = Observation()
            scores = materialize(
                by_vertex.agg(*_weight_sums(), score.alias("score")).observe(
                    observation, dangling_sum
                )
            )
            dangling_mass = observation.get["spread"]
    return scores


def _priority(vertex_col: str, iteration: int) -> Column:
    return (xxhash64(lit(iteration), vertex_col) if iteration % 2 else lit(0)).alias(
        "priority"
    )


def _relabel_vertices(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` using ``mapping``, leaving unmatched vertices unchanged."""
    joined = df.join(
        mapping.select(col("vertex").alias(column), col("to").alias("_to")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_to", column)).drop("_to")


def _vertex_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.select("source", lit(0), "weight")
    incoming = edges.select("target", "weight", lit(0))
    return (
        outgoing.union(incoming)
        .toDF("vertex", "in_weight", "out_weight")
        .groupBy("vertex")
        .agg(*_weight_sums())
    )


def _weight_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("in_weight", "out_weight")]
