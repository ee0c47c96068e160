"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global token orders.

If two sets meet the similarity threshold, their prefixes share a token under *any* global token
order. The join applies this filter under several orders, each with rare tokens first, and only
verifies the pairs that pass all of them.

1. Deduplicate documents that have identical shingle sets.
2. Prune sets whose prefix would contain only exclusive tokens (tokens found in no other set).
3. Compute prefixes for the remaining sets from exact token frequencies. Sets that differ only in
   exclusive tokens, such as filled-in copies of one template, form an equivalence class (the
   ``twins`` column). They match the same sets, so one representative is used per class.
4. Partition sets that are likely to match into *cells* of bounded size, and apply the filters at
   the cell level first. A large group of near-duplicates therefore yields few cell pairs, which are
   distributed across many tasks, and its document pairs are never materialized as rows.
5. For each cell pair, a task applies the filters to individual sets and verifies the candidates
   against their words. It returns a link count per set and just enough edges to connect the sets.

Counting links requires every pair in a group of near-duplicates, but finding connected components
does not. When counts are not requested, each large group is first connected using a few cell pairs,
and its remaining pairs are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_overlap,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetledger.llm.arrays import (
    changes,
    iter_chunks,
    pack_by_bucket,
    flatten_array_columns,
)
from fleetledger.llm.frames import (
    KEY_FIELD,
    compute_bucket_count,
    document_key,
    join_sparse,
    filter_kept_documents,
    lasting,
    step,
    sanitize_text,
)
from fleetledger.llm.shingles import (
    hash_shingle_sets,
    count_pairwise_overlaps,
    compute_similarity_mask,
)
from fleetledger.operators.graphs import symmetrize_edges, connected_components
from fleetledger.sources.workspace import short_lived_steps

_TOKENS_PER_BUCKET = 1 << 21
_SETS_PER_CELL = 1024
# For parallelism, groups too small to fill many cells are split into up to _FINE_CELLS smaller ones.
_FINE_CELLS, _SETS_PER_FINE_CELL = 24, 64
# Groups with at most this many cells have too few pairs for pruning to be worth the overhead.
_SMALL_ANCHOR_MAX_CELLS = 4
_NO_CLUSTER = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents. ``orders`` and ``cell_shingles`` only affect performance.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, after
    lowercasing A-Z. A shorter text forms a single shingle. A text with no words has an empty set,
    which matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    cell_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.orders, self.cell_shingles) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other settings positive"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def slack(self, size: Column) -> Column:
        """Return the maximum number of tokens in a set of this size that a matching set can be missing."""
        max_distance = 1 - self.fraction
        return call_function(
            "div", size * max_distance.numerator, lit(max_distance.denominator)
        )


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``n_links`` is
    the number of other rows it matches directly. Duplicate rows match each other. Rows with null IDs
    are matched like any other; ``component_id`` is null only if every ID in the component is null.
    Disabling ``count_links`` omits ``n_links`` and computes the same components at lower cost.
    """
    columns = ["key.doc_id", "n_shingles", col("first.doc_id").alias("component_id")]
    with short_lived_steps():
        components = _compute_components(docs, similarity, count_links)
        return lasting(
            components.select(*columns, *(["n_links"] if count_links else []))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each component, with all its columns. Duplicate rows count as one."""
    with short_lived_steps():
        components = _compute_components(docs, similarity, count_links=False)
        return filter_kept_documents(
            docs, components.withColumn("kept", col("key") == col("first"))
        )


def _compute_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and its component's smallest key (``first``).

    ``n_links`` is only valid when ``count_links`` is true.
    """
    texts = docs.select(document_key(), sanitize_text())
    summarize = partial(_summarize_sets, width=similarity.shingle_words)
    doc_digests = step(
        texts.mapInArrow(
            summarize, f"{KEY_FIELD}, tag long, rest long, n_shingles long"
        )
    )
    digest_columns = ["tag", "rest", "n_shingles"]
    sets = doc_digests.where(col("n_shingles") > 0).groupBy(*digest_columns)
    sets = sets.agg(_min_key().alias("key"), count("*").alias("copies"))
    sets = step(sets.withColumn("vertex", monotonically_increasing_id()))

    candidates = step(
        _unsettled(texts, sets, similarity).select("key", "vertex", "copies")
    )
    candidates = step(
        join_sparse(texts, candidates).dropDuplicates(["vertex"]).drop("key")
    )
    edges = _build_edges(candidates, similarity, count_links)

    labels = connected_components(
        step(symmetrize_edges(edges.select("source", "target")))
    )
    link_counts = edges.groupBy(col("source").alias("vertex")).agg(
        F.sum("links").alias("links")
    )
    linked_sets = step(
        sets.select("vertex", "key").join(labels, "vertex").join(link_counts, "vertex")
    )
    min_keys = step(linked_sets.groupBy("component").agg(_min_key().alias("first")))
    set_results = sets.join(
        linked_sets.drop("key").join(min_keys, "component"), "vertex", "left"
    ).select(
        *digest_columns,
        coalesce("first", "key").alias("first"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    return doc_digests.join(step(set_results), digest_columns, "left").withColumns(
        {"first": coalesce("first", "key"), "n_links": coalesce("n_links", lit(0))}
    )


def _min_key() -> Column:
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"]


def _unsettled(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate sets: those with too few exclusive tokens to rule out a match."""
    buckets = compute_bucket_count(
        texts.sparkSession, sets.agg(F.sum("n_shingles")).first()[0], _TOKENS_PER_BUCKET
    )
    bucketize = partial(_bucket_tokens, width=similarity.shingle_words, buckets=buckets)
    bucketed = texts.select("text").mapInArrow(
        bucketize, "bucket long, token array<int>, tag array<long>"
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: _count_exclusive_tokens(bucket, buckets),
        "bucket long, tag array<long>, private array<int>",
    )
    exclusive_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_exclusive_counts, "tag long, private long"
    )
    sizes = sets.select("tag", "n_shingles")
    # A tag is only half of a digest. If two sets collide on a tag, the count is unreliable, so keep both.
    is_candidate = (count("n_shingles") > 1) | (
        F.sum(nvl("private", lit(0))) <= similarity.slack(F.max("n_shingles"))
    )
    tag_flags = (
        exclusive_counts.unionByName(sizes, allowMissingColumns=True)
        .groupBy("tag")
        .agg(is_candidate.alias("is_open"))
    )
    return sets.join(tag_flags.where("is_open"), "tag")


def _build_edges(
    candidates: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Build edges that connect all matching sets.

    With ``count_links``, summing ``links`` by ``source`` gives the number of rows that set matches.
    """
    prefixed = _add_prefixes(candidates, similarity)
    representatives = prefixed.groupBy("twins", "size").agg(
        F.min("vertex").alias("vertex"),
        F.sum("copies").alias("copies"),
        first("prefixes").alias("prefixes"),
    )
    # Use the first token in the prefix's highest frequency band as the blocking key (anchor),
    # since near-duplicates usually share it.
    frequent_first = transform(
        col("prefixes")[0], lambda token: struct(-token.band, token.hash.alias("hash"))
    )
    representatives = step(
        representatives.withColumn("anchor", array_min(frequent_first)["hash"])
    )
    edge_builder = _build_all_edges if count_links else _build_spanning_edges
    edges = edge_builder(
        representatives.drop("twins"), candidates.select("vertex", "text"), similarity
    )

    external_links = edges.groupBy(col("source").alias("target")).agg(
        F.sum("links").alias("outward")
    )
    classes = representatives.select(
        "twins", col("vertex").alias("target"), col("copies").alias("rows")
    )
    classes = step(classes.join(external_links, "target", "left").fillna(0))
    link_count = col("outward") + when(
        col("twins_link"), col("rows") - col("copies")
    ).otherwise(0)
    member_edges = (
        prefixed.join(classes, "twins")
        .select("vertex", "target", link_count.alias("links"))
        .where("links > 0")
    )
    return step(edges.withColumn("links", lit(0)).union(member_edges))


def _build_all_edges(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges by verifying every cell pair that passes the prefix filters."""
    cells = step(_assign_cells(sets, similarity).join(texts, "vertex"))
    return _verify_candidate_pairs(
        cells, _find_candidate_pairs(_build_prefix_index(cells)), similarity
    )


def _build_spanning_edges(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges with the same components as :func:`_build_all_edges`, and at least one per matched set.

    The cells of each skewed anchor are arranged in a binary tree. The first pass compares each cell
    only with its parent, sibling and children, and the roots with each other. The sets it connects
    form a cluster (the ``clan`` column), within which additional edges cannot change the components.
    The second pass verifies all pairs except those within a cluster.
    """
    skewed_cells = step(
        _assign_cells(sets, similarity)
        .where(col("salts") > _SMALL_ANCHOR_MAX_CELLS)
        .join(texts, "vertex")
    )
    if skewed_cells.isEmpty():
        return _build_all_edges(sets, texts, similarity)
    parent_cell = when(
        col("salt") > 0, xxhash64("anchor", shiftright(col("salt") - 1, 1))
    ).otherwise(0)
    neighborhoods = skewed_cells.withColumn(
        "circle", explode(array("cell", parent_cell))
    )
    initial_edges = _verify_candidate_pairs(
        skewed_cells,
        _find_candidate_pairs(_build_prefix_index(neighborhoods, "circle")),
        similarity,
    )

    clusters = connected_components(
        step(symmetrize_edges(initial_edges.select("source", "target")))
    )
    sets = sets.join(clusters.withColumnRenamed("component", "clan"), "vertex", "left")
    sets = step(
        sets.withColumn("anchor", coalesce("clan", "anchor")).fillna(
            {"clan": _NO_CLUSTER}
        )
    )
    cells = step(_assign_cells(sets, similarity).join(texts, "vertex"))
    return initial_edges.union(
        _verify_candidate_pairs(
            cells,
            _find_cross_cluster_pairs(_build_prefix_index(cells, "clan")),
            similarity,
        )
    )


def _add_prefixes(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``prefixes`` to the candidates and drop those that cannot match.

    Also adds ``twins``, a digest identifying the set's equivalence class, and ``twins_link``, which
    is true if members of that class match each other.
    """
    list_tokens = partial(_list_tokens, width=similarity.shingle_words)
    tokenized = step(
        candidates.mapInArrow(
            list_tokens, "vertex long, copies long, size long, tokens array<long>"
        )
    )
    postings = tokenized.select(
        "vertex", "copies", "size", explode("tokens").alias("token")
    )
    frequencies = step(postings.groupBy("token").count().where(col("count") > 1))
    shared_tokens = postings.join(frequencies, "token").groupBy(
        "vertex", "copies", "size"
    )
    shared_tokens = shared_tokens.agg(
        collect_list(struct("count", "token")).alias("shared")
    )
    # Exclusive tokens sort first in every order, so they count toward the prefix but need not be stored.
    prefix_length = similarity.slack(col("size")) + 1 - (col("size") - F.size("shared"))
    prefixes = array(
        *(
            _select_prefix_tokens(order, prefix_length.cast("int"))
            for order in range(similarity.orders)
        )
    )
    n_shared = F.size("shared").cast("long")
    threshold = similarity.fraction
    class_digest = struct(
        *(xxhash64(lit(seed), "size", sort_array("shared.token")) for seed in range(2))
    )
    members_match = (
        n_shared * threshold.denominator
        >= (2 * col("size") - n_shared) * threshold.numerator
    )
    prefixed = shared_tokens.where(prefix_length > 0).withColumns(
        {"prefixes": prefixes, "twins": class_digest, "twins_link": members_match}
    )
    return step(prefixed.drop("shared"))


def _assign_cells(prefixed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set a ``cell`` by salting its ``anchor``. ``salts`` is the anchor's number of cells."""
    weight = greatest("size", lit(similarity.cell_shingles // _SETS_PER_CELL))
    min_cells = least(count("*") / _SETS_PER_FINE_CELL, lit(_FINE_CELLS))
    n_cells = ceil(greatest(F.sum(weight) / similarity.cell_shingles, min_cells))
    salt_counts = step(prefixed.groupBy("anchor").agg(n_cells.alias("salts")))
    salted = prefixed.join(salt_counts, "anchor").withColumn(
        "salt", pmod(xxhash64("vertex"), col("salts"))
    )
    return salted.withColumns(
        {
            "cell": xxhash64("anchor", "salt"),
            "prefixes": transform("prefixes", lambda prefix: prefix["hash"]),
        }
    )


def _select_prefix_tokens(order: int, length: Column) -> Column:
    """Select the first ``length`` shared tokens by frequency band and hash. Each order has its own bands and hash function."""

    def sort_key(entry: Column) -> Column:
        band = floor(F.length(F.bin(entry["count"])) / (order + 1))
        return struct(
            band.alias("band"), xxhash64(lit(order), entry["token"]).alias("hash")
        )

    return F.slice(sort_array(transform("shared", sort_key)), 1, length)


def _build_prefix_index(cells: DataFrame, *label_columns: str) -> DataFrame:
    """Build an inverted index from ``order`` and prefix ``token`` to ``cell``, retaining ``label_columns``."""
    index = cells.select(
        "cell", *label_columns, posexplode("prefixes").alias("order", "prefix")
    )
    return step(
        index.select(
            "order", explode("prefix").alias("token"), "cell", *label_columns
        ).distinct()
    )


def _find_candidate_pairs(index: DataFrame) -> DataFrame:
    """Self-join the index to find the tokens shared by ``left`` and ``right`` cells with the same labels."""
    left, right = (index.withColumnRenamed("cell", side) for side in ("left", "right"))
    return left.join(right, index.drop("cell").columns).where(
        col("left") <= col("right")
    )


def _find_cross_cluster_pairs(index: DataFrame) -> DataFrame:
    """Find all candidate cell pairs except those within a cluster.

    Each cell is joined to other clusters before their cells, so intra-cluster pairs are never generated.
    """
    right = index.withColumnsRenamed({"cell": "right", "clan": "other"})
    left = index.withColumnRenamed("cell", "left").join(
        step(right.drop("right").distinct()), ["order", "token"]
    )
    cross_cluster = left.where(col("clan") < col("other")).join(
        right, ["order", "token", "other"]
    )
    return cross_cluster.drop("other").unionByName(
        _find_candidate_pairs(index.where(col("clan") == _NO_CLUSTER))
    )


def _verify_candidate_pairs(
    cells: DataFrame, meetings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply :func:`_verify_cell_pair` to the cell pairs whose prefixes overlap in every order."""
    members = cells.select("cell", "vertex", "copies", "prefixes", "text")
    pair_members = step(_cell_pairs(meetings, similarity.orders)).join(members, "cell")
    pair_members = (
        pair_members.where(arrays_overlap(col("prefixes")[0], "met"))
        .drop("met")
        .groupBy("left", "right")
    )
    return step(
        pair_members.applyInArrow(
            lambda pair: _verify_cell_pair(pair, similarity),
            "source long, target long, links long",
        )
    )


def _cell_pairs(meetings: DataFrame, orders: int) -> DataFrame:
    """Return the cell pairs whose prefixes overlap in every order, with one row per ``cell`` in the pair.

    ``left`` and ``right`` may be the same cell. ``met`` lists their shared prefix tokens under the
    first order; only sets containing one of these tokens can match within the pair.
    """
    shared_tokens = collect_list(when(col("order") == 0, col("token")))
    pairs = meetings.groupBy("left", "right").agg(
        F.size(collect_set("order")).alias("orders"), shared_tokens.alias("met")
    )
    sides = explode(array_distinct(array("left", "right")))
    return pairs.where(col("orders") == orders).select(
        "left", "right", "met", sides.alias("cell")
    )


def _compute_set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return the sets' 128-bit digests as two rows of 64-bit halves. The first half (the tag) is never zero."""
    halves = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8")
        .reshape(-1, 2)
        .T
    )
    return halves | np.array([[1], [0]])


def _summarize_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = hash_shingle_sets(chunk["text"], width)
        tags, second_halves = _compute_set_digests(sets)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "tag": tags,
                "rest": second_halves,
                "n_shingles": list(map(len, sets)),
            }
        )


def _list_tokens(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = hash_shingle_sets(chunk["text"], width)
        token_columns = {"size": list(map(len, sets)), "tokens": pa.array(sets)}
        yield pa.record_batch(
            {"vertex": chunk["vertex"], "copies": chunk["copies"], **token_columns}
        )


def _find_token_owners(
    tokens: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens and, for each, the tag of the only set containing it, or zero if it is shared."""
    order = np.argsort(tokens)
    tokens, tags = tokens[order], tags[order]
    is_first = changes(tokens)
    owners = tags[is_first]
    owners[np.cumsum(is_first)[changes(tags) & ~is_first] - 1] = 0
    return tokens[is_first], owners


def _bucket_tokens(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chunk's tokens and partition them into buckets.

    Truncating tokens to 32 bits is safe: a collision can only make an exclusive token appear shared.
    """
    for chunk in iter_chunks(batches):
        sets = hash_shingle_sets(chunk["text"], width)
        tags, tag_codes = np.unique(_compute_set_digests(sets)[0], return_inverse=True)
        tag_codes = np.repeat(
            (tag_codes + 1).astype(np.min_scalar_type(len(tags))), list(map(len, sets))
        )
        tokens, owners = _find_token_owners(np.concatenate(sets), tag_codes)
        # Sort by owner, since runs of identical tags compress well.
        order = np.argsort(owners, kind="stable")
        tokens = tokens[order]
        tags = np.append(0, tags)[owners[order]]
        yield pack_by_bucket(
            (tokens >> 32) % buckets, token=tokens.astype(np.int32), tag=tags
        )


def _count_exclusive_tokens(bucket: pa.Table, buckets: int) -> pa.Table:
    _, owners = _find_token_owners(*flatten_array_columns(bucket, "token", "tag"))
    tags, counts = np.unique(owners[owners != 0], return_counts=True)
    return pa.table(
        pack_by_bucket((tags >> 1) % buckets, tag=tags, private=counts.astype(np.int32))
    )


def _sum_exclusive_counts(bucket: pa.Table) -> pa.Table:
    tags, counts = flatten_array_columns(bucket, "tag", "private")
    tags, inverse = np.unique(tags, return_inverse=True)
    return pa.table(
        {"tag": tags, "private": np.bincount(inverse, counts).astype(np.int64)}
    )


def _verify_cell_pair(pair: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """For each set with a match in the cell pair, return the smallest vertex in its local component and its link count."""
    pair = pair.sort_by("vertex").combine_chunks().to_batches()[0]
    cell_ids = pair["cell"].to_numpy()
    adjacency = (
        ~np.eye(len(pair), dtype=bool)
        if pair["left"][0] == pair["right"][0]
        else cell_ids[:, None] != cell_ids
    )
    for order in range(similarity.orders):
        prefixes = pc.list_element(pair["prefixes"], order)
        adjacency &= (
            count_pairwise_overlaps(
                prefixes.value_parent_indices().to_numpy(),
                prefixes.flatten().to_numpy(),
                len(pair),
            )
            > 0
        )
    candidates = np.flatnonzero(adjacency.any(axis=1))
    pair = pair.take(candidates)
    adjacency = adjacency[np.ix_(candidates, candidates)]
    if len(pair):
        adjacency &= compute_similarity_mask(
            pair["text"], similarity.shingle_words, similarity.fraction
        )
    link_counts = adjacency @ pair["copies"].to_numpy()
    targets = pair["vertex"].take(_label_components(adjacency))
    return pa.table(
        {"source": pair["vertex"], "target": targets, "links": link_counts}
    ).filter(link_counts > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(labels)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
