"""Extract main text from HTML by detecting each host's template with a suffix array of its pages.

Each page is tokenized block by block: the block's ancestor path, followed by its words. The token
streams of many pages are concatenated and their suffixes sorted, so all occurrences of a long substring
are adjacent. Blocks covered by substrings that occur on many distinct pages are removed as template.
Markup heuristics then remove boilerplate that does not repeat, such as an ad or comment found on only
one page. If the markup does not identify the article, the extractor uses the smallest ancestor of the
headline that contains most of the unique text across the host's pages.

Pages are processed in size-bounded batches (``part``), so task size is independent of host size. Local
counts are never used on their own: each batch emits its token windows under 64-bit keys that include the
host, the counts are aggregated globally, and repeated keys are joined back to the batches containing them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.arrays import (
    sizes_to_offsets,
    changes,
    hash_pairs,
    pack_by_bucket,
    reduce_windows,
    split_words,
    flatten_array_columns,
    enumerate_windows,
)
from fleetledger.llm.frames import (
    compute_bucket_count,
    group_by_bucket,
    lasting,
    step,
    sanitize_text,
)
from fleetledger.llm.html_blocks import ARTICLE, FURNITURE, Block, split_blocks
from fleetledger.sources.workspace import short_lived_steps

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PATH_TOKENS = 3
_KEYS_PER_BUCKET = 1_000_000
# The keys take more space than the pages, so aggregate them in several passes that each shuffle a subset.
_NUM_PASSES = 4
_BLOCK_TYPE = pa.struct(
    zip(
        Block._fields,
        [
            pa.string(),
            pa.string(),
            pa.int8(),
            pa.bool_(),
            pa.bool_(),
            pa.int32(),
            pa.uint64(),
        ],
    )
)
_DIGEST_TYPE = pa.struct(
    dict(
        row=pa.int32(),
        identity=pa.binary(),
        markup=pa.binary(),
        scopes=pa.list_(pa.int64()),
    )
)
_PARSED_SCHEMA = pa.schema(
    dict(
        content="binary",
        digests=pa.list_(_DIGEST_TYPE),
        n_tokens="int64",
        has_headline="bool",
    )
)
_COUNTS_SCHEMA = "keys array<long>, counts array<long>"


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for detecting a host's template.

    A substring counts as repeated if it has at least ``min_tokens`` tokens and occurs on at least
    ``min_pages`` distinct pages and ``min_share`` of the host's pages. Articles often quote or copy each
    other, so ``article_pages`` and ``article_share`` apply instead inside an ``<article>`` and on pages
    that would otherwise end up empty. A block is removed if repeated substrings cover at least
    ``min_cover`` of its words; otherwise it is kept intact. ``group_bytes`` is the approximate amount
    of HTML per batch and does not affect the result.

    A host may have several layouts or languages. Outside an ``<article>``, a substring therefore also
    counts as repeated if it occurs under the same layout hash (``Block.frame``) on at least
    ``layout_pages`` pages and on ``min_share`` of the host's pages that have text under that hash.
    """

    min_tokens: int = 7
    min_pages: int = 2
    min_share: float = 0.3
    article_pages: int = 6
    article_share: float = 0.6
    min_cover: float = 0.75
    group_bytes: int = 4 << 20
    layout_pages: int = 6


def extract_main_text(
    pages_df: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and ``n_template_blocks`` for each row.

    Blocks are joined with newlines. Null, empty or boilerplate-only HTML yields an empty string. Pages
    with identical visible text are counted once, so duplicates are not mistaken for a template.
    Pages without a host are grouped as a single host. Null and duplicate IDs are passed through.
    """
    host = xxhash64(regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1))
    html_df = pages_df.select(
        host.alias("host"), col("page_id").cast("long"), "url", sanitize_text("html")
    )
    parsed_df = html_df.mapInArrow(
        partial(_parse_pages, group_bytes=config.group_bytes),
        from_arrow_schema(_PARSED_SCHEMA),
    )
    parts_df = lasting(parsed_df.withColumn("part", monotonically_increasing_id()))
    content_df = parts_df.select("part", "content", "has_headline")
    n_keys = (parts_df.agg(F.sum("n_tokens")).first()[0] or 0) // _NUM_PASSES
    buckets = compute_bucket_count(pages_df.sparkSession, n_keys, _KEYS_PER_BUCKET)
    with short_lived_steps():
        page_stats_df = step(
            _count_pages_per_scope(parts_df).join(
                _select_canonical_pages(parts_df), "part", "left"
            )
        )
        repeat_dfs = [
            step(
                _find_repeated_keys(
                    content_df.join(page_stats_df, "part"), config, pass_index, buckets
                )
            )
            for pass_index in range(_NUM_PASSES)
        ]
        metadata_df = step(
            page_stats_df.join(
                _group_repeats_by_part(reduce(DataFrame.union, repeat_dfs)),
                "part",
                "left",
            )
        )
        depths_df = _compute_article_depths(
            content_df.where("has_headline").join(metadata_df, "part"), config
        )
        metadata_df = lasting(metadata_df.join(depths_df, "part", "left"))
    schema = (
        "page_id long, url string, text string, n_chars long, n_template_blocks long"
    )
    return _map_parts(
        content_df.join(metadata_df, "part"), _PageBatch.texts, config, schema
    )


def count_pages_per_token(
    tokens: np.ndarray, page_offsets: np.ndarray, page_ids: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, per token, the maximum number of distinct pages sharing a substring of at least ``min_tokens`` that covers it."""
    page_indices, suffixes = enumerate_windows(page_offsets, min_tokens)
    ranks = _compute_suffix_ranks(tokens, suffixes, min_tokens)
    return _max_over_covering_windows(
        _count_distinct_pages(ranks, page_ids[page_indices], len(tokens))[ranks],
        suffixes,
        len(tokens),
        min_tokens,
    )


def _count_pages_per_scope(parts_df: DataFrame) -> DataFrame:
    """Return each batch's ``scopes`` (hosts and their layout hashes) with the distinct page counts used by share thresholds."""
    page_scopes_df = parts_df.select("part", inline("digests")).select(
        "part", "identity", explode("scopes").alias("scope")
    )
    scope_sizes_df = page_scopes_df.groupBy("scope").agg(
        count_distinct("identity").alias("size")
    )
    part_scopes_df = (
        page_scopes_df.select("part", "scope").distinct().join(scope_sizes_df, "scope")
    )
    return part_scopes_df.groupBy("part").agg(
        collect_list(struct("scope", "size")).alias("scopes")
    )


def _select_canonical_pages(parts_df: DataFrame) -> DataFrame:
    """Deduplicate pages by text and markup, and return the canonical row indices for each batch.

    Rows are listed in ``variants`` if their text occurs with more than one markup, and in ``singles`` otherwise.
    """
    digests_df = parts_df.select("part", inline("digests"))
    canonical_df = digests_df.groupBy("identity", "markup").agg(
        F.min(struct("part", "row")).alias("first")
    )
    variant_flags_df = digests_df.groupBy("identity").agg(
        (F.min("markup") != F.max("markup")).alias("varies")
    )
    canonical_df = canonical_df.join(variant_flags_df, "identity").select(
        "first.*", "varies"
    )
    row = col("row")
    has_variants = col("varies")
    return canonical_df.groupBy("part").agg(
        collect_list(when(~has_variants, row)).alias("singles"),
        collect_list(when(has_variants, row)).alias("variants"),
    )


def _find_repeated_keys(
    parts_df: DataFrame, config: TemplateConfig, turn: int, buckets: int
) -> DataFrame:
    """Return each batch's ``keys`` in pass ``turn`` that are repeated across their host, with their page ``counts``."""
    schema = f"bucket long, {_COUNTS_SCHEMA}, needed array<long>, part long"
    local_counts_df = _map_parts(
        parts_df, partial(_PageBatch.counts, turn=turn, buckets=buckets), config, schema
    )
    # Markup variants of the same text may span batches, so deduplicate their keys globally before counting.
    variants_df = parts_df.where(F.size("variants") > 0)
    variants_df = _map_parts(
        variants_df,
        partial(_PageBatch.variant_keys, turn=turn),
        config,
        "key long, identity binary",
    )
    variant_counts_df = (
        variants_df.distinct()
        .groupBy("key")
        .count()
        .groupBy(pmod("key", lit(buckets)).alias("bucket"))
    )
    variant_counts_df = variant_counts_df.agg(
        collect_list(struct("key", "count")).alias("sums")
    )
    variant_counts_df = variant_counts_df.selectExpr(
        "bucket", "sums.key", "sums.count", "sums.count AS needed", "-1L AS part"
    )
    partial_counts_df = local_counts_df.union(variant_counts_df).withColumn(
        "bucket", col("bucket").cast("int")
    )
    return group_by_bucket(partial_counts_df, "bucket").applyInArrow(
        _sum_counts, f"part long, {_COUNTS_SCHEMA}"
    )


def _sum_counts(reports: pa.Table) -> pa.Table:
    keys, counts, thresholds = flatten_array_columns(
        reports, "keys", "counts", "needed"
    )
    part_ids = np.repeat(
        reports["part"].to_numpy(), pc.list_value_length(reports["keys"]).to_numpy()
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    keep_mask = (totals >= thresholds) & (part_ids >= 0)
    repeats_by_part = pack_by_bucket(
        part_ids[keep_mask], keys=keys[keep_mask], counts=totals[keep_mask]
    )
    return pa.table(repeats_by_part).rename_columns(["part", "keys", "counts"])


def _group_repeats_by_part(repeats_df: DataFrame) -> DataFrame:
    grouped_df = repeats_df.groupBy("part").agg(
        collect_list(struct("keys", "counts")).alias("sums")
    )
    return grouped_df.select(
        "part",
        flatten("sums.keys").alias("keys"),
        flatten("sums.counts").alias("counts"),
    )


def _compute_article_depths(parts_df: DataFrame, config: TemplateConfig) -> DataFrame:
    """For each batch's layouts, find the depth of the smallest headline ancestor containing most of the host's unique text."""
    sizes_df = step(
        _map_parts(
            parts_df,
            _PageBatch.sizes_by_depth,
            config,
            "part long, layout long, depth long, size long",
        )
    )
    layout_window = Window.partitionBy("layout")
    totals_df = sizes_df.groupBy("layout", "depth").agg(F.sum("size").alias("size"))
    totals_df = totals_df.withColumn(
        "reached",
        2 * F.sum("size").over(layout_window.orderBy("depth"))
        >= F.sum("size").over(layout_window),
    )
    depths_df = (
        totals_df.where("reached").groupBy("layout").agg(F.min("depth").alias("depth"))
    )
    part_depths_df = (
        sizes_df.select("part", "layout").distinct().join(depths_df, "layout")
    )
    return part_depths_df.groupBy("part").agg(
        collect_list(array("layout", "depth")).alias("depths")
    )


def _map_parts(
    parts_df: DataFrame,
    func: Callable[[_PageBatch], pa.RecordBatch],
    config: TemplateConfig,
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield func(_PageBatch(dict(zip(batch.schema.names, values)), config))

    return parts_df.mapInArrow(process_partition, schema)


def _parse_pages(
    batches: Iterable[pa.RecordBatch], group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per page batch, with its parsed pages serialized as a compressed blob that is cheap to store and join."""
    for batch in batches:
        sizes = pc.binary_length(batch["html"]).to_numpy()
        for start, stop in pairwise(
            [
                *np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // group_bytes)),
                len(batch),
            ]
        ):
            rows, element_cache = batch.slice(start, stop - start), {}
            pages = [
                split_blocks(html, element_cache) for html in rows["html"].to_pylist()
            ]
            scopes = list(
                map(_get_scope_keys, rows["host"].to_numpy().view(np.uint64), pages)
            )
            text_hashes = [
                xxhash.xxh3_128_digest(
                    "\n".join([str(host), *(block.text for block in blocks)]).encode()
                )
                for host, blocks in zip(rows["host"].to_pylist(), pages)
            ]
            markup_hashes = [
                xxhash.xxh3_128_digest(repr([block[1:] for block in blocks]).encode())
                for blocks in pages
            ]
            rows = rows.drop_columns("html").append_column(
                "blocks", pa.array(pages, pa.list_(_BLOCK_TYPE))
            )
            rows = rows.append_column("identity", pa.array(text_hashes, pa.binary()))
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 7), use_threads=False
            )
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write(rows)
            blocks = [block for page in pages for block in page]
            record = {
                "content": sink.getvalue().to_pybytes(),
                "digests": list(
                    zip(range(len(rows)), text_hashes, markup_hashes, scopes)
                ),
                "n_tokens": sum(
                    _PATH_TOKENS + 1 + block.text.count(" ") for block in blocks
                ),
                "has_headline": any(
                    block.is_headline and FURNITURE < block.zone < ARTICLE
                    for block in blocks
                ),
            }
            yield pa.RecordBatch.from_pylist([record], _PARSED_SCHEMA)


def _get_scope_keys(host: np.uint64, blocks: list[Block]) -> list[int]:
    """Return a page's scope keys: one for its host and one per layout hash among its ``BODY`` and ``MAIN`` blocks."""
    layout_hashes = np.array(
        list({block.frame for block in blocks if FURNITURE < block.zone < ARTICLE}),
        np.uint64,
    )
    return (
        np.append(host, hash_pairs(np.full_like(layout_hashes, host), layout_hashes))
        .view(np.int64)
        .tolist()
    )


class _PageBatch:
    """Columnar view of a batch of pages. ``row`` also holds the host-level statistics joined to the batch."""

    def __init__(self, row: dict[str, pa.Scalar], config: TemplateConfig) -> None:
        self.row, self.template = row, config
        self.pages = pa.ipc.open_stream(row["content"].as_py()).read_next_batch()
        self.page = self.pages["blocks"].value_parent_indices().to_numpy()
        self.block_texts, paths, *features = self.pages["blocks"].flatten().flatten()
        (
            self.zones,
            self.is_links,
            self.is_headline,
            self.shared_depths,
            layout_hashes,
        ) = map(np.asarray, features)
        self.bounds = sizes_to_offsets(
            np.bincount(self.page, minlength=len(self.pages))
        )
        self.tokens = split_words(
            pc.binary_join_element_wise(paths, self.block_texts, " ")
        )
        self.hashes = self.tokens.hashes()
        self.host_keys = self.pages["host"].to_numpy().view(np.uint64)
        page_indices, suffixes = enumerate_windows(
            self.tokens.bounds[self.bounds], config.min_tokens
        )
        # A window centered in a BODY or MAIN block is counted a second time, scoped to that block's layout hash.
        center_blocks = np.repeat(
            np.arange(len(self.page)), np.diff(self.tokens.bounds)
        )[suffixes + config.min_tokens // 2]
        layout_windows = np.flatnonzero(
            ((self.zones != FURNITURE) & (self.zones != ARTICLE))[center_blocks]
        )
        self.window_page = np.append(page_indices, page_indices[layout_windows])
        self.suffixes = np.append(suffixes, suffixes[layout_windows])
        self.scopes = np.append(
            self.host_keys[page_indices],
            hash_pairs(
                self.host_keys[page_indices[layout_windows]],
                layout_hashes[center_blocks[layout_windows]],
            ),
        )
        self.is_framed = np.arange(len(self.suffixes)) >= len(suffixes)
        window_hashes = reduce_windows(self.hashes, config.min_tokens, hash_pairs)[
            self.suffixes
        ]
        self.keys = hash_pairs(self.scopes, window_hashes).view(np.int64)

    def counts(self, turn: int, buckets: int) -> pa.RecordBatch:
        """Return each key in pass ``turn`` with its ``singles`` page count (possibly 0) and its minimum repeat threshold."""
        window_indices = self._in_pass(turn)
        page_indices = self.window_page[window_indices]
        scope_codes = (
            pa.array(self.scopes[window_indices]).dictionary_encode().indices.to_numpy()
        )
        ranks = _compute_suffix_ranks(
            self.tokens.codes,
            self.suffixes[window_indices],
            self.template.min_tokens,
            scope_codes,
        )
        window_by_rank = np.zeros(ranks.max(initial=-1) + 1, np.int64)
        window_by_rank[ranks] = window_indices
        is_single = self._is_among("singles")[page_indices]
        counts = _count_distinct_pages(
            ranks[is_single], page_indices[is_single], len(window_by_rank)
        )
        keys = self.keys[window_by_rank]
        thresholds = np.ceil(np.minimum(*self._thresholds(window_by_rank))).astype(
            np.int64
        )
        partial_counts = pack_by_bucket(
            keys % buckets, keys=keys, counts=counts, needed=thresholds
        )
        return partial_counts.append_column(
            "part", pa.repeat(self.row["part"], len(partial_counts))
        )

    def variant_keys(self, turn: int) -> pa.RecordBatch:
        """Return the keys in pass ``turn`` that occur on ``variants`` pages, with each page's text hash (``identity``)."""
        window_indices = self._in_pass(turn)
        window_indices = window_indices[
            self._is_among("variants")[self.window_page[window_indices]]
        ]
        return pa.record_batch(
            {
                "key": self.keys[window_indices],
                "identity": self.pages["identity"].take(
                    self.window_page[window_indices]
                ),
            }
        )

    def sizes_by_depth(self) -> pa.RecordBatch:
        """Sum each page's unique text length by common-ancestor depth with its headline. Duplicate pages contribute nothing."""
        is_kept, _ = self._sift()
        is_canonical = (self._is_among("singles") | self._is_among("variants"))[
            self.page
        ]
        sizes = pc.utf8_length(self.block_texts).to_numpy() * (
            is_kept & ~self.is_headline & is_canonical
        )
        rows, part_id = [], self.row["part"].as_py()
        for layout, block_indices, ancestor_depths in self._around_headlines(is_kept):
            totals = np.bincount(ancestor_depths, sizes[block_indices], minlength=1)
            rows += [
                (part_id, layout, depth, int(size))
                for depth, size in enumerate(totals)
                if size or not depth
            ]
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.record_batch(dict(zip(["part", "layout", "depth", "size"], columns)))

    def texts(self) -> pa.RecordBatch:
        """Extract the main text of each page."""
        is_kept, is_template = self._sift()
        article_depths = dict(self.row["depths"].as_py() or [])
        for layout, block_indices, ancestor_depths in self._around_headlines(is_kept):
            is_kept[block_indices[ancestor_depths < article_depths[layout]]] = False
        offsets = pa.array(sizes_to_offsets(self._per_page(is_kept)), pa.int32())
        text = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.block_texts.filter(is_kept)), "\n"
        )
        metrics = {
            "n_chars": pc.utf8_length(text).cast("int64"),
            "n_template_blocks": self._per_page(is_template),
        }
        return pa.record_batch(
            {
                "page_id": self.pages["page_id"],
                "url": self.pages["url"],
                "text": text,
                **metrics,
            }
        )

    def _in_pass(self, turn: int) -> np.ndarray:
        return np.flatnonzero((self.keys >> 32) % _NUM_PASSES == turn)

    def _thresholds(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum page counts for the given windows to count as repeated outside and inside an article."""
        config = self.template
        is_layout_scoped = self.is_framed[window_indices]
        scope_sizes = _look_up(
            self.scopes[window_indices].view(np.int64),
            *self.row["scopes"].values.flatten(),
        )
        non_article_thresholds = np.maximum(
            np.where(is_layout_scoped, config.layout_pages, config.min_pages),
            config.min_share * scope_sizes,
        )
        return non_article_thresholds, np.where(
            is_layout_scoped,
            np.inf,
            np.maximum(config.article_pages, config.article_share * scope_sizes),
        )

    def _sift(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two block masks: unique prose in the page's highest-ranked zone, and template blocks."""
        page_indices, zones = self.page, self.zones
        page_counts = _look_up(
            self.keys, self.row["keys"].values, self.row["counts"].values
        )
        is_repeated, meets_article_threshold = (
            page_counts >= threshold for threshold in self._thresholds(slice(None))
        )
        is_prose = (zones != FURNITURE) & ~self.is_links
        is_common = self._is_covered(is_repeated) & (zones != ARTICLE)
        has_unique_text = self._per_page(is_prose & ~is_common)[page_indices] > 0
        is_template = (is_common & has_unique_text) | self._is_covered(
            meets_article_threshold
        )
        is_unique = is_prose & ~is_template
        best_zone = np.zeros(len(self.pages), zones.dtype)
        np.maximum.at(best_zone, page_indices[is_unique], zones[is_unique])
        return is_unique & (zones == best_zone[page_indices]), is_template

    def _is_covered(self, is_repeated: np.ndarray) -> np.ndarray:
        covered_cumsum = sizes_to_offsets(
            _max_over_covering_windows(
                is_repeated, self.suffixes, len(self.hashes), self.template.min_tokens
            )
        )
        starts = self.tokens.bounds[:-1] + _PATH_TOKENS
        stops = self.tokens.bounds[1:]
        return covered_cumsum[stops] - covered_cumsum[
            starts
        ] >= self.template.min_cover * (stops - starts)

    def _around_headlines(
        self, is_kept: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(layout, block_indices, ancestor_depths)`` for each page with a kept headline outside article markup.

        The indices cover the page's other blocks, and the depths count the ancestors each shares with the headline.
        """
        headlines = np.flatnonzero(is_kept & self.is_headline & (self.zones != ARTICLE))
        headlines = headlines[changes(self.page[headlines])]
        page_indices = self.page[headlines]
        layouts = self.host_keys[page_indices]
        for offset in range(_PATH_TOKENS):
            layouts = hash_pairs(
                layouts, self.hashes[self.tokens.bounds[headlines] + offset]
            )
        page_spans = zip(
            layouts.view(np.int64).tolist(),
            self.bounds[page_indices],
            headlines,
            self.bounds[page_indices + 1],
        )
        for layout, start, headline, stop in page_spans:
            depths_before = np.minimum.accumulate(
                self.shared_depths[headline:start:-1]
            )[::-1]
            depths_after = np.minimum.accumulate(
                self.shared_depths[headline + 1 : stop]
            )
            yield layout, np.r_[start:headline, headline + 1 : stop], np.concatenate(
                [depths_before, depths_after]
            )

    def _is_among(self, column: str) -> np.ndarray:
        return np.isin(np.arange(len(self.pages)), self.row[column].as_py() or [])

    def _per_page(self, block_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.page[block_mask], minlength=len(self.pages))


def _compute_suffix_ranks(
    tokens: np.ndarray,
    suffixes: np.ndarray,
    prefix_length: int,
    groups: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the dense rank of each suffix, ordered by group ID and then by its first ``prefix_length`` tokens.

    Only the given suffixes are sorted, so each pass sorts just its own subset. Each round extends the
    ranked prefixes by as many tokens as fit in 63 bits. Any longer repeat is a chain of repeats of
    ``prefix_length`` tokens, so sorting stops there and tied suffixes form one suffix array interval.
    """
    prefixes = np.zeros(len(suffixes), np.int64) + groups
    radix = int(tokens.max(initial=0)) + 1
    for offset in range(prefix_length):
        if (int(prefixes.max(initial=0)) + 1) * radix > 1 << 63:
            prefixes = np.unique(prefixes, return_inverse=True)[1]
        prefixes = prefixes * radix + tokens[suffixes + offset]
    return np.unique(prefixes, return_inverse=True)[1]


def _look_up(
    query_keys: np.ndarray, keys: pa.Array | None, counts: pa.Array | None
) -> np.ndarray:
    """Return the count for each query key, or 0 if the key is missing."""
    if keys is None:
        return np.zeros(len(query_keys), np.int64)
    return counts.take(pc.index_in(pa.array(query_keys), keys)).fill_null(0).to_numpy()


def _count_distinct_pages(
    ranks: np.ndarray, page_ids: np.ndarray, n_ranks: int
) -> np.ndarray:
    pairs = np.sort((ranks.astype(np.int64) << 32) | page_ids)
    return np.bincount(pairs[changes(pairs)] >> 32, minlength=n_ranks)


def _max_over_covering_windows(
    values: np.ndarray, suffixes: np.ndarray, n_tokens: int, width: int
) -> np.ndarray:
    """Return, per token, the maximum value among the windows that cover it."""
    padded = np.zeros(n_tokens + width - 1, values.dtype)
    np.maximum.at(padded, suffixes + width - 1, values)
    return reduce_windows(padded, width, np.maximum)
