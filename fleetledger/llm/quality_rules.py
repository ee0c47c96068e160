"""Line-level quality filtering using only built-in Spark functions.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are
removed. A document is rejected if this removes too much of its text, or if the original text is too
short or too repetitive. Documents are evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fleetledger.llm.frames import WORD_PATTERN, doc_id, let, sanitize_text

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal notices and banners, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&<>!]"
_MENU_SEPARATOR = r" [|>»›·•](?= |$)"
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
_REPEAT_NGRAM_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Percentages are integers so that comparisons are exact."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50
    max_noise_percent: int = 15
    max_menu_item_chars: int = 30
    max_notice_chars: int = 160
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def line_fault(self, line: Column) -> Column:
        """Return the first rule a line fails (``navigation``, ``boilerplate`` or ``punctuation``), or null.

        Navigation matches a standalone link label or short items between separators. Boilerplate
        matches a short line containing a known phrase. Punctuation fails if the line has no sentence
        terminator or too high a ratio of symbols and exclamation marks. Lines without words pass.
        """
        length = F.length(line)
        lowercase_line = lower(line)
        separator_count = regexp_count(line, lit(_MENU_SEPARATOR))
        is_short = length <= self.max_notice_chars
        is_label = btrim(lowercase_line, lit(" \t\r.…:»›>")).isin(
            *self.navigation_labels
        )
        has_phrase = lit(False)
        for phrase in self.boilerplate_phrases:
            has_phrase |= lowercase_line.contains(phrase)
        is_noisy = 100 * regexp_count(line, lit(_NOISE)).cast(
            "long"
        ) > self.max_noise_percent * length.cast("long")
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(
                (separator_count >= 2)
                & (length / (separator_count + 1) <= self.max_menu_item_chars),
                "navigation",
            )
            .when(is_short & is_label, "navigation")
            .when(is_short & has_phrase, "boilerplate")
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, quality metrics, cleaned text and filter result for each row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams) are computed on the
    original text. ``base_failed`` flags too few words or too much repetition. ``line_faults`` has one
    entry per line, ``clean_text`` joins the passing lines, ``lost_chars`` is the total length of the
    failing lines, and ``kept`` is true if the document passes. Null or empty text has zero counts and
    is rejected. Null and duplicate ids are passed through.
    """
    return _apply_rules(
        docs.select(struct(doc_id()).alias("row"), sanitize_text()), rules
    ).select("row.*", "verdict.*")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the passing documents with all their columns, removing failing lines from ``text``."""
    valid_df = _apply_rules(
        docs.select(struct("*").alias("row"), sanitize_text()), rules
    ).where("verdict.kept")
    return valid_df.select(
        col("row").withField("text", col("verdict.clean_text")).alias("row")
    ).select("row.*")


def _apply_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Evaluate the rules on ``text`` and return the ``row`` column with a ``verdict`` struct."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    line_faults = col("line_faults")
    rows = _with_columns_evaluated_once(
        rows,
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=split(text, "\n"),
    )
    rows = _with_columns_evaluated_once(
        rows,
        windows=_find_candidate_windows(words),
        worded_lines=F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
        line_faults=transform(lines, rules.line_fault),
    )
    failed_lines = F.filter(lines, lambda _, i: line_faults[i].isNotNull())
    metrics = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size("worded_lines") - size(array_distinct("worded_lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "lost_chars": F.length(array_join(failed_lines, "")),
    }
    rows = _with_columns_evaluated_once(
        rows, **{name: metric.cast("long") for name, metric in metrics.items()}
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_loss_threshold = 100 * col(
        "lost_chars"
    ) > rules.max_lost_percent * F.length(text).cast("long")
    result = struct(
        *metrics,
        line_faults,
        array_join(F.filter(lines, lambda _, i: line_faults[i].isNull()), "\n").alias(
            "clean_text"
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_loss_threshold).alias("kept"),
    )
    return rows.select("row", result.alias("verdict"))


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark would inline plain aliases into downstream lambdas and filters, recomputing an entire array
    for each of its elements. Generator output is never inlined this way.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def _find_candidate_windows(words: Column) -> Column:
    """Return the ``words`` and position of each n-gram with a duplicate hash, sorted so equal n-grams are adjacent.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a long
    with its hash in the high bits and its position in the low bits. Hashes are only a prefilter;
    duplicates are confirmed by comparing the words.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_REPEAT_NGRAM_WORDS)]

    def pack_entry(_: Column, position: Column) -> Column:
        return (
            shiftleft(F.hash(*get_ngram(position)).cast("long"), _POSITION_BITS)
            + position
        )

    def unpack_entry(entry: Column) -> Column:
        position = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("words"), position.alias("at")
        )

    def filter_candidates(entries: Column) -> Column:
        def has_duplicate_hash(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                shiftright(get(entries, j), _POSITION_BITS) for j in (i - 1, i + 1)
            )
            entry_hash = shiftright(entry, _POSITION_BITS)
            return (entry_hash == prev_hash) | (entry_hash == next_hash)

        return F.filter(entries, has_duplicate_hash)

    first_words = F.slice(
        words, 1, greatest(size(words) - _REPEAT_NGRAM_WORDS + 1, lit(0))
    )
    return sort_array(
        transform(
            let(sort_array(transform(first_words, pack_entry)), filter_candidates),
            unpack_entry,
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        return windows[i]["words"] == windows[i - 1]["words"]

    def get_word_positions(i: Column) -> Column:
        return array(
            *(
                windows[j]["at"] + offset
                for j in (i - 1, i)
                for offset in range(_REPEAT_NGRAM_WORDS)
            )
        )

    duplicate_indices = F.filter(sequence(lit(1), size(windows) - 1), equals_previous)
    return when(
        size(windows) > 1,
        size(array_distinct(flatten(transform(duplicate_indices, get_word_positions)))),
    ).otherwise(0)
