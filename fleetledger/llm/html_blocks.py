"""Split an HTML page into blocks of visible text, annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Page zones, ordered from least to most likely to contain the main text. FURNITURE is boilerplate.
FURNITURE, BODY, MAIN, ARTICLE = range(4)

# HTML tags grouped by parsing and rendering behavior.
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())

# Authored content (plain paragraphs, lists, tables and anything quoted) does not identify a layout, so the layout hash skips it.
_BODY_TEXT_TAGS = _PROSE_TAGS | frozenset(
    "caption dd dl dt li ol table tbody td tfoot th thead tr ul".split()
)
_QUOTE_TAGS = ("blockquote", "figure", "pre")
# The number in a class name such as "post-123" identifies the page, not the layout.
_SERIAL_NUMBER = re.compile(r"\d{2,}")

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)

_TAG_REST = r"""((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+){_TAG_REST}|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
# A class name such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\S*")


class Block(NamedTuple):
    """A text block with its three nearest block-level ancestors, its zone, and navigation and headline flags.

    ``shared_depth`` is the number of ancestors shared with the previous block. ``frame`` is the layout
    hash, computed from the layout elements between the root and the block, with their classes and languages.
    """

    text: str
    path: str
    zone: int
    is_links: bool
    is_headline: bool
    shared_depth: int
    frame: int


class _Element(NamedTuple):
    tag: str
    block: str
    path: tuple[str, str, str]
    zone: int
    frame: int


class _OpenElementStack:
    """Stack of currently open elements that tolerates missing and unmatched end tags."""

    def __init__(self, element_cache: dict[tuple, _Element]) -> None:
        self.known = element_cache
        self.stack = [_Element("", "", ("<>",) * 3, BODY, 0)]
        self.counts: Counter[str] = Counter()
        self.least_depth = 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            self.close("p")
        if (
            tag in _IMPLICITLY_CLOSED_TAGS
            and self.stack[-1].block in _IMPLICITLY_CLOSED_TAGS
        ):
            self.close(self.stack[-1].block)
        if tag == "a":
            self.close(tag)
        if tag in _VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/")):
            return
        is_quoted = tag in _QUOTE_TAGS or any(map(self.counts.get, _QUOTE_TAGS))
        cache_key = (self.stack[-1], tag, raw_attributes, is_quoted)
        self.stack.append(
            self.known.get(cache_key)
            or self.known.setdefault(cache_key, _create_child_element(*cache_key))
        )
        self.counts[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self.counts[tag] and closed_tag != tag:
            closed_tag = self.stack.pop().tag
            self.counts[closed_tag] -= 1
            self.least_depth = min(self.least_depth, len(self.stack))


def split_blocks(html: str, element_cache: dict | None = None) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed.

    Accepts any string, including malformed HTML. Share ``element_cache`` across calls to avoid
    reparsing start tags that recur in the same context.
    """
    open_elements = _OpenElementStack({} if element_cache is None else element_cache)
    blocks = []
    text_runs: list[tuple[str, int, bool]] = []

    def flush_block() -> None:
        # Drop inline boilerplate, such as a button, unless the block contains nothing else.
        zone = max(
            (zone for text, zone, _ in text_runs if text.strip()), default=FURNITURE
        )
        kept_runs = [
            (text, is_link)
            for text, run_zone, is_link in text_runs
            if run_zone != FURNITURE or zone == FURNITURE
        ]
        if text := " ".join("".join(text for text, _ in kept_runs).split()):
            parent = open_elements.stack[-1]
            link_density = sum(
                len(text.strip()) for text, is_link in kept_runs if is_link
            ) / len(text)
            is_links = link_density > 0.6 and not (
                parent.block in _PROSE_TAGS and zone > BODY
            )
            path = " ".join(parent.path)
            is_headline = parent.block == "h1"
            blocks.append(
                Block(
                    text,
                    path,
                    zone,
                    is_links,
                    is_headline,
                    open_elements.least_depth,
                    parent.frame,
                )
            )
            open_elements.least_depth = len(open_elements.stack)
        text_runs.clear()

    parts = [
        *_MARKUP.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")),
        None,
        "/",
        "html",
        "",
    ]
    for text, is_end_tag, tag, raw_attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_runs.append(
                (
                    unescape(text),
                    open_elements.stack[-1].zone,
                    open_elements.counts["a"] > 0,
                )
            )
        if tag:
            tag = tag.lower()
            if text_runs and tag in _BLOCK_TAGS:
                flush_block()
            if is_end_tag:
                open_elements.close(tag)
            else:
                open_elements.open(tag, raw_attributes)
    return blocks


def _create_child_element(
    parent: _Element, tag: str, raw_attributes: str, is_quoted: bool
) -> _Element:
    _, block_tag, path, zone, layout_hash = parent
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    if tag in _BLOCK_TAGS:
        block_tag = tag
        path = (
            *path[1:],
            f"<{'.'.join([tag, *attributes.get('class', '').split()[:1]])}>",
        )
        if not is_quoted and (tag not in _BODY_TEXT_TAGS or "class" in attributes):
            signature = f"{_SERIAL_NUMBER.sub('', path[-1])}{attributes.get('lang', '').lower()}"
            layout_hash = xxhash.xxh3_64_intdigest(
                signature.encode(errors="replace"), layout_hash
            )
    return _Element(
        tag, block_tag, path, _classify_zone(tag, attributes, zone), layout_hash
    )


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    names = {tag}
    if labels := " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    ):
        names.update(map(str.lower, _NAME_PART.findall(_LAYOUT_NAME.sub("", labels))))
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    # A header inside the main content holds the headline; any other header is site boilerplate.
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_NAMES
        or ("header" in names and parent_zone == BODY)
    ):
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_zone
    )
