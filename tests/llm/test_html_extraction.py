"""Tests for splitting malformed HTML into blocks, repeat counting and site-level extraction. All pages are synthetic."""

import random
import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetledger.llm.html_blocks import FURNITURE, split_blocks
from fleetledger.llm.html_extraction import (
    TemplateConfig,
    _compute_suffix_ranks,
    extract_main_text,
    count_pages_per_token,
)
from fleetledger.llm.queries import page_main_texts
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    pages,
    generate_prose,
    corpus_sql_rows,
    with_colliding_columns,
)


def make_page_without_hints(text):
    """Build a page whose markup does not indicate which blocks are boilerplate."""
    first, *rest = (f"<p>{line}</p>" for line in text.split("\n"))
    return (
        "<body><div class=a>The Daily Example, news from far and wide</div>"
        f"<div class=b>{first}<div class=c>Advertisement</div>{''.join(rest)}</div>"
        "<div class=d>Everything on this site belongs to its makers.</div></body>"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&#33; &eacute;&lt;p&gt;</p>", ["a & b! é<p>"]),
        (
            "<P> one\n\t two <B>thr</B>ee<BR>four<p>five",
            ["one two three", "four", "five"],
        ),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a > b">yes',
            ["yes"],
        ),
        ("<title>no</title>1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]),
        ("<p class=ad>no<p>yes<ul><li class='share-it'>no<li>too</ul>", ["yes", "too"]),
        (
            "<p>keep <button>no</button>this<span hidden>no</span></p></div></p>",
            ["keep this"],
        ),
        (
            "<header>no</header><article><header><h1>yes</h1></header><div id=userComments>no",
            ["yes"],
        ),
        (
            "<div class='has-sidebar download'>yes</div><form><main>too</main>no</form>",
            ["yes", "too"],
        ),
        ("<p>cut <a href='x", ["cut"]),
    ],
)
def test_split_blocks(html, blocks):
    assert [
        block.text for block in split_blocks(html) if block.zone != FURNITURE
    ] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'&#; a", "<p", "<li>", "</a>", "<!--", "<script", "&#99999999999;"]
        )
    )
)
def test_split_blocks_accepts_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(fragments))
    )


def test_suffix_array_counts_distinct_pages():
    rng, width = random.Random(1), 5
    streams = [rng.choices(range(3), k=rng.randrange(40)) for _ in range(30)]
    page_ids = [i % 20 for i in range(30)]
    ngrams = [
        [tuple(stream[pos : pos + width]) for pos in range(len(stream) - width + 1)]
        for stream in streams
    ]

    def count_distinct_pages(ngram):
        return len(
            {
                page_id
                for page_id, page_ngrams in zip(page_ids, ngrams)
                if ngram in page_ngrams
            }
        )

    expected = [
        max(
            map(count_distinct_pages, page_ngrams[max(pos - width + 1, 0) : pos + 1]),
            default=0,
        )
        for stream, page_ngrams in zip(streams, ngrams)
        for pos in range(len(stream))
    ]
    offsets = np.cumsum([0, *map(len, streams)])
    assert (
        count_pages_per_token(
            np.array(sum(streams, [])), offsets, np.array(page_ids), width
        ).tolist()
        == expected
    )


def test_only_requested_suffixes_are_sorted(monkeypatch):
    tokens = np.random.default_rng(1).choice([0, 1, 2**31 - 1], 4000).astype(np.int32)
    suffixes = np.arange(0, 3990, 4)
    input_sizes = []
    original_unique = np.unique
    monkeypatch.setattr(
        np,
        "unique",
        lambda values, **kwargs: input_sizes.append(len(values))
        or original_unique(values, **kwargs),
    )
    ranks = _compute_suffix_ranks(tokens, suffixes, 7)
    ngrams = [tuple(tokens[pos : pos + 7]) for pos in suffixes]
    assert ranks.tolist() == list(map(sorted(set(ngrams)).index, ngrams))
    assert set(input_sizes) == {len(suffixes)}


def test_tag_cache_does_not_change_blocks():
    html = "<div class=a><p class=b>text</p></div>"
    tag_cache = {}
    for prefix in (
        "",
        "<nav>",
        "<article>",
        "<blockquote><span>",
        "<span>",
        "<div lang=fr>",
        "",
    ):
        assert split_blocks(prefix + html, tag_cache) == split_blocks(prefix + html)


def test_templates_are_learned_per_host_when_split_into_groups(spark):
    texts = {page_id: generate_prose(page_id, 100) for page_id in range(200)}
    rows = [
        (page_id, f"https://big.example/{page_id}", make_page_without_hints(text))
        for page_id, text in texts.items()
    ]
    # Add duplicates of one article, a quotation shared by several articles, and another host's template used as content.
    texts |= dict.fromkeys(range(300, 304), generate_prose(300, 90)) | {
        304: generate_prose(304, 90)
    }
    for page_id in range(300, 305):
        rows.append(
            (
                page_id,
                f"http://user@COPIES.example:80/{page_id}",
                make_page_without_hints(texts[page_id]),
            )
        )
    for page_id in range(400, 412):
        texts[page_id] = generate_prose(page_id, 30) + (
            f"\n{generate_prose(7, 30)}" if page_id % 2 else ""
        )
        body = texts[page_id].replace("\n", "<p>")
        html = f"<div>x{page_id}</div><article><p>{body}<div>Pay us to read more stories like this one.</div></article>"
        rows.append((page_id, f"https://quotes.example/{page_id}", html))
    texts[500] = "The Daily Example, news from far and wide"
    rows.append(
        (500, "https://alone.example/", f"<body><div class=a>{texts[500]}</div>")
    )

    result_df = extract_main_text(
        pages(spark, rows), TemplateConfig(group_bytes=50_000)
    )
    assert dict(result_df.select("page_id", "text").collect()) == texts


def test_excludes_unmarked_ads_and_comments_outside_learned_article(spark):
    def make_page(page_id, body):
        return (
            f"<body><h1>The Daily Example</h1><table><tr><td>{generate_prose(-page_id, 12)}<td>"
            f"<div><div><h1>Story {page_id}</h1></div><div><p>{body}</div></div>"
            f"<div><div><p>{generate_prose(1000 + page_id, 15)}</div></div></table>"
        )

    # On some pages the comment is longer than the article.
    bodies = {
        page_id: generate_prose(page_id, 40 if page_id % 4 else 3)
        for page_id in range(1, 13)
    }
    rows = [
        (page_id, "https://plain.example", make_page(page_id, body))
        for page_id, body in bodies.items()
    ]
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert_same_rows(
        result_df,
        [(page_id, f"Story {page_id}\n{body}") for page_id, body in bodies.items()],
    )


def test_group_size_does_not_change_result(spark):
    texts = {page_id: generate_prose(page_id, 60) for page_id in range(10)}
    rows = [
        (page_id, "https://flooded.example", make_page_without_hints(text))
        for page_id, text in texts.items()
    ]
    # A large number of duplicates must not prevent the real pages from being compared with each other.
    texts |= dict.fromkeys(range(1000, 3000), "Not found")
    rows += [
        (page_id, "https://flooded.example", "<p>Not found")
        for page_id in range(1000, 3000)
    ]
    # Where the comment is longer than the article, the article boundary can only be learned from the other pages.
    for page_id in range(20, 32):
        body = generate_prose(page_id, 40 if page_id % 4 else 3)
        texts[page_id] = f"Story {page_id}\n{body}"
        html = f"<div><h1>Story {page_id}</h1><p>{body}</div><div><p>{generate_prose(-page_id, 15)}</div>"
        rows.append((page_id, "https://plain.example", html))
    # The same text in two layouts counts as one page, but contributes to both templates.
    for page_id, seed, css_class in [
        (40, 40, "a"),
        (41, 40, "b"),
        (42, 42, "a"),
        (43, 43, "b"),
    ]:
        texts[page_id] = f"{generate_prose(seed, 20)}\nBy {seed}"
        html = f"<div class={css_class}>Welcome to our site</div><p>{generate_prose(seed, 20)}<p class={css_class}>By {seed}"
        rows.append((page_id, "https://skins.example", html))

    unsplit_df, split_df = (
        extract_main_text(pages(spark, rows), TemplateConfig(group_bytes=size))
        for size in (4 << 20, 300)
    )
    assert dict(split_df.select("page_id", "text").collect()) == texts
    assert sorted(unsplit_df.collect()) == sorted(split_df.collect())


def test_multiple_layouts_or_languages_on_one_host(spark):
    texts, rows = {}, []
    for page_id in range(200):
        variant = ["de", "en", "es", "fr", "it"][page_id % 5]
        host, wrapper = (
            ("layouts", f"div class={variant}")
            if page_id < 100
            else ("languages", f"html lang={variant}")
        )
        header, footer = (
            " ".join(generate_prose(seed + page_id % 5, 15).split())
            for seed in (1000, 2000)
        )
        texts[page_id] = body = generate_prose(page_id, 30)
        # A quotation is kept even if no other page has such an element.
        if page_id < 8:
            texts[page_id] += f"\n{generate_prose(3000, 20)}"
            body += f"<blockquote><p>{generate_prose(3000, 20)}</blockquote>"
        html = f"<{wrapper}><div class=a>{header}</div><div class=b><p>{body}</div><div class=c>{footer}</div>"
        rows.append((page_id, f"https://{host}.example/{page_id}", html))
    result_df = extract_main_text(pages(spark, rows), TemplateConfig(group_bytes=2_000))
    assert dict(result_df.select("page_id", "text").collect()) == texts


def test_edge_case_rows(spark):
    long_text = generate_prose(1, 100_000)
    text_by_row = {
        (1, None, None): "",
        (2, "", ""): "",
        (None, "https://a.example", "<p>no id 🙂"): "no id 🙂",
        (3, "not an address", "<nav><a href=/>Home</a></nav>"): "",
        (
            4,
            "https://b.example",
            "<div>" * 5000 + long_text.replace("\n", "<br>"),
        ): long_text,
        (5, "https://c.example", None): "",
    }
    result_df = extract_main_text(
        with_colliding_columns(pages(spark, [*text_by_row, *text_by_row]))
    ).drop("n_template_blocks")
    assert_same_rows(
        result_df,
        [
            (page_id, url, text, len(text))
            for (page_id, url, _), text in text_by_row.items()
        ]
        * 2,
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).count() == 0


def test_query_returns_full_article_text(spark, medium_dir):
    expected = []
    for page_id, html in corpus_sql_rows("SELECT page_id, html FROM pages", medium_dir):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"(?s)<article>(.*)</article>", html)[1].replace("<b>", ""),
        )
        expected.append(
            (
                page_id,
                "\n".join(
                    " ".join(unescape(block).split())
                    for block in blocks
                    if block.strip()
                ),
            )
        )
    assert_same_rows(
        page_main_texts(spark, medium_dir).select("page_id", "text"), expected
    )
