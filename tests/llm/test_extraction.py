"""Tests that articles embedded in site templates are extracted unchanged. All sites and comments are synthetic."""

from __future__ import annotations

import json
import re
from html import unescape
from random import Random

import pytest

from shelfcast.llm import tables
from shelfcast.llm.extraction import extract_main_text
from shelfcast.llm.markup import parse_page
from shelfcast.llm.queries import main_texts
from shelfcast.llm.templates import infer_templates
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import sort_rows, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

# This layout has no semantic markup, so its boilerplate can only be detected by comparing pages.
UNLABELLED_TEMPLATE = """<html><body><div class=a1>Example Daily</div><div class=a2>{links}</div>
<div class=b><div class=c><h1>{title}</h1><div class=d>{paragraphs}<div class=e>Tell your friends about us.</div>
<div class=f>{links}</div>{comments}</div></div><div class=g><p>{aside}</p></div></div><div class=h>{aside}</div>"""
COMMENT_TEMPLATE = (
    "<div class=k><div class=m>{}</div><p>{}</p><div class=n>Answer</div></div>"
)

LABELLED_TEMPLATE = """<!DOCTYPE html><title>{title}</title><script>let end = "</p>";</script><body class=has-sidebar>
<div class="page with-sidebar"><header><h1>Example</h1><nav>{links}</nav></header><main><article>
<header><h1>{title}</h1></header><div class=adSlot>{aside}</div>{paragraphs}<p hidden>{aside}</p>
<form><p>{aside}</p></form><section id=comments><article><p>{aside}</p></article></section></article></main>
<aside><article><p>{aside}</p></article></aside><footer>{aside}</footer></div>"""

WRAPPED_TEMPLATE = """<form id=all><div class=header><h1>Example</h1>{links}</div><div class="body has-comments">
<div class=post-header><h1>{title}</h1></div><div class=text>{paragraphs}</div></div><p class=cookies>{aside}</form>"""

TABLE_TEMPLATE = "<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<td>{aside}<tr><td>All rights reserved</table>"


def generate_site_pages(
    rng: Random, host: str, template: str, n_pages: int
) -> list[tuple[str, str, str]]:
    """Generate ``(url, html, main_text)`` tuples for one site from a template."""
    pages = []
    for i in range(n_pages):
        blocks = [
            generate_text(rng, 4),
            *(
                generate_text(rng, rng.randint(20, 60))
                for _ in range(rng.randint(2, 6))
            ),
        ]
        html = template.format(
            title=blocks[0],
            paragraphs="".join(f"<p>{block}</p>" for block in blocks[1:]),
            links="".join(
                f"<a href='/{word}'>{word}</a> "
                for word in generate_text(rng, 5).split()
            ),
            comments="".join(
                COMMENT_TEMPLATE.format(generate_text(rng, 2), generate_text(rng, 40))
                for _ in range(i % 4)
            ),
            aside=generate_text(rng, 12),
        )
        pages.append((f"https://{host}/{i}", html, "\n\n".join(blocks)))
    return pages


@pytest.mark.parametrize("broadcast_bytes", [tables.MAX_BROADCAST_BYTES, 0])
def test_extracts_main_text_from_all_layouts(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(12)
    long_page_blocks = ["word " * 20 + str(i) for i in range(8000)]
    cases = [
        *generate_site_pages(rng, "a.example", UNLABELLED_TEMPLATE, 12),
        *generate_site_pages(rng, "b.example", LABELLED_TEMPLATE, 6),
        *generate_site_pages(rng, "b.example", TABLE_TEMPLATE, 6),
        *generate_site_pages(rng, "single.example", LABELLED_TEMPLATE, 1),
        *generate_site_pages(rng, "wrapped.example", WRAPPED_TEMPLATE, 2),
        *generate_site_pages(rng, "copies.example", LABELLED_TEMPLATE, 1) * 5,
        (None, "no markup &amp; no host", "no markup & no host"),
        ("not a url", None, ""),
        ("https://c.example", "", ""),
        ("https://c.example", "<nav>menu only</nav>", ""),
        (
            "https://long.example",
            "<p>" + "<p>".join(long_page_blocks),
            "\n\n".join(long_page_blocks),
        ),
        ("https://deep.example", "<div>" * 3000 + "deep", "deep"),
    ]
    rows = [(i or None, url, html) for i, (url, html, _) in enumerate(cases)]
    pages = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, rows), "text", "template", "host_key"
    )
    extracted = extract_main_text(pages, infer_templates(pages)).select(
        "page_id", "url", "text", "template"
    )
    expected = [
        (i or None, url, text, "extra") for i, (url, _, text) in enumerate(cases)
    ]
    assert sort_rows(extracted.collect()) == sort_rows(expected)


def test_infers_nested_classes_and_excludes_unordered_class(spark):
    def make_html(page_id: int) -> str:
        unordered_headings = ["<h2>x</h2><h3>y</h3>", "<h3>y</h3><h2>x</h2>", ""][
            page_id % 3
        ]
        return f"<ul>{'<li><p>item</p></li>' * (1 + page_id)}</ul>{unordered_headings}"

    pages = make_df(
        spark, PAGES_SCHEMA, [(i, "http://a.example/", make_html(i)) for i in range(9)]
    )
    root, repeated = sorted(
        json.loads(infer_templates(pages).first().template),
        key=lambda entry: entry["repeats"],
    )
    assert (len(root["tokens"]), root.get("parent")) == (2, None)
    assert (len(repeated["tokens"]), repeated["parent"], repeated["repeats"]) == (
        3,
        root["vector"],
        True,
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p><b>one<br><p>two\n\t three", ["one", "two three"]),
        ("<P>a<i>b</i>c<br/>d&nbsp;&#233;&lt;p&gt;</P>e", ["abc d é<p>", "e"]),
        ("<p title='a>b'>1 < 2<!-- <p>no --></p></div></span>", ["1 < 2"]),
        (
            "<style>p{}</style><SCRIPT src=x></SCRIPT><svg/>shown<script>never closed",
            ["shown"],
        ),
        (
            "<p>a <span style='display: none'>b <span>c</span> d</span>e<button>f</p><p>g",
            ["a e", "g"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><a href", ["a", "b", "c", "d"]),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_empty_input_returns_no_texts(spark):
    pages = make_df(spark, PAGES_SCHEMA, [])
    assert extract_main_text(pages, infer_templates(pages)).collect() == []


def test_main_texts_query_extracts_articles_from_generated_pages(spark, generated_data):
    expected = []
    for page_id, url, html in collect_sorted_rows(
        spark.read.parquet(f"{generated_data}/pages.parquet")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(main_texts(spark, generated_data)) == expected
