"""Main text extraction for web pages, using each host's template to separate the article from boilerplate."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from shelfcast.llm.markup import HEADINGS, Block, Element, Page, parse_page
from shelfcast.llm.tables import unpack_row_struct
from shelfcast.llm.templates import host_key, compute_token_stats, with_template

# Slots with a link density above this threshold are treated as menus.
_MENU_LINK_SHARE = 0.7

# The article search only descends into a child that contains more than this fraction of the text.
_DOMINANT_SHARE = 0.6

# Minimum fraction of the text that an <article> element without a headline must contain to be accepted.
_ARTICLE_SHARE = 0.2


class _Template(NamedTuple):
    """A parsed template: fixed text tokens, per-role block, character and link character counts, and record roles."""

    fixed: set[int]
    slots: dict[int, tuple[int, int, int]]
    records: set[int]


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add or replace ``text`` with each page's main text, and drop the ``html`` column.

    ``templates`` comes from :func:`~shelfcast.llm.templates.infer_templates`. Extraction removes fixed template text,
    slots with high link density across the host, repeated records with a fixed label (comments, teasers), and elements
    marked as boilerplate. The article consists of the remaining slots in the element with the most text across the
    host. Its blocks are whitespace-normalized and separated by blank lines.

    Pages without a template fall back to their own slot statistics. Null HTML or a page without an article yields an
    empty string. Pages are not shuffled unless the templates are too large to broadcast. Duplicate rows are preserved.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_cached = lru_cache(256)(_parse_template)
        for html_batch, template_batch in batches:
            pairs = zip(html_batch, template_batch, strict=True)
            yield pa.array(
                [
                    _extract_page_text(
                        parse_page(doc.as_py()), parse_cached(tmpl.as_py())
                    )
                    for doc, tmpl in pairs
                ],
                pa.string(),
            )

    html = make_valid_utf8(coalesce("html", lit(""))).alias("html")
    rows = pages.select(struct("*").dropFields("html").alias("row"), host_key(), html)
    text = arrow_udf(extract_batches, "string")("html", "template")
    return unpack_row_struct(
        with_template(rows, templates, "html").withColumn("text", text), "text"
    )


def _parse_template(text: str | None) -> _Template:
    template = _Template(set(), {}, set())
    for token_group in json.loads(text or "[]"):
        fixed_tokens = {
            stats["token"] for stats in token_group["tokens"] if stats["is_text"]
        }
        template.fixed.update(fixed_tokens)
        for stats in token_group["tokens"]:
            if stats["n_blocks"]:
                template.slots[stats["token"]] = (
                    stats["n_blocks"],
                    stats["chars"],
                    stats["link_chars"],
                )
            if (
                fixed_tokens
                and token_group["repeats"]
                and len(token_group["tokens"]) - len(fixed_tokens) > 1
            ):
                template.records.add(stats["token"])
    return template


def _extract_page_text(page: Page, template: _Template) -> str:
    page_stats = compute_token_stats(page)
    content = _content_elements(page, template)
    weights: Counter[Element] = Counter()
    blocks = []
    for block in page.blocks:
        role, tag = block.element.role, block.element.tag
        n_blocks, chars, link_chars = template.slots.get(role) or page_stats[role][3:]
        is_menu = (
            link_chars > _MENU_LINK_SHARE * chars and tag != "p" and tag not in HEADINGS
        )
        if block.element in content and not is_menu:
            blocks.append(block)
            weights[block.element] += (
                (chars - link_chars) / n_blocks * (block.token not in template.fixed)
            )
    _accumulate_subtree_totals(page, weights)

    headlines = [
        block
        for block in blocks
        if block.element.tag == "h1" and block.token not in template.fixed
    ]
    article = _find_article_element(page, content, weights, headlines)
    article_elements = {article}
    for element in page.elements:
        if element.parent in article_elements:
            article_elements.add(element)
    if article_elements.isdisjoint(block.element for block in headlines):
        article_elements.update(block.element for block in headlines[:1])
    blocks = [block for block in blocks if block.element in article_elements]
    # A mostly fixed article means the host's pages are duplicates of one article, so its fixed text is real content.
    if (
        sum(len(block.text) for block in blocks if block.token in template.fixed)
        < weights[article]
    ):
        blocks = [block for block in blocks if block.token not in template.fixed]
    return "\n\n".join(block.text for block in blocks)


def _accumulate_subtree_totals(page: Page, totals: Counter[Element]) -> None:
    """Replace each element's value with the sum over its subtree, in place."""
    for element in page.elements[:0:-1]:
        totals[element.parent] += totals[element]


def _with_ancestors(elements: list[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _content_elements(page: Page, template: _Template) -> set[Element]:
    """Return the elements that are not in a boilerplate subtree.

    Wrappers around the main content, or around a headline and most of the text, are kept regardless of class or id.
    """
    chars: Counter[Element] = Counter()
    for block in page.blocks:
        chars[block.element] += len(block.text) - block.link_chars
    _accumulate_subtree_totals(page, chars)
    wrappers = _with_ancestors(
        [
            node
            for node in page.elements
            if node.tag == "main" or node.tag == "h1" and node.in_article
        ]
    )
    if not wrappers:
        headline_ancestors = _with_ancestors(
            [node for node in page.elements if node.tag == "h1"]
        )
        wrappers = {
            node
            for node in headline_ancestors
            if chars[node] > _DOMINANT_SHARE * chars[page.elements[0]]
        }
    content = {page.elements[0]}
    for element in page.elements:
        is_wrapper = element in wrappers and element.tag not in (
            "aside",
            "nav",
            "footer",
        )
        if element.parent in content and (
            is_wrapper or not (element.is_furniture or element.role in template.records)
        ):
            content.add(element)
    return content


def _find_article_element(
    page: Page,
    content: set[Element],
    weights: Mapping[Element, float],
    headlines: list[Block],
) -> Element:
    """Return the best ``<article>`` element, falling back to the innermost container with most of the text."""
    node, headline_ancestors = page.elements[0], _with_ancestors(
        [block.element for block in headlines]
    )
    candidates = [
        element
        for element in page.elements
        if element.tag == "article" and element in content
    ]
    if candidates:
        best = max(
            candidates,
            key=lambda element: (element in headline_ancestors, weights[element]),
        )
        if (
            best in headline_ancestors
            or weights[best] >= _ARTICLE_SHARE * weights[node]
        ):
            return best
    while node.children:
        heaviest = max(node.children, key=weights.__getitem__)
        siblings = [
            child for child in node.children if child is not heaviest and weights[child]
        ]
        shares_role = any(child.role == heaviest.role for child in siblings)
        has_prose = any(child.tag == "p" for child in siblings) and (
            node.parent or heaviest.tag not in ("div", "main")
        )
        if (
            shares_role
            or has_prose
            or not heaviest.children
            or weights[heaviest] <= _DOMINANT_SHARE * weights[node]
        ):
            break
        node = heaviest
    return node
