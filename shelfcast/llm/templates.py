"""Infer each host's page template from equivalence classes of tokens (Arasu and Garcia-Molina, SIGMOD 2003).

A token is an element's role, or a text block together with its role. Its *occurrence vector* holds its count on each
page of its host. Tokens generated by the same part of a template share a vector, and so form a class. A class is *valid*
if it is frequent, includes markup, has the same token order and parent class on every page, and crosses no other class.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from shelfcast.llm.markup import Page, parse_page
from shelfcast.llm.tables import Materializer, join_lookup, steps
from shelfcast.llm.texts import annotate, iter_chunks
from shelfcast.sources.storage import materialize

# Sentinel shape for a class that has an inconsistent token order or crosses another class.
_INVALID_SHAPE = 0

_TOKEN_STAT_FIELDS = ("token", "is_text", "n", "n_blocks", "chars", "link_chars")


@dataclass(frozen=True)
class TemplateSettings:
    """Minimum support thresholds for equivalence classes.

    Attributes:
        min_share: Minimum fraction of the host's pages. This bounds a template to ``1 / min_share`` times the token
            count of an average page, regardless of how many pages the host has.
        min_pages: Minimum number of pages for markup tokens.
        min_text_pages: Minimum number of pages for text tokens, which a few articles can share by chance.
    """

    min_share: float = 0.1
    min_pages: int = 2
    min_text_pages: int = 4


def infer_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer templates from ``url`` and ``html``, returning ``host_key, n_rows, template`` for each host that has one.

    ``template`` is a JSON list of the valid classes. Each has its ``vector``, its ``parent`` class, whether it
    ``repeats`` within a page, and its ``tokens`` with their text statistics. Pages without a parseable host are grouped
    as one host, null HTML is skipped, and duplicate rows count as separate pages.
    """
    html_df = pages.filter("html != ''").select(
        host_key(), make_valid_utf8("html").alias("html")
    )
    schema_ddl = "tokens array<bigint>, " + ", ".join(
        f"{name} array<bigint>" for name in _TOKEN_STAT_FIELDS
    )
    with steps(pages.sparkSession, "templates") as checkpoint:
        tokenised = annotate(html_df, col("html"), schema_ddl, lambda: _tokenise).drop(
            "html"
        )
        tokenised = checkpoint(
            tokenised.withColumn("page_no", monotonically_increasing_id())
        )
        classes = checkpoint(_frequent_classes(tokenised, settings, checkpoint))
        valid_classes = classes.join(
            _valid_nesting(tokenised, classes, checkpoint), ["host_key", "vector"]
        )
        return materialize(
            _collect_host_templates(
                valid_classes, "vector", "parent", "repeats", "tokens"
            ),
            "templates",
        )


def host_key() -> Column:
    """Return a ``host_key`` column holding the hash of the host in ``url``."""
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return xxhash64(coalesce(host, lit(""))).alias("host_key")


def with_template(df: DataFrame, templates: DataFrame, salt_col: str) -> DataFrame:
    """Add the ``template`` for each row's ``host_key``, or null if the host has none."""
    return join_lookup(
        df, templates, "host_key", col(salt_col), octet_length("template") + 64
    )


def compute_token_stats(page: Page) -> dict[int, list[int]]:
    """Map each distinct token on a page to ``[token, is_text, n, n_blocks, chars, link_chars]``, where ``n`` is its count."""
    stats: dict[int, list[int]] = {}
    for element in page.elements:
        stats.setdefault(element.role, [element.role, 0, 0, 0, 0, 0])[2] += 1
    for element, text, token, link_chars in page.blocks:
        stats.setdefault(token, [token, 1, 0, 0, 0, 0])[2] += 1
        role_stats = stats[element.role]
        role_stats[3:] = (
            role_stats[3] + 1,
            role_stats[4] + len(text),
            role_stats[5] + link_chars,
        )
    return stats


def _tokenise(column: pa.Array) -> dict:
    pages = [parse_page(html) for html in column.to_pylist()]
    stat_columns = zip(
        *(zip(*compute_token_stats(page).values(), strict=True) for page in pages),
        strict=True,
    )
    return {
        "tokens": [page.tokens for page in pages],
        **dict(zip(_TOKEN_STAT_FIELDS, stat_columns, strict=True)),
    }


def _frequent_classes(
    tokenised: DataFrame, settings: TemplateSettings, checkpoint: Materializer
) -> DataFrame:
    """Return ``host_key, n_rows, vector, repeats, tokens`` for each frequent class that includes markup.

    ``vector`` is an order-independent hash of the occurrence vector.
    """
    page_stats = tokenised.select(
        "host_key", "page_no", inline(arrays_zip(*_TOKEN_STAT_FIELDS))
    )
    token_stats = page_stats.groupBy("host_key", "token", "is_text").agg(
        expr("count(*) AS support"),
        expr("bit_xor(xxhash64(page_no, n)) AS vector"),
        *[F.sum(name).alias(name) for name in _TOKEN_STAT_FIELDS[2:]],
    )
    host_counts = checkpoint(
        tokenised.groupBy("host_key").agg(
            expr("count(*) AS n_rows"), expr("count(*) AS n_pages")
        )
    )
    recurring = token_stats.filter(
        f"support >= if(is_text = 1, {settings.min_text_pages}, {settings.min_pages})"
    )
    with_page_counts = join_lookup(
        recurring, host_counts, "host_key", col("token"), lit(64)
    )
    frequent = with_page_counts.filter(
        col("support") >= col("n_pages") * settings.min_share
    )
    classes = frequent.groupBy(
        "host_key", col("n_pages").alias("n_rows"), "vector"
    ).agg(
        expr("max(n > support) AS repeats"),
        sort_array(collect_list(struct(*_TOKEN_STAT_FIELDS))).alias("tokens"),
    )
    return classes.filter("array_contains(tokens.is_text, 0)")


def _collect_host_templates(classes: DataFrame, *fields: str) -> DataFrame:
    template_json = to_json(sort_array(collect_list(struct(*fields))))
    return classes.groupBy("host_key", "n_rows").agg(template_json.alias("template"))


def _valid_nesting(
    tokenised: DataFrame, classes: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return ``host_key, vector, parent`` for classes with the same valid shape and parent on all their pages."""

    def extract_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(256)
        def parse_token_classes(template: str) -> dict[int, int]:
            return {
                stats["token"]: eq_class["vector"]
                for eq_class in json.loads(template)
                for stats in eq_class["tokens"]
            }

        for chunk in iter_chunks(batches, "tokens"):
            shape_rows = {
                (row["host_key"], *shape)
                for row in chunk.to_pylist()
                for shape in _shapes(
                    row["tokens"], parse_token_classes(row["template"] or "[]")
                )
            }
            if shape_rows:
                yield pa.record_batch(
                    [
                        pa.array(column, pa.int64())
                        for column in zip(*shape_rows, strict=True)
                    ],
                    col_names,
                )

    col_names = ["host_key", "vector", "parent", "shape"]
    candidates = checkpoint(_collect_host_templates(classes, "vector", "tokens"))
    pages = with_template(
        tokenised.select("host_key", "page_no", "tokens"), candidates, "page_no"
    )
    shapes = pages.mapInArrow(
        extract_shapes, ", ".join(f"{name} bigint" for name in col_names)
    )
    is_valid = f"min(shape) = max(shape) AND min(shape) != {_INVALID_SHAPE} AND min(parent) <=> max(parent) AS is_valid"
    class_validity = shapes.groupBy("host_key", "vector").agg(
        F.min("parent").alias("parent"), expr(is_valid)
    )
    return class_validity.filter("is_valid").drop("is_valid")


def _shapes(
    tokens: Sequence[int], token_to_class: Mapping[int, int]
) -> Iterator[tuple[int, int | None, int]]:
    """Yield the vector, parent class and shape (a hash of the token order) of each class on a page.

    A class crosses another if one of its elements is nested between two elements of the other. Text tokens never cross.
    """
    roles = {~token for token in tokens if token < 0}
    sequences = defaultdict(list)
    parents = {}
    crossing_classes = set()
    stack = [None]
    for token in tokens:
        if (vector := token_to_class.get(max(token, ~token))) is None:
            continue
        sequences[vector].append(token)
        if token < 0:
            stack.pop()
        elif token in roles:
            if stack[-1] not in (vector, parents.setdefault(vector, stack[-1])):
                crossing_classes.add(stack[-1] if vector in stack else vector)
            stack.append(vector)
    for vector, sequence in sequences.items():
        pattern = sequence[: len(set(sequence))]
        is_valid = vector not in crossing_classes and sequence == pattern * (
            len(sequence) // len(pattern)
        )
        yield vector, parents.get(vector), (
            hash(tuple(pattern)) if is_valid else _INVALID_SHAPE
        )
