"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from shelfcast.llm import jaccard
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from shelfcast.llm.queries import near_duplicate_classes
from shelfcast.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from shelfcast.llm.tables import steps
from tests.helpers import assert_same_table, make_df, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    sort_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)


def corpus() -> list[tuple]:
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two\nwords", "É", "é"]
    for n_words in [4, 5, 8, 9, 12, 20, 40, 60, 90, 300]:
        base = generate_text(rng, n_words)
        texts += [
            base,
            base.upper(),
            f"{base} end",
            *(make_near_duplicate(rng, base, rng.randint(1, 4)) for _ in range(8)),
        ]
    chain_words = generate_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    phrases = [generate_text(rng, 9) for _ in range(4)]
    texts += [" ".join(rng.choices(phrases, k=3)) for _ in range(50)]
    texts += [
        long_text := generate_text(rng, 30_000),
        make_near_duplicate(rng, long_text, 50),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "same id as another"),
        (None, texts[9]),
        (None, "alone"),
    ]


def brute_force_similar_pairs(
    rows: list[tuple], settings: JaccardSettings
) -> tuple[list[frozenset], list[tuple[int, int]]]:
    def extract_shingles(text: str | None) -> frozenset:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - settings.width + 1, bool(words)))
        return frozenset(
            tuple(words[start : start + settings.width]) for start in starts
        )

    shingles = [extract_shingles(text) for _, text in rows]
    threshold = Fraction(str(settings.threshold))
    overlaps = (
        (i, j, len(shingles[i] & shingles[j]))
        for i, j in combinations(range(len(rows)), 2)
    )
    return shingles, [
        (i, j)
        for i, j, k in overlaps
        if k and k >= threshold * (len(shingles[i]) + len(shingles[j]) - k)
    ]


def smallest_id(rows: list[tuple], members: set[int]) -> int | None:
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(block_bytes=30_000),
        JaccardSettings(width=2, threshold=0.5, row_cost=0),
    ],
    ids=["defaults", "mostly subsets"],
)
def test_similarity_classes_match_brute_force(spark, settings):
    rows = corpus()
    shingles, pairs = brute_force_similar_pairs(rows, settings)
    components = [{i} for i in range(len(rows))]
    for i, j in pairs:
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    expected = [
        (row[0], len(shingles[i]), smallest_id(rows, components[i]))
        for i, row in enumerate(rows)
    ]
    documents = with_clashing_columns(
        make_documents(spark, rows), "n_shingles", "rank_id", "first"
    )
    assert sort_rows(similarity_classes(documents, settings).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("boundary", "subset_size"), [(0, 2), (57, 2), (90, 3)])
def test_finds_all_similar_pairs_regardless_of_boundary(
    spark, monkeypatch, boundary, subset_size
):
    monkeypatch.setattr(jaccard, "_cheapest_boundary", lambda *_: boundary)
    monkeypatch.setattr(jaccard, "_LIST_PART", 4)
    rows = corpus()
    settings = JaccardSettings(subset_size=subset_size)
    shingles, pairs = brute_force_similar_pairs(rows, settings)
    canonical_ids = [
        smallest_id(rows, {i} | {j for j, y in enumerate(shingles) if x and x == y})
        for i, x in enumerate(shingles)
    ]
    actual = similar_pairs(make_documents(spark, rows), settings)
    expected_pairs = {
        tuple(sorted((canonical_ids[i], canonical_ids[j])))
        for i, j in pairs
        if shingles[i] != shingles[j]
    }
    assert collect_sorted_rows(actual.pairs, "left_id", "right_id") == sorted(
        expected_pairs
    )
    expected_members = [
        (row[0], len(shingles[i]), canonical_ids[i], sum(i in pair for pair in pairs))
        for i, row in enumerate(rows)
    ]
    assert sort_rows(actual.members.collect()) == sort_rows(expected_members)


def test_boundary_minimizes_estimated_cost(spark):
    def compute_boundary(n_candidates: int) -> int:
        set_stats = make_df(
            spark,
            "n_shingles long, n_prefix long, strangers long",
            [(10, 3, n_candidates), (200, 41, 5000)],
        )
        return jaccard._cheapest_boundary(set_stats, JaccardSettings())

    assert (compute_boundary(n_candidates=10), compute_boundary(n_candidates=1000)) == (
        0,
        11,
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    eight_words = "a b c d e f g h"
    nine_words = "a b c d e f g h i"
    ten_words = "z a b c d e f g y x"
    rows = [
        (5, nine_words),
        (2, eight_words),
        (2, eight_words),
        (None, eight_words),
        (7, ten_words),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    documents = with_clashing_columns(make_documents(spark, rows), "text_hash")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "alone"),
        (2, eight_words),
        (7, ten_words),
        (8, None),
        (9, ""),
    ]


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(make_documents(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(100)] + [(1000, n) for n in range(1001, 1300)]
    with steps(spark, "test") as materialize:
        labels = dict(
            connected_components(
                materialize(make_df(spark, "a long, b long", edges)), materialize
            ).collect()
        )
    assert len(labels) == 401 and len(set(labels.values())) == 2
    assert all((node < 1000) == (label < 1000) for node, label in labels.items())


def test_near_duplicate_query_matches_reference_sql(spark, generated_data):
    documents = pq.read_table(f"{generated_data}/documents.parquet")
    expected = run_sql(generated_data, NEAR_DUPLICATE_CLASSES, documents=documents)
    assert_same_table(near_duplicate_classes(spark, generated_data).toArrow(), expected)
