"""Test mixing targets against a reference implementation, and the number of copies emitted per document."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import tables
from shelfcast.llm.mixing import mix_sources, named_weights, plan_mix, word_count
from shelfcast.llm.queries import source_mix, standard_mix
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    split_words,
)


def reference_mixing_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 2 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: (
                    2 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def test_source_mix_meets_per_source_targets(spark, tmp_path):
    counts = {
        "": 5,
        "B": 3000,
        "a": 900,
        "null": 2000,
        "é": 40,
        "\uffff": 0,
        "😀": 1500,
        None: 700,
    }
    texts = [
        (source, "w " * (1 + i % 9))
        for source, count in counts.items()
        for i in range(count)
    ]
    texts += [
        ("\uffff", None),
        *(("é", text) for text in [*EDGE_CASE_TEXTS, "long " * 1000]),
    ]
    rows = [(i, text, None, source) for i, (source, text) in enumerate(texts)]
    make_documents(spark, [*rows, rows[0]]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes = {
        source: sum(
            len(split_words(row[1])) for row in [*rows, rows[0]] if row[3] == source
        )
        for source in counts
    }
    targets = reference_mixing_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(counts)}
    )
    result = collect_sorted_rows(source_mix(spark, str(tmp_path)))
    sampled_words = Counter()
    assert len(result) == len(rows) + 1
    for doc_id, size, source_size, target, words, n_copies in result:
        _, text, _, source = rows[doc_id]
        assert (size, source_size, target) == (
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            words == size * n_copies
            and abs(n_copies - target / max(source_size, 1)) < 1
        )
        sampled_words[source] += words
    assert sampled_words == pytest.approx(targets, rel=0.06)


@pytest.mark.parametrize("broadcast_bytes", [tables.MAX_BROADCAST_BYTES, 0])
def test_mixing_is_deterministic_per_seed_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(tables, "_LOOKUP_PARTS", 10)
    rows = [
        (i or None, "one two", None, "books" if i < 100 else "web" if i < 300 else None)
        for i in range(400)
    ]
    documents = with_clashing_columns(
        make_documents(spark, rows), "size", "rate", "salt"
    )
    plan = plan_mix(
        documents,
        word_count(),
        named_weights({"books": 7, "web": 1}),
        total=1,
        max_rate=10,
    )
    assert collect_sorted_rows(plan, "source", "rate") == [
        (None, 0),
        ("books", 3.5),
        ("web", 0.25),
    ]
    mixed = mix_sources(documents, word_count(), plan)
    assert collect_sorted_rows(
        mixed.select("`a.b`", "rate", "salt", "size").distinct().toDF(*"abcd")
    ) == [("extra",) * 3 + (2,)]
    copy_counts = Counter(collect_sorted_rows(mixed, "source", "doc_id"))
    assert {(source, n) for (source, _), n in copy_counts.items()} == {
        ("books", 3),
        ("books", 4),
        ("web", 1),
    }
    assert (
        Counter(
            collect_sorted_rows(
                mix_sources(documents.repartition(5), word_count(), plan),
                "source",
                "doc_id",
            )
        )
        == copy_counts
    )
    assert (
        Counter(
            collect_sorted_rows(
                mix_sources(documents, word_count(), plan, seed=1), "source", "doc_id"
            )
        )
        != copy_counts
    )


def test_excess_budget_caps_every_source_at_max_rate(spark):
    documents = make_documents(
        spark,
        [(1, "", None, "a", 10), (2, "", None, "b", 30), (3, "", None, "b", None)],
    )
    plan = plan_mix(
        documents, col("n_chars"), named_weights({}, other=1), total=5, max_rate=2
    )
    assert collect_sorted_rows(plan, "source", "target") == [("a", 20), ("b", 60)]


def test_empty_input_returns_no_rows(spark):
    assert standard_mix(make_documents(spark, [])).count() == 0
