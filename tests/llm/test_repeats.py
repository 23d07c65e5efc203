"""Test substring deduplication against brute force, and the run-length index against sorted suffixes."""

from __future__ import annotations

import re
from hashlib import sha256
from math import inf
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from shelfcast.llm.run_length_index import RunLengthIndex
from shelfcast.llm.texts import Texts
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    sort_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_repeats(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return the expected ``(doc_id, n_bytes, spans, kept)`` for each row by checking every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    first_seen = {}
    results = []
    ranks = [inf if doc_id is None else doc_id for doc_id, _ in rows]
    for rank, text in sorted(zip(ranks, texts, strict=True)):
        for start in range(len(text) - window + 1):
            first_seen.setdefault(text[start : start + window], rank)
    for (doc_id, _), rank, text in zip(rows, ranks, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen[text[start : start + window]] < rank:
                repeat_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return results


def corpus() -> list[tuple]:
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 2000,
        "ba" * 30,
        "é" * 26,
        "\x00" * 70,
        "\x00" * 60,
    ]
    shared_text = generate_text(rng, 30, "cc")
    texts += [
        f"{generate_text(rng, 9)}{shared_text[rng.randint(0, 60) :]}{generate_text(rng, 9)}"
        for _ in range(40)
    ]
    for n_words in [12, 60, 700]:
        base = generate_text(rng, n_words)
        texts += [
            base,
            base,
            base[:49],
            base[:50],
            base[1:52],
            *(make_near_duplicate(rng, base, 3) for _ in range(6)),
        ]
    texts += [
        self_repeating_text := generate_text(rng, 20, "dd") * 3,
        self_repeating_text[:20],
        long_text := generate_text(rng, 20_000),
        long_text[70_000:90_000],
    ]
    rng.shuffle(texts)
    duplicate_id_text = generate_text(rng, 30, "bb")
    null_id_text = generate_text(rng, 30, "bb")
    return [
        *enumerate(texts, -5),
        (500, duplicate_id_text),
        (500, duplicate_id_text),
        (None, shared_text),
        (None, null_id_text),
        (None, null_id_text),
    ]


@pytest.mark.parametrize(
    "how",
    [
        RepeatSettings(),
        RepeatSettings(rare=3, frequent=20, shard_bytes=3000, block_bytes=10_000),
        RepeatSettings(window=13, rare=2, frequent=50, shard_bytes=50_000),
    ],
    ids=["defaults", "every route", "short window"],
)
def test_spans_match_brute_force(spark, how):
    rows = corpus()
    result = find_repeats(
        with_clashing_columns(make_documents(spark, rows), "spans", "rank_id"), how
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, how.window))
    assert {(row["a.b"], row["block"], row["rank_id"]) for row in result} == {
        ("extra",) * 3
    }


def test_remove_repeats_keeps_valid_utf8_and_drops_fully_repeated_documents(spark):
    shared_text = generate_text(Random(3), 20)
    rows = [
        (1, f"{shared_text}é one"),
        (2, f"ü€😀 {shared_text}è two"),
        (3, shared_text),
        (4, None),
    ]
    documents = with_clashing_columns(make_documents(spark, rows), "kept", "document")
    trimmed = remove_repeats(documents)
    assert trimmed.columns == documents.columns
    assert collect_sorted_rows(trimmed, "doc_id", "text") == [
        rows[0],
        (2, "ü€😀  two"),
        (4, ""),
    ]


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(make_documents(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_agree_with_sorted_suffixes(passages):
    passages = [*passages, passages[0] * 2]
    texts = Texts.of(pa.array(passages, pa.binary()))
    pointers, lengths = RunLengthIndex.build(
        texts.data, texts.offsets
    ).matching_statistics()
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage) + 1)
    ]
    previous_suffix = b""
    for suffix, position in sorted(
        (suffix, position) for position, suffix in enumerate(suffixes)
    ):
        assert lengths[position] == len(commonprefix([previous_suffix, suffix]))
        assert suffixes[pointers[position]].startswith(suffix[: lengths[position]])
        previous_suffix = suffix


def test_index_grows_by_one_run_per_duplicate():
    def count_runs(n_copies: int) -> int:
        texts = Texts.of(pa.array([generate_text(Random(4), 300)] * n_copies))
        return len(RunLengthIndex.build(texts.data, texts.offsets).run_starts)

    assert count_runs(50) == count_runs(1) + 49


def test_repeated_passages_matches_brute_force_on_generated_data(spark, generated_data):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{generated_data}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_repeats(rows)
    ]
    assert collect_sorted_rows(repeated_passages(spark, generated_data)) == expected
