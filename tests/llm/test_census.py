"""Tests for global feature counts against a Python reference, with single-stage and multi-stage shuffles."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import census
from shelfcast.llm.arrays import mix_hash64
from shelfcast.llm.census import BlockScan, partition_into_blocks, count_global_features
from shelfcast.llm.jaccard import JaccardSettings, similarity_classes
from shelfcast.llm.repeats import RepeatSettings, find_repeats
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

N_BLOCKS, LARGEST_COUNT = 23, 2**32 - 1


@pytest.mark.parametrize(
    "fan_out", [census.FAN_OUT, 5, 3], ids=["one hop", "two hops", "three hops"]
)
def test_each_occurrence_gets_global_count_and_min_label(spark, monkeypatch, fan_out):
    monkeypatch.setattr(census, "FAN_OUT", fan_out)
    rng = Random(20)
    rows = [
        (rng.randrange(2, N_BLOCKS), rng.randrange(900), rng.randint(1, 3), i)
        for i in range(2000)
    ]
    # Block 0 has no rows and block 1 has no features. One feature is in all other blocks; its count overflows 32 bits.
    rows += [(block, -1, 2**31, 99 - block) for block in range(2, N_BLOCKS)]

    def scan_block(block: pa.Table) -> BlockScan:
        features, counts, labels = (
            block.drop_null()[name].to_numpy() for name in ("feature", "n", "label")
        )

        def finalize(totals: np.ndarray, min_labels: np.ndarray) -> pa.Table:
            return pa.table(
                {
                    "feature": features,
                    "total": totals,
                    "smallest": min_labels.astype(np.int64),
                }
            )

        return BlockScan(
            mix_hash64(features), counts, labels.astype(np.uint32), finalize
        )

    totals, min_labels = Counter(), {}
    for _, feature, n, label in rows:
        totals[feature] = min(totals[feature] + n, LARGEST_COUNT)
        min_labels[feature] = min(label, min_labels.get(feature, label))
    blocks = make_df(
        spark,
        "block int, feature bigint, n bigint, label bigint",
        [*rows, (1, None, None, None)],
    )
    actual = count_global_features(
        blocks, N_BLOCKS, scan_block, "feature bigint, total bigint, smallest bigint"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (feature, totals[feature], min_labels[feature]) for _, feature, *_ in rows
    )


def test_shuffle_messages_stay_batched_at_100_tb_scale():
    stage = census._ShuffleStage.first(10**14 // census.BLOCK_BYTES)
    n_features = 500_000
    keys = np.sort(mix_hash64(np.arange(n_features)) % (stage.n_buckets << 32))
    messages = stage.offer(
        12_345_678, (keys, np.ones(n_features), np.zeros(n_features))
    )
    assert (
        stage.onward.onward is None
        and messages.num_rows == stage.fan < n_features // 100
    )


def test_detects_duplicates_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(census, "FAN_OUT", 4)
    texts = [generate_text(Random(i), 80) for i in range(30)]
    documents = make_documents(
        spark,
        [*enumerate(texts), *((30 + i, f"{text} !") for i, text in enumerate(texts))],
    )
    assert collect_sorted_rows(
        similarity_classes(documents), "doc_id", "component_id"
    ) == [(i, i % 30) for i in range(60)]
    assert collect_sorted_rows(find_repeats(documents), "doc_id", "kept") == list(
        enumerate(map(str.encode, texts + [" !"] * 30))
    )


@pytest.mark.parametrize("hot_row", [(7, "the same row again " * 10), (None, None)])
def test_hot_row_does_not_skew_block_sizes(spark, hot_row):
    rows = [(i, generate_text(Random(i), 30)) for i in range(1000)] + [hot_row] * 1000
    blocks, n_blocks = partition_into_blocks(make_documents(spark, rows), 10_000)
    block_sizes = Counter(row.block for row in blocks.collect())
    assert (
        block_sizes.total() == len(rows)
        and max(block_sizes.values()) < 2 * len(rows) / n_blocks
    )


def test_duplicate_rows_get_consistent_results_across_blocks(spark):
    first_text = generate_text(Random(1), 80)
    hot_text = generate_text(Random(2), 80)
    documents = with_clashing_columns(
        make_documents(
            spark,
            [
                (1, first_text),
                *[(2, hot_text)] * 60,
                (3, f"{hot_text} !"),
                (4, first_text),
            ],
        )
    )
    classes = similarity_classes(documents, JaccardSettings(block_bytes=5000))
    assert collect_sorted_rows(classes, "doc_id", "component_id") == [
        (1, 1),
        *[(2, 2)] * 60,
        (3, 2),
        (4, 1),
    ]
    deduplicated = (
        find_repeats(documents, RepeatSettings(block_bytes=5000))
        .selectExpr("doc_id", "string(kept)")
        .collect()
    )
    assert sort_rows(deduplicated) == [
        (1, first_text),
        *[(2, hot_text)] * 60,
        (3, " !"),
        (4, ""),
    ]
