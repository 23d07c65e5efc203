"""Test approximate nearest-neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.multi_index import Cells, IndexSettings, MultiIndex
from shelfcast.llm.queries import nearest_vectors
from tests.helpers import data_folder, make_df, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def check_and_compute_recall(neighbours, vectors: np.ndarray, k: int) -> float:
    """Validate the ranking and scores of each query's results, and return the mean recall@k."""
    hits = []
    for query_id, rows in neighbours.toPandas().sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert list(rows["rank"]) == list(range(1, k + 1)) and query_id not in set(
            rows.vec_id
        )
        assert list(rows.score) == pytest.approx(scores[rows.vec_id], rel=1e-12)
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            zip(-rows.score, rows.vec_id)
        )
        scores[query_id] = -np.inf
        hits.append(np.isin(np.argsort(-scores, kind="stable")[:k], rows.vec_id))
    return np.mean(hits)


def test_clustered_vectors_need_small_search_budget_despite_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 9))[rng.integers(40, size=3000)] + 0.2 * rng.normal(
        size=(3000, 9)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = with_clashing_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        "cell",
        "vector",
        "score",
    )
    index = MultiIndex.build(
        embeddings, IndexSettings(sample_size=1000, tile_rows=300, n_trial_queries=100)
    )
    result = index.search(embeddings.filter("vec_id % 7 = 0"), k=10)
    assert index.cells.sizes.sum() == 3000 and index.cells.sizes.max() >= 1000
    assert result.neighbours.count() == 10 * len(vectors[::7])
    assert result.budget < 500 and result.recall >= 0.96
    assert check_and_compute_recall(result.neighbours, vectors, 10) >= 0.9


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = make_df(
        spark, EMBEDDINGS_SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    neighbours = (
        MultiIndex.build(embeddings)
        .search(embeddings.filter("vec_id = 1 OR vec_id >= 10"), k=20)
        .neighbours
    )
    assert collect_sorted_rows(neighbours) == [
        (1, 1, 3, 2),
        (1, 2, 5, 2),
        (1, 3, 4, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert (
        MultiIndex.build(embeddings).search(embeddings, k=3).neighbours.collect() == []
    )


def test_traverse_yields_all_cells_by_descending_summed_score():
    rng = np.random.default_rng(2)
    cells = Cells(rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    cell_scores = np.add.outer(cells.first @ query[:2], cells.second @ query[2:])
    assert list(cells.traverse(query)) == np.argsort(-cell_scores.ravel()).tolist()


def test_nearest_vectors_meets_recall_target_on_unclustered_vectors(spark):
    data_dir = data_folder("sf0.1")
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        check_and_compute_recall(nearest_vectors(spark, data_dir), vectors, 20) >= 0.9
    )
