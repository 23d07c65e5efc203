"""Approximate nearest neighbours by inner product, with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of a vector are quantised separately, and each pair of centroids is a *cell*. A query probes cells in
order of summed distance until it reaches a candidate *budget*, and the candidates are then ranked exactly. The budget
is calibrated against brute-force search, so it is small for clustered vectors and large for unstructured ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size, xxhash64

from shelfcast.llm.arrays import (
    list_column,
    list_values,
    mix_hash64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sums,
)
from shelfcast.llm.model_tables import read_model, write_model
from shelfcast.llm.texts import annotate, iter_chunks
from shelfcast.sources.storage import materialize

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"
_CODEBOOK_SCHEMA = "n_centroids int, components array<double>"

# Maximum centroids per half, which limits the cell size array to about a million elements.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12

# Number of queries whose candidates a task scores in one batch.
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Attributes:
        sample_size: Number of vectors, sampled by hash, used to fit the centroids. Every vector is still indexed.
        cell_rows: Target average number of entries per cell.
        tile_rows: Number of entries, and of queries, processed together in one task. Larger cells are split.
        n_trial_queries: Number of queries, sampled by hash, also run by brute force to calibrate the budget.
        target_recall: Recall that the budget must achieve on the calibration queries.
    """

    sample_size: int = 20_000
    cell_rows: int = 16
    tile_rows: int = 16_384
    n_trial_queries: int = 200
    target_recall: float = 0.96


class SearchResult(NamedTuple):
    """The neighbours (``query_id, rank, vec_id, score``), minimum candidates per query, and calibration recall."""

    neighbours: DataFrame
    budget: int
    recall: float


@dataclass(frozen=True)
class Cells:
    """The centroids of the two halves, and the ``sizes`` of the cells. Cell ``i * len(second) + j`` pairs i with j."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. Each half's distance is its negated inner product with the query half."""
        left, right = np.split(query, [self.first.shape[1]])
        half_dists = (-self.first @ left, -self.second @ right)
        rows, columns = (np.argsort(distances).tolist() for distances in half_dists)
        row_dists, column_dists = (
            np.sort(distances).tolist() for distances in half_dists
        )
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        width = len(columns)
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * width + columns[j]
            if j + 1 < width:
                heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index, consisting of its cells and the stored ``entries`` (``vec_id, vector, cell``)."""

    cells: Cells
    entries: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> MultiIndex:
        """Index each row's ``embedding`` by its ``vec_id``. Other columns are ignored.

        A row is dropped if its id or vector is null, if the vector is zero or has a null or non-finite component, or
        if its dimension is not the most common one. Rows are deduplicated by id, keeping the greatest vector.
        """
        valid_df = _filter_valid_vectors(embeddings)
        dim_counts = valid_df.groupBy(size("vector").alias("length")).count()
        dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
        vectors = _deduplicate_vectors(valid_df, dim)
        _, sample = _sample_vectors(
            valid_df.filter(size("vector") == dim), n_rows, settings.sample_size, dim
        )
        n_centroids = min(isqrt(n_rows // settings.cell_rows) + 1, _MAX_CENTROIDS)
        grid = Cells(
            *(_kmeans(half, n_centroids) for half in np.hsplit(sample, [dim // 2]))
        )

        def assign_cells(column: pa.Array) -> dict:
            return {"cell": grid.of(_to_matrix(column))}

        entries = materialize(
            annotate(vectors, col("vector"), "cell int", lambda: assign_cells),
            "multi-index",
        )
        return cls._of(grid, entries, settings)

    def save(self, path: str) -> None:
        """Write the ``entries`` and then the ``centroids`` under a new directory."""
        self.entries.write.parquet(f"{path}/entries")
        codebooks = [
            (len(centroids), centroids.ravel())
            for centroids in (self.cells.first, self.cells.second)
        ]
        write_model(
            self.entries.sparkSession, f"{path}/centroids", _CODEBOOK_SCHEMA, codebooks
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, settings: IndexSettings = IndexSettings()
    ) -> MultiIndex:
        """Load an index written by :meth:`save`, using ``settings`` for searches."""
        codebooks = read_model(spark, f"{path}/centroids", _CODEBOOK_SCHEMA)
        grid = Cells(
            *(
                components.reshape(n, len(components) // n)
                for n, components in codebooks
            )
        )
        return cls._of(grid, spark.read.parquet(f"{path}/entries"), settings)

    @classmethod
    def _of(
        cls, grid: Cells, entries: DataFrame, settings: IndexSettings
    ) -> MultiIndex:
        cell_ids, counts = (
            column.to_numpy()
            for column in entries.groupBy("cell").count().toArrow().columns
        )
        sizes = np.bincount(
            cell_ids, counts, len(grid.first) * len(grid.second)
        ).astype(np.int64)
        return cls(Cells(grid.first, grid.second, sizes), entries, settings)

    def search(self, queries: DataFrame, k: int) -> SearchResult:
        """Find up to ``k`` approximate nearest neighbours per query, ranked by descending inner product, then by id.

        Queries follow the same schema and validation rules as the input to :meth:`build`. An entry with the query's
        own id is excluded. Queries and entries are cogrouped in tiles of bounded size; neither side is broadcast.
        """
        dim = self.cells.first.shape[1] + self.cells.second.shape[1]
        queries = materialize(
            _deduplicate_vectors(_filter_valid_vectors(queries), dim), "queries"
        )
        n_queries = queries.count()
        budget, recall = self._calibrate(
            *_sample_vectors(queries, n_queries, self.settings.n_trial_queries, dim), k
        )
        probes = materialize(self._probes(queries, n_queries, budget), "probes")
        entries = self._sharded().join(
            materialize(probes.select("shard", "block").distinct(), "tiles"), "shard"
        )
        tiles = probes.groupBy("shard", "block").cogroup(
            entries.groupBy("shard", "block")
        )
        candidates = tiles.applyInArrow(
            lambda left, right: _rank_tile(left, right, k), _RESULT_SCHEMA
        )
        return SearchResult(
            _top_k_per_query(candidates, k).select(
                "query_id", "rank", "vec_id", "score"
            ),
            budget,
            recall,
        )

    def _calibrate(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[int, float]:
        """Return the smallest budget that reaches the target recall on these queries, and the recall achieved."""

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "vector", 1 << 20):
                scores = queries @ _to_matrix(chunk["vector"]).T
                candidates = np.broadcast_to(np.arange(len(chunk)), scores.shape)
                yield from _rerank(
                    ids, queries, pa.Table.from_batches([chunk]), candidates, scores, k
                ).to_batches()

        ground_truth = (
            _top_k_per_query(
                self.entries.mapInArrow(search_exact, _RESULT_SCHEMA), k
            ).collect()
            if len(ids)
            else []
        )
        sizes, min_budgets = self.cells.sizes.tolist(), []
        for query_id, query in zip(ids.tolist(), queries, strict=True):
            remaining_cells = [
                cell for qid, _, _, cell, _ in ground_truth if qid == query_id
            ]
            n_scanned = 0
            for cell in self.cells.traverse(query):
                if not remaining_cells:
                    break
                while cell in remaining_cells:
                    remaining_cells.remove(cell)
                    min_budgets.append(n_scanned + 1)
                n_scanned += sizes[cell]
        budget = max(
            int(
                np.quantile(
                    min_budgets or [0], self.settings.target_recall, method="higher"
                )
            ),
            k + 1,
        )
        return budget, float(np.mean(np.array(min_budgets or [0]) <= budget))

    def _sharded(self) -> DataFrame:
        """Add a ``shard`` column that splits the entries, ordered by cell, into evenly sized ranges."""
        sizes = self.cells.sizes
        starts = lengths_to_offsets(self.cells.sizes)
        tile_rows = self.settings.tile_rows

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch["cell"].to_numpy()
                id_hashes = mix_hash64(batch["vec_id"].to_numpy()).view(np.int64)
                yield batch.append_column(
                    "shard",
                    pa.array((starts[cells] + id_hashes % sizes[cells]) // tile_rows),
                )

        return self.entries.mapInArrow(
            assign_shards, "vec_id bigint, vector array<double>, cell int, shard bigint"
        )

    def _probes(self, queries: DataFrame, n_queries: int, budget: int) -> DataFrame:
        """Return one row per query and shard, with the ``cells`` to probe in that shard and the query's ``block``."""
        grid = self.cells
        starts = lengths_to_offsets(self.cells.sizes)
        tile_rows = self.settings.tile_rows

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = grid.sizes.tolist()
            for chunk in iter_chunks(batches, "vector", 1 << 14):
                query_cells = [
                    _select_probe_cells(grid.traverse(query), sizes, budget)
                    for query in _to_matrix(chunk["vector"])
                ]
                cells = np.concatenate(query_cells)
                query_idx = segment_ids(np.array([len(ids) for ids in query_cells]))
                first = starts[cells] // tile_rows
                last = (starts[cells + 1] - 1) // tile_rows
                shards = concat_ranges(first, last - first + 1)
                probe_idx = segment_ids(last - first + 1)
                offsets = run_offsets(query_idx[probe_idx], shards)
                rows = chunk.take(query_idx[probe_idx][offsets[:-1]]).append_column(
                    "shard", pa.array(shards[offsets[:-1]])
                )
                yield rows.append_column(
                    "cells", list_column(cells[probe_idx], offsets)
                )

        n_tasks = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = (
            max(n_queries // tile_rows, n_tasks // (int(starts[-1]) // tile_rows + 1))
            + 1
        )
        probes = queries.repartition(max(n_tasks, n_blocks), "vec_id").mapInArrow(
            build_probes,
            "vec_id bigint, vector array<double>, shard bigint, cells array<int>",
        )
        return probes.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return vectors.filter(f"vec_id IS NOT NULL AND {is_valid}")


def _deduplicate_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    return (
        vectors.filter(size("vector") == dim)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``sample_size`` ids and vectors by hash. Most rows are filtered out before the sort."""
    bucket = pmod(xxhash64("vec_id"), lit(max(n_rows, 1)))
    sample = (
        vectors.filter(bucket < 2 * sample_size + 50)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), list_values(sample["vector"])[0].reshape(
        len(sample), dim
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return list_values(column)[0].reshape(len(column), -1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.sum(centroids**2, axis=1) / 2
    chunks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [np.argmax(chunk @ centroids.T - half_sq_norms, axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first distinct points."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        bounds = run_offsets(labels[order])
        centroids[labels[order[bounds[:-1]]]] = (
            np.add.reduceat(points[order], bounds[:-1]) / np.diff(bounds)[:, None]
        )
    return centroids


def _select_probe_cells(
    cells: Iterator[int], sizes: list[int], budget: int
) -> np.ndarray:
    """Return the first non-empty cells whose combined size reaches ``budget``, sorted by cell id."""
    selected = []
    for cell in cells:
        if sizes[cell]:
            selected.append(cell)
            if (budget := budget - sizes[cell]) <= 0:
                break
    return np.sort(np.array(selected, np.int32))


def _rank_tile(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from its probed cells in one shard. Each cell is scored once per batch."""
    entries = entries.sort_by("cell").combine_chunks()
    entry_cells = entries["cell"].to_numpy()
    results = []
    for batch in probes.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        queries, (cells, offsets) = _to_matrix(batch["vector"]), list_values(
            batch["cells"]
        )
        vectors = list_values(entries["vector"])[0].reshape(-1, queries.shape[1])
        starts = np.searchsorted(entry_cells, cells)
        ends = np.searchsorted(entry_cells, cells, "right")
        query_idx = segment_ids(np.diff(offsets))
        column_offsets = lengths_to_offsets(ends - starts)
        column_offsets = column_offsets[:-1] - column_offsets[offsets[query_idx]]
        shape = len(queries), sums(ends - starts, offsets).max()
        scores = np.full(shape, -np.inf)
        candidates = np.zeros(shape, np.int32)
        cell_order = np.argsort(cells)
        for run_start, run_end in pairwise(run_offsets(cells[cell_order]).tolist()):
            probe_idx = cell_order[run_start:run_end]
            entry_idx = np.arange(starts[probe_idx[0]], ends[probe_idx[0]])
            indices = query_idx[probe_idx, None], column_offsets[
                probe_idx, None
            ] + np.arange(len(entry_idx))
            scores[indices], candidates[indices] = (
                queries[query_idx[probe_idx]] @ vectors[entry_idx].T,
                entry_idx,
            )
        results.append(
            _rerank(batch["vec_id"].to_numpy(), queries, entries, candidates, scores, k)
        )
    return pa.concat_tables(results)


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table,
    candidates: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` entries from each row of ``candidates``.

    Matrix multiplication may round the ``scores`` of identical vectors differently. Scores in or near the top ``k``
    are therefore recomputed component by component, so that ties are exact in every task.
    """
    ids = entries["vec_id"].to_numpy()
    vectors = list_values(entries["vector"])[0].reshape(-1, queries.shape[1])
    scores[ids[candidates] == query_ids[:, None]] = -np.inf
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    cutoff = (
        np.partition(scores, -k, axis=1)[:, -k] - tolerance
        if scores.shape[1] > k
        else np.full(len(scores), -np.inf)
    )
    query_idx, column_idx = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))
    entry_idx = candidates[query_idx, column_idx]
    exact_scores = np.zeros(len(query_idx))
    for component in range(queries.shape[1]):
        exact_scores += queries[query_idx, component] * vectors[entry_idx, component]
    order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))
    top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
    columns = [
        query_ids[query_idx[top_k]],
        ids[entry_idx[top_k]],
        exact_scores[top_k],
        entries["cell"].take(entry_idx[top_k]),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "cell"])


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
