"""Pairwise Pearson correlation between series over their shared dates.

A self-join of the panel on date would shuffle a row for every pair and day. Instead each series is packed
into one row, Spark groups a bounded number of them into a tile, and a task correlates its tile with a few matrix
products. Each task outputs only the final result per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, explode, expr, lit, unix_date

from shelfcast.functions.series import SERIES, series_id
from shelfcast.operators.exploration import sample_series_keys
from shelfcast.operators.panel import cluster_by_series
from shelfcast.session import register_module_by_value
from shelfcast.sources.storage import materialize

register_module_by_value(__name__)

# Integer sums are exact in double precision up to this value.
_EXACT_LIMIT = 2.0**53


def series_vectors(panel: DataFrame) -> DataFrame:
    """Aggregate to one row per series, with its ``series_id`` and the aligned arrays ``days`` and ``sales``."""
    # Neither column has nulls and each series is in a single partition, so the two lists stay aligned.
    list_aggs = [
        collect_list(unix_date("date")).alias("days"),
        collect_list("sales").alias("sales"),
    ]
    return cluster_by_series(panel).groupBy(*SERIES).agg(series_id(), *list_aggs)


def sampled_correlation(
    panel: DataFrame, sample_size: int = 10, seed: int = 42
) -> DataFrame:
    """Compute ``n_shared`` and ``corr`` between two random samples of series: one tile of the full matrix."""

    def correlate(tile: pa.Table) -> pa.Table:
        left, right = (tile.filter(pc.equal(tile["side"], side)) for side in (0, 1))
        n_shared, corr = pearson_correlation(left, right)
        a, b = np.indices(corr.shape).reshape(2, -1)
        pair_keys = {
            "series_a": left["series_id"].take(a),
            "series_b": right["series_id"].take(b),
        }
        return pa.table(pair_keys | pair_values(n_shared[a, b], corr[a, b]))

    left_keys, right_keys = (
        sample_series_keys(panel, sample_size, seed + side).withColumn(
            "side", lit(side)
        )
        for side in (0, 1)
    )
    sampled_keys = broadcast(materialize(left_keys.union(right_keys), "drawn-series"))
    vectors = series_vectors(panel.join(sampled_keys, SERIES, "left_semi")).join(
        sampled_keys, SERIES
    )
    return vectors.groupBy().applyInArrow(
        correlate, "series_a string, series_b string, n_shared bigint, corr double"
    )


def item_store_correlation(panel: DataFrame, block_size: int = 256) -> DataFrame:
    """Compute ``n_shared`` and ``corr`` per item for each store pair, ``store_a < store_b``, with a shared date.

    The stores of a widely sold item are hashed into blocks of about ``block_size``, and each pair of blocks is a
    separate tile, so no task has to hold the whole item in memory.
    """
    store_counts = (
        panel.select(*SERIES).distinct().groupBy("item").count().filter("count > 1")
    )
    block_counts = materialize(
        store_counts.selectExpr("item", f"ceil(count / {block_size}) AS n_blocks"),
        "item-blocks",
    )
    vectors = (
        series_vectors(panel)
        .join(block_counts, "item")
        .withColumn("block", expr("pmod(xxhash64(store), n_blocks)"))
    )
    replicated = vectors.withColumn(
        "partner", explode(expr("sequence(0, n_blocks - 1)"))
    )
    tiles = replicated.selectExpr(
        *SERIES,
        "days",
        "sales",
        "block",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    schema = "item bigint, store_a bigint, store_b bigint, n_shared bigint, corr double"
    return tiles.groupBy("item", "low", "high").applyInArrow(_correlate_stores, schema)


def _correlate_stores(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    item, low, high = key
    left, right = (tile.filter(pc.equal(tile["block"], block)) for block in (low, high))
    n_shared, corr = pearson_correlation(left, right)
    a, b = np.nonzero(np.triu(n_shared, 1) if low == high else n_shared)
    stores = left["store"].to_numpy()[a], right["store"].to_numpy()[b]
    pair_keys = {
        "item": pa.repeat(item, len(a)),
        "store_a": np.minimum(*stores),
        "store_b": np.maximum(*stores),
    }
    return pa.table(pair_keys | pair_values(n_shared[a, b], corr[a, b]))


def pair_values(n_shared: np.ndarray, corr: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``n_shared`` and ``corr`` result columns, converting NaN to null."""
    return {
        "n_shared": pa.array(n_shared.astype(np.int64)),
        "corr": pa.array(corr, from_pandas=True),
    }


def pearson_correlation(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrices of shared day counts and correlations between two :func:`series_vectors` tables.

    A correlation is NaN where fewer than two days are shared or either side is constant on them.
    """
    days = pc.unique(pc.list_flatten(left["days"]))
    (x, has_x), (y, has_y) = align_to_days(left, days), align_to_days(right, days)
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    squares_x = n * ((x * x) @ has_y.T)
    squares_y = n * (has_x @ (y * y).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(scaled_var_x * scaled_var_y)
        corr[(scaled_var_x <= 0) | (scaled_var_y <= 0)] = np.nan
        # Very large sales with low variance cause catastrophic cancellation, so recompute those pairs individually.
        for a, b in np.argwhere(
            _has_precision_loss(squares_x, scaled_var_x)
            | _has_precision_loss(squares_y, scaled_var_y)
        ):
            is_shared = has_x[a] * has_y[b] > 0
            pair = np.stack([x[a, is_shared], y[b, is_shared]])
            corr[a, b] = (
                np.corrcoef(pair - pair[:, :1])[0, 1] if n[a, b] > 1 else np.nan
            )
    return n, corr.clip(-1, 1)


def _has_precision_loss(squares: np.ndarray, scaled_var: np.ndarray) -> np.ndarray:
    return (squares >= _EXACT_LIMIT) & (scaled_var < 1e-4 * squares)


def align_to_days(
    vectors: pa.Table | pa.RecordBatch, days: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense sales matrix and a 0/1 presence mask, with a row per series and a column for each of ``days``."""
    lengths = pc.list_value_length(vectors["days"]).to_numpy()
    # Dates not in ``days`` map to an extra column, which is dropped from the result.
    col_indices = (
        pc.index_in(pc.list_flatten(vectors["days"]), days)
        .fill_null(len(days))
        .to_numpy()
    )
    flat_indices = (
        np.repeat(np.arange(len(vectors)) * (len(days) + 1), lengths) + col_indices
    )
    sales, present = np.zeros((2, len(vectors), len(days) + 1))
    sales.put(flat_indices, pc.list_flatten(vectors["sales"]).to_numpy())
    present.put(flat_indices, 1)
    return sales[:, :-1], present[:, :-1]
