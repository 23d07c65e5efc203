"""Approximate nearest-neighbour search by correlation, without computing the full correlation matrix.

Each pass sorts the series by a new SimHash (Charikar, 2002), which tends to place correlated series close
together, and splits them into equal-sized blocks. The first pass compares each block with its adjacent blocks.
Later passes compare each block with itself and with the best matches found so far for any of its members, because
a good match for one series is often a good match for similar ones. The cost per series and pass is constant, and
block sizes are not skewed however many series are similar. Each series is replicated to many blocks, so it is
compressed before the shuffle.

Every reported correlation is exact, but the search may miss a better neighbour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bool_or, col, explode, expr, posexplode

from shelfcast.functions.series import SERIES_DAY
from shelfcast.operators.blocks import SeriesBlocks
from shelfcast.operators.correlation import (
    align_to_days,
    pair_values,
    pearson_correlation,
)
from shelfcast.operators.ordering import with_global_offset
from shelfcast.operators.packed import packed_series, unpacked
from shelfcast.session import register_module_by_value
from shelfcast.sources.storage import materialize

register_module_by_value(__name__)

_HASH_BITS = 32
_SERIES_PER_MATMUL = 512


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour criteria and tuning parameters for the search.

    Attributes:
        neighbours: Number of neighbours to return per series.
        min_shared: Minimum number of dates that two series must share.
        block_size: Series per block. A task compares them with at most ``2 * neighbours + 1`` times as many.
        first_blocks: Number of adjacent blocks compared with each other in the first pass.
    """

    neighbours: int = 5
    min_shared: int = 365
    block_size: int = 256
    first_blocks: int = 4


def nearest_series(
    panel: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``series_id, position, neighbour_id, n_shared, corr``, ranked by descending ``corr``, then neighbour id."""
    series = packed_series(SeriesBlocks.of(panel.select(*SERIES_DAY, "sales")))
    eligible = series.filter(f"n_days >= {settings.min_shared} AND NOT is_constant")
    vectors = materialize(eligible.select("series_id", "n_days", "history"), "vectors")
    n_series = vectors.count()
    n_blocks = max(1, math.ceil(n_series / settings.block_size))
    # With more blocks, close matches are less likely to share one, so scale the passes with log(n_blocks).
    first_pass, *later_passes = _blocks_by_pass(
        vectors, n_series, 1 + math.ceil(math.log(n_blocks + 1, 8)), settings
    )
    matches = _top_matches_per_tile(
        _expand_to_adjacent_blocks(
            vectors.join(first_pass, "series_id"), settings.first_blocks
        ),
        settings,
    )
    for blocks in later_passes:
        tiles = _build_candidate_pools(blocks, materialize(matches, "matches"))
        matches = _top_matches_per_tile(vectors.join(tiles, "series_id"), settings)
    return matches.filter(col("position") <= settings.neighbours)


def _blocks_by_pass(
    vectors: DataFrame, n_series: int, n_passes: int, settings: SearchSettings
) -> list[DataFrame]:
    """Return one DataFrame of ``series_id, block`` assignments per pass."""

    @arrow_udf("array<bigint>")
    def simhash_udf(n_days: pa.Array, history: pa.Array) -> pa.Array:
        batches = pa.table({"n_days": n_days, "history": history}).to_batches(
            _SERIES_PER_MATMUL
        )
        tables = (unpacked(pa.table(batch)) for batch in batches)
        return pa.array(
            [row for table in tables for row in _simhashes(table, n_passes)],
            pa.list_(pa.int64()),
        )

    hashed = materialize(
        vectors.select("series_id", simhash_udf("n_days", "history").alias("hashes")),
        "simhashes",
    )
    exploded = hashed.select("series_id", posexplode("hashes").alias("pass_no", "hash"))
    ranked = with_global_offset(exploded, ["pass_no", "hash", "series_id"]).rows
    blocks = ranked.withColumn(
        "block", expr(f"offset % {n_series} DIV {settings.block_size}")
    )
    return [
        blocks.filter(col("pass_no") == i).select("series_id", "block")
        for i in range(n_passes)
    ]


def _simhashes(vectors: pa.Table, n_hashes: int) -> np.ndarray:
    """Compute random-hyperplane hashes of each centred series. Each day's coefficients are seeded by the day alone."""
    days = pc.unique(pc.list_flatten(vectors["days"]))
    sales, present = align_to_days(vectors, days)
    centred = sales - present * (sales.sum(axis=1) / present.sum(axis=1))[:, None]
    planes = [
        np.random.default_rng(day % 2**32).standard_normal(n_hashes * _HASH_BITS)
        for day in days.to_pylist()
    ]
    sign_bits = (centred @ np.array(planes) > 0).reshape(
        len(vectors), n_hashes, _HASH_BITS
    )
    return sign_bits @ (1 << np.arange(_HASH_BITS))


def _expand_to_adjacent_blocks(blocks: DataFrame, width: int) -> DataFrame:
    """Replicate each series across its group of ``width`` adjacent blocks. ``is_member`` flags its own block."""
    tile_ids_sql = f"sequence(block DIV {width} * {width}, block DIV {width} * {width} + {width - 1})"
    return blocks.withColumn("tile", explode(expr(tile_ids_sql))).withColumn(
        "is_member", expr("tile = block")
    )


def _build_candidate_pools(blocks: DataFrame, matches: DataFrame) -> DataFrame:
    """Build each block's deduplicated candidate pool from its members and their current matches."""
    members = blocks.selectExpr("block AS tile", "series_id", "true AS is_member")
    candidates = matches.join(blocks, "series_id").selectExpr(
        "block", "neighbour_id", "false"
    )
    return (
        members.union(candidates)
        .groupBy("tile", "series_id")
        .agg(bool_or("is_member").alias("is_member"))
    )


def _top_matches_per_tile(tiles: DataFrame, settings: SearchSettings) -> DataFrame:
    """Find each member's top matches in its tile, keeping twice the requested number as candidates for later passes."""
    top_k = 2 * settings.neighbours
    min_shared = settings.min_shared

    def find_top_matches(tile: pa.Table) -> pa.Table:
        tile = unpacked(tile.sort_by("series_id"))
        members = np.flatnonzero(tile["is_member"].to_numpy())
        n_shared, corr = pearson_correlation(tile.take(members), tile)
        corr[(n_shared < min_shared) | (members[:, None] == np.arange(len(tile)))] = (
            np.nan
        )
        top_idx = np.argsort(-corr, axis=1, kind="stable")[:, :top_k]
        member_idx, rank = np.nonzero(
            ~np.isnan(np.take_along_axis(corr, top_idx, axis=1))
        )
        neighbour_idx = top_idx[member_idx, rank]
        columns = {
            "series_id": tile["series_id"].take(members[member_idx]),
            "position": pa.array(rank + 1, pa.int32()),
            "neighbour_id": tile["series_id"].take(neighbour_idx),
        }
        return pa.table(
            columns
            | pair_values(
                n_shared[member_idx, neighbour_idx], corr[member_idx, neighbour_idx]
            )
        )

    schema = "series_id string, position int, neighbour_id string, n_shared bigint, corr double"
    return tiles.groupBy("tile").applyInArrow(find_top_matches, schema)
