"""Test exploratory queries: brute-force checks for those with no SQL equivalent, and edge cases for the rest."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfcast.operators.bootstrap import bootstrap_profiles
from shelfcast.operators.correlation import item_store_correlation
from shelfcast.operators.decomposition import decompose, seasonal_strength
from shelfcast.operators.exploration import slice_panel
from shelfcast.operators.neighbours import SearchSettings, nearest_series
from shelfcast.operators.pivot import pivot_wide
from shelfcast.queries import exploration as queries
from shelfcast.queries.common_sql import PANEL_CTE
from shelfcast.queries.exploration_sql import (
    ITEM_STORE_CORRELATION,
    MONTH_PROFILE,
    WEEKDAY_PROFILE,
)
from shelfcast.sources.tables import read_panel
from tests.helpers import (
    assert_same_table,
    collect_column_by_date,
    data_folder,
    make_panel,
    collect_sorted_rows,
    run_sql,
)

SMALL_BLOCKS = SearchSettings(block_size=8, first_blocks=2)


def brute_force_correlations(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    panel = run_sql(data_dir, f"WITH {PANEL_CTE} SELECT * FROM panel").to_pandas()
    matrix = panel.pivot(index="date", columns="series_id", values="sales").astype(
        float
    )
    observed_mask = matrix.notna().astype(float)
    return (
        matrix.corr(min_periods=365).mask(np.eye(matrix.shape[1], dtype=bool)),
        observed_mask.T @ observed_mask,
    )


@pytest.mark.parametrize("data", ["generated_data", "odd_data"])
def test_neighbours_are_exact_when_single_pass_covers_all_series(spark, request, data):
    data_dir = request.getfixturevalue(data)
    corr, overlap_counts = brute_force_correlations(data_dir)
    expected = [
        (
            series_id,
            rank,
            neighbour_id,
            overlap_counts[series_id][neighbour_id],
            pytest.approx(value),
        )
        for series_id in corr
        for rank, (neighbour_id, value) in enumerate(
            corr[series_id].dropna().nlargest(5).items(), 1
        )
    ]
    assert (
        collect_sorted_rows(queries.nearest_series(spark, data_dir)) == expected != []
    )


@pytest.mark.parametrize(
    ("data", "search"),
    [
        (
            "sf0.01",
            lambda spark, data_dir: nearest_series(
                read_panel(spark, data_dir), SMALL_BLOCKS
            ),
        ),
        ("sf0.1", queries.nearest_series),
    ],
)
def test_blocked_search_finds_near_optimal_neighbours(spark, data, search):
    data_dir = data_folder(data)
    corr, overlap_counts = brute_force_correlations(data_dir)
    exact_top_k = {
        series_id: corr[series_id].dropna().nlargest(5) for series_id in corr
    }
    neighbours = search(spark, data_dir).collect()
    assert len({(row.series_id, row.neighbour_id) for row in neighbours}) == len(
        neighbours
    )
    assert len(neighbours) >= 0.95 * sum(map(len, exact_top_k.values()))
    for row in neighbours:
        assert row.n_shared == overlap_counts[row.series_id][row.neighbour_id]
        assert row.corr == pytest.approx(corr[row.series_id][row.neighbour_id])
    assert (
        np.mean(
            [row.corr >= exact_top_k[row.series_id].min() - 0.02 for row in neighbours]
        )
        >= 0.9
    )


def test_nearest_series_finds_duplicates_despite_skew(spark):
    patterns = np.random.default_rng(2).poisson(20, (31, 365))
    series = {
        (store, item): patterns[item] for item in range(1, 31) for store in range(1, 7)
    }
    series |= {(store, 99): patterns[0] for store in range(1, 91)}
    neighbours = nearest_series(make_panel(spark, series), SMALL_BLOCKS).collect()
    assert len(neighbours) == 5 * len(series)
    assert np.mean([row.corr > 0.999 for row in neighbours]) >= 0.9


def test_tiled_correlation_matches_reference_sql(spark, generated_data):
    tiled = item_store_correlation(read_panel(spark, generated_data), block_size=2)
    assert_same_table(tiled.toArrow(), run_sql(generated_data, ITEM_STORE_CORRELATION))


def test_correlation_is_numerically_stable_for_large_low_variance_sales(spark):
    sales = {
        (1, 1): [0, 1, 2, 3],
        (2, 1): [3, 2, 1, 0],
        (3, 1): [1, 1, 1, 1, 5],
        (4, 1): [None, None, None, 9],
    }
    panel = make_panel(spark, sales).withColumn("sales", col("sales") + 10**15)
    pairs = collect_sorted_rows(
        item_store_correlation(panel).filter("store_a = 1"),
        "store_b",
        "n_shared",
        "corr",
    )
    assert pairs == [(2, 4, pytest.approx(-1)), (3, 4, None), (4, 1, None)]


@pytest.mark.parametrize("season", [[3, -1, -2], [3, -1, 0, -2]])
def test_decomposition_recovers_trend_and_seasonality_for_odd_and_even_periods(
    spark, season
):
    period = len(season)
    half_period = len(season) // 2
    trend = [10 + 2 * i for i in range(3 * period)]
    panel = make_panel(
        spark, {(1, 1): np.add(trend, season * 3), (1, 2): [1] * (2 * period - 1)}
    )
    components = decompose(panel, period)
    assert (
        collect_column_by_date(components, "trend")
        == [None] * half_period + trend[half_period:-half_period] + [None] * half_period
    )
    assert collect_column_by_date(components, "seasonal") == pytest.approx(season * 3)
    assert collect_sorted_rows(seasonal_strength(panel, [period]), "strength") == [
        (pytest.approx(1),)
    ]


def test_bootstrap_intervals_are_close_to_normal_approximation_and_deterministic(
    spark, configure, generated_data
):
    profiles = [
        run_sql(generated_data, sql).to_pylist()
        for sql in (WEEKDAY_PROFILE, MONTH_PROFILE)
    ]
    normal_intervals = {row["label"]: row for profile in profiles for row in profile}
    intervals = collect_sorted_rows(queries.bootstrap_profiles(spark, generated_data))
    assert len(intervals) == len(normal_intervals)
    for _, label, n_rows, mean, ci_low, ci_high in intervals:
        expected = normal_intervals[label]
        standard_error = (expected["ci_high"] - expected["mean_sales"]) / 1.96
        assert (n_rows, mean) == (
            expected["n_rows"],
            pytest.approx(expected["mean_sales"]),
        )
        assert (ci_low, ci_high) == pytest.approx(
            (expected["ci_low"], expected["ci_high"]), abs=standard_error / 2
        )
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        collect_sorted_rows(queries.bootstrap_profiles(spark, generated_data))
        == intervals
    )


def test_single_row_bootstrap_interval_equals_observed_value(spark):
    intervals = collect_sorted_rows(
        bootstrap_profiles(make_panel(spark, {(1, 1): [7]}))
    )
    assert intervals == [("month", "Jan", 1, 7, 7, 7), ("weekday", "Sun", 1, 7, 7, 7)]


@pytest.mark.parametrize("data", ["generated_data", "odd_data", "empty_data"])
def test_approx_store_profile_is_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records_by_store = defaultdict(list)
    for record in run_sql(
        data_dir, f"WITH {PANEL_CTE} SELECT store, series_id, sales FROM valid"
    ).to_pylist():
        records_by_store[0].append(record)
        records_by_store[record["store"]].append(record)
    for row in queries.approx_store_profile(spark, data_dir).collect():
        records = records_by_store.pop(row.store)
        sales = np.array([record["sales"] for record in records])
        assert (row.n_rows, row.min_sales, row.max_sales) == (
            len(sales),
            sales.min(),
            sales.max(),
        )
        assert row.n_series == pytest.approx(
            len({record["series_id"] for record in records}), rel=0.05
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            assert (
                (sales < estimate).mean() - 0.01
                <= quantile
                <= (sales <= estimate).mean() + 0.01
            )
    assert not records_by_store


@pytest.mark.parametrize("query", [queries.nearest_series, queries.bootstrap_profiles])
def test_empty_panel_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_slice_panel_and_pivot_wide_filter_by_series_ids(spark):
    panel = make_panel(
        spark,
        {(1, 1): [1, 2, 3], (1, 2): [4, None, 6], (2, 1): [7, 8, 9]},
        "2016-02-28",
    )
    assert collect_sorted_rows(
        slice_panel(panel, 2016, 2, ["1_1"]), "period", "sales"
    ) == [("2016-02", 1), ("2016-02", 2)]
    assert collect_sorted_rows(pivot_wide(panel, ["1_1", "1_2"]).drop("date")) == [
        (1, 4),
        (2, None),
        (3, 6),
    ]
