"""Test error metrics, folds, ranks and quantiles."""

import math

import numpy as np
import pytest
from shelfcast.operators import evaluation
from shelfcast.operators.ordering import describe, with_position
from shelfcast.queries import evaluation as queries
from shelfcast.queries.common_sql import PAIRS_CTE
from tests.helpers import day, make_df, collect_sorted_rows, run_sql


@pytest.fixture
def many_ranges(configure):
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_forecast_errors_match_hand_computed_values(spark):
    rows = [("a", 10, 13.0), ("a", 20, 16.0), ("nothing sold", 0, 0.0)]
    scored = make_df(spark, "model string, sales bigint, forecast double", rows)
    model_a_metrics, zero_sales_metrics = collect_sorted_rows(
        evaluation.forecast_errors(scored)
    )
    assert model_a_metrics[1:] == pytest.approx(
        (2, 3.5, math.sqrt(12.5), 70 / 3, 100 * (3 / 23 + 4 / 36))
    )
    assert zero_sales_metrics[1:] == (1, 0, 0, None, 0)


def test_quartiles_interpolate_and_single_value_has_null_stddev(spark):
    df = make_df(
        spark,
        "model string, mae double",
        [*[("a", x) for x in (10, 1, 4, 2, None)], ("b", 3)],
    )
    summary = collect_sorted_rows(
        describe(df, "model", "mae"), "model", "n", "q25", "median", "q75", "std"
    )
    assert summary == [
        ("a", 4, 1.75, 3, 5.5, pytest.approx(math.sqrt(16.25))),
        ("b", 1, 3, 3, 3, None),
    ]


def test_quartiles_are_exact_when_group_spans_range_partitions(spark, many_ranges):
    rng = np.random.default_rng(3)
    groups = {
        0: rng.normal(size=999),
        1: rng.poisson(2, 500).astype(float),
        2: np.full(10, -1.5),
    }
    df = make_df(
        spark,
        "g int, x double",
        [(group, x) for group, values in groups.items() for x in values],
    )
    for group, *stats in collect_sorted_rows(
        describe(df, "g", "x"), "g", "mean", "std", "min", "q25", "median", "q75", "max"
    ):
        values = groups[group]
        assert stats == pytest.approx(
            [
                values.mean(),
                values.std(ddof=1),
                *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
            ]
        )


def test_positions_are_consecutive_across_range_partitions(spark, many_ranges):
    ranked = with_position(
        spark.range(500).selectExpr("id % 3 AS total", "id"), ["total", "id"]
    )
    assert [row[-1] for row in collect_sorted_rows(ranked)] == list(range(1, 501))


@pytest.mark.parametrize("data", ["generated_data", "odd_data"])
def test_approx_error_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(
        data_dir,
        f"WITH {PAIRS_CTE} SELECT model, cutoff, list(miss) AS misses FROM pairs GROUP BY ALL",
    )
    errors_by_fold = {
        (row["model"], row["cutoff"]): np.array(row["misses"])
        for row in exact.to_pylist()
    }
    for row in queries.approx_error_quantiles(spark, data_dir).collect():
        errors = errors_by_fold.pop((row.model, row.cutoff))
        assert (row.n_pairs, row.max_error) == (len(errors), errors.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                (errors < estimate).mean() - 0.005
                <= quantile
                <= (errors <= estimate).mean() + 0.005
            )
    assert not errors_by_fold
