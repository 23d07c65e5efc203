"""Physical plan tests for scan pushdown, shuffles and joins with auto-broadcast disabled."""

import re

import pytest
from pyspark.sql import DataFrame

from shelfcast.operators.encoding import Vocabulary
from shelfcast.queries import evaluation, exploration, features, quality


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)


@pytest.mark.parametrize(
    "query",
    [
        features.lag_features,
        features.rolling_features,
        quality.find_gaps,
        quality.fill_gaps,
        exploration.seasonal_decompose,
        exploration.seasonal_strength,
        evaluation.backtest_folds,
    ],
)
def test_per_series_queries_add_one_shuffle_after_deduplication(
    spark, odd_data, nothing_is_small, query
):
    plan = get_executed_plan(query(spark, odd_data))
    shuffle_keys = [
        re.findall(r"(\w+)#", exchange)
        for exchange in re.findall(r"Exchange (.*)", plan)
    ]
    assert shuffle_keys == [["store", "item"], ["store", "item", "date"]]
    assert "HashAggregate" in plan.rpartition("Exchange")[2]
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_data, nothing_is_small
):
    plan = get_executed_plan(exploration.slice_panel(spark, odd_data))
    assert (
        "GreaterThanOrEqual(date,2013-03-01)" in plan
        and "GreaterThanOrEqual(sales,0)" in plan
    )
    assert "loaded_at" not in plan


def test_dates_without_forecasts_are_filtered_before_panel_shuffle(
    spark, odd_data, nothing_is_small
):
    plan = get_executed_plan(evaluation.forecast_errors(spark, odd_data))
    assert plan.index("partial_max_by(sales") < plan.index("LeftSemi")


def test_unsampled_series_are_filtered_before_shuffle(spark, odd_data):
    plan = get_executed_plan(exploration.sample_series(spark, odd_data))
    assert plan.index("partial_max_by(sales") < plan.index("LeftSemi")


def test_skew_join_splits_partition_for_hot_item_key(
    spark, configure, nothing_is_small, tmp_path
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    skewed_df = spark.range(90_000).selectExpr(
        "xxhash64(id)", "id % 199 AS store", "if(id % 3 = 0, 0, id % 997) AS item"
    )
    encoded_df = Vocabulary.fit(skewed_df, str(tmp_path)).encode(skewed_df)
    assert encoded_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(encoded_df)
