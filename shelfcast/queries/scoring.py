"""Forecasts from the saved tree models and from the mean baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfcast.functions.series import SERIES, series_id
from shelfcast.models import recursive
from shelfcast.models.forecaster import score
from shelfcast.models.means import MeanModel
from shelfcast.models.symmetric_trees import SymmetricTrees
from shelfcast.operators.calendar import build_calendar
from shelfcast.operators.exploration import first_series
from shelfcast.operators.features import (
    baseline_rows,
    holdout_features,
    holdout_series,
    split_at_cutoff,
)
from shelfcast.operators.panel import replace_keys_with_series_id
from shelfcast.plans import scoring
from shelfcast.plans.backtest import MeanTrainer, run_backtest
from shelfcast.plans.features import store_features
from shelfcast.plans.training import evaluate_on_holdout
from shelfcast.settings import DEFAULT_FEATURE_SETTINGS
from shelfcast.sources.feature_tables import write_feature_table
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import (
    read_panel,
    read_table,
    read_materialized_panel,
    table_path,
)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the materialized holdout features with the saved ``daily_log`` model and write the result as CSV."""
    panel = read_materialized_panel(spark, data_dir)
    output_dir = new_work_path(spark, "scoring")
    test_df = write_feature_table(
        holdout_features(panel, build_calendar(panel)), f"{output_dir}/test"
    )
    model = scoring.load_model(spark, table_path(data_dir, "model_trees"), "daily_log")
    return scoring.score_table(model, test_df, output_dir)


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual sales with the ``daily_log`` forecasts for the first three holdout series."""
    panel = read_materialized_panel(spark, data_dir)
    selected_df = panel.join(
        broadcast(first_series(holdout_series(panel))), SERIES, "left_semi"
    )
    scored_df = _load_saved_model(spark, data_dir, "daily_log").predict(
        holdout_features(selected_df, build_calendar(panel)), "pred"
    )
    return scored_df.select(series_id(), "date", "sales", "pred")


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for each ``daily_log`` output on the holdout set."""
    output_dir = new_work_path(spark, "explanations")
    feature_tables = store_features(
        read_materialized_panel(spark, data_dir), f"{output_dir}/features"
    )
    return scoring.explain_forecasts(
        _load_saved_model(spark, data_dir, "daily_log"), feature_tables, output_dir
    )


def per_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 28 days from the cutoff with a separate trend, seasonality and holiday model for each series."""
    return scoring.forecast_each_series(
        read_panel(spark, data_dir),
        new_work_path(spark, "per-series"),
        DEFAULT_FEATURE_SETTINGS.cutoff,
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved log-scale and raw-scale models on the holdout set and write their reports."""
    panel = read_materialized_panel(spark, data_dir)
    models = [
        _load_saved_model(spark, data_dir, "daily_log"),
        _load_saved_model(spark, data_dir, "daily_raw", log_target=False),
    ]
    test_df = holdout_features(panel, build_calendar(panel))
    return evaluate_on_holdout(
        test_df, models, new_work_path(spark, "saved-models")
    ).metrics


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the 28 days after the end of each series with ``ahead_log``."""
    forecasts = recursive.recursive_forecast(
        read_panel(spark, data_dir), _load_saved_model(spark, data_dir, "ahead_log")
    )
    return write_csv(
        replace_keys_with_series_id(forecasts),
        new_work_path(spark, "recursive-forecast"),
    )


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recursive 28-day-ahead ``ahead_log`` forecasts against a naive last-value baseline."""
    return recursive.recursive_backtest(
        read_panel(spark, data_dir), _load_saved_model(spark, data_dir, "ahead_log")
    )


def mean_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the series and series-weekday mean models, then score the holdout set with both."""
    output_dir = new_work_path(spark, "mean-models")
    split = split_at_cutoff(baseline_rows(read_materialized_panel(spark, data_dir)))
    MeanModel.fit(split.train, f"{output_dir}/series_weekday").without_weekdays().save(
        f"{output_dir}/series"
    )
    models = [
        MeanModel.load(spark, f"{output_dir}/{name}") for name in MeanTrainer.names
    ]
    return score(split.test, models).select(
        "model", series_id(), "date", "sales", "forecast"
    )


def resumable_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two mean models, saving each fold so that an interrupted run can resume."""
    output_dir = new_work_path(spark, "mean-backtest")
    baseline_df = write_parquet(
        baseline_rows(read_materialized_panel(spark, data_dir)), f"{output_dir}/rows"
    )
    return run_backtest(baseline_df, MeanTrainer(), output_dir, resume=True)


def _load_saved_model(
    spark: SparkSession, data_dir: str, model_name: str, *, log_target: bool = True
) -> SymmetricTrees:
    return SymmetricTrees.from_table(
        read_table(spark, data_dir, "model_trees"), model_name, log_target=log_target
    )
