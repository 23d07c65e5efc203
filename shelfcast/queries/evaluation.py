"""Forecast accuracy queries for the naive baselines and the forecasts logged by earlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.series import SERIES, series_id
from shelfcast.operators import evaluation
from shelfcast.operators.evaluation import SEASONAL_LAGS, join_actuals, series_errors
from shelfcast.operators.features import baseline_rows, split_at_cutoff
from shelfcast.operators.folds import fold_shares
from shelfcast.operators.history import drop_warmup_rows, with_lags
from shelfcast.operators.panel import cluster_by_series, replace_keys_with_series_id
from shelfcast.plans.intervals import write_intervals
from shelfcast.settings import DEEP, LIGHT
from shelfcast.sources.sinks import write_csv
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import read_panel, read_table, read_materialized_panel


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' rows in the train and test windows of every quarterly fold."""
    return replace_keys_with_series_id(
        fold_shares(
            drop_warmup_rows(cluster_by_series(read_panel(spark, data_dir))), SERIES
        )
    )


def naive_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 1-, 7- and 28-day naive forecasts on the holdout set, as baselines for the models."""
    return evaluation.naive_holdout(
        split_at_cutoff(baseline_rows(read_materialized_panel(spark, data_dir))).test
    )


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 1-, 7- and 28-day naive forecasts at each quarterly cutoff."""
    return evaluation.naive_backtest(
        baseline_rows(read_materialized_panel(spark, data_dir))
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's pooled MAE, RMSE, relative error and sMAPE."""
    return evaluation.forecast_errors(_read_forecasts_with_actuals(spark, data_dir))


def series_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the MAE of each logged model on each series as a CSV report."""
    report = series_errors(_read_forecasts_with_actuals(spark, data_dir)).select(
        "model", series_id(), "n_pairs", "mae"
    )
    return write_csv(report, new_work_path(spark, "series-mae"), multi_line=True)


def series_mae_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of per-series MAE for each logged model."""
    return evaluation.series_mae_summary(
        series_errors(_read_forecasts_with_actuals(spark, data_dir))
    )


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backtest report for the logged forecasts: model and naive errors per model and cutoff."""
    baseline_df = baseline_rows(read_materialized_panel(spark, data_dir))
    report = evaluation.fold_report(
        read_table(spark, data_dir, "forecast_log"), baseline_df
    )
    return write_csv(
        report.orderBy("model", "cutoff"),
        new_work_path(spark, "fold-report"),
        multi_line=True,
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's error at each step of the forecast horizon."""
    return evaluation.error_by_horizon(_read_forecasts_with_actuals(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 95% intervals for the logged forecasts from past residuals at the same step, and measure their coverage."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return write_intervals(
        forecast_log, read_panel(spark, data_dir), new_work_path(spark, "intervals")
    )


def errors_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's error and bias with forecasts aggregated to store, item and chain level."""
    return evaluation.errors_by_level(_read_forecasts_with_actuals(spark, data_dir))


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better of the light and deep models for each series, using only the days that both forecast."""
    return replace_keys_with_series_id(
        evaluation.better_model(
            _read_forecasts_with_actuals(spark, data_dir), LIGHT.name, DEEP.name
        )
    )


def series_gain_over_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed MAE improvement over the 7- and 28-day naive forecasts per logged model and series."""
    lagged_df = with_lags(
        cluster_by_series(read_panel(spark, data_dir)), SEASONAL_LAGS
    ).dropna()
    pairs = join_actuals(read_table(spark, data_dir, "forecast_log"), lagged_df)
    gains = evaluation.with_gain_over_naive(series_errors(pairs, SEASONAL_LAGS))
    return replace_keys_with_series_id(
        gains.drop("rmse", "rmse_naive7", "rmse_naive28")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error per logged model and cutoff."""
    return evaluation.approx_error_quantiles(
        _read_forecasts_with_actuals(spark, data_dir)
    )


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_actuals(
        read_table(spark, data_dir, "forecast_log"), read_panel(spark, data_dir)
    )
