"""Queries that compare and summarize saved experiment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import comparison, evaluation
from shelfcast.schemas import FOLD_ERROR_COLUMNS
from shelfcast.settings import DEEP, LIGHT
from shelfcast.sources.reports import (
    RUN_KEYS,
    get_latest_saved_reports,
    parse_saved_folds,
    parse_saved_metrics,
)
from shelfcast.sources.sinks import write_json
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import read_table


def saved_fold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved backtest reports into one typed DataFrame, regardless of their column order."""
    return parse_saved_folds(_read_latest_reports(spark, data_dir))


def saved_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved JSON metrics into one row per experiment, model and metric."""
    return parse_saved_metrics(_read_latest_reports(spark, data_dir))


def compare_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the light and deep models' backtest errors by experiment and cutoff."""
    folds = parse_saved_folds(
        _read_latest_reports(spark, data_dir), comparison.COMPARED_ERRORS
    )
    return comparison.compare_backtests(folds, LIGHT.name, DEEP.name)


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the light and deep models' holdout metrics by experiment."""
    return comparison.compare_metrics(
        parse_saved_metrics(_read_latest_reports(spark, data_dir)),
        LIGHT.name,
        DEEP.name,
    )


def gain_over_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE improvement over the 7- and 28-day naive baselines per saved report and cutoff."""
    folds = parse_saved_folds(
        _read_latest_reports(spark, data_dir),
        ["mae", "mae_naive1", "mae_naive7", "mae_naive28"],
    )
    return evaluation.with_gain_over_naive(folds).select(
        *RUN_KEYS,
        "cutoff",
        "mae",
        "mae_naive1",
        "mae_naive7",
        "improve_vs_naive7",
        "mae_naive28",
        "improve_vs_naive28",
    )


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved backtest report across its cutoffs and write the summaries as JSON."""
    reports = _read_latest_reports(spark, data_dir)
    # Add a null placeholder row per report so reports with no folds still appear in the summary.
    folds = parse_saved_folds(reports, FOLD_ERROR_COLUMNS).unionByName(
        reports.select(*RUN_KEYS), allowMissingColumns=True
    )
    return write_json(
        evaluation.backtest_summary(folds, RUN_KEYS),
        new_work_path(spark, "backtest-summary"),
    )


def _read_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_saved_reports(read_table(spark, data_dir, "run_reports"))
