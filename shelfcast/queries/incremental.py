"""Incremental batch updates to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.series import series_id
from shelfcast.operators.panel import with_series_id
from shelfcast.plans.incremental import (
    HISTORY_LOAD,
    PublishedForecasts,
    StoredFeatures,
    StoredPanel,
)
from shelfcast.settings import DEFAULT_FEATURE_SETTINGS
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import read_table, read_materialized_panel
from shelfcast.streaming.replay import waves


def upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel, upsert new and corrected rows from the sales feed, and add each row's change status."""
    panel = StoredPanel(spark, new_work_path(spark, "stored-panel"))
    panel.store_history(read_materialized_panel(spark, data_dir))
    panel.merge(read_table(spark, data_dir, "sales_feed"))
    return with_series_id(panel.changes_since(HISTORY_LOAD), "status")


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel's features, merge the sales feed, and recompute only the feature rows it can affect."""
    output_dir = new_work_path(spark, "stored-features")
    panel = StoredPanel(spark, output_dir)
    features = StoredFeatures(panel, output_dir)
    panel.store_history(read_materialized_panel(spark, data_dir))
    features.refresh()
    panel.merge(read_table(spark, data_dir, "sales_feed"))
    return features.refresh().select(
        series_id(), "date", "sales", *DEFAULT_FEATURE_SETTINGS.history_columns
    )


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecast log in batches, keeping the latest forecast per series and date."""
    output_dir = new_work_path(spark, "published")
    published = PublishedForecasts(spark, output_dir)
    for batch in waves(read_table(spark, data_dir, "forecast_log"), "forecast_id"):
        published.publish(batch)
    published.export(f"{output_dir}/export")
    return published.table.read().select(
        series_id(), "date", "forecast", "model", "cutoff", "forecast_id"
    )
