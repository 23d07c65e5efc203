"""Exploratory queries on the sales panel: summary statistics, totals, seasonality and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.series import SERIES, series_id
from shelfcast.operators import (
    bootstrap,
    correlation,
    decomposition,
    demand,
    exploration,
    neighbours,
    pivot,
)
from shelfcast.operators.panel import with_series_id, replace_keys_with_series_id
from shelfcast.sources.sinks import write_csv
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import read_panel, read_table, read_materialized_panel


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel and a summary report (overview, totals, top items and seasonal means) to CSV."""
    output_dir = new_work_path(spark, "exploration")
    panel = write_csv(
        with_series_id(read_materialized_panel(spark, data_dir)), f"{output_dir}/panel"
    )
    return write_csv(exploration.exploration_report(panel), f"{output_dir}/report")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each panel column: type, count, mean, standard deviation, min, max and exact quartiles."""
    return exploration.profile_columns(with_series_id(read_panel(spark, data_dir)))


def date_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common intervals between consecutive dates in a series, to verify daily frequency."""
    return exploration.date_step_counts(read_panel(spark, data_dir))


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's series count, row count and date range."""
    return exploration.panel_overview(read_panel(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by date to show trend and seasonality."""
    return exploration.daily_totals(read_panel(spark, data_dir))


def slice_panel(
    spark: SparkSession, data_dir: str, year: int = 2013, month: int = 3
) -> DataFrame:
    """Return the panel rows for one year and for one month of that year, labelled by period."""
    panel = read_panel(spark, data_dir)
    slices = exploration.slice_panel(panel, year).union(
        exploration.slice_panel(panel, year, month)
    )
    return slices.select("period", "date", series_id(), *SERIES, "sales")


def slice_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for one year and one month, to show monthly and day-of-week patterns respectively."""
    return exploration.daily_totals(slice_panel(spark, data_dir), by=["period"])


def store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by total sales in ascending order."""
    return exploration.store_totals(read_panel(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling items."""
    return exploration.top_items(read_panel(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales by day of week, with a 95% confidence interval."""
    return exploration.weekday_profile(read_panel(spark, data_dir))


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales by month of year, with a 95% confidence interval."""
    return exploration.month_profile(read_panel(spark, data_dir))


def bootstrap_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the weekday and month means, without assuming normality."""
    return bootstrap.bootstrap_profiles(read_panel(spark, data_dir))


def approx_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw sales per store and overall in one pass, using approximate series counts and quartiles."""
    return exploration.approx_store_profile(read_table(spark, data_dir, "daily_sales"))


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of three deterministically sampled series for inspection."""
    return with_series_id(exploration.sample_series(read_panel(spark, data_dir)))


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' column of the date-by-series matrix as an array, and write the date index to CSV."""
    raw_sales = read_table(spark, data_dir, "daily_sales")
    dates = write_csv(
        pivot.matrix_dates(raw_sales), new_work_path(spark, "matrix-dates")
    )
    return replace_keys_with_series_id(pivot.series_columns(raw_sales, dates))


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10x10 sample of the full series correlation matrix."""
    return correlation.sampled_correlation(read_panel(spark, data_dir))


def item_store_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each item's daily sales between every pair of stores that sell it."""
    return correlation.item_store_correlation(read_panel(spark, data_dir))


def nearest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five nearest neighbours by correlation, requiring a year of overlapping dates."""
    return neighbours.nearest_series(read_materialized_panel(spark, data_dir))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series with at least two years of data into trend, yearly seasonality and residual."""
    return replace_keys_with_series_id(
        decomposition.decompose(read_panel(spark, data_dir))
    )


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each series' detrended variance explained by weekly and by yearly seasonality."""
    return replace_keys_with_series_id(
        decomposition.seasonal_strength(read_panel(spark, data_dir))
    )


def demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series by demand frequency and variability, to show where the global model is suitable."""
    return replace_keys_with_series_id(
        demand.classify_demand(read_panel(spark, data_dir))
    )
