"""Feature engineering queries: individual feature groups and end-to-end builds."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from shelfcast.errors import ChecksFailed, NoTrainingData
from shelfcast.functions.series import series_id
from shelfcast.operators import drift, manifest
from shelfcast.operators.calendar import (
    build_calendar,
    observed_holidays,
    with_calendar_features,
    with_date_features,
)
from shelfcast.operators.encoding import (
    INDICATOR_COLUMNS,
    Vocabulary,
    with_design_matrix,
    with_indicator_names,
)
from shelfcast.operators.features import labelled_features
from shelfcast.operators.history import with_lags, with_rolling
from shelfcast.operators.panel import cluster_by_series, replace_keys_with_series_id
from shelfcast.plans import features
from shelfcast.settings import (
    PAST_ONLY,
    DEFAULT_FEATURE_SETTINGS,
    WEEKLY,
    FeatureSettings,
)
from shelfcast.sources.sinks import write_json
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import (
    empty_table,
    read_with_inferred_schema,
    read_panel,
    read_table,
    read_materialized_panel,
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, calendar flags, and cyclical encodings of week and day of year to every panel row."""
    return replace_keys_with_series_id(
        with_calendar_features(read_panel(spark, data_dir))
    )


def us_federal_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed US federal holidays within the panel's date range."""
    return observed_holidays(read_panel(spark, data_dir))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a holiday flag and the signed number of days to the first holiday in the data."""
    panel = read_panel(spark, data_dir)
    columns = ["is_holiday", "days_to_holiday"]
    return with_date_features(panel, build_calendar(panel), columns).select(
        series_id(), "date", "sales", *columns
    )


def days_to_next_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next observed holiday and the number of days until it for every panel row."""
    panel = read_panel(spark, data_dir)
    columns = ["next_holiday", "days_to_next_holiday"]
    return with_date_features(panel, build_calendar(panel), columns).select(
        series_id(), "date", *columns
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sales lagged by 1, 7, 14 and 28 rows within each series."""
    return replace_keys_with_series_id(
        with_lags(cluster_by_series(read_panel(spark, data_dir)))
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means and standard deviations over trailing windows that include the current row."""
    return replace_keys_with_series_id(
        with_rolling(cluster_by_series(read_panel(spark, data_dir)))
    )


def rolling_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means and standard deviations over preceding rows only, to avoid target leakage."""
    return replace_keys_with_series_id(
        with_rolling(cluster_by_series(read_panel(spark, data_dir)), PAST_ONLY)
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode store and item, returning the names and indices of each row's two active indicators."""
    panel = read_panel(spark, data_dir)
    encoded = with_indicator_names(
        Vocabulary.fit(panel, new_work_path(spark, "vocabulary")).encode(panel)
    )
    return encoded.select(
        series_id(), "date", *INDICATOR_COLUMNS, "store_pos", "item_pos", "width"
    )


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode forecast requests with the panel's saved vocabulary, without adding unseen IDs to it."""
    vocabulary_path = new_work_path(spark, "vocabulary")
    Vocabulary.fit(read_panel(spark, data_dir), vocabulary_path)
    encoded = Vocabulary.load(spark, vocabulary_path).encode(
        read_table(spark, data_dir, "forecast_requests")
    )
    return encoded.select("request_id", "store_pos", "item_pos", "width")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, log-transformed label and feature vector for every train and test row."""
    panel = read_materialized_panel(spark, data_dir)
    vocabulary = Vocabulary.fit(panel, new_work_path(spark, "vocabulary"))
    features_df = with_design_matrix(
        labelled_features(panel, build_calendar(panel)),
        DEFAULT_FEATURE_SETTINGS.feature_columns,
        vocabulary,
    )
    return features_df.select(
        series_id(), "date", "split", "label", "dense", "hot", "n_features"
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw sales, compute all features, write the train/test splits and manifest, and return both splits."""
    return _run_feature_build(spark, data_dir, DEFAULT_FEATURE_SETTINGS)


def build_features_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leakage-free features: fill gaps, exclude same-day sales and use days to the next holiday."""
    return _run_feature_build(spark, data_dir, PAST_ONLY)


def weekly_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features on weekly totals, including each week's day count and the number of missing weeks before it."""
    raw_sales = read_with_inferred_schema(spark, data_dir, "daily_sales")
    features_df = features.build_features(
        raw_sales, new_work_path(spark, "weekly-features"), WEEKLY
    ).stacked()
    return features_df.select(
        *manifest.KEY_COLUMNS,
        "split",
        "n_days",
        "missing_steps",
        *WEEKLY.feature_columns,
    )


def strict_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features in strict mode and return the reported violations, or an empty DataFrame if checks pass."""
    raw_sales = read_with_inferred_schema(spark, data_dir, "daily_sales")
    try:
        with suppress(NoTrainingData):
            features.build_features(
                raw_sales, new_work_path(spark, "strict-features"), strict=True
            )
    except ChecksFailed as exc:
        return exc.offenders
    return empty_table(spark, features.OFFENDER_SCHEMA)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift (PSI) in sales, lag and rolling features relative to the training set."""
    return drift.feature_drift(read_materialized_panel(spark, data_dir))


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test tables, and return the shape and first five rows of each."""
    panel = read_materialized_panel(spark, data_dir)
    output_dir = new_work_path(spark, "features")
    n_indicators = Vocabulary.fit(panel, f"{output_dir}/vocabulary").width
    n_columns = (
        len(manifest.KEY_COLUMNS)
        + len(DEFAULT_FEATURE_SETTINGS.feature_columns)
        + n_indicators
    )
    return manifest.preview(
        features.store_features(panel, output_dir), n_columns
    ).select(
        "split",
        "position",
        "n_rows",
        "n_columns",
        "series_id",
        "date",
        "sales",
        "lag_1",
        "roll_mean_180",
    )


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON manifest of the feature build: settings, counts, date range and column order."""
    panel = read_materialized_panel(spark, data_dir)
    output_dir = new_work_path(spark, "manifest")
    vocabulary = Vocabulary.fit(panel, f"{output_dir}/vocabulary")
    return write_json(
        manifest.feature_manifest(panel, vocabulary), f"{output_dir}/manifest"
    )


def _run_feature_build(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    raw_sales = read_with_inferred_schema(spark, data_dir, "daily_sales")
    features_df = features.build_features(
        raw_sales, new_work_path(spark, "features"), settings
    ).stacked()
    indicators = array(*INDICATOR_COLUMNS).alias("indicators")
    return features_df.select(
        *manifest.KEY_COLUMNS, "split", *settings.feature_columns, indicators
    )
