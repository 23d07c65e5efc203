"""Feature generation and train/test splitting.

Any ``calendar`` argument must be built from the full panel with :func:`~shelfcast.operators.calendar.build_calendar`.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfcast.functions.series import SERIES
from shelfcast.operators.blocks import SeriesBlocks
from shelfcast.operators.calendar import with_date_features
from shelfcast.operators.history import (
    RowSelector,
    history_rows,
    is_before_cutoff,
    filter_with_window,
    row_no,
)
from shelfcast.operators.panel import fill_gaps
from shelfcast.session import register_module_by_value
from shelfcast.settings import NAIVE_LAGS, DEFAULT_FEATURE_SETTINGS, FeatureSettings

register_module_by_value(__name__)


class Split(NamedTuple):
    """The training and test sets for a model."""

    train: DataFrame
    test: DataFrame

    def stacked(self) -> DataFrame:
        """Union the training and test sets, labelling each row with a ``split`` column."""
        train_df = self.train.withColumn("split", lit("train"))
        return train_df.unionByName(self.test.withColumn("split", lit("test")))


def apply_gap_setting(panel: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Fill missing dates in the panel if ``settings.fill_gaps`` is enabled."""
    return (
        fill_gaps(panel, settings.frequency_days).drop("is_filled")
        if settings.fill_gaps
        else panel
    )


def complete_features(
    panel: DataFrame,
    calendar: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Add the numeric features and drop rows with any missing feature."""
    return _feature_rows(
        SeriesBlocks.of(panel), calendar, settings, partial(_is_complete, settings)
    )


def baseline_rows(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> DataFrame:
    """Return the same rows as a full feature build, with only the lags needed for the naive baselines."""
    lag_settings = replace(settings, lags=NAIVE_LAGS, rolling_means=(), rolling_stds=())
    return history_rows(
        SeriesBlocks.of(panel), lag_settings, partial(_is_complete, settings)
    )


def split_at_cutoff(
    df: DataFrame, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> Split:
    """Split into train (before the cutoff) and test (each series' first ``horizon`` rows on or after the cutoff)."""
    is_train = col("date") < settings.cutoff
    remaining_df = df.filter(~is_train)
    test_df = (
        remaining_df
        if settings.test_rows is None
        else filter_with_window(remaining_df, row_no() <= settings.test_rows)
    )
    return Split(df.filter(is_train), test_df)


def holdout_series(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> DataFrame:
    """Return ``store, item`` for series with test rows: those that are longer than the warm-up and reach the cutoff."""
    has_test_rows = (count("*") > settings.warmup_rows) & (
        F.max("date") >= settings.cutoff
    )
    return (
        panel.groupBy(*SERIES)
        .agg(has_test_rows.alias("is_tested"))
        .filter("is_tested")
        .select(*SERIES)
    )


def train_features(
    panel: DataFrame,
    calendar: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Build complete feature rows for the training set. Features are backward-looking, so later rows are not read."""
    return complete_features(
        panel.filter(col("date") < settings.cutoff), calendar, settings
    )


def holdout_features(
    panel: DataFrame,
    calendar: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Build complete feature rows for the test set, without computing features for other rows."""
    return _feature_rows(
        SeriesBlocks.of(panel), calendar, settings, partial(_is_test, settings)
    )


def split_features(
    blocks: SeriesBlocks,
    calendar: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> Split:
    """Build training and test features from the same blocks, so the panel is packed only once."""
    selectors = [partial(_is_train, settings), partial(_is_test, settings)]
    return Split(
        *[_feature_rows(blocks, calendar, settings, selector) for selector in selectors]
    )


def labelled_features(
    panel: DataFrame,
    calendar: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Build training and test features in a single pass, labelling each row with a ``split`` column."""
    features_df = _feature_rows(
        SeriesBlocks.of(panel), calendar, settings, partial(_is_train_or_test, settings)
    )
    return features_df.withColumn(
        "split", when(col("date") < settings.cutoff, "train").otherwise("test")
    )


def _feature_rows(
    blocks: SeriesBlocks,
    calendar: DataFrame,
    settings: FeatureSettings,
    selector: RowSelector,
) -> DataFrame:
    features_df = with_date_features(
        history_rows(blocks, settings, selector), calendar, settings.date_columns
    )
    return features_df.selectExpr(
        *blocks.schema.names, *settings.feature_columns
    ).dropna(subset=settings.feature_columns)


def _is_complete(
    settings: FeatureSettings, bucket: pa.Table, place: np.ndarray
) -> np.ndarray:
    return place >= settings.warmup_rows


def _is_train(
    settings: FeatureSettings, bucket: pa.Table, place: np.ndarray
) -> np.ndarray:
    return _is_complete(settings, bucket, place) & is_before_cutoff(bucket, settings)


def _is_test(
    settings: FeatureSettings, bucket: pa.Table, place: np.ndarray
) -> np.ndarray:
    return _is_train_or_test(settings, bucket, place) & ~is_before_cutoff(
        bucket, settings
    )


def _is_train_or_test(
    settings: FeatureSettings, bucket: pa.Table, place: np.ndarray
) -> np.ndarray:
    """Return a mask of the complete rows up to the end of each series' test window.

    The test window starts at the cutoff or after the warm-up, whichever is later.
    """
    is_complete = _is_complete(settings, bucket, place)
    if settings.test_rows is None:
        return is_complete
    lagged_indices = np.arange(len(bucket)) - settings.test_rows
    is_before_horizon_end = is_before_cutoff(bucket, settings).take(
        lagged_indices, mode="clip"
    )
    return is_complete & (
        is_before_horizon_end | (place < settings.warmup_rows + settings.test_rows)
    )
