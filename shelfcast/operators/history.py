"""Per-series lag and rolling window features.

All windows are row-based, not date-based, and share one shuffle and one sort by series and date. The window functions
can be combined with other windows partitioned by series. Jobs that compute all features for a full panel use
:func:`history_rows`, which produces the same values with NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    row_number,
    stddev_samp,
    when,
    zeroifnull,
)

from shelfcast.functions.series import series_window
from shelfcast.operators.blocks import SeriesBlocks, numbers, places, with_arrays
from shelfcast.session import register_module_by_value
from shelfcast.settings import DEFAULT_FEATURE_SETTINGS, FeatureSettings

register_module_by_value(__name__)
register_module_by_value(FeatureSettings.__module__)

# Takes a bucket and each row's position in its series, and returns a boolean mask of the rows to keep.
RowSelector = Callable[[pa.Table, np.ndarray], np.ndarray]

# Sized so that the arrays for one slice fit in a CPU core's cache.
_ROWS_PER_SLICE = 16_384

_SALES_HIGH_LOW_EXPRS = {
    "high": "shiftright(bigint(sales), 32)",
    "low": "sales & 4294967295",
}


def row_no() -> Column:
    """Return the 1-based row number within the series."""
    return row_number().over(series_window())


def sales_between(start: int, end: int) -> Column:
    """Sum sales between row offsets ``start`` and ``end``, inclusive. Negative offsets refer to preceding rows.

    Spark re-aggregates a sliding frame for every row. Subtracting two running totals costs the same for any
    frame size and is exact for integers. The high and low 32 bits are summed separately to avoid overflow.
    The frame is truncated at the series boundaries.
    """
    return _running_total_diff(_running_total, start, end)


def with_lags(
    panel: DataFrame, lags: Sequence[int] = DEFAULT_FEATURE_SETTINGS.lags
) -> DataFrame:
    """Add ``lag_k``, the sales k rows earlier in the series, or null if there is no such row."""
    return panel.withColumns(_lags(lags))


def with_rolling(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> DataFrame:
    """Add rolling means and sample standard deviations of sales, each null until its window is full."""
    return with_history_features(panel, replace(settings, lags=()))


def with_history_features(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> DataFrame:
    """Add lags and rolling statistics in a single pass over each series."""
    frame_end = 0 if settings.include_current else -1
    end_offsets = [frame_end, *(frame_end - n for n in settings.rolling_means)]
    # Spark evaluates every occurrence of a window expression, so compute each once in a temporary column.
    window_columns = {
        f"{half}_until_{-end}": _running_total(half, end)
        for end in end_offsets
        for half in _SALES_HIGH_LOW_EXPRS
    }
    # A running sum of squares would overflow or lose precision, so use sliding frames for these short windows.
    for n in settings.rolling_stds:
        window_columns[f"deviation_{n}"] = stddev_samp("sales").over(
            series_window().rowsBetween(frame_end - n + 1, frame_end)
        )
    window_columns["n_available"] = row_no() + frame_end

    def get_total_column(half: str, end: int) -> Column:
        return col(f"{half}_until_{-end}")

    stats = [
        (n, _running_total_diff(get_total_column, frame_end - n + 1, frame_end) / n)
        for n in settings.rolling_means
    ]
    stats += [(n, col(f"deviation_{n}")) for n in settings.rolling_stds]
    rolling_exprs = [when(col("n_available") >= n, stat) for n, stat in stats]
    df = panel.withColumns(_lags(settings.lags) | window_columns)
    return df.withColumns(
        dict(zip(settings.rolling_columns, rolling_exprs, strict=True))
    ).drop(*window_columns)


def history_rows(
    blocks: SeriesBlocks, settings: FeatureSettings, selector: RowSelector | None = None
) -> DataFrame:
    """Return the rows matching ``selector`` (all by default) with the columns of :func:`with_history_features`."""

    def compute_features(bucket: pa.Table) -> pa.Table:
        positions = places(bucket)
        indices = (
            np.flatnonzero(selector(bucket, positions))
            if selector
            else np.arange(len(bucket))
        )
        features = history_arrays(
            numbers(bucket, "sales"), positions, indices, settings
        )
        return with_arrays(
            bucket.take(indices),
            {name: pa.array(x, from_pandas=True) for name, x in features.items()},
        )

    return blocks.map(
        compute_features,
        blocks.schema_with(f"{name} double" for name in settings.history_columns),
    )


def history_arrays(
    sales: np.ndarray,
    positions: np.ndarray,
    indices: np.ndarray,
    settings: FeatureSettings,
) -> dict[str, np.ndarray]:
    """Compute lags and rolling statistics at ``indices`` in a bucket, keyed by name; NaN where history is too short."""
    frame_end = 0 if settings.include_current else -1
    float_sales = sales.astype(np.float64)
    end_indices = indices + frame_end + 1
    n_preceding = positions[indices]
    prefix_sums = [
        np.concatenate([[0], np.cumsum(half)])
        for half in (sales >> 32, sales & 0xFFFFFFFF)
    ]

    def rolling_mean(n: int) -> np.ndarray:
        high, low = (
            sums[end_indices] - sums.take(end_indices - n, mode="clip")
            for sums in prefix_sums
        )
        return (high * float(1 << 32) + low) / n

    features = [(k, float_sales.take(indices - k, mode="clip")) for k in settings.lags]
    features += [(n - frame_end - 1, rolling_mean(n)) for n in settings.rolling_means]
    features += [
        (n - frame_end - 1, _rolling_stddev(float_sales, end_indices, n))
        for n in settings.rolling_stds
    ]
    for n_required, values in features:
        values[n_preceding < n_required] = np.nan
    return {
        name: values
        for name, (_, values) in zip(settings.history_columns, features, strict=True)
    }


def is_before_cutoff(bucket: pa.Table, settings: FeatureSettings) -> np.ndarray:
    """Return a mask of the bucket's rows that fall in the training period."""
    return bucket["date"].to_numpy() < np.datetime64(settings.cutoff)


def latest_row_features(
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> list[Column]:
    """Build aggregate expressions for the features of a series' latest row.

    Requires an ``age`` column that numbers the rows from newest to oldest, starting at 0.
    """
    min_age = 0 if settings.include_current else 1

    def build_rolling_sql(agg_name: str, n: int) -> str:
        max_age = min_age + n - 1
        return f"if(max(age) >= {max_age}, {agg_name}(sales) FILTER (WHERE age BETWEEN {min_age} AND {max_age}), NULL)"

    exprs = [f"double(max(sales) FILTER (WHERE age = {k}))" for k in settings.lags]
    exprs += [build_rolling_sql("avg", n) for n in settings.rolling_means]
    exprs += [build_rolling_sql("stddev_samp", n) for n in settings.rolling_stds]
    return [
        F.expr(expr).alias(name)
        for name, expr in zip(settings.history_columns, exprs, strict=True)
    ]


def filter_with_window(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition that may contain window functions."""
    return df.withColumn("is_kept", condition).filter("is_kept").drop("is_kept")


def drop_warmup_rows(
    panel: DataFrame, n_rows: int = DEFAULT_FEATURE_SETTINGS.warmup_rows
) -> DataFrame:
    """Drop the first ``n_rows`` rows of each series."""
    return filter_with_window(panel, row_no() > n_rows)


def get_latest_rows(panel: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` rows of each series."""
    return filter_with_window(
        panel, lead("date", n_rows).over(series_window()).isNull()
    )


def _lags(lags: Sequence[int]) -> dict[str, Column]:
    window = series_window()
    return {f"lag_{k}": lag("sales", k).over(window).cast("double") for k in lags}


def _rolling_stddev(values: np.ndarray, end_indices: np.ndarray, n: int) -> np.ndarray:
    """Compute the sample standard deviation of the ``n`` values before each end index.

    Uses Welford's algorithm for numerical stability.
    """
    sum_squares = np.zeros(len(end_indices))
    for start in range(0, len(end_indices), _ROWS_PER_SLICE):
        chunk = slice(start, start + _ROWS_PER_SLICE)
        mean = 0.0
        for count in range(1, n + 1):
            delta = (
                values.take(end_indices[chunk] + (count - n - 1), mode="clip") - mean
            )
            mean_update = delta / count
            mean += mean_update
            sum_squares[chunk] += delta * (delta - mean_update)
    return np.sqrt(sum_squares / (n - 1))


def _running_total(half: str, end: int) -> Column:
    return F.sum(F.expr(_SALES_HIGH_LOW_EXPRS[half])).over(
        series_window().rowsBetween(Window.unboundedPreceding, end)
    )


def _running_total_diff(
    running_total: Callable[[str, int], Column], start: int, end: int
) -> Column:
    high, low = (
        running_total(half, end) - zeroifnull(running_total(half, start - 1))
        for half in _SALES_HIGH_LOW_EXPRS
    )
    return high * float(1 << 32) + low
