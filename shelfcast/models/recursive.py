"""Recursive multi-step forecasting, where each day's forecast is fed back as history.

Spark reduces every series to the lookback window that the features need. The day-by-day loop then runs inside
each task, vectorised over a batch of series, so a horizon of any length takes a single pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    posexplode,
    size,
)

from shelfcast.functions.metrics import mae, pooled_errors
from shelfcast.functions.series import SERIES, series_window
from shelfcast.models.symmetric_trees import SymmetricTrees
from shelfcast.operators.folds import date_array
from shelfcast.operators.history import get_latest_rows
from shelfcast.operators.panel import cluster_by_series
from shelfcast.session import register_module_by_value
from shelfcast.settings import (
    DEFAULT_BACKTEST_SETTINGS,
    DEFAULT_FEATURE_SETTINGS,
    BacktestSettings,
)

register_module_by_value(__name__)

# Lag and rolling mean features available to a model, in addition to dow, month and dom of the forecast date.
LAGS = DEFAULT_FEATURE_SETTINGS.lags
ROLLING_MEAN_WINDOWS = (7, 28)
HISTORY_ROWS = max(*LAGS, *ROLLING_MEAN_WINDOWS)


def recursive_forecast(
    panel: DataFrame,
    model: SymmetricTrees,
    horizon: int = DEFAULT_BACKTEST_SETTINGS.horizon,
) -> DataFrame:
    """Return ``step, date, forecast`` for the days after each series ends, skipping series with too little history."""
    recent = get_latest_rows(cluster_by_series(panel), HISTORY_ROWS)
    origins = recent.groupBy(*SERIES).agg(
        expr("sort_array(collect_list(struct(date, sales))).sales AS history"),
        date_add(F.max("date"), 1).alias("start"),
    )
    paths = origins.filter(size("history") == HISTORY_ROWS).withColumn(
        "path", _forecast_path(model, "start", horizon)
    )
    daily_forecasts = paths.select(
        *SERIES, "start", posexplode("path").alias("index", "forecast")
    )
    return daily_forecasts.selectExpr(
        *SERIES, "index + 1 AS step", "start + index AS date", "forecast"
    )


def recursive_backtest(
    panel: DataFrame,
    model: SymmetricTrees,
    settings: BacktestSettings = DEFAULT_BACKTEST_SETTINGS,
) -> DataFrame:
    """Compute forecast errors per cutoff and step, using only sales before the cutoff as history.

    ``mae_last`` is the error of a naive baseline that carries forward the last value before the cutoff.
    """
    # A row is in a cutoff's lookback window unless the row HISTORY_ROWS later also precedes the cutoff.
    with_expiry = cluster_by_series(panel).withColumn(
        "pushed_out_on", lead("date", HISTORY_ROWS).over(series_window())
    )
    in_window = with_expiry.withColumn(
        "cutoff", explode(date_array(settings.cutoffs))
    ).filter(
        f"date < cutoff + {settings.horizon} AND (pushed_out_on IS NULL OR pushed_out_on >= cutoff)"
    )
    windows = in_window.groupBy(*SERIES, "cutoff").agg(
        expr(
            "sort_array(collect_list(struct(date, sales)) FILTER (WHERE date < cutoff)).sales AS history"
        ),
        expr(
            "collect_list(struct(date, sales)) FILTER (WHERE date >= cutoff) AS actuals"
        ),
    )
    valid_windows = windows.filter(
        f"size(history) = {HISTORY_ROWS} AND size(actuals) > 0"
    )
    paths = valid_windows.withColumn(
        "path", _forecast_path(model, "cutoff", settings.horizon)
    )
    pairs = paths.selectExpr(
        "cutoff", "path", "element_at(history, -1) AS last_sales", "inline(actuals)"
    )
    pairs = pairs.withColumn("step", datediff("date", "cutoff") + 1)
    return (
        pairs.withColumn("forecast", expr("element_at(path, step)"))
        .groupBy("cutoff", "step")
        .agg(
            count("*").alias("n_pairs"),
            *pooled_errors(),
            mae("last_sales").alias("mae_last"),
        )
    )


def _forecast_path(model: SymmetricTrees, start_col: str, horizon: int) -> Column:
    """Build an array column of ``horizon`` forecasts from ``history``, beginning on the date in ``start_col``."""

    @arrow_udf("array<double>")
    def forecast_batch(history: pa.Array, start_date: pa.Array) -> pa.Array:
        n_series = len(history)
        values = np.empty((HISTORY_ROWS + horizon, n_series))
        values[:HISTORY_ROWS] = (
            history.flatten().to_numpy().reshape(n_series, HISTORY_ROWS).T
        )
        start_dates = start_date.to_numpy(zero_copy_only=False)
        for step in range(horizon):
            past_values, dates = values[: HISTORY_ROWS + step], pa.array(
                start_dates + step
            )
            date_parts = {
                "dow": pc.day_of_week(dates),
                "month": pc.month(dates),
                "dom": pc.day(dates),
            }
            features = {name: part.to_numpy() for name, part in date_parts.items()}
            features |= {f"lag_{k}": past_values[-k] for k in LAGS}
            features |= {
                f"past_mean_{n}": past_values[-n:].mean(axis=0)
                for n in ROLLING_MEAN_WINDOWS
            }
            values[HISTORY_ROWS + step] = model.forecast(features, n_series)
        offsets = np.arange(n_series + 1, dtype=np.int32) * horizon
        return pa.ListArray.from_arrays(offsets, values[HISTORY_ROWS:].T.ravel())

    # Mark the UDF nondeterministic so the optimizer never copies it into a filter, which would evaluate it twice.
    return forecast_batch.asNondeterministic()("history", start_col)
