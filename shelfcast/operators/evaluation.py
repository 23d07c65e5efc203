"""Forecast evaluation against actual sales and naive baselines.

*Scored rows* have ``model, store, item, date, sales, forecast``, plus ``lag_k`` when baseline errors are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    expr,
    percentile_approx,
    stddev_samp,
    when,
)

from shelfcast.functions.metrics import (
    absolute_error,
    bias,
    naive_errors,
    pooled_errors,
    relative_error,
    smape,
)
from shelfcast.functions.series import SERIES, SERIES_DAY
from shelfcast.operators.folds import with_folds, with_train_sizes
from shelfcast.operators.ordering import describe
from shelfcast.operators.panel import latest_per_key
from shelfcast.operators.validation import filter_valid_rows, forecast_rules
from shelfcast.schemas import FOLD_COLUMNS, NAIVE_COLUMNS
from shelfcast.settings import NAIVE_LAGS, DEFAULT_BACKTEST_SETTINGS, BacktestSettings

SEASONAL_LAGS = (7, 28)


def filter_valid_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Keep logged forecasts that have no nulls and a finite value."""
    return filter_valid_rows(forecast_log, forecast_rules())


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each model, cutoff, series and date."""
    keys = ["model", "cutoff", *SERIES_DAY]
    return latest_per_key(
        filter_valid_forecasts(forecast_log), keys, ["forecast_id"]
    ).select(*keys, "forecast")


def join_actuals(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Inner join the latest forecasts to the panel's actuals to produce scored rows.

    Forecasts cover few of the panel's dates. The number of distinct dates is bounded by the calendar, so they are
    broadcast to filter the panel before the shuffle.
    """
    dates_df = broadcast(forecast_log.select("date").distinct())
    return get_latest_forecasts(forecast_log).join(
        panel.join(dates_df, "date", "left_semi"), SERIES_DAY
    )


def forecast_errors(scored_df: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute ``n_pairs``, ``mae``, ``rmse``, relative ``error`` and ``smape``, pooled within each group."""
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_pairs"),
        *pooled_errors(),
        relative_error().alias("error"),
        smape().alias("smape"),
    )


def errors_by_level(scored_df: DataFrame) -> DataFrame:
    """Compute each model's errors on daily totals at the ``series``, ``store``, ``item`` and ``chain`` levels.

    Aggregation cancels out noise but not systematic error. ``bias`` reports that error as a
    percentage of sales and is positive when the model over-forecasts.
    """
    levels = {
        "series": "store, item",
        "store": "store, 0L",
        "item": "0L, item",
        "chain": "0L, 0L",
    }
    stack_args = ", ".join(f"'{level}', {keys}" for level, keys in levels.items())
    stacked_df = scored_df.selectExpr(
        "model",
        "cutoff",
        "date",
        "sales",
        "forecast",
        f"stack({len(levels)}, {stack_args}) AS (level, store, item)",
    )
    totals_df = stacked_df.groupBy("model", "level", "cutoff", *SERIES_DAY).agg(
        F.sum("sales").alias("sales"), F.sum("forecast").alias("forecast")
    )
    return totals_df.groupBy("model", "level").agg(
        count("*").alias("n_totals"),
        *pooled_errors(),
        relative_error().alias("error"),
        bias().alias("bias"),
    )


def error_by_horizon(
    scored_df: DataFrame, horizon: int = DEFAULT_BACKTEST_SETTINGS.horizon
) -> DataFrame:
    """Compute errors per model and daily horizon ``step``, where step 1 is the ``cutoff`` date."""
    steps_df = scored_df.withColumn("step", datediff("date", "cutoff") + 1).filter(
        col("step").between(1, horizon)
    )
    return forecast_errors(steps_df, ["model", "step"]).drop("error", "smape")


def approx_error_quantiles(scored_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate absolute error quantiles per model and cutoff, with a relative rank error of 1 / ``accuracy``."""
    error = absolute_error()
    quantiles_df = scored_df.groupBy("model", "cutoff").agg(
        count("*").alias("n_pairs"),
        percentile_approx(error, [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max(error).alias("max_error"),
    )
    return quantiles_df.selectExpr(
        "model",
        "cutoff",
        "n_pairs",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
        "max_error",
    )


def series_errors(scored_df: DataFrame, naive_lags: Sequence[int] = ()) -> DataFrame:
    """Compute ``n_pairs``, ``mae`` and ``rmse`` per model and series, plus errors for the given naive baselines."""
    by_series = scored_df.groupBy("model", *SERIES)
    return by_series.agg(
        count("*").alias("n_pairs"), *pooled_errors(), *naive_errors(naive_lags)
    )


def series_mae_summary(series_errors_df: DataFrame) -> DataFrame:
    """Summarize each model's per-series MAE: count, mean, standard deviation, min, max and exact quartiles."""
    summary_df = describe(series_errors_df, "model", "mae")
    renames = {
        name: f"mae_{name}"
        for name in ("mean", "std", "min", "q25", "median", "q75", "max")
    }
    return summary_df.withColumnsRenamed({"n": "num_series", **renames})


def holdout_metrics(series_errors_df: DataFrame) -> DataFrame:
    """Compute each model's pooled errors, naive baseline errors, and mean and median per-series MAE.

    Expects the output of ``series_errors(scored_df, [1])``.
    """
    pooled_df = series_errors_df.groupBy("model").agg(
        expr("sum(n_pairs * mae) / sum(n_pairs) AS mae"),
        expr("sqrt(sum(n_pairs * pow(rmse, 2)) / sum(n_pairs)) AS rmse"),
        expr("sum(n_pairs * mae_naive1) / sum(n_pairs) AS naive_mae"),
        expr("sqrt(sum(n_pairs * pow(rmse_naive1, 2)) / sum(n_pairs)) AS naive_rmse"),
    )
    summary_df = series_mae_summary(series_errors_df).selectExpr(
        "model",
        "num_series",
        "mae_mean AS mean_series_mae",
        "mae_median AS median_series_mae",
    )
    return pooled_df.join(summary_df, "model")


def better_model(
    scored_df: DataFrame, model_a: str, model_b: str, tolerance: float = 1e-9
) -> DataFrame:
    """Compare two models' MAE per series on their shared cutoffs and dates, and report which is ``best``."""
    by_forecast_key = scored_df.filter(col("model").isin(model_a, model_b)).groupBy(
        *SERIES_DAY, "cutoff"
    )
    pivoted_df = by_forecast_key.agg(
        *[
            F.max(when(col("model") == name, absolute_error())).alias(name)
            for name in (model_a, model_b)
        ]
    )
    by_series = pivoted_df.dropna().groupBy(*SERIES)
    mae_df = by_series.agg(
        count("*").alias("n_pairs"),
        *[avg(name).alias(f"mae_{name}") for name in (model_a, model_b)],
    )
    delta = col(f"mae_{model_a}") - col(f"mae_{model_b}")
    best_model = (
        when(delta > tolerance, model_b)
        .when(delta < -tolerance, model_a)
        .otherwise("tie")
    )
    return mae_df.withColumns({"delta_mae": delta, "best": best_model})


def with_gain_over_naive(
    errors_df: DataFrame, lags: Sequence[int] = SEASONAL_LAGS
) -> DataFrame:
    """Add ``improve_vs_naiveK``, the naive MAE minus the model MAE. Negative values mean the model is worse."""
    return errors_df.withColumns(
        {f"improve_vs_naive{k}": expr(f"mae_naive{k} - mae") for k in lags}
    )


def naive_holdout(test_df: DataFrame, lags: Sequence[int] = NAIVE_LAGS) -> DataFrame:
    """Return one row per naive baseline with its ``lag_rows``, ``n_test_rows``, ``mae`` and ``rmse``."""
    wide_df = test_df.agg(count("*").alias("n"), *naive_errors(lags))
    stack_args = ", ".join(f"{k}, n, mae_naive{k}, rmse_naive{k}" for k in lags)
    return wide_df.selectExpr(
        f"stack({len(lags)}, {stack_args}) AS (lag_rows, n_test_rows, mae, rmse)"
    )


def naive_backtest(
    df: DataFrame, settings: BacktestSettings = DEFAULT_BACKTEST_SETTINGS
) -> DataFrame:
    """Compute naive baseline errors over each cutoff's test window."""
    test_df = with_folds(df, settings).filter("date >= cutoff")
    return test_df.groupBy("cutoff").agg(
        count("*").alias("n_test_rows"), *naive_errors()
    )


def fold_errors(scored_df: DataFrame) -> DataFrame:
    """Compute the test date range, row count, and model and baseline errors per model and cutoff."""
    return scored_df.groupBy("model", "cutoff").agg(
        F.min("date").alias("test_start"),
        F.max("date").alias("test_end"),
        count("*").alias("n_test_rows"),
        *pooled_errors(),
        relative_error().alias("error"),
        *naive_errors(),
    )


def fold_report(
    forecast_log: DataFrame,
    actuals_df: DataFrame,
    horizon: int = DEFAULT_BACKTEST_SETTINGS.horizon,
) -> DataFrame:
    """Build the fold report for each logged model and cutoff. ``actuals_df`` must include the naive lag columns."""
    in_horizon_df = forecast_log.filter(
        datediff("date", "cutoff").between(0, horizon - 1)
    )
    errors_df = fold_errors(join_actuals(in_horizon_df, actuals_df))
    return with_train_sizes(errors_df, actuals_df).select("model", *FOLD_COLUMNS)


def backtest_summary(folds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize fold reports: fold count, unweighted mean errors, and the standard deviation of MAE and RMSE."""
    model_aggs = [
        agg_func(name).alias(f"{name}_{suffix}")
        for name in ("mae", "rmse")
        for suffix, agg_func in (("mean", avg), ("std", stddev_samp))
    ]
    naive_aggs = [avg(name).alias(f"{name}_mean") for name in NAIVE_COLUMNS]
    return folds_df.groupBy(*by).agg(
        count("cutoff").alias("n_windows"), *model_aggs, *naive_aggs
    )
