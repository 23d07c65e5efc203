"""Aggregate error metrics that compare a forecast column with ``sales``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit, sqrt, try_divide

from shelfcast.settings import NAIVE_LAGS


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def absolute_error(forecast: str = "forecast") -> Column:
    """Return the per-row absolute error between the forecast and sales."""
    return expr(f"abs(double({forecast}) - sales)")


def mae(forecast: str = "forecast") -> Column:
    """Return the mean absolute error."""
    return avg(absolute_error(forecast))


def rmse(forecast: str = "forecast") -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(F.pow(absolute_error(forecast), 2)))


def relative_error(forecast: str = "forecast") -> Column:
    """Return the MAE as a percentage of mean sales, or null if mean sales are zero."""
    return try_divide(100 * mae(forecast), avg("sales"))


def bias(forecast: str = "forecast") -> Column:
    """Return the signed error as a percentage of total sales, or null if total sales are zero."""
    return expr(f"try_divide(100 * sum({forecast} - sales), sum(sales))")


def smape(forecast: str = "forecast") -> Column:
    """Return the symmetric mean absolute percentage error (0-200). A row's error is 0 when both values are 0."""
    error_ratio = try_divide(absolute_error(forecast), F.abs("sales") + F.abs(forecast))
    return 200 * avg(coalesce(error_ratio, lit(0.0)))


def pooled_errors() -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregates for the ``forecast`` column."""
    return [mae().alias("mae"), rmse().alias("rmse")]


def naive_errors(lags: Sequence[int] = NAIVE_LAGS) -> list[Column]:
    """Return ``mae_naiveK`` and ``rmse_naiveK`` for each naive baseline, which uses ``lag_K`` as the forecast."""
    return [
        metric(f"lag_{lag}").alias(f"{name}_naive{lag}")
        for lag in lags
        for name, metric in (("mae", mae), ("rmse", rmse))
    ]
