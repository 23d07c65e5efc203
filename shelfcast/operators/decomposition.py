"""Classical additive decomposition of each series into trend, seasonal and residual components.

Windows and phases are row-based, not date-based. A series needs at least two full periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, var_pop, when

from shelfcast.functions.series import SERIES, SERIES_DAY, series_window
from shelfcast.operators.history import row_no, sales_between
from shelfcast.operators.panel import cluster_by_series

# A detrended series with variance below this threshold is treated as constant.
MIN_VARIANCE = 1e-9


def decompose(panel: DataFrame, period: int = 365) -> DataFrame:
    """Decompose each series with at least two full periods into ``trend``, ``seasonal`` and ``residual``.

    The trend is a centred moving average over one period, null near the ends of the series. The seasonal component
    is the mean detrended value for the row's phase, centred to sum to zero over a period. All steps share one shuffle.
    """
    trend_df = (
        _with_row_numbers(panel)
        .withColumn("trend", _trend(period))
        .filter(col("n_rows") >= 2 * period)
    )
    phase_df = trend_df.withColumn("phase", col("row_no") % period)
    effect = avg(expr("sales - trend")).over(Window.partitionBy(*SERIES, "phase"))
    # The first period contains each phase exactly once.
    mean_effect = avg(expr(f"if(row_no <= {period}, effect, NULL)")).over(
        Window.partitionBy(*SERIES)
    )
    seasonal_df = phase_df.withColumn("effect", effect).withColumn(
        "seasonal", col("effect") - mean_effect
    )
    return seasonal_df.selectExpr(
        *SERIES_DAY,
        "sales",
        "trend",
        "seasonal",
        "sales - trend - seasonal AS residual",
    )


def seasonal_strength(panel: DataFrame, periods: Sequence[int] = (7, 365)) -> DataFrame:
    """Compute the fraction of detrended variance explained by seasonality (0 to 1) per series and period.

    Residual variance equals within-phase variance, so per-phase aggregates avoid a row-level decomposition.
    """
    trend_df = _with_row_numbers(panel).withColumns(
        {f"trend_{period}": _trend(period) for period in periods}
    )
    structs_sql = ", ".join(
        f"struct({period} AS period, sales - trend_{period} AS detrended)"
        for period in periods
    )
    detrended_df = trend_df.selectExpr(
        *SERIES, "row_no", "n_rows", f"inline(array({structs_sql}))"
    )
    phase_stats_df = (
        detrended_df.filter("n_rows >= 2 * period AND detrended IS NOT NULL")
        .groupBy(*SERIES, "period", expr("row_no % period"))
        .agg(
            count("*").alias("n"),
            avg("detrended").alias("effect"),
            var_pop("detrended").alias("spread"),
        )
    )
    sum_squares_df = phase_stats_df.groupBy(*SERIES, "period").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(n * spread) AS residual"),
        expr(
            "greatest(sum(n * pow(effect, 2)) - pow(sum(n * effect), 2) / sum(n), 0) AS seasonal"
        ),
    )
    has_variance = f"(seasonal + residual) / (n_rows - 1) >= {MIN_VARIANCE}"
    return sum_squares_df.selectExpr(
        *SERIES,
        "period",
        "n_rows",
        f"if({has_variance}, seasonal / (seasonal + residual), NULL) AS strength",
    )


def _with_row_numbers(panel: DataFrame) -> DataFrame:
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return cluster_by_series(panel).withColumns(
        {"row_no": row_no(), "n_rows": count("*").over(full_window)}
    )


def _trend(period: int) -> Column:
    """Return the centred moving average. An even period spans one extra row, with both end rows at half weight."""
    if period < 2:
        raise ValueError(f"A period must be at least 2, got {period}")
    half_period = period // 2
    total = sales_between(-half_period, half_period)
    if period % 2 == 0:
        total = (total + sales_between(1 - half_period, half_period - 1)) / 2
    return when(
        expr(f"row_no BETWEEN {half_period + 1} AND n_rows - {half_period}"),
        total / period,
    )
