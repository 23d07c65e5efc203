"""Prediction intervals for logged forecasts, based on each model's historical residuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, datediff

from shelfcast.functions.series import SERIES_DAY
from shelfcast.operators.evaluation import get_latest_forecasts
from shelfcast.operators.ordering import quantile, rank_distinct_values
from shelfcast.settings import DEFAULT_BACKTEST_SETTINGS
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.storage import materialize

_STEP_KEYS = ["model", "cutoff", "step"]

# Sales within this tolerance of a bound count as inside the interval.
_BOUND_TOLERANCE = 1e-9


def write_intervals(
    forecast_log: DataFrame,
    panel: DataFrame,
    output_dir: str,
    tail_prob: float = 0.025,
    horizon: int = DEFAULT_BACKTEST_SETTINGS.horizon,
) -> DataFrame:
    """Write the latest forecasts within the horizon to ``intervals``, with ``lower`` and ``upper`` bounds.

    For each model, cutoff and horizon step, the bounds are the forecast plus the exact ``tail_prob`` and
    ``1 - tail_prob`` quantiles of the model's residuals at that step on all days before the cutoff. Bounds are null if
    there are no such residuals. Returns the offsets and the ``coverage`` of actual sales for each group with bounds.
    """
    forecasts = get_latest_forecasts(forecast_log).withColumn(
        "step", datediff("date", "cutoff") + 1
    )
    actuals = panel.join(
        broadcast(forecast_log.select("date").distinct()), "date", "left_semi"
    )
    pairs = materialize(
        forecasts.filter(col("step").between(1, horizon)).join(
            actuals, SERIES_DAY, "left"
        ),
        "pairs",
    )
    residuals = pairs.selectExpr(
        "model", "step", "date", "sales - forecast AS residual"
    )
    with_cutoffs = residuals.join(
        materialize(pairs.select(*_STEP_KEYS).distinct(), "steps"), ["model", "step"]
    )
    ranked = rank_distinct_values(
        with_cutoffs.filter("date < cutoff"), _STEP_KEYS, "residual"
    ).groupBy(*_STEP_KEYS, "n")
    offsets = ranked.agg(
        quantile(tail_prob).alias("lower_offset"),
        quantile(1 - tail_prob).alias("upper_offset"),
    )
    with_offsets = pairs.join(
        materialize(offsets.withColumnRenamed("n", "n_past_pairs"), "offsets"),
        _STEP_KEYS,
        "left",
    )
    bounds = ["forecast + lower_offset AS lower", "forecast + upper_offset AS upper"]
    intervals = write_parquet(
        with_offsets.selectExpr("*", *bounds), f"{output_dir}/intervals"
    )
    is_covered = col("sales").between(
        col("lower") - _BOUND_TOLERANCE, col("upper") + _BOUND_TOLERANCE
    )
    grouped = intervals.filter("n_past_pairs > 0").groupBy(*_STEP_KEYS)
    return grouped.agg(
        count("*").alias("n_forecasts"),
        *[
            F.max(name).alias(name)
            for name in ("n_past_pairs", "lower_offset", "upper_offset")
        ],
        count("sales").alias("n_pairs"),
        avg(is_covered.cast("int")).alias("coverage"),
    )
