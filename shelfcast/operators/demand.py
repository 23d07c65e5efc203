"""Demand pattern classification and sales spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, nullifzero, try_divide, var_pop, when

from shelfcast.functions.series import SERIES, SERIES_DAY
from shelfcast.operators.history import with_rolling
from shelfcast.operators.panel import cluster_by_series
from shelfcast.settings import FeatureSettings

# Classification thresholds from Syntetos, Boylan and Croston (2005).
DEMAND_INTERVAL_THRESHOLD = 1.32
DEMAND_VARIATION_THRESHOLD = 0.49


def classify_demand(panel: DataFrame) -> DataFrame:
    """Classify each series as ``smooth``, ``erratic``, ``intermittent``, ``lumpy`` or ``none`` (no sales).

    ``demand_interval`` is the average demand interval: total rows divided by rows with non-zero sales.
    ``size_variation`` is the squared coefficient of variation of the non-zero sales. Lags and means carry little
    signal for sparse demand, so those series should be analysed separately.
    """
    nonzero_sales = nullifzero("sales")
    stats_df = panel.groupBy(*SERIES).agg(
        count("*").alias("n_rows"),
        try_divide(count("*"), count(nonzero_sales)).alias("demand_interval"),
        (var_pop(nonzero_sales) / F.pow(avg(nonzero_sales), 2)).alias("size_variation"),
    )
    is_sparse = col("demand_interval") > DEMAND_INTERVAL_THRESHOLD
    is_variable = col("size_variation") > DEMAND_VARIATION_THRESHOLD
    label = (
        when(is_sparse.isNull(), "none")
        .when(is_sparse & is_variable, "lumpy")
        .when(is_sparse, "intermittent")
    )
    return stats_df.withColumn(
        "demand_class", label.when(is_variable, "erratic").otherwise("smooth")
    )


def detect_sales_spikes(
    panel: DataFrame, window: int = 28, threshold: float = 6.0
) -> DataFrame:
    """Return the rows whose ``score`` exceeds ``threshold``, such as days with bulk orders.

    The score is a rolling z-score against the preceding ``window`` rows, whose mean is ``usual_sales``.
    The standard deviation is floored at 1 so that small changes in a flat series are not flagged.
    """
    settings = FeatureSettings(
        rolling_means=(window,), rolling_stds=(window,), include_current=False
    )
    scored_df = with_rolling(cluster_by_series(panel), settings).selectExpr(
        *SERIES_DAY,
        "sales",
        f"past_mean_{window} AS usual_sales",
        f"(sales - past_mean_{window}) / greatest(past_std_{window}, 1) AS score",
    )
    return scored_df.filter(col("score") > threshold)
