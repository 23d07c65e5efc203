"""Compare the saved results of two models for each experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

COMPARED_ERRORS = ["mae", "rmse", "mae_naive7"]


def compare_backtests(folds: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Compare two models' errors at each shared cutoff. A positive ``delta_mae`` favours ``model_b``."""
    pivoted = _pivot_by_model(
        folds, ["experiment", "cutoff"], COMPARED_ERRORS, model_a, model_b
    ).filter("n_models = 2")
    return pivoted.drop("n_models").withColumn(
        "delta_mae", col(f"mae_{model_a}") - col(f"mae_{model_b}")
    )


def compare_metrics(metrics: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Return every metric of ``model_a`` and its ``position``, with the value for ``model_b`` or null if missing."""
    pivoted = _pivot_by_model(
        metrics, ["experiment", "metric"], ["position", "value"], model_a, model_b
    )
    model_a_metrics = pivoted.withColumnRenamed(
        f"position_{model_a}", "position"
    ).filter("position IS NOT NULL")
    return model_a_metrics.select(
        "experiment", "metric", "position", f"value_{model_a}", f"value_{model_b}"
    )


def _pivot_by_model(
    df: DataFrame, keys: list[str], value_cols: list[str], *models: str
) -> DataFrame:
    """Pivot to one row per key with ``<value>_<model>`` columns. Unlike a self-join, this scans ``df`` only once."""
    agg_exprs = [
        F.max(when(col("model") == model, col(value_col))).alias(f"{value_col}_{model}")
        for value_col in value_cols
        for model in models
    ]
    return (
        df.filter(col("model").isin(*models))
        .groupBy(*keys)
        .agg(count("*").alias("n_models"), *agg_exprs)
    )
