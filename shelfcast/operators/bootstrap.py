"""Bootstrap confidence intervals for the seasonal means.

This is a Poisson bootstrap: each row gets a Poisson(1) weight in each resample. The k rows of a group that
share a sales value then have a combined Poisson(k) weight, so resampling needs only the counts per value and
its cost is independent of the number of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    lit,
    month,
    shiftrightunsigned,
    weekday,
    xxhash64,
)

from shelfcast.functions.dates import month_label, weekday_label
from shelfcast.session import register_module_by_value

register_module_by_value(__name__)

GROUP = ["profile", "label"]


def bootstrap_profiles(
    panel: DataFrame, n_resamples: int = 1_000, seed: int = 42
) -> DataFrame:
    """Compute mean sales per weekday and per month, with 95% percentile bootstrap confidence intervals.

    Each group and sales value has its own random seed, so the result does not depend on partitioning.
    """
    histogram = panel.groupBy(
        weekday("date").alias("dow"), month("date").alias("month"), "sales"
    ).count()
    labels = create_map(
        lit("weekday"),
        weekday_label(col("dow")),
        lit("month"),
        month_label(col("month")),
    )
    counts = (
        histogram.select(explode(labels).alias(*GROUP), "sales", "count")
        # The counts are small but CPU-intensive to resample, so repartition them across all cores.
        .repartition(panel.sparkSession.sparkContext.defaultParallelism, "sales")
        .groupBy(*GROUP, "sales")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "stream", shiftrightunsigned(xxhash64(lit(seed), *GROUP, "sales"), 1)
        )
    )
    partial_sums = counts.mapInArrow(
        lambda batches: _resample(batches, n_resamples),
        "profile string, label string, resample bigint, n_rows double, total double",
    )
    means = partial_sums.groupBy(*GROUP, "resample").agg(
        F.sum("n_rows").alias("n_rows"),
        expr("try_divide(sum(total), sum(n_rows)) AS mean"),
    )
    return means.groupBy(*GROUP).agg(
        expr("bigint(max(n_rows) FILTER (WHERE resample = 0)) AS n_rows"),
        expr("max(mean) FILTER (WHERE resample = 0) AS mean_sales"),
        expr("percentile(mean, 0.025) FILTER (WHERE resample > 0) AS ci_low"),
        expr("percentile(mean, 0.975) FILTER (WHERE resample > 0) AS ci_high"),
    )


def _resample(
    batches: Iterator[pa.RecordBatch], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's row count and sales total per group and resample. Resample 0 is the original data."""
    sums = defaultdict(lambda: np.zeros((2, n_resamples + 1)))
    for batch in batches:
        for row in batch.to_pylist():
            weights = np.random.default_rng(row["stream"]).poisson(
                row["count"], n_resamples + 1
            )
            weights[0] = row["count"]
            sums[row["profile"], row["label"]] += np.outer([1.0, row["sales"]], weights)
    for (profile, label), (n_rows, total) in sums.items():
        yield pa.record_batch(
            {
                "profile": [profile] * len(total),
                "label": [label] * len(total),
                "resample": np.arange(len(total)),
                "n_rows": n_rows,
                "total": total,
            }
        )
