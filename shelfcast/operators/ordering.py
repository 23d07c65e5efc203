"""Global ranks and exact quantiles, computed without moving a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, spark_partition_id

from shelfcast.sources.storage import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


class RankedRows(NamedTuple):
    """Rows with their ``offset`` in a global sort order, and their total weight."""

    rows: DataFrame
    total: int


def with_global_offset(
    df: DataFrame, order_by: Sequence[str], weight_col: str | None = None
) -> RankedRows:
    """Add an ``offset`` column: the count, or sum of ``weight_col``, of the preceding rows in ``order_by`` order.

    The rows are range-partitioned and materialized so that the partition boundaries cannot change. Each partition
    is then numbered independently, starting from the cumulative total of the preceding partitions.
    """
    weight = col(weight_col) if weight_col else lit(1)
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id()),
        "ranks",
    )
    totals = dict(partitioned.groupBy("range_no").agg(F.sum(weight)).collect())
    start_offsets = list(
        accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0) + 1)), initial=0
        )
    )
    partition_offset = expr(
        f"array({', '.join(f'{start}L' for start in start_offsets)})[range_no]"
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = partitioned.withColumn(
        "offset", partition_offset + F.sum(weight).over(running_window) - weight
    )
    return RankedRows(ranked.drop("range_no"), start_offsets[-1])


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based global row number as ``position``, in ascending ``order_by`` order."""
    ranked = with_global_offset(df, order_by).rows
    return ranked.withColumn("position", expr("int(offset + 1)")).drop("offset")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ``order_by`` order, with a 1-based ``position`` as the first column.

    Each partition emits only its local top rows, so the unpartitioned window sees at most ``limit`` rows.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with ``count``, 0-based ``first_rank`` and the group's ``n, mean``.

    Group the result by ``group_cols`` and ``n`` to aggregate it with :func:`value_at_rank` or :func:`quantile`.
    Spark's built-in ``percentile`` would hold all distinct values of a group in one task.
    """
    values = df.select(
        *group_cols, col(value_col).cast("double").alias("value")
    ).filter("value IS NOT NULL")
    ranked = with_global_offset(
        values.groupBy(*group_cols, "value").count(), [*group_cols, "value"], "count"
    ).rows
    group_stats = ranked.groupBy(*group_cols).agg(
        F.min("offset").alias("group_start"),
        F.sum("count").alias("n"),
        expr("sum(value * count) / sum(count)").alias("mean"),
    )
    joined = ranked.join(materialize(group_stats, "group-totals"), list(group_cols))
    return joined.withColumn("first_rank", expr("offset - group_start"))


def value_at_rank(rank: str) -> Column:
    """Aggregate :func:`rank_distinct_values` output to the value at ``rank``, a SQL expression in terms of ``n``."""
    return expr(f"max(value) FILTER (WHERE first_rank <= {rank})")


def quantile(probability: float) -> Column:
    """Aggregate :func:`rank_distinct_values` output by interpolating linearly at rank ``probability * (n - 1)``."""
    position = f"({probability}D * (n - 1))"
    lower = value_at_rank(f"floor({position})")
    upper = value_at_rank(f"ceil({position})")
    return lower + expr(f"{position} - floor({position})") * (upper - lower)


def describe(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute ``n, mean, std, min, q25, median, q75, max`` of the non-null values per group. Quartiles are exact."""
    grouped = rank_distinct_values(df, [group_col], value_col).groupBy(
        group_col, "n", "mean"
    )
    return grouped.agg(
        expr("sqrt(try_divide(sum(count * pow(value - mean, 2)), n - 1))").alias("std"),
        F.min("value").alias("min"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max("value").alias("max"),
    )
