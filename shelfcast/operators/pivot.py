"""Pivot sales into a date-by-series matrix. Duplicate reports for a cell are averaged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
)

from shelfcast.functions.series import SERIES, SERIES_DAY, is_valid_report, series_id
from shelfcast.operators.panel import cluster_by_series


def matrix_dates(reports: DataFrame) -> DataFrame:
    """Return the matrix's row index: every ``date`` with a valid report, and its 0-based ``position``.

    The number of dates is bounded by the calendar, so they can be sorted in a single array and broadcast.
    """
    distinct_dates = reports.filter(is_valid_report()).select("date").distinct()
    sorted_dates = distinct_dates.agg(sort_array(collect_list("date")).alias("dates"))
    return sorted_dates.select(posexplode("dates").alias("position", "date"))


def series_columns(reports: DataFrame, dates: DataFrame) -> DataFrame:
    """Return one row per series with its matrix column as a ``cells`` array, aligned with :func:`matrix_dates`.

    Unlike a wide table with one column per series, this layout scales to any number of series.
    """
    means = (
        reports.filter(is_valid_report())
        .groupBy(*SERIES_DAY)
        .agg(avg("sales").alias("cell"))
    )
    indexed = cluster_by_series(means).join(broadcast(dates), "date")
    sparse_vectors = indexed.groupBy(*SERIES).agg(
        expr("sort_array(collect_list(struct(position, cell))) AS present")
    )
    date_axis = dates.selectExpr(
        "struct(min(date) AS first_date, int(count(*)) AS length)"
    ).scalar()
    # Pad each populated cell with nulls up to the next one, to build the dense vector in a single pass.
    gap_size_sql = (
        "coalesce(get(present, i + 1).position, axis.length) - entry.position - 1"
    )
    padded_sql = f"transform(present, (entry, i) -> array(entry.cell) || array_repeat(double(NULL), {gap_size_sql}))"
    return sparse_vectors.withColumn("axis", date_axis).selectExpr(
        *SERIES,
        "axis.first_date AS first_date",
        "size(present) AS n_present",
        f"array_repeat(double(NULL), present[0].position) || flatten({padded_sql}) AS cells",
    )


def pivot_wide(reports: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and one column per series in ``series_ids``."""
    selected = reports.filter(is_valid_report()).select("date", series_id(), "sales")
    selected = selected.filter(col("series_id").isin(list(series_ids)))
    return selected.groupBy("date").pivot("series_id", list(series_ids)).avg("sales")
