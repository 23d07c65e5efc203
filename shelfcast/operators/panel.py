"""Build the panel from sales reports: one row of ``store, item, date, sales`` per series and day."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    expr,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from shelfcast.functions.series import (
    SERIES,
    SERIES_DAY,
    series_window,
    is_valid_report,
    series_id,
)
from shelfcast.operators.blocks import argmax_per_run, merge_reports, numbers, runs


def version_order(version_cols: Sequence[str]) -> Column:
    """Combine version columns into a sortable struct. A single column is left unwrapped, which aggregates faster."""
    return col(version_cols[0]) if len(version_cols) == 1 else struct(*version_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest version per key. Rows with the same key and version must be exact duplicates.

    This uses an aggregation rather than a ranking window, so partial aggregation reduces a hot key to one
    row per input partition before the shuffle.
    """
    version = version_order(version_cols)
    agg_exprs = [
        max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
        if agg_exprs
        else df.distinct()
    )


def latest_reports(reports: DataFrame, arrival_col: str) -> DataFrame:
    """Return the latest valid report for each series and day, including its ``arrival_col`` id.

    Invalid reports are filtered out first, so they never supersede an earlier valid one.
    """
    valid_df = reports.filter(is_valid_report()).select(
        *SERIES_DAY, "sales", arrival_col
    )
    return latest_per_key(valid_df, SERIES_DAY, [arrival_col])


def to_panel(reports: DataFrame, arrival_col: str = "row_id") -> DataFrame:
    """Build the panel from a raw sales history, keeping the latest valid report per series and day."""
    return latest_reports(
        reports.withColumn("arrival", col(arrival_col)), "arrival"
    ).drop("arrival")


def to_stored_panel(reports: DataFrame, arrival_col: str = "row_id") -> DataFrame:
    """Materialize the :func:`to_panel` rows in the work directory, grouped by series. ``arrival_col`` must be non-null.

    Intended for jobs that read the whole panel, often repeatedly: downstream filters are not pushed down to the source.
    """

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.take(
            argmax_per_run(numbers(table, "arrival"), *runs(table, SERIES_DAY))
        )

    valid_df = reports.filter(is_valid_report()).select(
        *SERIES_DAY, "sales", col(arrival_col).alias("arrival")
    )
    return merge_reports(valid_df, deduplicate, deduplicate, [*SERIES_DAY, "sales"])


def cluster_by_series(panel: DataFrame, date_col: str = "date") -> DataFrame:
    """Repartition by series and sort each series by date, ahead of per-series windows or aggregations.

    Those operations need this shuffle anyway. Sorting on a single packed key lets Spark use radix sort, after
    which their own three-column sort finds each series already ordered and takes a fraction of the time.
    """
    sort_key = expr(
        f"shiftleft(xxhash64(store, item), 16) | (unix_date({date_col}) & 65535)"
    )
    return panel.repartition(*SERIES).sortWithinPartitions(sort_key)


def with_series_id(panel: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the published panel columns: ``date, series_id, store, item, sales``, then any ``extra_cols``."""
    return panel.select("date", series_id(), *SERIES, "sales", *extra_cols)


def replace_keys_with_series_id(df: DataFrame) -> DataFrame:
    """Replace ``store`` and ``item`` with ``series_id``, at the column position of ``store``."""
    return df.select(
        [
            series_id() if name == "store" else name
            for name in df.columns
            if name != "item"
        ]
    )


def roll_up(panel: DataFrame, frequency_days: int) -> DataFrame:
    """Aggregate to one row per series and non-empty period, with its end ``date``, total ``sales`` and ``n_days``.

    Periods are anchored to Sunday, 4 January 1970, so seven-day periods run from Monday to Sunday.
    """
    period_end = expr(
        f"date + pmod(datediff(DATE'1970-01-04', date), {frequency_days}) AS date"
    )
    periods = panel.repartition(*SERIES).groupBy(*SERIES, period_end)
    return periods.agg(F.sum("sales").alias("sales"), expr("int(count(*)) AS n_days"))


def fill_missing_days(panel: DataFrame, frequency_days: int = 1) -> DataFrame:
    """Zero-fill gaps like :func:`fill_gaps`, but without a shuffle, using an existing ``prev_date`` column."""
    gaps = panel.filter(datediff("date", "prev_date") > frequency_days)
    days_sql = f"explode(sequence(unix_date(prev_date) + {frequency_days}, unix_date(date) - 1, {frequency_days}))"
    missing = gaps.withColumn("day_no", expr(days_sql)).select(
        *SERIES, date_from_unix_date("day_no"), lit(0)
    )
    return panel.select(*SERIES_DAY, "sales").union(missing)


def fill_gaps(panel: DataFrame, frequency_days: int = 1) -> DataFrame:
    """Fill each series' missing days, or periods, with zero sales and flag them with ``is_filled``.

    Each row is exploded into the dates up to the next row, which avoids a join with a calendar table.
    """
    last_covered = coalesce(date_sub(lead("date").over(series_window()), 1), "date")
    spans = cluster_by_series(panel).withColumns(
        {"reported": col("date"), "last_covered": last_covered}
    )
    days_sql = f"explode(sequence(unix_date(reported), unix_date(last_covered), {frequency_days}))"
    exploded = spans.withColumn("day_no", expr(days_sql)).withColumn(
        "date", date_from_unix_date("day_no")
    )
    is_filled = col("date") != col("reported")
    return exploded.select(
        *SERIES_DAY,
        when(is_filled, 0).otherwise(col("sales")).alias("sales"),
        is_filled.alias("is_filled"),
    )
