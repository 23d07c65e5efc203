"""Exploratory analysis of a panel: counts, totals, profiles, slices and samples."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
    weekday,
    when,
)
from pyspark.sql.types import DateType, NumericType, StructField

from shelfcast.functions.dates import month_label, weekday_label
from shelfcast.functions.series import (
    SERIES,
    is_valid_report,
    series_sample_hash,
    series_id,
)
from shelfcast.operators.continuity import with_date_steps
from shelfcast.operators.ordering import QUARTILES, describe, top_rows, with_position
from shelfcast.sources.storage import materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: data type, non-null count, mean, standard deviation, min, max and exact quartiles.

    Dates are converted to days since 1970-01-01. Other non-numeric columns are only counted.
    """
    fields = df.schema.fields
    values_df = df.select(
        posexplode(array([_as_number(field) for field in fields])).alias(
            "column_no", "value"
        )
    )
    field_structs = [
        struct(
            lit(i),
            lit(field.name),
            lit(field.dataType.simpleString()),
            lit(_is_measurable(field)),
        )
        for i, field in enumerate(fields)
    ]
    metadata_df = df.sparkSession.range(1).select(inline(array(field_structs)))
    metadata_df = metadata_df.toDF(
        "column_no", "column_name", "data_type", "measurable"
    )
    stats_df = describe(values_df, "column_no", "value").withColumnsRenamed(
        {"min": "min_value", "max": "max_value"}
    )
    stat_columns = ("mean", "std", "min_value", "q25", "median", "q75", "max_value")
    return metadata_df.join(stats_df, "column_no", "left").selectExpr(
        "column_name",
        "data_type",
        "coalesce(n, 0) AS n_non_null",
        *[f"if(measurable, {name}, NULL) AS {name}" for name in stat_columns],
    )


def _is_measurable(field: StructField) -> bool:
    return isinstance(field.dataType, DateType | NumericType)


def _as_number(field: StructField) -> Column:
    column = col(field.name)
    if not _is_measurable(field):
        return when(column.isNotNull(), 0.0)
    return (unix_date(column) if field.dataType == DateType() else column).cast(
        "double"
    )


def panel_overview(panel: DataFrame) -> DataFrame:
    """Return one row with the series count, row count, average rows per series and date range."""
    totals_df = panel.agg(
        count_distinct(*SERIES).alias("n_series"),
        F.count("*").alias("n_rows"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )
    return totals_df.selectExpr(
        "n_series",
        "n_rows",
        "try_divide(n_rows, n_series) AS rows_per_series",
        "date_min",
        "date_max",
    )


def date_step_counts(panel: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent intervals, in days, between consecutive rows of a series."""
    steps_df = with_date_steps(panel).filter("step_days IS NOT NULL")
    counts_df = steps_df.groupBy("step_days").agg(F.count("*").alias("n_steps"))
    return top_rows(counts_df, [desc("n_steps"), "step_days"], count)


def daily_totals(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``total_sales`` and ``n_series`` per date."""
    return panel.groupBy(*by, "date").agg(
        F.sum("sales").alias("total_sales"), F.count("*").alias("n_series")
    )


def store_totals(panel: DataFrame) -> DataFrame:
    """Compute ``total_sales`` per store, with its ascending rank as ``position``."""
    totals_df = panel.groupBy("store").agg(F.sum("sales").alias("total_sales"))
    return with_position(totals_df, ["total_sales", "store"])


def top_items(panel: DataFrame, count: int = 10) -> DataFrame:
    """Return the best-selling items with their ``position`` and ``total_sales``, breaking ties by lowest id."""
    totals_df = panel.groupBy("item").agg(F.sum("sales").alias("total_sales"))
    return top_rows(totals_df, [desc("total_sales"), "item"], count)


def weekday_profile(panel: DataFrame) -> DataFrame:
    """Compute mean sales by day of week, with a normal 95% confidence interval."""
    return _profile(
        panel.withColumn("dow", weekday("date")), "dow", weekday_label(col("dow"))
    )


def month_profile(panel: DataFrame) -> DataFrame:
    """Compute mean sales by month of year, with a normal 95% confidence interval."""
    return _profile(
        panel.withColumn("month", F.month("date")), "month", month_label(col("month"))
    )


def _profile(df: DataFrame, group_column: str, label: Column) -> DataFrame:
    mean = avg("sales")
    margin = Z_95 * stddev_samp("sales") / sqrt(F.count("*"))
    return df.groupBy(group_column).agg(
        label.alias("label"),
        F.count("*").alias("n_rows"),
        mean.alias("mean_sales"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def approx_store_profile(reports_df: DataFrame) -> DataFrame:
    """Profile the valid raw reports per store in a single pass, with the grand total reported as store 0.

    Row counts, min and max are exact. The series count comes from a HyperLogLog sketch (about 1% error) and the
    quartiles from a KLL sketch (about 0.2% rank error). Both sketches are small and merge map-side, and the
    grand total is rolled up from the per-store results.
    """
    by_store = reports_df.filter(is_valid_report()).groupBy("store")
    sketches_df = by_store.agg(
        F.count("*").alias("n_rows"),
        hll_sketch_estimate(hll_sketch_agg("item", 14)).alias("n_series"),
        F.min("sales").alias("min_sales"),
        expr("kll_sketch_agg_bigint(sales, 2000)").alias("sketch"),
        F.max("sales").alias("max_sales"),
    )
    quartiles = [
        expr(
            f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch), {probability}D)"
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
    rollup_df = sketches_df.rollup("store").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_series").alias("n_series"),
        F.min("min_sales").alias("min_sales"),
        *quartiles,
        F.max("max_sales").alias("max_sales"),
    )
    return rollup_df.fillna({"store": 0})


def slice_panel(
    panel: DataFrame,
    year: int,
    month: int | None = None,
    series_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Filter the panel to one year or month, and optionally to ``series_ids``, and add a ``period`` label."""
    last_month = month or 12
    start_date = date(year, month or 1, 1)
    end_date = date(year, last_month, monthrange(year, last_month)[1])
    filtered_df = panel.filter(col("date").between(start_date, end_date))
    if series_ids is not None:
        filtered_df = filtered_df.filter(series_id().isin(list(series_ids)))
    return filtered_df.withColumn(
        "period", lit(f"{year}-{month:02d}" if month else str(year))
    )


def sample_series_keys(panel: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample ``store, item`` keys deterministically, based only on the seed and the set of series."""
    return (
        panel.select(*SERIES)
        .distinct()
        .orderBy(series_sample_hash(seed), series_id())
        .limit(count)
    )


def sample_series(panel: DataFrame, count: int = 3, seed: int = 42) -> DataFrame:
    """Return all rows of ``count`` randomly sampled series."""
    return panel.join(
        broadcast(sample_series_keys(panel, count, seed)), SERIES, "left_semi"
    )


def first_series(df: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``store, item`` keys of the first ``count`` series in lexicographic ``series_id`` order."""
    return df.select(*SERIES).distinct().orderBy(series_id()).limit(count)


def exploration_report(panel: DataFrame) -> DataFrame:
    """Combine the overview, totals and seasonal means into one table of ``section, label, position, value``.

    The panel is aggregated by date and by series in a single pass, and every section reuses those aggregates.
    """
    grouped = panel.groupingSets([["date"], SERIES], "date", *SERIES)
    totals_df = materialize(
        grouped.agg(F.sum("sales").alias("sales"), F.count("*").alias("n_rows")),
        "panel-sums",
    )
    daily_df = totals_df.filter("date IS NOT NULL")
    series_df = totals_df.filter("date IS NULL")

    def build_section(
        name: str, df: DataFrame, label: Column, value_column: str
    ) -> DataFrame:
        section_df = df.select(
            lit(name),
            label.cast("string"),
            "position",
            col(value_column).cast("double"),
        )
        return section_df.toDF("section", "label", "position", "value")

    def average_sales_by(group_key: Column) -> DataFrame:
        return daily_df.groupBy(group_key.alias("position")).agg(
            expr("sum(sales) / sum(n_rows) AS mean")
        )

    overview_df = series_df.selectExpr(
        "double(count(*)) AS series", "double(coalesce(sum(n_rows), 0)) AS n"
    ).selectExpr(
        "stack(3, 'series', 1, series, 'rows', 2, n, 'rows_per_series', 3, try_divide(n, series))"
        " AS (label, position, value)"
    )
    # The number of dates is bounded by the calendar, so it is safe to collect them into one array for numbering.
    sorted_days_df = daily_df.agg(
        sort_array(collect_list(struct("date", "sales"))).alias("days")
    )
    numbered_days_df = sorted_days_df.select(posexplode("days")).selectExpr(
        "pos + 1 AS position", "col.*"
    )
    position = col("position")
    return (
        build_section("overview", overview_df, col("label"), "value")
        .union(build_section("day", numbered_days_df, col("date"), "sales"))
        .union(
            build_section("store", store_totals(series_df), col("store"), "total_sales")
        )
        .union(
            build_section("top_item", top_items(series_df), col("item"), "total_sales")
        )
        .union(
            build_section(
                "weekday",
                average_sales_by(weekday("date") + 1),
                weekday_label(position - 1),
                "mean",
            )
        )
        .union(
            build_section(
                "month",
                average_sales_by(F.month("date")),
                month_label(position),
                "mean",
            )
        )
    )
