"""Readers and parsers for reports saved by previous runs: CSV fold reports and JSON metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, posexplode, row_number

from shelfcast.functions.text import (
    json_members,
    to_day,
    to_finite_number,
    to_whole_number,
)
from shelfcast.operators.panel import latest_per_key
from shelfcast.schemas import FOLD_COLUMNS, FOLD_TYPES
from shelfcast.sources.lines import explode_csv_lines, with_fields

RUN_KEYS = ["experiment", "model"]


def get_latest_saved_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each experiment and model."""
    return latest_per_key(reports, RUN_KEYS, ["report_id"])


def read_report(
    spark: SparkSession, path: str, content_column: str, model: str, experiment: int = 0
) -> DataFrame:
    """Read a report file as a single row with its text in ``content_column`` (``fold_csv`` or ``metrics_json``)."""
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(lit(experiment).cast("bigint"), lit(model), "value").toDF(
        *RUN_KEYS, content_column
    )


def parse_saved_folds(
    reports: DataFrame, columns: Sequence[str] = FOLD_COLUMNS[1:]
) -> DataFrame:
    """Parse ``fold_csv`` into one row per report and ``cutoff``, resolving ``columns`` by header name.

    Lines without a valid cutoff are dropped, and repeated cutoffs are deduplicated by keeping the last line.
    Missing, malformed and non-finite values become null.
    """
    column_names = ["cutoff", *columns]
    lines = explode_csv_lines(
        reports.select(*RUN_KEYS, "fold_csv"), "fold_csv", column_names
    ).filter("NOT is_header")
    typed_df = with_fields(lines, column_names).select(
        *RUN_KEYS,
        "line_no",
        *[_cast_fold_column(name).alias(name) for name in column_names],
    )
    return (
        latest_per_key(typed_df, [*RUN_KEYS, "cutoff"], ["line_no"])
        .filter("cutoff IS NOT NULL")
        .drop("line_no")
    )


def parse_saved_metrics(reports: DataFrame) -> DataFrame:
    """Parse ``metrics_json`` into one row per report and key, with ``metric``, 1-based ``position`` and ``value``.

    A duplicate key keeps its first position and its last value. Non-numeric and non-finite values become null, and
    invalid JSON produces no rows.
    """
    members = reports.select(
        *RUN_KEYS,
        posexplode(json_members(col("metrics_json"))).alias("index", "member"),
    )
    metric_values = members.selectExpr(
        *RUN_KEYS, "index", "member.key AS metric", "member.number AS value"
    )
    metrics = metric_values.groupBy(*RUN_KEYS, "metric").agg(
        F.min("index").alias("first_index"), max_by("value", "index").alias("value")
    )
    position = row_number().over(Window.partitionBy(*RUN_KEYS).orderBy("first_index"))
    return metrics.select(*RUN_KEYS, "metric", position.alias("position"), "value")


def _cast_fold_column(name: str) -> Column:
    convert = {"date": to_day, "bigint": to_whole_number, "double": to_finite_number}[
        FOLD_TYPES[name]
    ]
    return convert(col(name))
