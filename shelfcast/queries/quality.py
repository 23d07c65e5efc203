"""Ingestion and data quality queries for raw sales: file validation, constraints and series continuity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import continuity, demand, panel, sales_files
from shelfcast.operators.panel import with_series_id, replace_keys_with_series_id
from shelfcast.plans import ingest
from shelfcast.sources.landing import land_files
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import read_id_limits, read_panel, read_table


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and validate the source CSV files, then write the valid rows to the panel with their series IDs."""
    output_dir = new_work_path(spark, "prepare-panel")
    land_files(read_table(spark, data_dir, "sales_files"), f"{output_dir}/landed")
    return ingest.prepare_panel(
        spark, f"{output_dir}/landed", output_dir, read_id_limits(spark, data_dir)
    )


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's missing and extra columns, invalid line count and pass/fail status."""
    lines = sales_files.sales_lines(read_table(spark, data_dir, "sales_files"))
    return sales_files.file_verdicts(
        sales_files.check_lines(lines, read_id_limits(spark, data_dir))
    )


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields that fail type coercion, with file, line number and raw value, so the sender can fix them."""
    return sales_files.coercion_failures(
        sales_files.sales_lines(read_table(spark, data_dir, "sales_files"))
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales rows that violate each not-null and range constraint, and quarantine them."""
    raw_sales = read_table(spark, data_dir, "daily_sales")
    return ingest.check_constraints(
        raw_sales, new_work_path(spark, "constraints"), read_id_limits(spark, data_dir)
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales to the latest valid record per series and date, and write the sorted panel."""
    return ingest.clean_panel(
        read_table(spark, data_dir, "daily_sales"), new_work_path(spark, "clean-panel")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (series, date) keys and report whether their sales values conflict."""
    return replace_keys_with_series_id(
        continuity.duplicate_keys(read_table(spark, data_dir, "daily_sales"))
    )


def out_of_order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose records arrived out of date order."""
    return replace_keys_with_series_id(
        continuity.backward_steps(read_table(spark, data_dir, "daily_sales"))
    )


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all date gaps in each daily series."""
    return replace_keys_with_series_id(
        continuity.find_gaps(read_panel(spark, data_dir))
    )


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest gaps, with total counts of gaps and missing days."""
    return continuity.gap_summary(read_panel(spark, data_dir))


def continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, duplicates, out-of-order rows and gaps per series, with a pass/fail status."""
    return replace_keys_with_series_id(
        continuity.continuity_audit(read_table(spark, data_dir, "daily_sales"))
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates in each series with zero sales."""
    return with_series_id(panel.fill_gaps(read_panel(spark, data_dir)), "is_filled")


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sales spikes relative to the previous four weeks, which may indicate bulk orders or data errors."""
    return replace_keys_with_series_id(
        demand.detect_sales_spikes(read_panel(spark, data_dir))
    )
