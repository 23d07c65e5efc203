"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.panel import to_panel, to_stored_panel
from shelfcast.schemas import SCHEMAS
from shelfcast.settings import IdLimits


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema declared for ``table_name`` in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_input(spark, table_path(data_dir, table_name), table_name)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with the merged schema of its files, for jobs that validate the schema."""
    return spark.read.parquet(table_path(data_dir, table_name), mergeSchema=True)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history from the data directory as a panel."""
    return to_panel(read_table(spark, data_dir, "daily_sales"))


def read_materialized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`read_panel`, deduplicated once and materialized, for jobs that use the full panel."""
    return to_stored_panel(read_table(spark, data_dir, "daily_sales"))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_id_limits(spark: SparkSession, data_dir: str) -> IdLimits:
    """Read the maximum store and item ids. An empty dimension table gives a limit of 0, which rejects every id."""
    stores = read_table(spark, data_dir, "store_list").select("store")
    items = read_table(spark, data_dir, "item_list").select("item")
    ids = stores.unionByName(items, allowMissingColumns=True)
    max_store, max_item = ids.agg(F.max("store"), F.max("item")).first()
    return IdLimits(max_store or 0, max_item or 0)
