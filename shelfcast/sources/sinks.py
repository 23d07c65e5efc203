"""Writers for tables and reports. Each returns a DataFrame that reads the written files.

Writers overwrite the output of a previous run, but raise ``FileExistsError`` if the path contains other data instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.storage import is_non_empty_path, glob_paths

# Use standard CSV quoting and disable trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table."""
    _overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, *, multi_line: bool = False) -> DataFrame:
    """Write CSV files with a header. Sort order is preserved when the files are read in filename order.

    Set ``multi_line`` if a string column may contain line breaks; such files are not splittable on read.
    """
    _overwrite_writer(rows, path).options(**_CSV_OPTIONS).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema, multi_line=multi_line)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, failing on any header or value that does not match ``schema``."""
    # Column pruning would skip validation of unread columns. The null sentinel keeps quoted empty strings non-null.
    reader = spark.read.options(**_CSV_OPTIONS, columnPruning=False, nullValue="\0")
    return reader.csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST", multiLine=multi_line
    )


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, including null fields."""
    _overwrite_writer(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.json(path, schema=rows.schema, mode="FAILFAST")


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    spark = rows.sparkSession
    if is_non_empty_path(spark, path) and not glob_paths(
        spark, path + "/{_SUCCESS,_temporary,part-00000*}"
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output, so it is not replaced"
        )
    return rows.write.mode("overwrite")
