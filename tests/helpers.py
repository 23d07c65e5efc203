"""Helpers for building small test inputs and comparing results against reference SQL."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schemas import SCHEMAS
from shelfcast.sources.tables import table_path

TEST_PANEL_SCHEMA = "store bigint, item bigint, date date, sales bigint"


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*args: object, **kwargs: object) -> None:
    """Raise ``SimulatedFailure``. Patch this over a job step to inject a failure there."""
    raise SimulatedFailure


def data_folder(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def day(iso_date: str, offset_days: int = 0) -> date:
    """Parse an ISO date and add an optional offset in days."""
    return date.fromisoformat(iso_date) + timedelta(days=offset_days)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_panel(
    spark: SparkSession,
    series: Mapping[tuple[int, int], Iterable],
    start: str = "2017-01-01",
) -> DataFrame:
    """Build a panel from daily sales per (store, item). ``None`` marks a missing day."""
    rows = [
        (store, item, day(start, offset), int(sales))
        for (store, item), values in series.items()
        for offset, sales in enumerate(values)
        if sales is not None
    ]
    return make_df(spark, TEST_PANEL_SCHEMA, rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return [tuple(row) for row in selected.orderBy(*selected.columns).collect()]


def collect_column_by_date(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by store, item and date."""
    return [row[column] for row in df.orderBy("store", "item", "date").collect()]


def read_output_text(output_dir: Path) -> str:
    """Concatenate the Spark part files in a directory, in filename order."""
    return "".join(path.read_text() for path in sorted(output_dir.glob("part-*")))


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(expected_col.is_null()), name
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    """Return column names and types, ignoring nullability."""
    return [
        (f.name, pa.list_(f.type.value_type) if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]
