"""Persist fitted models as small Parquet tables, so they can be reused across corpora and loading runs no stored code."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def write_model(
    spark: SparkSession, path: str, schema: str, rows: Iterable[Sequence]
) -> None:
    """Write rows of scalars and NumPy arrays to a new directory. ``array<bigint>`` columns hold unsigned hashes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(f"position int, {schema}"))
    records = [
        dict(zip(arrow_schema.names, (i, *map(_to_signed, row)), strict=True))
        for i, row in enumerate(rows)
    ]
    spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).write.parquet(
        path
    )


def read_model(spark: SparkSession, path: str, schema: str) -> list[tuple]:
    """Read the rows written by :func:`write_model`, in order. Raise ``ValueError`` if the columns do not match."""
    df = spark.read.parquet(path)
    names = StructType.fromDDL(schema).names
    if df.columns != ["position", *names]:
        raise ValueError(
            f"{path} holds another kind of table: it has {df.columns}, and this model needs {names}"
        )
    table = df.toArrow().sort_by("position")
    return list(
        zip(*(map(_from_arrow_scalar, table[name]) for name in names), strict=True)
    )


def _to_signed(value: object) -> object:
    return (
        value.view(np.int64)
        if isinstance(value, np.ndarray) and value.dtype == np.uint64
        else value
    )


def _from_arrow_scalar(cell: pa.Scalar) -> object:
    if not isinstance(cell, pa.ListScalar):
        return cell.as_py()
    values = cell.values.to_numpy()
    return values.view(np.uint64) if values.dtype == np.int64 else values
