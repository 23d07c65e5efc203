"""Schema validation and data quality checks for sales tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from shelfcast.errors import DataQualityError, SchemaError
from shelfcast.functions.metrics import is_finite
from shelfcast.functions.series import SERIES_DAY, series_id
from shelfcast.functions.text import to_day, to_whole_number
from shelfcast.operators.blocks import (
    argmax_per_run,
    merge_reports,
    numbers,
    runs,
    with_arrays,
)
from shelfcast.schemas import PANEL_SCHEMA, SALES_SCHEMA, SCHEMAS
from shelfcast.settings import DEFAULT_ID_LIMITS, IdLimits

# A rule is a named condition. A row fails it when the condition is false; a null result is not a failure.
Rules = Mapping[str, Column]


def not_null_rules(*columns: str) -> dict[str, Column]:
    """Build a ``<column>_not_null`` rule for each column."""
    return {f"{name}_not_null": isnotnull(name) for name in columns}


def sales_rules(limits: IdLimits = DEFAULT_ID_LIMITS) -> Rules:
    """Return the not-null and range rules for sales reports."""
    return not_null_rules("date", "store", "item", "sales") | {
        "store_range": expr(f"store BETWEEN 1 AND {limits.max_store}"),
        "item_range": expr(f"item BETWEEN 1 AND {limits.max_item}"),
        "sales_range": expr("sales >= 0"),
    }


def forecast_rules() -> Rules:
    """Return the rules for logged forecasts: required columns are non-null and the forecast is finite."""
    null_checks = not_null_rules("model", "cutoff", "date", "store", "item", "forecast")
    return null_checks | {"forecast_finite": is_finite(col("forecast"))}


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows for which every rule evaluates to true."""
    return df.filter(reduce(and_, rules.values()))


def offenders(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with the failed rule names in ``broken_rules``."""
    failures = [when(~condition, name) for name, condition in rules.items()]
    return df.filter(coalesce(*failures).isNotNull()).withColumn(
        "broken_rules", array_compact(array(*failures))
    )


def summarize_rule_failures(
    df: DataFrame, rules: Rules, id_col: str | None = None
) -> DataFrame:
    """Compute ``n_checked``, ``n_failed`` and the lowest failing id (``first_row_id``) per rule in a single pass."""
    row_id = col(id_col) if id_col else lit(None).cast("bigint")
    results = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("n_checked"),
            count_if(~condition).alias("n_failed"),
            F.min(when(~condition, row_id)).alias("first_row_id"),
        )
        for name, condition in rules.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def require_no_failures(summary: DataFrame) -> None:
    """Raise :class:`DataQualityError` if a :func:`summarize_rule_failures` result contains any failed rule."""
    failed = summary.filter("n_failed > 0").orderBy("rule").collect()
    if failed:
        raise DataQualityError(
            "Rules failed: "
            + ", ".join(f"{row.rule} ({row.n_failed} rows)" for row in failed)
        )


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Require exactly the columns of a DDL ``schema``, then cast and reorder them to match it.

    A lossy cast, such as 3.7 to an integer, produces null.
    """
    expected = StructType.fromDDL(schema)
    if sorted(df.columns) != sorted(expected.names):
        missing = [name for name in expected.names if name not in df.columns]
        extra = list((Counter(df.columns) - Counter(expected.names)).elements())
        raise SchemaError(
            f"Expected exactly the columns {expected.names}; missing {missing}, extra {extra}"
        )
    actual = df.schema
    return df.select(
        [
            _safe_cast(f.name, actual[f.name].dataType, f.dataType).alias(f.name)
            for f in expected
        ]
    )


def detect_sales_schema(df: DataFrame) -> str:
    """Return the prepared panel schema if ``df`` has a ``series_id`` column, otherwise the raw history schema."""
    return PANEL_SCHEMA if "series_id" in df.columns else SCHEMAS["daily_sales"]


def enforce_sales_schema(df: DataFrame) -> DataFrame:
    """Cast a raw history or prepared panel to its declared schema, or raise :class:`SchemaError`."""
    return enforce_schema(df, detect_sales_schema(df))


def deduplicate_daily_sales(valid_df: DataFrame) -> DataFrame:
    """Deduplicate valid sales reports into a panel, with the report count per series and day as ``n_rows``.

    For a raw history, the row with the highest ``row_id`` is kept. A prepared panel has no arrival order, so
    conflicting duplicates raise a :class:`DataQualityError` that lists up to ten of them.
    """

    def deduplicate(table: pa.Table) -> pa.Table:
        starts, lengths = runs(table, SERIES_DAY)
        latest = table.take(argmax_per_run(numbers(table, "row_id"), starts, lengths))
        return with_arrays(
            latest, {"n_rows": np.add.reduceat(numbers(table, "n_rows"), starts)}
        )

    if "row_id" in valid_df.columns:
        reports = valid_df.selectExpr(
            *SERIES_DAY,
            "sales",
            "1L AS n_rows",
            f"coalesce(row_id, {-(2**63)}L) AS row_id",
        )
        return merge_reports(
            reports, deduplicate, deduplicate, [*SERIES_DAY, "sales", "n_rows"]
        )
    grouped = valid_df.groupBy(*SERIES_DAY)
    n_rows = count("*").alias("n_rows")
    deduped = grouped.agg(
        F.max("sales").alias("sales"), n_rows, F.min("sales").alias("lowest")
    )
    conflicts = (
        deduped.filter("lowest < sales")
        .select(series_id(), "date")
        .orderBy("series_id", "date")
        .take(10)
    )
    if conflicts:
        details = ", ".join(f"{row.series_id} on {row.date}" for row in conflicts)
        raise DataQualityError(
            f"Rows without an arrival order disagree: {details}. Prepare the panel with latest_only"
        )
    return deduped.drop("lowest")


def validate_sales(
    df: DataFrame, limits: IdLimits = DEFAULT_ID_LIMITS, schema: str = SALES_SCHEMA
) -> DataFrame:
    """Return a sales table cast to its declared types, or raise if a column, type or value is invalid."""
    typed_df = enforce_schema(df, schema)
    require_no_failures(
        summarize_rule_failures(
            typed_df, {**not_null_rules(*typed_df.columns), **sales_rules(limits)}
        )
    )
    return typed_df


def _safe_cast(col_name: str, source_type: DataType, target_type: DataType) -> Column:
    column = col(col_name)
    if source_type == target_type:
        return column
    if source_type == StringType() and target_type == DateType():
        return to_day(trim(column))
    if source_type == StringType() and target_type == LongType():
        return to_whole_number(trim(column))
    converted = column.try_cast(target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return when(converted == column, converted)
    return converted
