"""Tests for schema, value and time series continuity validation."""

import random

import pytest
from pyspark.sql.functions import lit

from shelfcast import DataQualityError, IdLimits, SchemaError
from shelfcast.operators.panel import fill_gaps, to_panel
from shelfcast.operators.validation import enforce_schema, validate_sales
from shelfcast.schemas import PANEL_SCHEMA, SALES_SCHEMA
from shelfcast.sources.tables import read_table
from tests.helpers import day, make_df, collect_sorted_rows

LIMITS = IdLimits(max_store=10, max_item=50)
MONDAY = day("2017-01-02")
REPORTS_SCHEMA = f"row_id bigint, {SALES_SCHEMA}"


def test_validation_accepts_boundary_ids(spark):
    rows = [(MONDAY, 1, 1, 0), (MONDAY, 10, 50, 12)]
    assert (
        collect_sorted_rows(validate_sales(make_df(spark, SALES_SCHEMA, rows), LIMITS))
        == rows
    )


@pytest.mark.parametrize(
    ("row", "rule"),
    [
        ((MONDAY, 1, 1, -5), "sales_range"),
        ((MONDAY, 0, 1, 1), "store_range"),
        ((MONDAY, 11, 1, 1), "store_range"),
        ((MONDAY, 1, 51, 1), "item_range"),
        ((MONDAY, 1, 1, None), "sales_not_null"),
        ((None, 1, 1, 1), "date_not_null"),
    ],
)
def test_validation_error_reports_failed_rule(spark, row, rule):
    with pytest.raises(DataQualityError, match=rf"failed: {rule} \(1 rows\)$"):
        validate_sales(make_df(spark, SALES_SCHEMA, [row]), LIMITS)


def test_panel_validation_rejects_null_series_id(spark):
    with pytest.raises(DataQualityError, match="series_id_not_null"):
        validate_sales(
            make_df(spark, PANEL_SCHEMA, [(MONDAY, None, 1, 1, 1)]), schema=PANEL_SCHEMA
        )


def test_validation_rejects_extra_missing_and_duplicate_columns(spark):
    sales_df = make_df(spark, SALES_SCHEMA, [(MONDAY, 1, 1, 5)])
    for invalid_df in (
        sales_df.withColumn("extra", lit(123)),
        sales_df.drop("item"),
        sales_df.select("*", "item"),
    ):
        with pytest.raises(SchemaError):
            validate_sales(invalid_df)


def test_enforce_schema_returns_null_for_lossy_or_invalid_casts(spark):
    rows = [("3.0", 2.0, 1, " 2017-01-02"), ("3.7", 2.5, 1, "2017-02-30")]
    typed_df = enforce_schema(
        make_df(spark, "sales string, item double, store int, date string", rows),
        SALES_SCHEMA,
    )
    assert (
        typed_df.schema.simpleString()
        == "struct<date:date,store:bigint,item:bigint,sales:bigint>"
    )
    assert collect_sorted_rows(typed_df) == [(None, 1, None, None), (MONDAY, 1, 2, 3)]


def test_invalid_report_does_not_override_earlier_valid_report(spark):
    reports = make_df(
        spark,
        REPORTS_SCHEMA,
        [(2, MONDAY, 1, 1, 4), (3, MONDAY, 1, 1, -1), (1, MONDAY, 1, 1, 9)],
    )
    assert collect_sorted_rows(to_panel(reports)) == [(1, 1, MONDAY, 4)]
