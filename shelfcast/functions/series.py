"""Series keys and validation predicates for sales reports."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import concat, expr, lit, md5

# Shuffles, joins and windows use the two numeric ids; the string key is added only for output.
SERIES = ["store", "item"]
SERIES_DAY = [*SERIES, "date"]


def series_id() -> Column:
    """Return the string key ``<store>_<item>``."""
    return expr("string(store) || '_' || string(item)").alias("series_id")


def series_window() -> WindowSpec:
    """Return a per-series window ordered by date. With one row per day, the date range bounds the partition size."""
    return Window.partitionBy(*SERIES).orderBy("date")


def has_valid_ids() -> Column:
    """Check that store and item are both at least 1. The result is never null."""
    return expr("store IS NOT NULL AND item IS NOT NULL AND store >= 1 AND item >= 1")


def is_valid_report() -> Column:
    """Check that a report has valid ids, a date and non-negative sales. The result is never null."""
    return has_valid_ids() & expr(
        "date IS NOT NULL AND sales IS NOT NULL AND sales >= 0"
    )


def series_sample_hash(seed: int) -> Column:
    """Return a sort key for deterministic sampling of series: the MD5 of ``<seed>:<series_id>``."""
    return md5(concat(lit(f"{seed}:"), series_id()))
