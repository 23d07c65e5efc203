"""The holiday calendar and date-derived features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, datediff, explode, expr, inline

from shelfcast.functions.dates import (
    US_FEDERAL_HOLIDAYS,
    HolidayRule,
    calendar_features,
    holidays_for_year,
)
from shelfcast.sources.storage import materialize


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the calendar parts, flags and cyclic encodings of ``date``."""
    return df.withColumns(calendar_features())


def observed_holidays(
    df: DataFrame, rules: Sequence[HolidayRule] = US_FEDERAL_HOLIDAYS
) -> DataFrame:
    """Return ``date, holiday`` for each holiday observed within the date range of ``df``."""
    date_range = df.selectExpr("min(date) AS first_date", "max(date) AS last_date")
    # The following year is included because its New Year may be observed on 31 December.
    years = date_range.withColumn(
        "year", expr("explode(sequence(year(first_date), year(last_date) + 1))")
    )
    holidays = years.select("*", inline(holidays_for_year("year", rules)))
    return holidays.filter("date BETWEEN first_date AND last_date").select(
        "date", "holiday"
    )


def build_calendar(
    panel: DataFrame, rules: Sequence[HolidayRule] = US_FEDERAL_HOLIDAYS
) -> DataFrame:
    """Build a date dimension with one row per panel date, containing the calendar features plus:

    * ``is_holiday``: 1 on an observed holiday.
    * ``next_holiday``, ``days_to_next_holiday``: the first holiday on or after the date, even beyond the panel.
    * ``days_to_holiday``: signed days to the panel's first holiday, or null if its date range has none. It
      decreases by one every day, so it acts as a linear trend in a model.
    """
    years = (
        panel.select("date")
        .distinct()
        .withColumn("year", expr("explode(array(year(date), year(date) + 1))"))
    )
    holidays = years.select(
        "date",
        explode(holidays_for_year("year", rules).getField("date")).alias("holiday"),
    )
    dates = holidays.groupBy("date").agg(
        expr("min(holiday) FILTER (WHERE holiday >= date) AS next_holiday")
    )
    first_holiday = dates.selectExpr(
        "if(min(next_holiday) <= max(date), min(next_holiday), NULL)"
    ).scalar()
    features = {
        "is_holiday": expr("int(next_holiday = date)"),
        "days_to_next_holiday": datediff("next_holiday", "date"),
        "days_to_holiday": datediff(first_holiday, "date"),
    }
    return materialize(with_calendar_features(dates).withColumns(features), "calendar")


def with_date_features(
    df: DataFrame, calendar: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from a :func:`build_calendar` table. With at most one row per day, it is safe to broadcast."""
    return (
        df.join(broadcast(calendar.select("date", *columns)), "date", "left")
        if columns
        else df
    )
