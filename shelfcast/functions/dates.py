"""Calendar features, date labels and US federal holiday rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    unix_seconds,
)

WEEKDAY_LABELS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
SATURDAY, SUNDAY = 5, 6

# Periods of the cyclic encodings. They stay the same in years with 53 weeks or 366 days.
WEEKS_PER_YEAR = 52
DAYS_PER_YEAR = 365

SECONDS_PER_DAY = 86_400


class HolidayRule(NamedTuple):
    """A holiday on a fixed date or, if ``weekday`` is set, on the first such weekday on or after that date."""

    name: str
    month: int
    day: int
    weekday: str | None = None
    since: int = 1


# The US federal holidays, in calendar order.
US_FEDERAL_HOLIDAYS = (
    HolidayRule("new_year", 1, 1),
    HolidayRule("mlk", 1, 15, "Mon", since=1986),
    HolidayRule("presidents", 2, 15, "Mon"),
    HolidayRule("memorial", 5, 25, "Mon"),
    HolidayRule("juneteenth", 6, 19, since=2021),
    HolidayRule("independence", 7, 4),
    HolidayRule("labor", 9, 1, "Mon"),
    HolidayRule("columbus", 10, 8, "Mon"),
    HolidayRule("veterans", 11, 11),
    HolidayRule("thanksgiving", 11, 22, "Thu"),
    HolidayRule("christmas", 12, 25),
)


def holidays_for_year(year_col: str, rules: Sequence[HolidayRule]) -> Column:
    """Return an array of ``date, holiday`` structs for the year in ``year_col``; the date is null before ``since``.

    A fixed-date holiday is observed on Friday if it falls on Saturday, and on Monday if it falls on Sunday, even
    across a year boundary.
    """

    def build_observed_holiday(rule: HolidayRule) -> Column:
        anchor = f"make_date({year_col}, {rule.month}, {rule.day})"
        if rule.weekday:
            date_expr = f"next_day({anchor} - 1, '{rule.weekday}')"
        else:
            date_expr = f"{anchor} + CASE weekday({anchor}) WHEN {SATURDAY} THEN -1 WHEN {SUNDAY} THEN 1 ELSE 0 END"
        return expr(
            f"struct(if({year_col} >= {rule.since}, {date_expr}, NULL) AS date, '{rule.name}' AS holiday)"
        )

    return array([build_observed_holiday(rule) for rule in rules])


def calendar_features(date_col: str = "date") -> dict[str, Column]:
    """Return date parts, 0/1 flags and cyclic encodings for a date column. Weeks are ISO weeks; Monday is 0."""
    week_angle = f"2 * pi() * weekofyear({date_col}) / {WEEKS_PER_YEAR}"
    day_angle = f"2 * pi() * dayofyear({date_col}) / {DAYS_PER_YEAR}"
    features = {
        "dow": f"weekday({date_col})",
        "is_weekend": f"int(weekday({date_col}) >= {SATURDAY})",
        "weekofyear": f"weekofyear({date_col})",
        "month": f"month({date_col})",
        "quarter": f"quarter({date_col})",
        "dom": f"dayofmonth({date_col})",
        "is_month_start": f"int(dayofmonth({date_col}) = 1)",
        "is_month_end": f"int({date_col} = last_day({date_col}))",
        "week_sin": f"sin({week_angle})",
        "week_cos": f"cos({week_angle})",
        "doy": f"dayofyear({date_col})",
        "doy_sin": f"sin({day_angle})",
        "doy_cos": f"cos({day_angle})",
    }
    return {name: expr(expression) for name, expression in features.items()}


def weekday_label(dow: Column) -> Column:
    """Map 0-6 to ``Mon``-``Sun``, regardless of locale."""
    return get(lit(list(WEEKDAY_LABELS)), dow)


def month_label(month: Column) -> Column:
    """Map 1-12 to ``Jan``-``Dec``, regardless of locale."""
    return get(lit(list(MONTH_LABELS)), month - 1)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
