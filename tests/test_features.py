"""Tests for feature values, feature invariants and the end-to-end feature build."""

import json
import math
from dataclasses import replace

import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar

from shelfcast import PAST_ONLY, FeatureSettings, SchemaError
from shelfcast.operators import encoding
from shelfcast.operators.calendar import (
    build_calendar,
    observed_holidays,
    with_calendar_features,
)
from shelfcast.operators.encoding import Vocabulary
from shelfcast.operators.features import (
    Split,
    complete_features,
    holdout_features,
    labelled_features,
    split_at_cutoff,
    train_features,
)
from shelfcast.operators.history import with_lags, with_rolling
from shelfcast.queries import features as queries
from shelfcast.settings import DEFAULT_FEATURE_SETTINGS
from shelfcast.sources.tables import read_table, table_path
from tests.helpers import (
    collect_column_by_date,
    day,
    make_df,
    make_panel,
    collect_sorted_rows,
)

SHORT_WINDOW_SETTINGS = FeatureSettings(
    cutoff=day("2017-01-06"),
    horizon=2,
    lags=(1,),
    rolling_means=(3,),
    rolling_stds=(3,),
)


def days(spark, *date_strings):
    return make_df(
        spark, "date date", [(day(date_string),) for date_string in date_strings]
    )


def test_lags_use_row_offsets_within_each_series(spark):
    panel = make_panel(spark, {(1, 1): [2, 4, None, 6, 11], (1, 2): [7, 8]})
    assert collect_column_by_date(with_lags(panel, [1]), "lag_1") == [
        None,
        2,
        4,
        6,
        None,
        7,
    ]


def test_rolling_statistics_require_full_window(spark):
    panel = make_panel(spark, {(1, 1): [2, 4, 6, 11]})
    rolling_df = with_rolling(
        with_rolling(panel, SHORT_WINDOW_SETTINGS),
        replace(SHORT_WINDOW_SETTINGS, include_current=False),
    )
    assert collect_column_by_date(rolling_df, "roll_mean_3") == [None, None, 4, 7]
    assert collect_column_by_date(rolling_df, "roll_std_3") == [
        None,
        None,
        2,
        pytest.approx(math.sqrt(13)),
    ]
    assert collect_column_by_date(rolling_df, "past_mean_3") == [None, None, None, 4]


def test_rolling_statistics_keep_precision_after_large_value_leaves_window(spark):
    rolling_df = with_rolling(
        make_panel(spark, {(1, 1): [10**18, 5, 5, 5]}), SHORT_WINDOW_SETTINGS
    )
    assert (
        collect_column_by_date(rolling_df, "roll_mean_3")[-1],
        collect_column_by_date(rolling_df, "roll_std_3")[-1],
    ) == (5, 0)


def test_rolling_mean_does_not_overflow_on_large_values(spark):
    large_value = 10**18 - 1
    means = collect_column_by_date(
        with_rolling(
            make_panel(spark, {(1, 1): [large_value, 3, 3, 3] * 20}),
            SHORT_WINDOW_SETTINGS,
        ),
        "roll_mean_3",
    )
    assert means[-2:] == [pytest.approx((large_value + 6) / 3), 3]


def test_past_only_features_do_not_leak_current_or_future_sales(spark):
    settings = replace(SHORT_WINDOW_SETTINGS, include_current=False, next_holiday=True)

    def collect_features_through_jan_5(sales):
        panel = make_panel(spark, {(1, 1): sales})
        features_df = complete_features(panel, build_calendar(panel), settings).filter(
            "date <= '2017-01-05'"
        )
        return collect_sorted_rows(features_df.drop("sales"))

    assert (
        collect_features_through_jan_5([1, 2, 3, 4, 5, 6])
        == collect_features_through_jan_5([1, 2, 3, 4, 50, 60])
        != []
    )


def test_calendar_features_at_week_month_and_year_boundaries(spark):
    features_df = with_calendar_features(
        days(spark, "2014-12-29", "2016-01-01", "2016-02-29", "2016-12-31")
    )
    rows = collect_sorted_rows(
        features_df,
        "date",
        "dow",
        "weekofyear",
        "is_weekend",
        "is_month_start",
        "is_month_end",
        "doy",
    )
    expected = [
        (0, 1, 0, 0, 0, 363),
        (4, 53, 0, 1, 0, 1),
        (0, 9, 0, 0, 1, 60),
        (5, 52, 1, 0, 1, 366),
    ]
    assert [row[1:] for row in rows] == expected


def test_holidays_match_pandas_over_fifty_years(spark):
    holidays = observed_holidays(days(spark, "1980-01-01", "2030-12-31"))
    expected = USFederalHolidayCalendar().holidays(
        pd.Timestamp("1980-01-01"), pd.Timestamp("2030-12-31")
    )
    assert collect_sorted_rows(holidays, "date") == [
        (holiday.date(),) for holiday in expected
    ]


def test_calendar_computes_days_to_first_and_next_holiday(spark):
    calendar = build_calendar(days(spark, "2017-01-01", "2017-01-02", "2017-01-15"))
    rows = collect_sorted_rows(
        calendar, "date", "is_holiday", "days_to_holiday", "days_to_next_holiday"
    )
    assert [row[1:] for row in rows] == [(0, 1, 1), (1, 0, 0), (0, -13, 1)]


def test_sentinel_date_adds_only_one_calendar_row(spark):
    assert collect_sorted_rows(
        build_calendar(days(spark, "2017-01-03", "9999-12-31")), "days_to_next_holiday"
    ) == [(0,), (13,)]


def test_days_to_holiday_is_null_when_date_range_has_no_holiday(spark):
    calendar = build_calendar(days(spark, "2017-03-01", "2017-03-31"))
    assert (
        collect_sorted_rows(calendar, "is_holiday", "days_to_holiday")
        == [(0, None)] * 2
    )


@pytest.mark.parametrize("horizon", [None, 0, 2])
def test_trimming_panel_does_not_change_split(spark, horizon):
    settings = replace(SHORT_WINDOW_SETTINGS, horizon=horizon)
    panel = make_panel(
        spark,
        {
            (1, start + 1): [None] * start + list(range(12 - start))
            for start in range(11)
        },
    )
    inputs = panel, build_calendar(panel), settings
    untrimmed = collect_sorted_rows(
        split_at_cutoff(complete_features(*inputs), settings).stacked()
    )
    assert (
        collect_sorted_rows(
            Split(train_features(*inputs), holdout_features(*inputs)).stacked()
        )
        == untrimmed
    )
    assert collect_sorted_rows(labelled_features(*inputs)) == untrimmed


def test_saved_vocabulary_sorts_ids_numerically_and_ignores_unseen_ids(spark, tmp_path):
    Vocabulary.fit(make_panel(spark, {(10, 3): [1], (2, 3): [1]}), str(tmp_path))
    vocabulary = Vocabulary.load(spark, str(tmp_path))
    df = make_df(spark, "store bigint, item bigint", [(None, 3), (10, 4)])
    assert collect_sorted_rows(vocabulary.encode(df)) == [
        (None, 3, None, 2, 3),
        (10, 4, 1, None, 3),
    ]
    assert vocabulary.expand(df).columns[2:] == ["store_2", "store_10", "item_3"]
    assert collect_sorted_rows(vocabulary.expand(df)) == [
        (None, 3, False, False, True),
        (10, 4, False, True, False),
    ]


def test_expand_rejects_vocabulary_above_column_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_WIDE_COLUMNS", 1)
    panel = make_panel(spark, {(1, 1): [1]})
    vocabulary = Vocabulary.fit(panel, str(tmp_path))
    with pytest.raises(ValueError, match="too many"):
        vocabulary.expand(panel)


def test_queries_validate_actual_file_columns(spark, odd_data, tmp_path):
    history = read_table(spark, odd_data, "daily_sales").withColumnRenamed(
        "sales", "units"
    )
    history.write.parquet(table_path(str(tmp_path), "daily_sales"))
    for query in (queries.build_features, queries.strict_build_report):
        with pytest.raises(
            SchemaError, match=r"missing \['sales'\], extra \['units'\]"
        ):
            query(spark, str(tmp_path))


def test_settings_compute_warmup_rows_and_reject_invalid_windows():
    assert (DEFAULT_FEATURE_SETTINGS.warmup_rows, PAST_ONLY.warmup_rows) == (179, 180)
    for invalid_kwargs in (
        {"lags": (0,)},
        {"rolling_means": (7, 7)},
        {"rolling_stds": (1,)},
    ):
        with pytest.raises(ValueError):
            FeatureSettings(**invalid_kwargs)
