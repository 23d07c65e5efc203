"""Unit tests for model fitting, prediction, saving and loading."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql.functions import expr

from shelfcast import DEEP, LIGHT
from shelfcast.models.means import MeanModel
from shelfcast.queries import scoring as queries
from shelfcast.queries.common_sql import PANEL_CTE
from shelfcast.queries.scoring_sql import SCORE_SAVED_MODEL
from shelfcast.settings import DEFAULT_BACKTEST_SETTINGS
from tests.helpers import (
    assert_same_table,
    collect_column_by_date,
    day,
    make_df,
    make_panel,
    collect_sorted_rows,
    run_sql,
)

STUMPS = replace(LIGHT, n_trees=1, max_depth=1, min_rows_per_leaf=1)


def test_presets_have_expected_hyperparameters():
    assert (
        LIGHT.n_trees,
        LIGHT.max_depth,
        LIGHT.learning_rate,
        LIGHT.min_rows_per_leaf,
    ) == (300, 6, 0.1, 30)
    assert (DEEP.n_trees, DEEP.max_depth, DEEP.learning_rate, DEEP.seed) == (
        2000,
        8,
        0.05,
        42,
    )


def test_mean_model_falls_back_from_weekday_to_series_to_global_mean(spark, tmp_path):
    model = MeanModel.fit(
        make_panel(spark, {(1, 1): [0, 8], (1, 2): [2]}), str(tmp_path)
    )
    rows = [
        (1, 1, day("2017-01-09")),
        (1, 1, day("2017-01-10")),
        (5, 5, day("2017-01-09")),
        (6, 6, None),
    ]
    predictions = model.predict(
        make_df(spark, "store bigint, item bigint, date date", rows)
    )
    assert collect_column_by_date(predictions, "basis") == [
        "series_weekday",
        "series",
        "all",
        "none",
    ]
    assert collect_column_by_date(predictions, "forecast") == pytest.approx(
        [8, 2, 2, None]
    )


@pytest.mark.parametrize("data", ["generated_data", "odd_data", "empty_data"])
def test_contributions_sum_to_forecast(spark, request, data):
    folder = request.getfixturevalue(data)
    grouped_contributions = queries.explain_forecasts(spark, folder).groupBy(
        "series_id", "date"
    )
    forecasts = grouped_contributions.agg(
        expr("expm1(max(base_output) + sum(contribution)) AS forecast")
    )
    assert_same_table(forecasts.toArrow(), run_sql(folder, SCORE_SAVED_MODEL))


@pytest.mark.parametrize("data", ["generated_data", "odd_data", "empty_data"])
def test_per_series_models_match_least_squares(spark, request, data):
    folder = request.getfixturevalue(data)
    cutoff = day("2017-01-01")
    holidays = USFederalHolidayCalendar().holidays(
        pd.Timestamp("2012-01-01"), pd.Timestamp("2018-01-01")
    )

    def build_design_matrix(dates):
        date_index = pd.DatetimeIndex(dates)
        years = (date_index - pd.Timestamp(cutoff)).days / 365
        angle = 2 * np.pi * date_index.dayofyear / 365
        columns = [
            np.ones(len(date_index)),
            years,
            np.eye(7)[date_index.weekday],
            np.sin(angle),
            np.cos(angle),
        ]
        return np.column_stack([*columns, date_index.isin(holidays)])

    expected = []
    forecast_dates = [cutoff + timedelta(days=step) for step in range(28)]
    for series_id, sales in sorted(load_histories_and_trees(folder)[0].items()):
        if train_dates := [date for date in sales if date < cutoff]:
            targets = [math.log1p(sales[date]) for date in train_dates] + [0] * 11
            coefs = np.linalg.lstsq(
                np.vstack([build_design_matrix(train_dates), np.eye(12)[1:]]), targets
            )[0]
            expected += [
                (
                    series_id,
                    date,
                    sales.get(date),
                    *(pytest.approx(x, abs=1e-7) for x in (forecast, coefs[1])),
                    len(train_dates),
                )
                for date, forecast in zip(
                    forecast_dates,
                    np.expm1(build_design_matrix(forecast_dates) @ coefs),
                    strict=True,
                )
            ]
    assert collect_sorted_rows(queries.per_series_models(spark, folder)) == expected


def load_histories_and_trees(folder):
    histories = defaultdict(dict)
    for row in run_sql(
        folder, f"WITH {PANEL_CTE} SELECT * FROM panel ORDER BY date"
    ).to_pylist():
        histories[row["series_id"]][row["date"]] = row["sales"]
    return (
        histories,
        run_sql(
            folder, "SELECT * FROM model_trees WHERE model = 'ahead_log'"
        ).to_pylist(),
    )


def reference_recursive_forecast(trees, history, start_date):
    history = list(history)
    for date in (start_date + timedelta(days=step) for step in range(28)):
        features = {"dow": date.weekday(), "month": date.month, "dom": date.day}
        features |= {f"lag_{k}": history[-k] for k in (1, 7, 14, 28)}
        features |= {f"past_mean_{n}": sum(history[-n:]) / n for n in (7, 28)}
        log_forecast = 0
        for tree in trees:
            decisions = [
                features.get(split["feature"], -math.inf) > split["threshold"]
                for split in tree["splits"]
            ]
            leaf_index = sum(
                2**j
                for j, exceeds_threshold in enumerate(decisions)
                if exceeds_threshold
            )
            log_forecast += (
                tree["leaves"][leaf_index] if leaf_index < len(tree["leaves"]) else 0
            )
        history.append(math.exp(log_forecast) - 1)
        yield date, history[-1]


@pytest.mark.parametrize("data", ["generated_data", "odd_data", "empty_data"])
def test_recursive_forecast_matches_reference_implementation(spark, request, data):
    folder = request.getfixturevalue(data)
    histories, trees = load_histories_and_trees(folder)
    expected = [
        (series_id, (date - max(sales)).days, date, pytest.approx(forecast, rel=1e-9))
        for series_id, sales in sorted(histories.items())
        if len(sales) >= 28
        for date, forecast in reference_recursive_forecast(
            trees, sales.values(), max(sales) + timedelta(days=1)
        )
    ]
    assert collect_sorted_rows(queries.recursive_forecast(spark, folder)) == expected


@pytest.mark.parametrize("data", ["generated_data", "odd_data", "empty_data"])
def test_recursive_backtest_matches_reference_implementation(spark, request, data):
    folder = request.getfixturevalue(data)
    histories, trees = load_histories_and_trees(folder)
    errors = defaultdict(list)
    for cutoff in DEFAULT_BACKTEST_SETTINGS.cutoffs:
        for sales in histories.values():
            history = [value for date, value in sales.items() if date < cutoff]
            for date, forecast in (
                reference_recursive_forecast(trees, history, cutoff)
                if len(history) >= 28
                else ()
            ):
                if date in sales:
                    errors[cutoff, (date - cutoff).days + 1].append(
                        (forecast - sales[date], history[-1] - sales[date])
                    )
    for cutoff, step, *metrics in collect_sorted_rows(
        queries.recursive_backtest(spark, folder)
    ):
        model_errors, naive_errors = np.abs(errors.pop((cutoff, step))).T
        assert metrics == pytest.approx(
            [
                len(model_errors),
                model_errors.mean(),
                math.sqrt((model_errors**2).mean()),
                naive_errors.mean(),
            ]
        )
    assert not errors
