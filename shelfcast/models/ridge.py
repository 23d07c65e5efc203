"""Per-series ridge regression of ln(1 + sales) on trend, weekday, seasonality and holidays.

Spark aggregates each series' normal equations, and a UDF solves them in batches. The models are kept as a DataFrame.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count

from shelfcast.functions.dates import DAYS_PER_YEAR
from shelfcast.functions.series import SERIES, SERIES_DAY
from shelfcast.operators.calendar import build_calendar, with_date_features
from shelfcast.session import register_module_by_value
from shelfcast.sources.sinks import write_parquet

register_module_by_value(__name__)

_DATE_FEATURES = ["dow", "doy_sin", "doy_cos", "is_holiday"]


def fit_per_series(
    train: DataFrame, origin: date, path: str, penalty: float = 1.0
) -> DataFrame:
    """Fit and save ``store, item, n_train_rows, coefficients`` per series. The intercept is first and unpenalised."""
    feature_exprs = _feature_expressions(origin)
    n_features = len(feature_exprs)

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        moments, (rows, columns) = np.zeros(
            (len(sums), n_features + 1, n_features + 1)
        ), np.triu_indices(n_features + 1)
        moments[:, rows, columns] = moments[:, columns, rows] = (
            sums.flatten().to_numpy().reshape(len(sums), -1)
        )
        penalties = np.diag([0.0] + [penalty] * (n_features - 1))
        return pa.array(
            np.linalg.solve(moments[:, :-1, :-1] + penalties, moments[:, :-1, -1:])[
                ..., 0
            ].tolist()
        )

    moment_exprs = [
        f"sum({a} * {b})"
        for a, b in combinations_with_replacement([*feature_exprs, "log1p(sales)"], 2)
    ]
    by_series = with_date_features(
        train.repartition(*SERIES), build_calendar(train), _DATE_FEATURES
    ).groupBy(*SERIES)
    stats = by_series.agg(
        count("*").alias("n_train_rows"),
        F.expr(f"array({', '.join(moment_exprs)}) AS sums"),
    )
    return write_parquet(
        stats.select(*SERIES, "n_train_rows", solve("sums").alias("coefficients")), path
    )


def forecast(models: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Return each series' ``forecast`` and yearly ``trend`` for ``horizon`` days from the ``origin`` used to fit it."""
    date_col = F.expr(
        f"explode(sequence(DATE'{origin}', DATE'{origin}' + {horizon - 1})) AS date"
    )
    calendar = build_calendar(models.sparkSession.range(1).select(date_col))
    prediction_sql = " + ".join(
        f"coefficients[{i}] * {expr}"
        for i, expr in enumerate(_feature_expressions(origin))
    )
    return with_date_features(
        models.select("*", date_col), calendar, _DATE_FEATURES
    ).selectExpr(
        *SERIES_DAY,
        f"expm1({prediction_sql}) AS forecast",
        "coefficients[1] AS trend",
        "n_train_rows",
    )


def _feature_expressions(origin: date) -> list[str]:
    years = f"(datediff(date, DATE'{origin}') / {DAYS_PER_YEAR})"
    return [
        "1D",
        years,
        *[f"double(dow = {day})" for day in range(7)],
        "doy_sin",
        "doy_cos",
        "double(is_holiday)",
    ]
