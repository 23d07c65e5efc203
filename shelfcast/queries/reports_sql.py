"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.reports`."""

_DATE_COLUMNS = ("cutoff", "train_end", "test_start", "test_end")
_COUNT_COLUMNS = ("n_train_rows", "n_test_rows")
_NAIVE_COLUMNS = tuple(
    f"{metric}_naive{lag}" for lag in (1, 7, 28) for metric in ("mae", "rmse")
)

_LATEST_REPORTS_CTE = """
latest AS (
    SELECT * FROM run_reports QUALIFY row_number() OVER (PARTITION BY experiment, model ORDER BY report_id DESC) = 1
)"""


def _build_field_expr(name: str) -> str:
    raw_expr = f"trim(fields[list_position(names, '{name}')])"
    if name in _DATE_COLUMNS:
        return rf"if(regexp_full_match({raw_expr}, '\d{{4}}-\d\d-\d\d'), try_cast({raw_expr} AS DATE), NULL) AS {name}"
    if name in _COUNT_COLUMNS:
        return f"try_cast({raw_expr} AS BIGINT) AS {name}"
    return f"if(isfinite(try_cast({raw_expr} AS DOUBLE)), try_cast({raw_expr} AS DOUBLE), NULL) AS {name}"


_FIELD_EXPRS = ", ".join(
    _build_field_expr(name)
    for name in (
        *_DATE_COLUMNS,
        *_COUNT_COLUMNS,
        "mae",
        "rmse",
        "error",
        *_NAIVE_COLUMNS,
    )
)
_FOLDS_CTE = rf"""{_LATEST_REPORTS_CTE},
lines AS (
    SELECT experiment, model, string_split(texts[1], ',') AS names, string_split(unnest(texts), ',') AS fields,
        generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(fold_csv, '\r?\n') AS texts FROM latest)
),
folds AS (
    SELECT experiment, model, {_FIELD_EXPRS} FROM lines WHERE cutoff IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, model, cutoff ORDER BY line_no DESC) = 1
)"""

_METRICS_CTE = f"""{_LATEST_REPORTS_CTE},
members AS (
    SELECT experiment, model, unnest(json_keys(doc)) AS metric, generate_subscripts(json_keys(doc), 1) AS place,
        unnest(json_extract(doc, '$.*')) AS member
    FROM (SELECT *, try_cast(metrics_json AS JSON) AS doc FROM latest)
),
metrics AS (
    SELECT experiment, model, metric,
        row_number() OVER (PARTITION BY experiment, model ORDER BY min(place))::INT AS position,
        last(if(isfinite(number), number, NULL) ORDER BY place) AS value
    FROM (SELECT *, try_cast(member::VARCHAR AS DOUBLE) AS number FROM members) GROUP BY experiment, model, metric
)"""

SAVED_FOLD_REPORTS = f"WITH {_FOLDS_CTE} SELECT * FROM folds"

SAVED_HOLDOUT_METRICS = f"WITH {_METRICS_CTE} SELECT * FROM metrics"

COMPARE_BACKTESTS = f"""
WITH {_FOLDS_CTE}
SELECT experiment, cutoff, l.mae AS mae_light, d.mae AS mae_deep, l.rmse AS rmse_light, d.rmse AS rmse_deep,
    l.mae_naive7 AS mae_naive7_light, d.mae_naive7 AS mae_naive7_deep, l.mae - d.mae AS delta_mae
FROM folds l JOIN folds d USING (experiment, cutoff) WHERE l.model = 'light' AND d.model = 'deep'"""

COMPARE_METRICS = f"""
WITH {_METRICS_CTE}
SELECT experiment, metric, l.position, l.value AS value_light, d.value AS value_deep
FROM metrics l LEFT JOIN (SELECT * FROM metrics WHERE model = 'deep') d USING (experiment, metric)
WHERE l.model = 'light'"""

GAIN_OVER_NAIVE = f"""
WITH {_FOLDS_CTE}
SELECT experiment, model, cutoff, mae, mae_naive1, mae_naive7, mae_naive7 - mae AS improve_vs_naive7,
    mae_naive28, mae_naive28 - mae AS improve_vs_naive28
FROM folds"""

BACKTEST_SUMMARY = f"""
WITH {_FOLDS_CTE}
SELECT experiment, model, count(cutoff) AS n_windows, avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std,
    avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std,
    {", ".join(f"avg({name}) AS {name}_mean" for name in _NAIVE_COLUMNS)}
FROM latest LEFT JOIN folds USING (experiment, model) GROUP BY experiment, model"""
