"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.scoring`."""

from shelfcast.queries.common_sql import (
    CUTOFFS,
    ERROR_METRICS,
    FEATURES,
    HISTORY_CTE,
    HOLIDAYS_CTE,
    NAIVE_ERROR_METRICS,
    RELATIVE_ERROR,
    SPLIT_CTE,
)

_FEATURE_VALUE_CASES = " ".join(
    f"WHEN feature = '{name}' THEN {name}" for name in FEATURES.split(", ")
)
_SCORED_CTE = rf"""{SPLIT_CTE}, {HOLIDAYS_CTE},
test AS MATERIALIZED (SELECT * FROM split JOIN calendar USING (date) WHERE split = 'test'),
questions AS (
    SELECT tree_id, unnest(splits, recursive := true), generate_subscripts(splits, 1) - 1 AS depth FROM model_trees
),
answers AS (
    SELECT series_id, date, tree_id, sum(1 << depth)::INT AS leaf
    FROM test, questions
    WHERE threshold < CASE {_FEATURE_VALUE_CASES}
        WHEN regexp_full_match(feature, '(store|item)_\d+') THEN (feature IN ('store_' || store, 'item_' || item))::INT
    END
    GROUP BY ALL
),
scored AS (
    SELECT model, series_id, date, sales, lag_1, coalesce(sum(leaves[coalesce(leaf, 0) + 1]), 0) AS output,
        if(model = 'daily_raw', output, exp(output) - 1) AS forecast
    FROM test CROSS JOIN (VALUES ('daily_log'), ('daily_raw')) models(model) LEFT JOIN model_trees USING (model)
        LEFT JOIN answers USING (series_id, date, tree_id)
    GROUP BY model, series_id, date, sales, lag_1
)"""

# Must follow the ``train`` and ``test`` CTEs, both of which need a ``cutoff`` column.
_MEAN_FORECASTS_CTE = """
means AS (
    SELECT test.*, coalesce(of_series, overall) AS series, coalesce(of_weekday, series) AS series_weekday
    FROM (SELECT *, isodow(date) AS dow FROM test) test
        LEFT JOIN (SELECT cutoff, avg(ln(1 + sales)) AS overall FROM train GROUP BY ALL) USING (cutoff)
        LEFT JOIN (SELECT cutoff, series_id, avg(ln(1 + sales)) AS of_series FROM train GROUP BY ALL)
            USING (cutoff, series_id)
        LEFT JOIN (
            SELECT cutoff, series_id, isodow(date) AS dow, avg(ln(1 + sales)) AS of_weekday FROM train GROUP BY ALL
        ) USING (cutoff, series_id, dow)
),
forecasts AS (
    SELECT 'series' AS model, *, exp(series) - 1 AS forecast FROM means
    UNION ALL SELECT 'series_weekday', *, exp(series_weekday) - 1 FROM means
)"""

SCORE_SAVED_MODEL = f"WITH {_SCORED_CTE} SELECT series_id, date, forecast FROM scored WHERE model = 'daily_log'"

ACTUAL_VS_FORECAST = f"""
WITH {_SCORED_CTE}
SELECT series_id, date, sales, forecast AS pred FROM scored WHERE model = 'daily_log'
QUALIFY dense_rank() OVER (ORDER BY series_id) <= 3"""

EVALUATE_SAVED_MODELS = f"""
WITH {_SCORED_CTE},
pooled AS (
    SELECT model, {ERROR_METRICS}, avg(abs(lag_1 - sales)) AS naive_mae, sqrt(avg((lag_1 - sales) ** 2)) AS naive_rmse
    FROM scored GROUP BY model
),
spread AS (
    SELECT model, count(*) AS num_series, avg(mae) AS mean_series_mae, median(mae) AS median_series_mae
    FROM (SELECT model, series_id, {ERROR_METRICS} FROM scored GROUP BY ALL) GROUP BY model
)
SELECT * FROM pooled JOIN spread USING (model)"""

MEAN_FORECASTER = f"""
WITH {SPLIT_CTE},
train AS (SELECT *, 0 AS cutoff FROM split WHERE split = 'train'),
test AS (SELECT *, 0 AS cutoff FROM split WHERE split = 'test'),
{_MEAN_FORECASTS_CTE}
SELECT model, series_id, date, sales, forecast FROM forecasts"""

RESUMABLE_BACKTEST = f"""
WITH {HISTORY_CTE},
train AS (SELECT * FROM history JOIN {CUTOFFS} ON date < cutoff WHERE row_no >= 180),
test AS (SELECT * FROM history JOIN {CUTOFFS} ON date BETWEEN cutoff AND cutoff + 27 WHERE row_no >= 180),
{_MEAN_FORECASTS_CTE}
SELECT model, cutoff, train_end, min(date) AS test_start, max(date) AS test_end, n_train_rows,
    count(*) AS n_test_rows, {ERROR_METRICS}, {RELATIVE_ERROR}, {NAIVE_ERROR_METRICS}
FROM forecasts
    JOIN (SELECT cutoff, max(date) AS train_end, count(*) AS n_train_rows FROM train GROUP BY ALL) USING (cutoff)
GROUP BY ALL"""
