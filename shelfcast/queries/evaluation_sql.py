"""DuckDB reference queries for :mod:`shelfcast.queries.evaluation`."""

from shelfcast.queries.common_sql import (
    CUTOFFS,
    ERROR_METRICS,
    HISTORY_CTE,
    NAIVE_ERROR_METRICS,
    PAIRS_CTE,
    RELATIVE_ERROR,
    SPLIT_CTE,
)

BACKTEST_FOLDS = f"""
WITH {HISTORY_CTE}
SELECT cutoff, series_id, if(date < cutoff, 'train', 'test') AS role, count(*) AS n_rows,
    min(date) AS first_date, max(date) AS last_date, sum(sales)::BIGINT AS total_sales
FROM history JOIN {CUTOFFS} ON date < cutoff + 28 WHERE row_no >= 180 GROUP BY ALL"""

NAIVE_HOLDOUT = f"WITH {SPLIT_CTE} " + " UNION ALL ".join(
    f"""SELECT {lag} AS lag_rows, count(*) AS n_test_rows, {ERROR_METRICS}
    FROM (SELECT sales, lag_{lag} AS forecast FROM split WHERE split = 'test')"""
    for lag in (1, 7, 28)
)

NAIVE_BACKTEST = f"""
WITH {HISTORY_CTE}
SELECT cutoff, count(*) AS n_test_rows, {NAIVE_ERROR_METRICS}
FROM history JOIN {CUTOFFS} ON date BETWEEN cutoff AND cutoff + 27 WHERE row_no >= 180 GROUP BY cutoff"""

FORECAST_ERRORS = f"""
WITH {PAIRS_CTE}
SELECT model, count(*) AS n_pairs, {ERROR_METRICS}, {RELATIVE_ERROR},
    avg(if(miss = 0, 0, 200 * miss / (abs(sales) + abs(forecast)))) AS smape
FROM pairs GROUP BY model"""

SERIES_MAE = f"WITH {PAIRS_CTE} SELECT model, series_id, count(*) AS n_pairs, avg(miss) AS mae FROM pairs GROUP BY ALL"

SERIES_MAE_SUMMARY = f"""
SELECT model, count(*) AS num_series, avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std, min(mae) AS mae_min,
    quantile_cont(mae, 0.25) AS mae_q25, median(mae) AS mae_median, quantile_cont(mae, 0.75) AS mae_q75,
    max(mae) AS mae_max
FROM ({SERIES_MAE}) GROUP BY model"""

FOLD_REPORT = f"""
WITH {PAIRS_CTE},
trained AS (
    SELECT cutoff, max(date) AS train_end, count(date) AS n_train_rows
    FROM (SELECT DISTINCT cutoff FROM pairs) LEFT JOIN history ON row_no >= 180 AND date < cutoff GROUP BY cutoff
)
SELECT model, cutoff, train_end, min(date) AS test_start, max(date) AS test_end, n_train_rows,
    count(*) AS n_test_rows, {ERROR_METRICS}, {RELATIVE_ERROR}, {NAIVE_ERROR_METRICS}
FROM pairs JOIN trained USING (cutoff) WHERE row_no >= 180 AND date BETWEEN cutoff AND cutoff + 27 GROUP BY ALL"""

ERROR_BY_HORIZON = f"""
WITH {PAIRS_CTE}
SELECT model, (date - cutoff + 1)::INT AS step, count(*) AS n_pairs, {ERROR_METRICS}
FROM pairs WHERE step BETWEEN 1 AND 28 GROUP BY ALL"""

ERRORS_BY_LEVEL = f"""
WITH {PAIRS_CTE},
totals AS (
    SELECT model, ['series', 'store', 'item', 'chain'][grouping(store, item) + 1] AS level,
        sum(sales) AS sales, sum(forecast) AS forecast
    FROM pairs GROUP BY model, cutoff, date, CUBE (store, item)
)
SELECT model, level, count(*) AS n_totals, {ERROR_METRICS}, {RELATIVE_ERROR},
    100 * (sum(forecast) / nullif(sum(sales), 0) - 1) AS bias
FROM totals GROUP BY model, level"""

BEST_MODEL_PER_SERIES = f"""
WITH {PAIRS_CTE}
SELECT series_id, count(*) AS n_pairs, avg(l.miss) AS mae_light, avg(d.miss) AS mae_deep,
    mae_light - mae_deep AS delta_mae,
    CASE WHEN delta_mae > 1e-9 THEN 'deep' WHEN delta_mae < -1e-9 THEN 'light' ELSE 'tie' END AS best
FROM pairs l JOIN pairs d USING (series_id, cutoff, date)
WHERE l.model = 'light' AND d.model = 'deep' GROUP BY series_id"""

SERIES_GAIN_OVER_NAIVE = f"""
WITH {PAIRS_CTE}
SELECT model, series_id, count(*) AS n_pairs, avg(miss) AS mae, avg(abs(lag_7 - sales)) AS mae_naive7,
    avg(abs(lag_28 - sales)) AS mae_naive28, mae_naive7 - mae AS improve_vs_naive7,
    mae_naive28 - mae AS improve_vs_naive28
FROM pairs WHERE row_no > 28 GROUP BY model, series_id"""

FORECAST_INTERVALS = f"""
WITH {PAIRS_CTE},
stepped AS (SELECT *, (date - cutoff + 1)::INT AS step FROM pairs),
wanted AS (
    SELECT model, cutoff, (date - cutoff + 1)::INT AS step, count(DISTINCT (store, item)) AS n_forecasts
    FROM usable WHERE step BETWEEN 1 AND 28 GROUP BY ALL
),
offsets AS (
    SELECT model, wanted.cutoff, step, n_forecasts, count(*) AS n_past_pairs,
        quantile_cont(sales - forecast, 0.025) AS lower_offset, quantile_cont(sales - forecast, 0.975) AS upper_offset
    FROM wanted JOIN stepped USING (model, step) WHERE date < wanted.cutoff GROUP BY ALL
)
SELECT offsets.*, count(sales) AS n_pairs,
    avg((sales BETWEEN forecast + lower_offset - 1e-9 AND forecast + upper_offset + 1e-9)::INT) AS coverage
FROM offsets LEFT JOIN stepped USING (model, cutoff, step) GROUP BY ALL"""
