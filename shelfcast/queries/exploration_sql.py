"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.exploration`."""

from shelfcast.queries.common_sql import PANEL_CTE

_STORE_TOTALS_SELECT = """
SELECT store, sum(sales)::BIGINT AS total_sales, row_number() OVER (ORDER BY sum(sales), store)::INT AS position
FROM panel GROUP BY store"""
_TOP_ITEMS_SELECT = """
SELECT row_number() OVER (ORDER BY sum(sales) DESC, item)::INT AS position, item, sum(sales)::BIGINT AS total_sales
FROM panel GROUP BY item QUALIFY position <= 10"""
_CONFIDENCE_INTERVAL_AGGS = """
count(*) AS n_rows, avg(sales) AS mean_sales, avg(sales) - 1.96 * stddev_samp(sales) / sqrt(count(*)) AS ci_low,
avg(sales) + 1.96 * stddev_samp(sales) / sqrt(count(*)) AS ci_high"""
_CORRELATION_AGGS = """
count(*) AS n_shared,
if(min(a.sales) < max(a.sales) AND min(b.sales) < max(b.sales), corr(a.sales, b.sales), NULL) AS corr"""


def _build_sample_subquery(n_series: int, seed: int) -> str:
    return f"(SELECT series_id FROM panel GROUP BY series_id ORDER BY md5('{seed}:' || series_id) LIMIT {n_series})"


def _build_decomposition_subquery(period: int) -> str:
    return f"""(
    WITH trended AS (
        SELECT series_id, date, sales, (row_number() OVER w - 1) % {period} AS phase,
            if(count(*) OVER around = {period}, avg(sales) OVER around, NULL) AS trend
        FROM panel
        WINDOW w AS (PARTITION BY series_id ORDER BY date),
            around AS (w ROWS BETWEEN {period // 2} PRECEDING AND {period // 2} FOLLOWING)
        QUALIFY count(*) OVER (PARTITION BY series_id) >= {2 * period}
    ),
    effects AS (
        SELECT series_id, phase, avg(sales - trend) - avg(avg(sales - trend)) OVER (PARTITION BY series_id)
            AS seasonal
        FROM trended GROUP BY series_id, phase
    )
    SELECT series_id, date, sales, trend, seasonal, sales - trend - seasonal AS residual
    FROM trended JOIN effects USING (series_id, phase)
)"""


EXPLORATION_REPORT = f"""
WITH {PANEL_CTE}
SELECT 'overview' AS section, 'series' AS label, 1 AS position, count(DISTINCT series_id)::DOUBLE AS value
FROM panel
UNION ALL SELECT 'overview', 'rows', 2, count(*) FROM panel
UNION ALL SELECT 'overview', 'rows_per_series', 3, count(*) / nullif(count(DISTINCT series_id), 0) FROM panel
UNION ALL SELECT 'day', date::VARCHAR, row_number() OVER (ORDER BY date)::INT, sum(sales) FROM panel GROUP BY date
UNION ALL SELECT 'store', store::VARCHAR, position, total_sales FROM ({_STORE_TOTALS_SELECT})
UNION ALL SELECT 'top_item', item::VARCHAR, position, total_sales FROM ({_TOP_ITEMS_SELECT})
UNION ALL SELECT 'weekday', strftime(date, '%a'), isodow(date)::INT, avg(sales) FROM panel GROUP BY ALL
UNION ALL SELECT 'month', strftime(date, '%b'), month(date)::INT, avg(sales) FROM panel GROUP BY ALL"""

_PROFILE_COLUMN_SPECS = (
    ("date", "date", "date - DATE '1970-01-01'"),
    ("series_id", "string", "NULL"),
    ("store", "bigint", "store"),
    ("item", "bigint", "item"),
    ("sales", "bigint", "sales"),
)
PROFILE_COLUMNS = f"WITH {PANEL_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS n_non_null, avg(x) AS mean,
        stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25, median(x) AS median,
        quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {name}, ({numeric_expr})::DOUBLE AS x FROM panel)"""
    for name, data_type, numeric_expr in _PROFILE_COLUMN_SPECS
)

DATE_STEP_COUNTS = f"""
WITH {PANEL_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, step_days)::INT AS position, step_days, count(*) AS n_steps
FROM (SELECT (date - lag(date) OVER (PARTITION BY series_id ORDER BY date))::INT AS step_days FROM panel)
WHERE step_days IS NOT NULL GROUP BY step_days QUALIFY position <= 5"""

PANEL_OVERVIEW = f"""
WITH {PANEL_CTE}
SELECT count(DISTINCT series_id) AS n_series, count(*) AS n_rows, n_rows / nullif(n_series, 0) AS rows_per_series,
    min(date) AS date_min, max(date) AS date_max
FROM panel"""

DAILY_TOTALS = f"""
WITH {PANEL_CTE} SELECT date, sum(sales)::BIGINT AS total_sales, count(*) AS n_series FROM panel GROUP BY date"""

SLICE_PANEL = f"""
WITH {PANEL_CTE}
SELECT '2013' AS period, * FROM panel WHERE year(date) = 2013
UNION ALL SELECT '2013-03', * FROM panel WHERE year(date) = 2013 AND month(date) = 3"""

SLICE_DAILY_TOTALS = f"""
SELECT period, date, sum(sales)::BIGINT AS total_sales, count(*) AS n_series FROM ({SLICE_PANEL}) GROUP BY ALL"""

STORE_TOTALS = f"WITH {PANEL_CTE} {_STORE_TOTALS_SELECT}"

TOP_ITEMS = f"WITH {PANEL_CTE} {_TOP_ITEMS_SELECT}"

WEEKDAY_PROFILE = f"""
WITH {PANEL_CTE}
SELECT (isodow(date) - 1)::INT AS dow, strftime(date, '%a') AS label, {_CONFIDENCE_INTERVAL_AGGS} FROM panel GROUP BY ALL"""

MONTH_PROFILE = f"""
WITH {PANEL_CTE}
SELECT month(date)::INT AS month, strftime(date, '%b') AS label, {_CONFIDENCE_INTERVAL_AGGS} FROM panel GROUP BY ALL"""

SAMPLE_SERIES = f"WITH {PANEL_CTE} SELECT * FROM panel WHERE series_id IN {_build_sample_subquery(3, 42)}"

PIVOT_SERIES = f"""
WITH {PANEL_CTE}
SELECT series_id, min(date) AS first_date, count(cell)::INT AS n_present, list(cell ORDER BY date) AS cells
FROM (SELECT DISTINCT series_id FROM valid) CROSS JOIN (SELECT DISTINCT date FROM valid)
    LEFT JOIN (SELECT series_id, date, avg(sales) AS cell FROM valid GROUP BY ALL) USING (series_id, date)
GROUP BY series_id"""

SERIES_CORRELATION = f"""
WITH {PANEL_CTE},
grid AS (SELECT x.series_id AS series_a, y.series_id AS series_b FROM {_build_sample_subquery(10, 42)} x, {_build_sample_subquery(10, 43)} y),
measured AS (
    SELECT series_a, series_b, {_CORRELATION_AGGS}
    FROM grid JOIN panel a ON a.series_id = series_a JOIN panel b ON b.series_id = series_b AND b.date = a.date
    GROUP BY series_a, series_b
)
SELECT series_a, series_b, coalesce(n_shared, 0) AS n_shared, corr
FROM grid LEFT JOIN measured USING (series_a, series_b)"""

ITEM_STORE_CORRELATION = f"""
WITH {PANEL_CTE}
SELECT item, a.store AS store_a, b.store AS store_b, {_CORRELATION_AGGS}
FROM panel a JOIN panel b USING (item, date) WHERE a.store < b.store GROUP BY item, a.store, b.store"""

SEASONAL_DECOMPOSE = (
    f"WITH {PANEL_CTE} SELECT * FROM {_build_decomposition_subquery(365)}"
)

SEASONAL_STRENGTH = f"WITH {PANEL_CTE} " + " UNION ALL ".join(
    f"""SELECT series_id, {period} AS period, count(trend) AS n_rows,
        if(var_samp(sales - trend) >= 1e-9, 1 - var_samp(residual) / var_samp(sales - trend), NULL) AS strength
    FROM {_build_decomposition_subquery(period)} GROUP BY series_id"""
    for period in (7, 365)
)

DEMAND_CLASSES = f"""
WITH {PANEL_CTE}
SELECT series_id, count(*) AS n_rows, count(*) / nullif(count(*) FILTER (sales > 0), 0) AS demand_interval,
    var_pop(sales) FILTER (sales > 0) / (avg(sales) FILTER (sales > 0)) ** 2 AS size_variation,
    coalesce(
        ['smooth', 'erratic', 'intermittent', 'lumpy'][
            1 + (size_variation > 0.49)::INT + 2 * (demand_interval > 1.32)::INT
        ],
        'none'
    ) AS demand_class
FROM panel GROUP BY series_id"""
