"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.features`."""

from shelfcast.queries.common_sql import (
    CALENDAR,
    FEATURES,
    FILLED_CTE,
    HISTORY_CTE,
    HOLIDAYS_CTE,
    IS_VALID,
    LAG_COLUMNS,
    PANEL_CTE,
    PAST_ROLLING_COLUMNS,
    ROLLING_COLUMNS,
    SPLIT_CTE,
    build_gaps_cte,
    build_history_cte,
    build_split_cte,
)

_VOCABULARY_CTE = """
stores AS (SELECT store, (row_number() OVER (ORDER BY store) - 1)::INT AS store_pos FROM panel GROUP BY store),
items AS (
    SELECT item, (row_number() OVER (ORDER BY item) - 1 + (SELECT count(*) FROM stores))::INT AS item_pos
    FROM panel GROUP BY item
),
size AS (SELECT ((SELECT count(*) FROM stores) + (SELECT count(*) FROM items))::INT AS width)"""
_INDICATORS = "['store_' || store, 'item_' || item] AS indicators"

CALENDAR_FEATURES = f"""
WITH {PANEL_CTE}, {HOLIDAYS_CTE} SELECT series_id, date, sales, {CALENDAR} FROM panel JOIN calendar USING (date)"""

US_FEDERAL_HOLIDAYS = f"WITH {PANEL_CTE}, {HOLIDAYS_CTE} SELECT * FROM holidays"

HOLIDAY_FEATURES = f"""
WITH {PANEL_CTE}, {HOLIDAYS_CTE}
SELECT series_id, date, sales, is_holiday, days_to_holiday FROM panel JOIN calendar USING (date)"""

DAYS_TO_NEXT_HOLIDAY = f"""
WITH {PANEL_CTE}, {HOLIDAYS_CTE}
SELECT series_id, date, next_holiday, (next_holiday - date)::INT AS days_to_next_holiday
FROM panel JOIN calendar USING (date)"""

LAG_FEATURES = (
    f"WITH {HISTORY_CTE} SELECT series_id, date, sales, {LAG_COLUMNS} FROM history"
)

ROLLING_FEATURES = (
    f"WITH {HISTORY_CTE} SELECT series_id, date, sales, {ROLLING_COLUMNS} FROM history"
)

ROLLING_PAST_ONLY = f"WITH {HISTORY_CTE} SELECT series_id, date, sales, {PAST_ROLLING_COLUMNS} FROM history"

ONE_HOT = f"""
WITH {PANEL_CTE}, {_VOCABULARY_CTE}
SELECT series_id, date, 'store_' || store AS store_column, 'item_' || item AS item_column,
    store_pos, item_pos, width
FROM panel JOIN stores USING (store) JOIN items USING (item), size"""

ENCODE_REQUESTS = f"""
WITH {PANEL_CTE}, {_VOCABULARY_CTE}
SELECT request_id, store_pos, item_pos, width
FROM forecast_requests LEFT JOIN stores USING (store) LEFT JOIN items USING (item), size"""

ASSEMBLE_FEATURES = f"""
WITH {SPLIT_CTE}, {HOLIDAYS_CTE}, {_VOCABULARY_CTE}
SELECT series_id, date, split, ln(1 + sales) AS label, [{FEATURES}]::DOUBLE[] AS dense,
    [26 + store_pos, 26 + item_pos] AS hot, 26 + width AS n_features
FROM split JOIN calendar USING (date) JOIN stores USING (store) JOIN items USING (item), size"""

BUILD_FEATURES = f"""
WITH {SPLIT_CTE}, {HOLIDAYS_CTE}
SELECT date, series_id, sales, split, {FEATURES}, {_INDICATORS} FROM split JOIN calendar USING (date)"""

BUILD_FEATURES_PAST_ONLY = f"""
WITH {PANEL_CTE}, {FILLED_CTE}, {build_history_cte('filled')}, {build_split_cte(180)}, {HOLIDAYS_CTE}
SELECT date, series_id, sales, split, {CALENDAR}, (next_holiday = date)::INT AS is_holiday,
    (next_holiday - date)::INT AS days_to_next_holiday, {LAG_COLUMNS}, {PAST_ROLLING_COLUMNS}, {_INDICATORS}
FROM split JOIN calendar USING (date)"""

WEEKLY_FEATURE_BUILD = f"""
WITH {PANEL_CTE},
weeks AS (
    SELECT series_id, date + (7 - isodow(date))::INT AS date, sum(sales)::BIGINT AS sales, count(*)::INT AS n_days
    FROM panel GROUP BY 1, 2
),
complete AS (
    SELECT date, series_id, sales, if(date < '2017-01-01', 'train', 'test') AS split, n_days,
        ((date - lag(date) OVER w) // 7 - 1)::INT AS missing_steps, (lag(sales, 1) OVER w)::DOUBLE AS lag_1,
        (lag(sales, 2) OVER w)::DOUBLE AS lag_2, (lag(sales, 4) OVER w)::DOUBLE AS lag_4,
        avg(sales) OVER (w ROWS 3 PRECEDING) AS roll_mean_4, avg(sales) OVER (w ROWS 25 PRECEDING) AS roll_mean_26,
        stddev_samp(sales) OVER (w ROWS 3 PRECEDING) AS roll_std_4
    FROM weeks WINDOW w AS (PARTITION BY series_id ORDER BY date) QUALIFY row_number() OVER w > 25
)
SELECT * FROM complete
QUALIFY split = 'train' OR row_number() OVER (PARTITION BY series_id, split ORDER BY date) <= 4"""

STRICT_BUILD_REPORT = f"""
WITH {PANEL_CTE}, {build_gaps_cte("panel")}
SELECT 'invalid_row' AS check_name, row_number() OVER (ORDER BY row_id)::INT AS position,
    count(*) OVER () AS n_offenders, row_id
FROM daily_sales WHERE ({IS_VALID}) IS NOT TRUE QUALIFY position <= 10
UNION ALL BY NAME
SELECT 'repeated_key' AS check_name, row_number() OVER (ORDER BY series_id, date)::INT AS position,
    count(*) OVER () AS n_offenders, series_id, date, count(*) AS n_rows
FROM valid GROUP BY series_id, date HAVING n_rows > 1 QUALIFY position <= 10
UNION ALL BY NAME
SELECT 'gap' AS check_name, row_number() OVER (ORDER BY missing_steps DESC, series_id, date)::INT AS position,
    count(*) OVER () AS n_offenders, *, (sum(missing_steps) OVER ())::BIGINT AS total_missing_steps
FROM gaps QUALIFY position <= 5"""

FEATURE_DRIFT = f"""
WITH {HISTORY_CTE},
cells AS (
    UNPIVOT (
        SELECT if(date >= '2017-01-01', date_trunc('month', date)::DATE, NULL) AS month_start,
            sales::DOUBLE AS sales, {LAG_COLUMNS}, {ROLLING_COLUMNS}
        FROM history WHERE row_no >= 180
    ) ON COLUMNS(* EXCLUDE month_start) INTO NAME feature VALUE value
),
sorted AS (SELECT feature, list(value ORDER BY value) AS train FROM cells WHERE month_start IS NULL GROUP BY feature),
edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: train[(k * len(train) + 9) // 10]) AS cuts FROM sorted
),
shares AS (
    SELECT feature, month_start, bin, count(*) AS n_rows,
        (count(*) FILTER (len(list_filter(cuts, lambda cut: value - cut > 1e-6)) = bin) + 0.5) / (n_rows + 5) AS share
    FROM cells JOIN edges USING (feature), range(10) bins(bin) GROUP BY feature, month_start, bin
)
SELECT feature, a.month_start, b.n_rows AS n_train_rows, a.n_rows,
    sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (feature, bin)
WHERE a.month_start IS NOT NULL AND b.month_start IS NULL GROUP BY ALL"""

PREVIEW_FEATURES = f"""
WITH {SPLIT_CTE}, {_VOCABULARY_CTE}
SELECT split, row_number() OVER (PARTITION BY split ORDER BY series_id, date)::INT AS position,
    count(*) OVER (PARTITION BY split) AS n_rows, (29 + width)::BIGINT AS n_columns,
    series_id, date, sales, lag_1, roll_mean_180
FROM split, size QUALIFY position <= 5"""

FEATURE_MANIFEST = f"""
WITH {SPLIT_CTE}, {_VOCABULARY_CTE},
names AS (
    SELECT string_split('{FEATURES}', ', ')
        || (SELECT coalesce(list('store_' || store ORDER BY store), []) FROM stores)
        || (SELECT coalesce(list('item_' || item ORDER BY item), []) FROM items) AS features
)
SELECT 'D' AS freq, DATE '2017-01-01' AS cutoff, 28 AS horizon,
    count(DISTINCT series_id) AS n_series_total, count(*) AS rows_total,
    (SELECT count(*) FROM split WHERE split = 'train') AS rows_train,
    (SELECT count(*) FROM split WHERE split = 'test') AS rows_test,
    [1, 7, 14, 28] AS lag_windows, [7, 14, 28, 60, 180] AS rolling_means, [7, 28] AS rolling_stds,
    true AS use_calendar, true AS use_holidays, 'sales' AS target, (SELECT features FROM names) AS feature_cols,
    ['date', 'series_id', 'sales'] || (SELECT features FROM names) AS columns_out,
    min(date) AS date_min, max(date) AS date_max
FROM history WHERE row_no >= 180"""
