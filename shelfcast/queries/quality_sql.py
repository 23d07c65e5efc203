"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.quality`."""

from shelfcast.queries.common_sql import (
    FILLED_CTE,
    HISTORY_CTE,
    IS_VALID,
    PANEL_CTE,
    build_gaps_cte,
)

SALES_LINES_CTE = r"""
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
        ) AS fields
    FROM (
        SELECT file_id, delivered_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$') AS texts
            FROM sales_files
        )
    ) WHERE line <> ''
),
headers AS (SELECT file_id, fields AS names FROM lines WHERE is_header),
data_lines AS (
    SELECT * FROM lines JOIN headers USING (file_id)
    WHERE NOT is_header AND list_sort(names) = ['date', 'item', 'sales', 'store']
),
cells AS (
    SELECT *,
        if(name = 'date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d'), try_cast(text AS DATE), NULL) AS as_day,
        if(name <> 'date' AND regexp_full_match(text, '[+-]?\d{1,18}(\.0+)?'),
            try_cast(split_part(text, '.', 1) AS BIGINT), NULL) AS as_number
    FROM (
        SELECT file_id, delivered_at, line_no, unnest(names) AS name, trim(unnest(fields), ' ') AS text
        FROM data_lines WHERE len(fields) = 4
    )
),
passing AS (
    SELECT *, store || '_' || item AS series_id
    FROM (
        SELECT file_id, delivered_at, line_no, max(as_day) AS date,
            max(as_number) FILTER (name = 'store') AS store, max(as_number) FILTER (name = 'item') AS item,
            max(as_number) FILTER (name = 'sales') AS sales
        FROM cells GROUP BY ALL
    )
    WHERE date IS NOT NULL AND sales >= 0 AND store BETWEEN 1 AND (SELECT max(store) FROM store_list)
        AND item BETWEEN 1 AND (SELECT max(item) FROM item_list)
)"""

PREPARE_PANEL = (
    f"WITH {SALES_LINES_CTE} SELECT date, series_id, store, item, sales FROM passing"
)

VALIDATE_FILES = f"""
WITH {SALES_LINES_CTE},
files AS (
    SELECT file_id, coalesce(names, []) AS names, ['date', 'store', 'item', 'sales'] AS wanted,
        (SELECT count(*) FROM lines l WHERE l.file_id = f.file_id AND NOT is_header) AS n_lines,
        (SELECT count(*) FROM passing p WHERE p.file_id = f.file_id) AS n_passing
    FROM sales_files f LEFT JOIN headers USING (file_id)
)
SELECT file_id, list_filter(wanted, lambda n: NOT list_contains(names, n)) AS missing_columns,
    list_filter(names, lambda n, i: NOT list_contains(wanted, n) OR list_position(names, n) < i) AS extra_columns,
    n_lines, if(list_sort(names) = list_sort(wanted), n_lines - n_passing, NULL) AS n_bad_lines,
    coalesce(n_bad_lines = 0, false) AS passed
FROM files"""

COERCION_FAILURES = f"""
WITH {SALES_LINES_CTE}
SELECT file_id, line_no, '*' AS column_name, 'field_count' AS reason, line AS raw_value
FROM data_lines WHERE len(fields) <> 4
UNION ALL
SELECT file_id, line_no, name, if(text = '', 'empty', 'type'), text
FROM cells WHERE as_day IS NULL AND as_number IS NULL"""

_VIOLATION_CONDITIONS = {
    "date_not_null": "date IS NULL",
    "store_not_null": "store IS NULL",
    "item_not_null": "item IS NULL",
    "sales_not_null": "sales IS NULL",
    "store_range": "store < 1 OR store > (SELECT max(store) FROM store_list)",
    "item_range": "item < 1 OR item > (SELECT max(item) FROM item_list)",
    "sales_range": "sales < 0",
}
CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, (SELECT count(*) FROM daily_sales) AS n_checked, count(*) AS n_failed,
        min(row_id) AS first_row_id FROM daily_sales WHERE {condition}"""
    for rule, condition in _VIOLATION_CONDITIONS.items()
)

CLEAN_PANEL = f"WITH {PANEL_CTE} SELECT * FROM panel"

DUPLICATE_KEYS = f"""
WITH {PANEL_CTE}
SELECT series_id, date, count(*) AS n_rows, count(DISTINCT sales) AS n_values,
    first(sales ORDER BY row_id) AS first_sales, last(sales ORDER BY row_id) AS last_sales
FROM valid GROUP BY series_id, date HAVING count(*) > 1"""

_OUT_OF_ORDER_CTE = """
backward AS (
    SELECT series_id, count(*) AS n_backward, min(row_id) AS first_row_id, max(days_back)::INT AS max_days_back
    FROM (SELECT *, lag(date) OVER (PARTITION BY series_id ORDER BY row_id) - date AS days_back FROM valid)
    WHERE days_back > 0 GROUP BY series_id
)"""
OUT_OF_ORDER_SERIES = f"WITH {PANEL_CTE}, {_OUT_OF_ORDER_CTE} SELECT * FROM backward"

FIND_GAPS = f"WITH {PANEL_CTE}, {build_gaps_cte('panel')} SELECT * FROM gaps"

GAP_SUMMARY = f"""
WITH {PANEL_CTE}, {build_gaps_cte('panel')}
SELECT row_number() OVER (ORDER BY missing_steps DESC, series_id, date)::INT AS position, *,
    count(*) OVER () AS total_gaps, (sum(missing_steps) OVER ())::BIGINT AS total_missing_steps
FROM gaps QUALIFY position <= 5"""

CONTINUITY_AUDIT = f"""
WITH {PANEL_CTE}, {build_gaps_cte('panel')}, {_OUT_OF_ORDER_CTE},
series AS (
    SELECT store || '_' || item AS series_id, count(*) AS n_rows, count(*) FILTER (NOT ok) AS n_invalid,
        count(DISTINCT date) FILTER (ok) AS n_days, count(*) FILTER (ok) - n_days AS n_repeats,
        min(date) FILTER (ok) AS first_date, max(date) FILTER (ok) AS last_date
    FROM (SELECT *, coalesce({IS_VALID}, false) AS ok FROM daily_sales WHERE store >= 1 AND item >= 1)
    GROUP BY store, item
),
breaks AS (SELECT series_id, count(*) AS n, sum(missing_steps) AS missing FROM gaps GROUP BY series_id)
SELECT series.*, coalesce(n_backward, 0) AS n_backward, coalesce(n, 0) AS n_gaps,
    coalesce(missing, 0)::BIGINT AS missing_days, n_invalid = 0 AND n_repeats = 0 AND n IS NULL AS passed
FROM series LEFT JOIN backward USING (series_id) LEFT JOIN breaks USING (series_id)"""

FILL_GAPS = f"WITH {PANEL_CTE}, {FILLED_CTE} SELECT * FROM filled"

SALES_SPIKES = f"""
WITH {HISTORY_CTE}
SELECT series_id, date, sales, past_mean_28 AS usual_sales, (sales - past_mean_28) / greatest(past_std_28, 1) AS score
FROM history WHERE score > 6"""
