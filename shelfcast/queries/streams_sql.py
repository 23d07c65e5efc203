"""DuckDB SQL batch queries that reproduce the final results of :mod:`shelfcast.queries.streams`."""

from shelfcast.queries.common_sql import (
    ERROR_METRICS,
    IS_VALID,
    LAG_COLUMNS,
    MERGED_CTE,
    MESSAGES_CTE,
    PAIRS_CTE,
    PANEL_CTE,
    ROLLING_COLUMNS,
    build_gaps_cte,
    build_history_cte,
)
from shelfcast.queries.quality_sql import SALES_LINES_CTE

STREAM_INGEST_FILES = f"""
WITH {SALES_LINES_CTE}
SELECT date, series_id, store, item, sales, file_id FROM passing
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1"""

STREAM_VALIDATE_FEED = f"""
SELECT sent_day, count(*) AS n_deliveries, count(DISTINCT msg_id) AS n_messages,
    count(DISTINCT msg_id) FILTER (NOT ok) AS n_invalid,
    count(DISTINCT msg_id) FILTER (ok AND sent_day - date > 1) AS n_late
FROM (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day, coalesce({IS_VALID}, false) AS ok
    FROM sales_feed
) GROUP BY sent_day"""

STREAM_UPSERT_PANEL = f"WITH {MESSAGES_CTE} SELECT * FROM messages"

STREAM_DAILY_TOTALS = f"""
WITH {MESSAGES_CTE}
SELECT store, date, sum(sales)::BIGINT AS total_sales, count(*) AS n_items FROM messages GROUP BY ALL"""

STREAM_GAP_MONITOR = f"WITH {PANEL_CTE}, {MESSAGES_CTE}, {MERGED_CTE}, {build_gaps_cte('merged')} SELECT * FROM gaps"

STREAM_LATEST_FEATURES = f"""
WITH {PANEL_CTE}, {MESSAGES_CTE}, {MERGED_CTE}, {build_history_cte('merged')}
SELECT series_id, date, sales, {LAG_COLUMNS}, {ROLLING_COLUMNS} FROM history
QUALIFY date = max(date) OVER (PARTITION BY series_id)"""

STREAM_SCORE_REQUESTS = f"""
WITH {PANEL_CTE},
levels AS (
    SELECT request_id, date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AS answerable,
        of_weekday, of_series, (SELECT avg(ln(1 + sales)) FROM panel) AS overall
    FROM (SELECT *, isodow(date) AS dow FROM forecast_requests)
        LEFT JOIN (SELECT store, item, avg(ln(1 + sales)) AS of_series FROM panel GROUP BY ALL) USING (store, item)
        LEFT JOIN (SELECT store, item, isodow(date) AS dow, avg(ln(1 + sales)) AS of_weekday FROM panel GROUP BY ALL)
            USING (store, item, dow)
)
SELECT request_id, if(answerable, exp(coalesce(of_weekday, of_series, overall)) - 1, NULL) AS forecast,
    CASE WHEN forecast IS NULL THEN 'none' WHEN of_weekday IS NOT NULL THEN 'series_weekday'
        WHEN of_series IS NOT NULL THEN 'series' ELSE 'all' END AS basis
FROM levels"""

STREAM_FORECAST_ERRORS = f"WITH {PAIRS_CTE} SELECT model, store, count(*) AS n_pairs, {ERROR_METRICS} FROM pairs GROUP BY ALL"
