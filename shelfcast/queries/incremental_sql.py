"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.incremental`."""

from shelfcast.queries.common_sql import (
    LAG_COLUMNS,
    MERGED_CTE,
    MESSAGES_CTE,
    PANEL_CTE,
    ROLLING_COLUMNS,
    VALID_FORECASTS_CTE,
    build_history_cte,
)

UPSERT_PANEL = f"WITH {PANEL_CTE}, {MESSAGES_CTE}, {MERGED_CTE} SELECT * FROM merged"

REFRESH_FEATURES = f"""
WITH {PANEL_CTE}, {MESSAGES_CTE}, {MERGED_CTE}, {build_history_cte('merged')}
SELECT series_id, date, sales, {LAG_COLUMNS}, {ROLLING_COLUMNS} FROM history
QUALIFY bool_or(status <> 'unchanged') OVER (PARTITION BY series_id ORDER BY date ROWS 179 PRECEDING)"""

PUBLISH_FORECASTS = f"""
WITH {VALID_FORECASTS_CTE}
SELECT store || '_' || item AS series_id, date, forecast, model, cutoff, forecast_id FROM usable
QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY forecast_id DESC) = 1"""
