"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Each CTE constant is a list of ``name AS (...)`` clauses. Its comment names any CTEs that must precede it.
"""

IS_VALID = "date IS NOT NULL AND store >= 1 AND item >= 1 AND sales >= 0"
CUTOFFS = "(SELECT make_date(y, m, 1) AS cutoff FROM range(2015, 2017) a(y), range(1, 11, 3) b(m))"

PANEL_CTE = f"""
valid AS (SELECT *, store || '_' || item AS series_id FROM daily_sales WHERE {IS_VALID}),
panel AS (
    SELECT date, series_id, store, item, sales FROM valid
    QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY row_id DESC) = 1
)"""

MESSAGES_CTE = f"""
messages AS (
    SELECT date, store || '_' || item AS series_id, store, item, sales, msg_id FROM sales_feed WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY msg_id DESC) = 1
)"""

# Must follow PANEL_CTE and MESSAGES_CTE.
MERGED_CTE = """
merged AS (
    SELECT date, series_id, store, item, coalesce(m.sales, p.sales) AS sales,
        CASE WHEN p.sales IS NULL THEN 'inserted' WHEN m.sales <> p.sales THEN 'updated' ELSE 'unchanged' END
            AS status
    FROM panel p FULL JOIN messages m USING (date, series_id, store, item)
)"""


def build_history_cte(table: str) -> str:
    """Build the ``history`` CTE: ``table`` plus ``row_no``, lags and rolling stats with and without the current row."""
    columns = [
        f"(lag(sales, {lag}) OVER w)::DOUBLE AS lag_{lag}" for lag in (1, 7, 14, 28)
    ]
    for prefix, offset in (("roll", 0), ("past", 1)):
        for stat, agg_func, window_sizes in (
            ("mean", "avg", (7, 14, 28, 60, 180)),
            ("std", "stddev_samp", (7, 28)),
        ):
            columns += [
                f"CASE WHEN row_number() OVER w >= {n + offset} THEN {agg_func}(sales) OVER"
                f" (w ROWS BETWEEN {n - 1 + offset} PRECEDING AND {offset} PRECEDING) END AS {prefix}_{stat}_{n}"
                for n in window_sizes
            ]
    return f"""
history AS (
    SELECT *, row_number() OVER w AS row_no, {", ".join(columns)}
    FROM {table} WINDOW w AS (PARTITION BY series_id ORDER BY date)
)"""


def build_gaps_cte(table: str) -> str:
    """Build the ``gaps`` CTE: the gaps between consecutive distinct dates of each series in ``table``."""
    return f"""
gaps AS (
    SELECT series_id, date, lag(date) OVER (PARTITION BY series_id ORDER BY date) AS prev_date,
        (date - prev_date - 1)::INT AS missing_steps
    FROM (SELECT DISTINCT series_id, date FROM {table}) QUALIFY date - prev_date > 1
)"""


HISTORY_CTE = f"{PANEL_CTE}, {build_history_cte('panel')}"
LAG_COLUMNS = "lag_1, lag_7, lag_14, lag_28"
ROLLING_COLUMNS = "roll_mean_7, roll_mean_14, roll_mean_28, roll_mean_60, roll_mean_180, roll_std_7, roll_std_28"
PAST_ROLLING_COLUMNS = ROLLING_COLUMNS.replace("roll_", "past_")

# Must follow PANEL_CTE.
FILLED_CTE = """
filled AS (
    SELECT date, series_id, store, item, coalesce(sales, 0) AS sales, sales IS NULL AS is_filled
    FROM (
        SELECT series_id, store, item, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM panel GROUP BY series_id, store, item
    ) LEFT JOIN panel USING (date, series_id, store, item)
)"""

# Must follow PANEL_CTE. Tests each date against the holiday rules, the inverse of the library's approach.
HOLIDAYS_CTE = """
span AS (SELECT min(date) AS first_date, max(date) AS last_date FROM panel),
all_holidays AS (
    SELECT date, name AS holiday
    FROM (SELECT unnest(generate_series(first_date, last_date + 366, INTERVAL 1 DAY))::DATE AS date FROM span),
        (VALUES ('new_year', 1, 1, NULL, 0), ('mlk', 1, 15, 1, 1986), ('presidents', 2, 15, 1, 0),
            ('memorial', 5, 25, 1, 0), ('juneteenth', 6, 19, NULL, 2021), ('independence', 7, 4, NULL, 0),
            ('labor', 9, 1, 1, 0), ('columbus', 10, 8, 1, 0), ('veterans', 11, 11, NULL, 0),
            ('thanksgiving', 11, 22, 4, 0), ('christmas', 12, 25, NULL, 0)) rules(name, m, d, on_day, since)
    WHERE year(date) >= since AND CASE
        WHEN on_day IS NOT NULL THEN isodow(date) = on_day AND month(date) = m AND day(date) BETWEEN d AND d + 6
        ELSE isodow(date) <= 5 AND month(date) = m AND day(date) = d
            OR isodow(date) = 5 AND month(date + 1) = m AND day(date + 1) = d
            OR isodow(date) = 1 AND month(date - 1) = m AND day(date - 1) = d
    END
),
holidays AS (SELECT date, holiday FROM all_holidays, span WHERE date <= last_date),
calendar AS (
    SELECT date, (isodow(date) - 1)::INT AS dow, (isodow(date) > 5)::INT AS is_weekend,
        week(date)::INT AS weekofyear, month(date)::INT AS month, quarter(date)::INT AS quarter,
        day(date)::INT AS dom, (day(date) = 1)::INT AS is_month_start, (day(date + 1) = 1)::INT AS is_month_end,
        sin(2 * pi() * week(date) / 52) AS week_sin, cos(2 * pi() * week(date) / 52) AS week_cos,
        dayofyear(date)::INT AS doy,
        sin(2 * pi() * dayofyear(date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365) AS doy_cos,
        (date IN (SELECT date FROM holidays))::INT AS is_holiday,
        ((SELECT min(date) FROM holidays) - date)::INT AS days_to_holiday,
        (SELECT min(h.date) FROM all_holidays h WHERE h.date >= days.date) AS next_holiday
    FROM (SELECT unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date FROM span) days
)"""
CALENDAR = (
    "dow, is_weekend, weekofyear, month, quarter, dom, is_month_start, is_month_end, week_sin, week_cos,"
    " doy, doy_sin, doy_cos"
)
FEATURES = f"{CALENDAR}, is_holiday, days_to_holiday, {LAG_COLUMNS}, {ROLLING_COLUMNS}"


def build_split_cte(warmup_rows: int) -> str:
    """Build the ``split`` CTE: the train and test rows of ``history`` with at least ``warmup_rows`` preceding rows."""
    return f"""
split AS (
    SELECT *, if(date < '2017-01-01', 'train', 'test') AS split FROM history WHERE row_no > {warmup_rows}
    QUALIFY date < '2017-01-01'
        OR row_number() OVER (PARTITION BY series_id, date < '2017-01-01' ORDER BY date) <= 28
)"""


SPLIT_CTE = f"{HISTORY_CTE}, {build_split_cte(179)}"

VALID_FORECASTS_CTE = """
usable AS (
    SELECT * FROM forecast_log
    WHERE model IS NOT NULL AND cutoff IS NOT NULL AND date IS NOT NULL AND store IS NOT NULL
        AND item IS NOT NULL AND isfinite(forecast)
)"""

PAIRS_CTE = f"""{HISTORY_CTE}, {VALID_FORECASTS_CTE},
pairs AS (
    SELECT *, abs(forecast - sales) AS miss
    FROM (
        SELECT * FROM usable
        QUALIFY row_number() OVER (PARTITION BY model, cutoff, store, item, date ORDER BY forecast_id DESC) = 1
    ) JOIN history USING (store, item, date)
)"""

ERROR_METRICS = (
    "avg(abs(forecast - sales)) AS mae, sqrt(avg((forecast - sales) ** 2)) AS rmse"
)
RELATIVE_ERROR = "100 * avg(abs(forecast - sales)) / nullif(avg(sales), 0) AS error"
NAIVE_ERROR_METRICS = ", ".join(
    f"avg(abs(lag_{lag} - sales)) AS mae_naive{lag}, sqrt(avg((lag_{lag} - sales) ** 2)) AS rmse_naive{lag}"
    for lag in (1, 7, 28)
)
