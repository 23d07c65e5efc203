"""Schemas for the input tables, the panel and the fold report."""

from shelfcast.settings import NAIVE_LAGS

SALES_COLUMNS = ["date", "store", "item", "sales"]
SALES_SCHEMA = "date date, store bigint, item bigint, sales bigint"
PANEL_SCHEMA = "date date, series_id string, store bigint, item bigint, sales bigint"

# In tables with a leading id column, a higher id marks a newer row, which supersedes older rows with the same key.
SCHEMAS = {
    # Raw sales history: one row per reported sales value for a series and date.
    "daily_sales": f"row_id bigint, {SALES_SCHEMA}, loaded_at timestamp",
    # New dates and corrections sent after the history was finalized. A message may be delivered more than once.
    "sales_feed": f"msg_id bigint, {SALES_SCHEMA}, sent_at timestamp",
    # Raw CSV exports, one row per file with its full content.
    "sales_files": "file_id bigint, file_name string, delivered_at timestamp, content string",
    # Forecasts from previous models. The cutoff is the first date the model had not seen.
    "forecast_log": (
        "forecast_id bigint, model string, cutoff date, date date, store bigint, item bigint, forecast double"
    ),
    # The series and dates to forecast.
    "forecast_requests": "request_id bigint, date date, store bigint, item bigint",
    # The fold report and holdout metrics saved by each run, as raw text.
    "run_reports": (
        "report_id bigint, experiment bigint, model string, saved_at timestamp, fold_csv string, metrics_json string"
    ),
    # Externally trained models, one row per symmetric tree.
    "model_trees": (
        "tree_id bigint, model string, splits array<struct<feature: string, threshold: double>>, leaves array<double>"
    ),
    # Store and item dimension tables. Their maximum ids are the upper bounds for range checks.
    "store_list": "store bigint, store_name string",
    "item_list": "item bigint, item_name string",
}

NAIVE_COLUMNS = [
    f"{metric}_naive{lag}" for lag in NAIVE_LAGS for metric in ("mae", "rmse")
]
FOLD_ERROR_COLUMNS = ["mae", "rmse", "error", *NAIVE_COLUMNS]
FOLD_TYPES = (
    dict.fromkeys(["cutoff", "train_end", "test_start", "test_end"], "date")
    | dict.fromkeys(["n_train_rows", "n_test_rows"], "bigint")
    | dict.fromkeys(FOLD_ERROR_COLUMNS, "double")
)
FOLD_COLUMNS = list(FOLD_TYPES)
FOLD_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FOLD_TYPES.items())
