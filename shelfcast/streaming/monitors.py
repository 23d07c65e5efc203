"""Streaming jobs that maintain daily sales totals, date gaps and forecast error metrics.

A correction must replace the contribution of the original record. Instead of subtracting it, these jobs recompute
the groups affected by each micro-batch, so their tables always match a batch computation over the same rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, datediff, expr, inline, lit

from shelfcast.functions.metrics import absolute_error
from shelfcast.functions.series import SERIES, SERIES_DAY, is_valid_report, series_id
from shelfcast.operators.continuity import merge_runs
from shelfcast.operators.evaluation import filter_valid_forecasts
from shelfcast.operators.pairing import latest_in_buckets, pairs_in_buckets
from shelfcast.plans.incremental import HISTORY_LOAD, StoredPanel
from shelfcast.schemas import SALES_SCHEMA
from shelfcast.sources.upsert_table import BY_QUARTER, BY_YEAR, UpsertTable, by_series
from shelfcast.streaming.job import StreamJob

STORE_DAY_KEYS = ["store", "date"]


class DailyTotals(StreamJob):
    """Maintains daily sales totals per store from the sales feed."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.panel = StoredPanel(spark, output, BY_QUARTER)
        schema = "store bigint, date date, total_sales bigint, n_items bigint, load int"
        self.totals = UpsertTable(
            spark,
            f"{output}/totals",
            schema,
            STORE_DAY_KEYS,
            ["load"],
            partitioning=BY_YEAR,
        )

    def process(self, batch: DataFrame, load_id: int) -> None:
        """Merge the micro-batch into the panel and recompute totals for the affected (store, date) keys."""
        self.panel.merge(batch, load_id)
        by_store_day = self.panel.table.read_touched(STORE_DAY_KEYS, load_id).groupBy(
            *STORE_DAY_KEYS
        )
        agg_exprs = [
            F.sum("sales").alias("total_sales"),
            count("*").alias("n_items"),
            lit(load_id).alias("load"),
        ]
        self.totals.upsert(by_store_day.agg(*agg_exprs), load_id)

    def result(self) -> DataFrame:
        """Return the current totals as ``store, date, total_sales, n_items``."""
        return self.totals.read().drop("load")


class GapMonitor(StreamJob):
    """Tracks open date gaps per series. Late-arriving records can shrink, split or close a gap.

    Each series is stored as runs of consecutive dates, which is far more compact than storing every date. The
    gaps between adjacent runs are stored in the same row, so runs and gaps are updated atomically.
    """

    def __init__(self, spark: SparkSession, output: str, n_buckets: int = 16) -> None:
        super().__init__(spark, output)
        schema = (
            "store bigint, item bigint, runs array<struct<first_date: date, last_date: date>>,"
            " gaps array<struct<date: date, prev_date: date>>, load int"
        )
        self.series = UpsertTable(
            spark,
            f"{output}/gaps",
            schema,
            SERIES,
            ["load"],
            partitioning=by_series(n_buckets),
        )

    def store_history(self, reports: DataFrame) -> None:
        """Bootstrap the state from historical sales. No-op if a load has already been committed."""
        if self.series.last_load() < HISTORY_LOAD:
            self.process(reports, HISTORY_LOAD)

    def process(self, batch: DataFrame, load_id: int) -> None:
        """Merge the dates of the micro-batch's valid reports into each series' runs and recompute its gaps."""
        valid = batch.filter(is_valid_report())
        new_runs = (
            valid.select(*SERIES_DAY)
            .distinct()
            .selectExpr(*SERIES, "date AS first_date", "date AS last_date")
        )
        existing_runs = self.series.read(only=valid.select(*SERIES)).select(
            *SERIES, inline("runs")
        )
        by_series = merge_runs(existing_runs.union(new_runs)).groupBy(*SERIES)
        runs = by_series.agg(
            expr("sort_array(collect_list(struct(first_date, last_date))) AS runs")
        )
        gaps = expr(
            "transform(slice(runs, 2, size(runs)),"
            " (run, i) -> struct(run.first_date AS date, runs[i].last_date AS prev_date))"
        )
        self.series.upsert(
            runs.withColumns({"gaps": gaps, "load": lit(load_id)}), load_id
        )

    def result(self) -> DataFrame:
        """Return one row per open gap: ``series_id, date, prev_date, missing_steps``."""
        gaps = self.series.read().select(series_id(), inline("gaps"))
        return gaps.withColumn("missing_steps", datediff("date", "prev_date") - 1)


class ErrorMonitor(StreamJob):
    """Maintains forecast error metrics per model and store as actual sales arrive or are restated.

    Errors are pre-aggregated by model, store and date. Each micro-batch recomputes the partial sums for the
    affected (store, date) keys, then rolls that small table up into the final metrics. Forecasts and sales are
    only shuffled as compressed blocks.
    """

    table_name = "daily_sales"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        forecast_schema = "model string, cutoff date, date date, store bigint, item bigint, forecast double"
        forecast_keys = ["model", "cutoff", *SERIES_DAY]
        make_table = partial(
            UpsertTable, spark, partitioning=BY_QUARTER, from_buckets=True
        )
        self.forecasts = make_table(
            f"{output}/forecasts", forecast_schema, forecast_keys, ["forecast"]
        )
        self.days = UpsertTable(
            spark, f"{output}/days", "date date", ["date"], ["date"]
        )
        self.actuals = make_table(
            f"{output}/actuals",
            f"{SALES_SCHEMA}, row_id bigint",
            SERIES_DAY,
            ["row_id"],
        )
        sums_schema = "model string, store bigint, date date, n_pairs bigint, absolute double, squared double, load int"
        self.sums = UpsertTable(
            spark, f"{output}/sums", sums_schema, ["model", *STORE_DAY_KEYS], ["load"]
        )
        errors_schema = "model string, store bigint, n_pairs bigint, mae double, rmse double, load int"
        self.errors = UpsertTable(
            spark, f"{output}/errors", errors_schema, ["model", "store"], ["load"]
        )

    def store_forecasts(self, forecast_log: DataFrame) -> None:
        """Store the latest valid forecast per key. Call before starting the stream; repeat calls have no effect."""
        if self.forecasts.last_load() < HISTORY_LOAD:
            valid = filter_valid_forecasts(forecast_log).select(
                *self.forecasts.keys, "forecast", "forecast_id"
            )
            with latest_in_buckets(
                valid, "forecast_id", ["model", "cutoff"]
            ) as latest_forecasts:
                self.forecasts.upsert(latest_forecasts, HISTORY_LOAD)
        self.days.upsert(self.forecasts.read().select("date").distinct(), HISTORY_LOAD)

    def process(self, batch: DataFrame, load_id: int) -> None:
        """Upsert actuals for dates that have forecasts, then recompute the affected partial sums and metrics."""
        forecast_dates = broadcast(self.days.read())
        reports = batch.filter(is_valid_report()).join(
            forecast_dates, "date", "left_semi"
        )
        with latest_in_buckets(
            reports.select(*SERIES_DAY, "sales", "row_id"), "row_id"
        ) as latest_actuals:
            self.actuals.upsert(latest_actuals, load_id)
        updated_keys = self.actuals.written_since(load_id - 1).select(*STORE_DAY_KEYS)
        with pairs_in_buckets(
            self.forecasts.read(only=updated_keys),
            self.actuals.read_versions(updated_keys),
        ) as pairs:
            partial_sums = pairs.groupBy("model", *STORE_DAY_KEYS).agg(
                count("*").alias("n_pairs"),
                F.sum(absolute_error()).alias("absolute"),
                F.sum(F.pow(absolute_error(), 2)).alias("squared"),
                lit(load_id).alias("load"),
            )
            self.sums.upsert(partial_sums, load_id)
        by_model_store = self.sums.read_touched(["store"], load_id).groupBy(
            "model", "store"
        )
        metrics = by_model_store.agg(
            F.sum("n_pairs").alias("n_pairs"),
            expr("sum(absolute) / sum(n_pairs) AS mae"),
            expr("sqrt(sum(squared) / sum(n_pairs)) AS rmse"),
            lit(load_id).alias("load"),
        )
        self.errors.upsert(metrics, load_id)

    def result(self) -> DataFrame:
        """Return the current error metrics as ``model, store, n_pairs, mae, rmse``."""
        return self.errors.read().drop("load")
