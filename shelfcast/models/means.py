"""Baseline models that forecast the mean of ln(1 + sales), per series or per series and weekday."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    expr,
    lit,
    log1p,
    weekday,
    when,
)

from shelfcast.functions.dates import WEEKDAY_LABELS
from shelfcast.functions.series import SERIES
from shelfcast.sources.sinks import write_parquet


@dataclass(frozen=True)
class MeanModel:
    """A model with one row per series. It grows with the data, so it is kept as a DataFrame and applied with a join.

    Attributes:
        table: ``store, item, n_rows, series_mean`` and, in the weekday model, the array ``weekday_means``.
        overall_mean: Mean over all training rows, the fallback for unseen series; ``None`` if there were no rows.
    """

    table: DataFrame
    overall_mean: float | None

    @classmethod
    def fit(cls, train: DataFrame, path: str) -> MeanModel:
        """Fit the weekday model in one pass and save it under ``path``."""
        by_weekday = train.groupBy(*SERIES, weekday("date").alias("dow"))
        sums = by_weekday.agg(
            count("*").alias("n"), F.sum(log1p("sales")).alias("total")
        )
        weekday_sql = ", ".join(
            f"max(total / n) FILTER (WHERE dow = {dow})"
            for dow in range(len(WEEKDAY_LABELS))
        )
        means = sums.groupBy(*SERIES).agg(
            F.sum("n").alias("n_rows"),
            expr("sum(total) / sum(n)").alias("series_mean"),
            expr(f"array({weekday_sql})").alias("weekday_means"),
        )
        return cls._of(write_parquet(means, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MeanModel:
        """Load a saved per-series or weekday model."""
        return cls._of(spark.read.parquet(path))

    @classmethod
    def _of(cls, table: DataFrame) -> MeanModel:
        return cls(
            table,
            table.selectExpr("sum(n_rows * series_mean) / sum(n_rows)").first()[0],
        )

    @property
    def name(self) -> str:
        """The model name: ``series`` or ``series_weekday``."""
        return "series_weekday" if "weekday_means" in self.table.columns else "series"

    def without_weekdays(self) -> MeanModel:
        """Return the per-series model for the same training data."""
        return replace(self, table=self.table.drop("weekday_means"))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing one at ``path``."""
        write_parquet(self.table, path)

    def predict(self, df: DataFrame, output_col: str = "forecast") -> DataFrame:
        """Add each row's forecast and its ``basis``: the most specific mean with training data.

        The basis is ``series_weekday``, ``series`` or ``all``. Rows with a null date, store or item get the
        basis ``none`` and a null forecast.
        """
        has_keys = expr("date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL")
        means = {
            "series": col("series_mean"),
            "all": lit(self.overall_mean).cast("double"),
        }
        if self.name == "series_weekday":
            means = {"series_weekday": expr("weekday_means[weekday(date)]"), **means}
        basis = [
            when(has_keys & mean.isNotNull(), name) for name, mean in means.items()
        ]
        return df.join(self.table.drop("n_rows"), SERIES, "left").select(
            *df.columns,
            when(has_keys, expm1(coalesce(*means.values()))).alias(output_col),
            coalesce(*basis, lit("none")).alias("basis"),
        )
