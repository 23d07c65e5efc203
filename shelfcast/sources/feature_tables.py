"""Readers and writers for the train and test feature tables.

Each row contains ``date, series_id, store, item, sales``, the numeric features, and a one-hot encoding: either the
names of the two active indicators or, in wide format, one boolean column per indicator.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from shelfcast.functions.series import SERIES, SERIES_DAY
from shelfcast.operators.encoding import Vocabulary, with_indicator_names
from shelfcast.operators.features import Split
from shelfcast.operators.panel import with_series_id
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_csv, write_parquet

WRITERS = {"parquet": write_parquet, "csv": write_csv}


def write_feature_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    wide: Vocabulary | None = None,
) -> DataFrame:
    """Write a feature table and read it back. Pass a vocabulary as ``wide`` to write one column per indicator."""
    features_df = with_series_id(
        rows,
        *[column for column in rows.columns if column not in (*SERIES_DAY, "sales")],
    )
    return WRITERS[file_format](
        wide.expand(features_df) if wide else with_indicator_names(features_df), path
    )


def write_feature_tables(
    split: Split,
    output_dir: str,
    file_format: str = "parquet",
    wide: Vocabulary | None = None,
) -> Split:
    """Write the ``train`` and ``test`` tables under ``output_dir`` and read them back."""
    write_actions = [
        partial(write_feature_table, df, f"{output_dir}/{name}", file_format, wide)
        for name, df in split._asdict().items()
    ]
    return Split(*run_concurrently(split.train.sparkSession, write_actions))


def read_feature_tables(spark: SparkSession, features_dir: str) -> Split:
    """Read the train and test feature tables from Parquet."""
    return Split(
        *[spark.read.parquet(f"{features_dir}/{name}") for name in Split._fields]
    )


def numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric feature names in schema order, excluding key, target and period completeness columns."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in numeric_columns
        if name not in (*SERIES, "sales", "n_days", "missing_steps")
    ]
