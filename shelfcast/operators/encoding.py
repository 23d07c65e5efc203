"""One-hot encoding of stores and items, and design matrix construction.

Item cardinality grows with the data, so the encoding is sparse: each row stores only its two active indicators,
as names or positions. The vocabulary remains a DataFrame and is read back from disk before joining. This lets Spark
broadcast it when it is small, and otherwise use a shuffle join and split partitions skewed by a store or item.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, log1p, posexplode

from shelfcast.functions.series import SERIES
from shelfcast.operators.ordering import with_global_offset
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_parquet

INDICATOR_COLUMNS = [f"{key}_column" for key in SERIES]
MAX_WIDE_COLUMNS = 2_000


def indicator_name(key: str) -> Column:
    """Return the name of the row's active ``store`` or ``item`` indicator, such as ``store_7``."""
    return expr(f"'{key}_' || string({key})")


def with_indicator_names(df: DataFrame) -> DataFrame:
    """Add ``store_column`` and ``item_column``, the names of the row's two active indicators."""
    return df.withColumns({f"{key}_column": indicator_name(key) for key in SERIES})


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from indicators to zero-based positions: all stores in numeric order, then all items.

    Attributes:
        positions: Lookup tables for ``store`` and ``item`` that map each id to its ``store_pos`` or ``item_pos``.
        width: The number of indicators.
    """

    positions: dict[str, DataFrame]
    width: int

    @classmethod
    def fit(cls, df: DataFrame, path: str) -> Vocabulary:
        """Index the distinct stores and items in ``df`` and save the vocabulary under ``path``."""
        ids_df = (
            df.select(*SERIES)
            .distinct()
            .select(posexplode(array(*SERIES)).alias("key_no", "id"))
        )
        ranked_df, width = with_global_offset(ids_df.distinct(), ["key_no", "id"])

        def write_lookup(key: str) -> DataFrame:
            lookup_df = ranked_df.filter(col("key_no") == SERIES.index(key))
            return write_parquet(
                lookup_df.selectExpr(f"id AS {key}", f"int(offset) AS {key}_pos"),
                f"{path}/{key}",
            )

        tables = run_concurrently(
            df.sparkSession, [partial(write_lookup, key) for key in SERIES]
        )
        return cls(dict(zip(SERIES, tables, strict=True)), width)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary saved by :meth:`fit`."""
        tables = {
            key: spark.read.schema(f"{key} bigint, {key}_pos int").parquet(
                f"{path}/{key}"
            )
            for key in SERIES
        }
        return cls(tables, tables["store"].union(tables["item"]).count())

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` of every indicator."""
        stores_df, items_df = (
            self.positions[key].select(f"{key}_pos", indicator_name(key))
            for key in SERIES
        )
        return stores_df.union(items_df).toDF("position", "name")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``store_pos``, ``item_pos`` and ``width``. Unseen ids get a null position (no active indicator)."""
        encoded_df = df
        for key in SERIES:
            encoded_df = encoded_df.join(self.positions[key], key, "left")
        return encoded_df.select(
            *df.columns, "store_pos", "item_pos", lit(self.width).alias("width")
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Add one boolean column per indicator, for tools that need wide format. Requires a small vocabulary."""
        if self.width > MAX_WIDE_COLUMNS:
            raise ValueError(
                f"{self.width} indicators are too many for separate columns; use encode()"
            )
        names = [row.name for row in self.names().orderBy("position").collect()]
        return df.selectExpr(
            "*", *[f"{name.replace('_', ' <=> ')} AS {name}" for name in names]
        )


def with_design_matrix(
    df: DataFrame, feature_columns: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Add the training label and feature vector columns, keeping the input columns.

    ``label`` is ln(1 + sales). The full vector has ``n_features`` entries: the ``dense`` features followed by the
    one-hot indicators. ``hot`` holds the positions of the active indicators.
    """
    n_dense = len(feature_columns)
    return vocabulary.encode(df).select(
        *df.columns,
        log1p("sales").alias("label"),
        array(*feature_columns).cast("array<double>").alias("dense"),
        expr(f"array({n_dense} + store_pos, {n_dense} + item_pos)").alias("hot"),
        lit(n_dense + vocabulary.width).alias("n_features"),
    )
