"""Helpers for materializing intermediate tables and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shelfcast.session import configured
from shelfcast.sources.storage import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

# Maximum measured size of a lookup table for a broadcast join.
MAX_BROADCAST_BYTES = 32 << 20

# In a salted join, each (key, salt) bucket holds at most about 1 / _LOOKUP_PARTS of all rows.
_LOOKUP_PARTS = 10_000

_STEP_SETTINGS = {
    # Each step's result is written to a table, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def steps(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Checkpoint a job's intermediate results to the shared scratch folder so that they survive executor loss.

    Yields a function that writes a DataFrame to Parquet and reads it back. The tables are deleted on exit.
    """
    step_ids = count()
    with scratch_folder(spark, purpose) as folder, configured(spark, _STEP_SETTINGS):

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(step_ids)}"
            df.write.option("parquet.block.size", 32 << 20).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, salt_source: Column, entry_bytes: Column
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup ``table`` with one row per ``key`` and the key's frequency in ``n_rows``.

    The table is broadcast if the sum of ``entry_bytes`` is at most ``MAX_BROADCAST_BYTES``. Otherwise each hot key is
    salted by a hash of ``salt_source`` in proportion to its frequency; there are always fewer than 10,000 hot keys.
    """
    table_bytes, total_rows = table.agg(F.sum(entry_bytes), F.sum("n_rows")).first()
    if (table_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(table.drop("n_rows")), key, "left")
    table = table.withColumn(
        "n_salts",
        ceil(col("n_rows") * _LOOKUP_PARTS / max(total_rows, 10 * _LOOKUP_PARTS)),
    )
    hot_keys = broadcast(table.filter("n_salts > 1").select(key, "n_salts"))
    salt = pmod(xxhash64(salt_source), coalesce("n_salts", lit(1)))
    salted_df = df.join(hot_keys, key, "left").withColumn("salt", salt).drop("n_salts")
    replicated_table = table.withColumn(
        "salt", expr("explode(sequence(0, n_salts - 1))")
    ).drop("n_salts", "n_rows")
    return salted_df.join(replicated_table, [key, "salt"], "left").drop("salt")


def approx_top_rows(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``column`` values, or all rows if ``df`` is within the limit.

    The threshold is an approximate quantile. A sort with a limit would send ``limit`` rows per partition to one task.
    """
    if (fraction := limit / max(df.count(), 1)) >= 1:
        return df
    return df.filter(
        col(column) > df.approxQuantile(column, [1 - 0.9 * fraction], 0.1 * fraction)[0]
    )


def unpack_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``extra_cols``, which replace any fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *extra_cols
    )
