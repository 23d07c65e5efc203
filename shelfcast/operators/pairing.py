"""Deduplicate and join forecasts and sales in compressed blocks of whole series.

Write each result once, inside its ``with`` block, so that a stream leaves no temporary data behind per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.functions.series import SERIES, SERIES_DAY
from shelfcast.operators.blocks import (
    SeriesBlocks,
    argmax_per_run,
    sort_by_keys,
    runs,
    with_arrays,
)
from shelfcast.session import register_module_by_value

register_module_by_value(__name__)


@contextmanager
def latest_in_buckets(
    rows: DataFrame, version: str, further_keys: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Deduplicate by series, day and ``further_keys``, keeping the row with the highest ``version``."""

    def deduplicate(table: pa.Table) -> pa.Table:
        codes = {
            f"{key}_code": table[key]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices
            for key in further_keys
        }
        keys = [*SERIES, *codes, "date"]
        table = sort_by_keys(with_arrays(table, codes), keys)
        return table.take(
            argmax_per_run(_version_array(table, version), *runs(table, keys))
        ).drop_columns(list(codes))

    with SeriesBlocks.in_transit(rows, deduplicate) as blocks:
        yield blocks.map(deduplicate, rows.schema.toNullable())


@contextmanager
def pairs_in_buckets(forecasts: DataFrame, reports: DataFrame) -> Iterator[DataFrame]:
    """Join each forecast to its actual sales, using the highest ``row_id`` when a day has several reports."""
    predictions = forecasts.selectExpr(
        *SERIES_DAY, "model", "forecast AS value", "0L AS row_id"
    )
    actuals = reports.selectExpr(*SERIES_DAY, "string(NULL)", "double(sales)", "row_id")
    with SeriesBlocks.in_transit(predictions.union(actuals)) as blocks:
        yield blocks.map(
            _pair_bucket,
            "model string, store bigint, item bigint, date date, forecast double, sales double",
        )


def _pair_bucket(bucket: pa.Table) -> pa.Table:
    (starts, lengths), is_report = (
        runs(bucket, SERIES_DAY),
        bucket["model"].is_null().to_numpy(),
    )
    rank = np.where(
        is_report,
        np.unique(_version_array(bucket, "row_id"), return_inverse=True)[1],
        -1,
    )
    latest_idx = np.repeat(argmax_per_run(rank, starts, lengths), lengths)
    values = bucket["value"].to_numpy()
    pairs = with_arrays(
        bucket.select(["model", *SERIES_DAY]),
        {"forecast": values, "sales": values[latest_idx]},
    )
    return pairs.filter(~is_report & is_report[latest_idx])


def _version_array(rows: pa.Table, col_name: str) -> np.ndarray:
    """Return a version column as an int64 array, filling nulls with the minimum value so they rank lowest."""
    return rows[col_name].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
