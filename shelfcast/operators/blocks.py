"""Shuffle series as compressed columnar blocks, so that whole series can be processed with vectorised operations.

In a row-based shuffle, a sales row takes several times its Parquet size, and the sorts and aggregations on both sides
of the shuffle spill it again. Instead, series are hash-partitioned into buckets, whose number scales with the row
count. Map tasks send each bucket its rows as blocks, and each reduce task gets all rows of its series as one table.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast.functions.series import SERIES, SERIES_DAY
from shelfcast.session import configured, register_module_by_value
from shelfcast.sources.storage import materialize

register_module_by_value(__name__)

TableTransform = Callable[[pa.Table], pa.Table]

# Approximate maximum number of rows that a task holds in memory, on either side of the shuffle.
ROWS_PER_BUCKET = 1_000_000

# Maximum output partitions per task, so blocks stay large enough to compress. More buckets need extra shuffle stages.
FAN_OUT = 2_048

_MIN_ROWS_PER_CORE = 20_000
_ROWS_PER_BATCH = 20_000
_BLOCK_SCHEMA = "bucket int, block binary"

# With any lower limit Spark recomputes the batch size after every row, which costs more than converting a narrow row.
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

# Guards the config override above, so that concurrent threads each restore the session's original value.
_SETTING_LOCK = threading.RLock()


@dataclass(frozen=True)
class SeriesBlocks:
    """A narrow table with the given ``schema``, packed into blocks. ``store, item, date`` must not be null."""

    blocks: DataFrame
    schema: StructType
    n_buckets: int

    @classmethod
    def of(cls, df: DataFrame, n_rows: int | None = None) -> SeriesBlocks:
        """Materialize ``df`` as blocks. It should have few rows per series and day.

        Triggers a count unless ``n_rows`` gives an upper bound.
        """
        bucketed = _partition_into_buckets(df, None, n_rows)
        return cls(
            _materialize_blocks(bucketed.blocks, "blocks"),
            df.schema,
            bucketed.n_buckets,
        )

    @classmethod
    @contextmanager
    def in_transit(
        cls, df: DataFrame, combine: TableTransform | None = None
    ) -> Iterator[SeriesBlocks]:
        """Yield unmaterialized blocks for a single action. See :func:`merge_reports` for ``combine``."""
        with _SETTING_LOCK, configured(df.sparkSession, _UNLIMITED_BATCH_BYTES_CONF):
            yield _partition_into_buckets(df, combine, None)

    def map(
        self, transform: TableTransform, schema: StructType | str | None = None
    ) -> DataFrame:
        """Apply ``transform`` to each bucket, sorted by series and date. ``schema`` defaults to the input schema."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket in _coalesce_batches(_unpack(batches), math.inf):
                bucket = sort_by_keys(bucket)
                yield from transform(bucket).to_batches(_ROWS_PER_BATCH)

        return self.blocks.repartitionById(self.n_buckets, "bucket").mapInArrow(
            process_partition, schema or self.schema
        )

    def schema_with(self, columns: Iterable[str]) -> StructType:
        """Return the row schema extended with DDL column definitions such as ``lag_1 double``."""
        return StructType(
            [*self.schema, *(StructType.fromDDL(column)[0] for column in columns)]
        )


def merge_reports(
    reports: DataFrame,
    combine: TableTransform,
    finalize: TableTransform,
    columns: Sequence[str],
) -> DataFrame:
    """Merge rows with any number of duplicates per series and day, and materialize the selected ``columns``.

    Both functions receive rows sorted by series and date, and must preserve all columns. ``combine`` is a map-side
    combiner that merges duplicates in any subset of rows, so a hot key cannot skew its bucket. ``finalize`` receives
    complete series.
    """
    return _materialize_blocks(
        _partition_into_buckets(reports, combine, None).map(finalize).select(*columns),
        "merged",
    )


def numbers(table: pa.Table, name: str) -> np.ndarray:
    """Return a non-null integer, date or timestamp column as an int64 array."""
    return table[name].to_numpy().astype(np.int64, copy=False)


def with_arrays(
    table: pa.Table, arrays: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Replace or add columns."""
    return pa.table(
        {**dict(zip(table.column_names, table.columns, strict=True)), **arrays}
    )


def sort_by_keys(table: pa.Table, keys: Sequence[str] = SERIES_DAY) -> pa.Table:
    """Sort a non-empty table. Keys are packed into a single int64 when they fit, which sorts much faster."""
    columns = [numbers(table, key) for key in keys]
    spans = [int(column.max()) - int(column.min()) + 1 for column in columns]
    if math.prod(spans) >= 2**63:
        return table.take(np.lexsort(columns[::-1]))
    packed = 0
    for column, span in zip(columns, spans, strict=True):
        packed = packed * span + (column - column.min())
    return table.take(np.argsort(packed, kind="stable"))


def runs(table: pa.Table, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal ``keys``."""
    is_start = np.arange(len(table)) == 0
    for column in (numbers(table, key) for key in keys):
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(table))


def places(bucket: pa.Table) -> np.ndarray:
    """Return each row's zero-based position within its series."""
    return np.arange(len(bucket)) - np.repeat(*runs(bucket, SERIES))


def argmax_per_run(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the row index of the first maximum in each run given by :func:`runs`."""
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), lengths)
    )
    return max_indices[np.searchsorted(max_indices, starts)]


def _partition_into_buckets(
    df: DataFrame, combine: TableTransform | None, n_rows: int | None
) -> SeriesBlocks:
    n_buckets = _n_buckets(df.sparkSession, df.count() if n_rows is None else n_rows)
    bucketed = df.withColumn(
        "bucket", pmod(xxhash64(*SERIES), lit(n_buckets)).cast("int")
    )
    stride = max(1, n_buckets // FAN_OUT)
    blocks = bucketed.mapInArrow(partial(_pack, combine, stride), _BLOCK_SCHEMA)
    while stride > 1:
        shuffled = blocks.repartitionById(n_buckets // stride, "bucket")
        stride = max(1, stride // FAN_OUT)
        blocks = shuffled.mapInArrow(
            partial(_repack_blocks, combine, stride), _BLOCK_SCHEMA
        )
    return SeriesBlocks(blocks, df.schema, n_buckets)


def _materialize_blocks(df: DataFrame, label: str) -> DataFrame:
    with _SETTING_LOCK, configured(df.sparkSession, _UNLIMITED_BATCH_BYTES_CONF):
        return materialize(df, label)


def _n_buckets(spark: SparkSession, n_rows: int) -> int:
    """Choose a power-of-two count, so buckets nest in intermediate partitions and those of a table stored by series."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_CORE
    )
    return 2 ** math.ceil(math.log2(max(2, parallelism, n_rows / ROWS_PER_BUCKET)))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: float
) -> Iterator[pa.Table]:
    """Concatenate batches into tables of about ``n_rows`` rows."""
    buffer, n_buffered = [], 0

    def flush() -> pa.Table:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table

    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            n_buffered = 0
            yield flush()
    if n_buffered:
        yield flush()


def _pack(
    combine: TableTransform | None, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of rows into one compressed Arrow IPC block per ``stride`` buckets."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)

    def serialize(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    for chunk in _coalesce_batches(batches, ROWS_PER_BUCKET):
        chunk = sort_by_keys(
            combine(sort_by_keys(chunk)) if combine else chunk, ["bucket"]
        )
        targets, starts, lengths = np.unique(
            numbers(chunk, "bucket") // stride, return_index=True, return_counts=True
        )
        chunk = chunk if stride > 1 else chunk.drop_columns("bucket")
        blocks = [
            serialize(chunk.slice(start, length))
            for start, length in zip(starts, lengths, strict=True)
        ]
        yield pa.record_batch({"bucket": targets.astype(np.int32), "block": blocks})


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py(), options=options)


def _repack_blocks(
    combine: TableTransform | None, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _pack(combine, stride, _unpack(batches))
