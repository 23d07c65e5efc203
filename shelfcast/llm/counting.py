"""Map-side aggregation of hashed text features, performed in each task before the shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import run_offsets

FeatureExtractor = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[tuple, np.ndarray]]
]

# A task flushes its partial counts once it has buffered this many.
_MAX_BUFFERED_FEATURES = 3_000_000


def compute_partial_counts(
    df: DataFrame, extract_features: FeatureExtractor, schema: str
) -> DataFrame:
    """Return partial counts of 64-bit features by group, for the caller to sum.

    ``extract_features`` maps a task's batches to ``(group, feature array)`` pairs. ``schema`` lists the grouping
    columns, followed by the feature and its count, both ``bigint``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def flush(buffer: dict[tuple, list]) -> Iterator[pa.RecordBatch]:
        while buffer:
            group, partial_counts = buffer.popitem()
            keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
            order = np.argsort(keys)
            run_starts = run_offsets(keys := keys[order])[:-1]
            group_cols = [
                pa.repeat(pa.scalar(value, dtype), len(run_starts))
                for value, dtype in zip(group, arrow_schema.types)
            ]
            totals = np.add.reduceat(counts[order], run_starts)
            yield pa.record_batch(
                [*group_cols, keys[run_starts].astype(np.int64), totals],
                schema=arrow_schema,
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = defaultdict(list), 0
        for group, keys in extract_features(batches):
            buffer[group].append(np.unique(keys, return_counts=True))
            n_buffered += len(buffer[group][-1][0])
            if n_buffered >= _MAX_BUFFERED_FEATURES:
                yield from flush(buffer)
                n_buffered = 0
        yield from flush(buffer)

    return df.mapInArrow(count_partition, schema)
