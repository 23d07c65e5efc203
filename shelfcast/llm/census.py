"""Compute corpus-wide counts for each document's hashed features.

Documents are partitioned into blocks of a few megabytes. Each block sends every distinct feature once, packed, to the
bucket that aggregates it, and gets a response only for features that also occur in other blocks. Nothing is broadcast.

An all-to-all shuffle does not scale to millions of blocks and buckets: each message would hold one feature, and a hot
key's bucket would receive a message from every block. Features are therefore shuffled in *stages*, one per digit of
the bucket id, with intermediate relays computing partial aggregates. Regardless of corpus size, a group has at most
:data:`FAN_OUT` messages and about one block's worth of features. One stage handles 32 GB of text; two handle 256 TB.

Within a bucket, a feature is identified by a 32-bit hash. About one in several thousand collides with another, so a
count can be too high but never too low, and every document gets the same count for the same feature.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from shelfcast.llm.arrays import (
    binary_column,
    binary_values,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    sums,
)
from shelfcast.sources.storage import materialize

BLOCK_BYTES = 4 << 20

# Maximum number of peers that a block, relay or bucket exchanges messages with in one shuffle stage.
FAN_OUT = 8192

# Sentinel for a null ``doc_id``, so that nulls sort last.
MAX_ID = 2**63 - 1

_FIELDS = ("keys", "counts", "labels")
_MESSAGE_SCHEMA = "sender int, receiver int, keys binary, counts binary, labels binary"

# Parallel arrays of keys, counts and labels.
_KeyCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockScan(NamedTuple):
    """The features extracted from one block, and a callback to run once the global counts are available.

    Attributes:
        hashes: The feature hash of each occurrence.
        counts: Each occurrence's contribution to its feature's count.
        labels: A 32-bit label for each occurrence.
        conclude: Takes each occurrence's global feature count and minimum label, and returns the block's output rows.
    """

    hashes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    conclude: Callable[[np.ndarray, np.ndarray], pa.Table]


def rank_id() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("rank_id")


def partition_into_blocks(
    documents: DataFrame, block_bytes: int, *extra_cols: Column
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``block``, ``rank_id``, binary ``text`` and ``extra_cols``, and the number of blocks.

    Block assignment must be stable across passes, so rows are hash-partitioned by id and text. If duplicates of one
    row would overflow a block, all rows are partitioned by position instead and materialized to fix the assignment.
    """
    content_hash = xxhash64("doc_id", "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + 64
    group_sizes = documents.groupBy(content_hash).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("single")
    )
    total_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "coalesce(sum(total), 0)", "coalesce(max(total - single), 0)"
    ).first()
    n_blocks = max(
        total_bytes // block_bytes + 1,
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_blocks(partition_key: Column) -> DataFrame:
        block = pmod(partition_key, lit(n_blocks)).cast("int")
        return documents.select(
            block.alias("block"),
            rank_id(),
            col("text").cast("binary").alias("text"),
            *extra_cols,
        )

    if max_duplicate_bytes <= block_bytes:
        return assign_blocks(content_hash), n_blocks
    return (
        materialize(assign_blocks(xxhash64(monotonically_increasing_id())), "blocks"),
        n_blocks,
    )


def count_global_features(
    blocks: DataFrame,
    n_blocks: int,
    scan_block: Callable[[pa.Table], BlockScan],
    schema: str,
) -> DataFrame:
    """Scan each block, count features across all blocks, and return the rows from each ``conclude`` callback."""
    stage = _ShuffleStage.first(n_blocks)

    def aggregate_scan(scan: BlockScan) -> tuple[_KeyCounts, np.ndarray]:
        buckets = (scan.hashes >> 32) * np.uint64(stage.n_buckets) >> 32
        return _aggregate_counts(
            buckets << 32 | scan.hashes & 0xFFFFFFFF, scan.counts, scan.labels
        )

    def build_requests(block: pa.Table) -> pa.Table:
        return stage.offer(
            block["block"][0].as_py(), aggregate_scan(scan_block(block))[0]
        )

    def finalise_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        scan = scan_block(block)
        (keys, counts, labels), inverse = aggregate_scan(scan)
        stage.learn((keys, counts, labels), responses)
        return scan.conclude(counts[inverse], labels[inverse])

    responses = _build_responses(
        blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA), stage
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(finalise_block, schema)
    )


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle stage. A key's leading digit, in base ``fan``, selects its receiver, and only the suffix is sent.

    The receiver id is that digit followed by all but the last digit of the sender id, so after the final stage it
    depends only on the key. ``span`` is the number of possible suffix values.
    """

    fan: int
    n_buckets: int
    span: int

    @classmethod
    def first(cls, n_blocks: int) -> _ShuffleStage:
        n_stages = next(n for n in count(1) if FAN_OUT**n >= n_blocks)
        fan_out = next(n for n in count(1) if n**n_stages >= n_blocks)
        return cls(fan_out, fan_out**n_stages, fan_out ** (n_stages - 1) << 32)

    @property
    def onward(self) -> _ShuffleStage | None:
        """The next stage, or ``None`` if this stage's receivers are the final buckets."""
        return (
            replace(self, span=self.span // self.fan) if self.span > 1 << 32 else None
        )

    def offer(self, sender: int, key_counts: _KeyCounts) -> pa.Table:
        """Pack a sender's distinct keys, counts and labels into one request per receiver."""
        keys, counts, labels = key_counts
        offsets = run_offsets(digits := keys // self.span)
        receivers = (
            digits[offsets[:-1]] * (self.n_buckets // self.fan) + sender // self.fan
        )
        payload = keys - digits * self.span, counts, labels
        return self._pack(np.full(len(receivers), sender), receivers, payload, offsets)

    def pass_on(self, requests: pa.Table) -> pa.Table:
        """Aggregate a relay's incoming requests into requests for the next stage."""
        return self.onward.offer(
            requests["receiver"][0].as_py(),
            _aggregate_counts(*self._unpack(requests)[0])[0],
        )

    def reply(
        self, requests: pa.Table, next_responses: pa.Table | None = None
    ) -> pa.Table:
        """Return the aggregates that differ from each sender's own values. A relay first applies ``next_responses``."""
        (keys, counts, labels), offsets = self._unpack(requests)
        (unique_keys, totals, min_labels), inverse = _aggregate_counts(
            keys, counts, labels
        )
        if next_responses is not None:
            self.onward.learn((unique_keys, totals, min_labels), next_responses)
        totals = totals[inverse]
        min_labels = min_labels[inverse]
        is_changed = (totals != counts) | (min_labels != labels)
        n_updates = sums(is_changed, offsets)
        addresses = [
            requests[name].to_numpy()[n_updates > 0] for name in ("sender", "receiver")
        ]
        updates = keys[is_changed], totals[is_changed], min_labels[is_changed]
        return self._pack(
            *addresses, updates, lengths_to_offsets(n_updates[n_updates > 0])
        )

    def learn(self, key_counts: _KeyCounts, responses: pa.Table) -> None:
        """Update a sender's ``key_counts`` in place from the responses to its requests."""
        if responses.num_rows:
            (keys, counts, labels), ((suffixes, totals, min_labels), offsets) = (
                key_counts,
                self._unpack(responses),
            )
            digits = responses["receiver"].to_numpy().astype(np.uint64) // (
                self.n_buckets // self.fan
            )
            indices = np.searchsorted(
                keys, np.repeat(digits * self.span, np.diff(offsets)) + suffixes
            )
            counts[indices], labels[indices] = totals, min_labels

    @property
    def _kinds(self) -> tuple[type, type, type]:
        return np.uint64 if self.onward else np.uint32, np.uint32, np.uint32

    def _pack(
        self,
        senders: np.ndarray,
        receivers: np.ndarray,
        payload: _KeyCounts,
        offsets: np.ndarray,
    ) -> pa.Table:
        typed_arrays = [
            values.astype(dtype)
            for values, dtype in zip(payload, self._kinds, strict=True)
        ]
        packed = [binary_column(values, offsets) for values in typed_arrays]
        addresses = senders.astype(np.int32), receivers.astype(np.int32)
        return pa.table([*addresses, *packed], ["sender", "receiver", *_FIELDS])

    def _unpack(self, messages: pa.Table) -> tuple[_KeyCounts, np.ndarray]:
        values, offsets = zip(
            *map(binary_values, messages.select(_FIELDS).columns, self._kinds),
            strict=True,
        )
        return values, offsets[0]


def _build_responses(requests: DataFrame, stage: _ShuffleStage) -> DataFrame:
    """Build the responses to one stage's requests, recursing through any later stages."""
    by_receiver = requests.groupBy("receiver")
    if stage.onward is None:
        return by_receiver.applyInArrow(
            lambda group: stage.reply(group), _MESSAGE_SCHEMA
        )
    next_responses = _build_responses(
        by_receiver.applyInArrow(lambda group: stage.pass_on(group), _MESSAGE_SCHEMA),
        stage.onward,
    )
    return by_receiver.cogroup(next_responses.groupBy("sender")).applyInArrow(
        lambda group, responses: stage.reply(group, responses), _MESSAGE_SCHEMA
    )


def _aggregate_counts(
    keys: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> tuple[_KeyCounts, np.ndarray]:
    """Return the sorted unique keys with their total counts and minimum labels, and each input's index into them."""
    order = np.argsort(keys)
    offsets = run_offsets(keys := keys[order])
    run_starts = offsets[:-1]
    inverse = np.empty(len(keys), np.intp)
    inverse[order] = segment_ids(np.diff(offsets))
    totals = np.minimum(np.diff(lengths_to_offsets(counts[order])[offsets]), 0xFFFFFFFF)
    min_labels = np.full(len(run_starts), 0xFFFFFFFF, np.uint32)
    np.minimum.at(min_labels, inverse, labels)
    return (keys[run_starts], totals, min_labels), inverse
