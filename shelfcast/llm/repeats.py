"""Exact substring deduplication: remove passages that occur in an earlier document, using run-length indexes.

A whole corpus is too large to index in one task, so it is sharded such that identical *windows* share a shard:

1. A window's *anchor* is the substring of about half its length with the smallest hash. Anchors are counted globally.
   A window whose anchor is unique cannot be a duplicate and is not indexed.
2. The remaining windows are routed by content only. Adjacent windows with the same route are merged into one passage,
   and identical passages are deduplicated. A text and its copies therefore land in one small, highly repetitive shard.
3. Each shard builds a :class:`RunLengthIndex`, computes its passages' matching statistics, and marks the long matches.
4. The marked spans are joined back to the documents.

Hashes are only used to filter and partition candidates. Removal is based on exact byte comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    GOLDEN,
    MIX_1,
    binary_column,
    sliding_uint64,
    hash_spans,
    list_column,
    list_values,
    merge_spans,
    mix_hash64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sums,
    true_runs,
)
from shelfcast.llm.census import (
    BLOCK_BYTES,
    BlockScan,
    partition_into_blocks,
    count_global_features,
)
from shelfcast.llm.run_length_index import RunLengthIndex
from shelfcast.llm.tables import steps, unpack_row_struct
from shelfcast.llm.texts import Texts
from shelfcast.sources.storage import materialize

# Maximum number of windows per passage.
_PASSAGE_WINDOWS = 1024

# Anchors are computed in batches of this many windows so that the arrays fit in the CPU cache.
_SCAN_WINDOWS = 1 << 15


@dataclass(frozen=True)
class RepeatSettings:
    """Match length and partitioning settings for substring deduplication. Only ``window`` affects the result.

    Attributes:
        window: Minimum length in bytes of a match to remove.
        rare: If an anchor occurs at most this often, its windows are routed by one of its locations, which keeps
            neighbouring anchors together. Above this count they are routed by the anchor itself, which spreads a large
            group of duplicates over many shards.
        frequent: If an anchor occurs more often than this, its windows are routed individually to avoid oversized shards.
        shard_bytes: Average size in bytes of the passages in one index.
        block_bytes: Bytes of text that a task scans at a time.
    """

    window: int = 50
    rare: int = 256
    frequent: int = 40_000
    shard_bytes: int = 1 << 20
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.window < 8:
            raise ValueError("window must be at least 8 bytes")

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes: about half a window, in whole 64-bit words."""
        return 8 * max(1, self.window // 16)


def find_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Find all bytes covered by a window that also occurs in a document with a smaller ``doc_id``.

    Returns every row with all columns except ``text``, and adds or replaces ``n_bytes``, the removed ``spans``
    (maximal, half-open, in UTF-8 bytes) and the ``kept`` bytes, which may contain partial characters.

    Windows are matched against the original input and never cross document boundaries. Null text is treated as empty.
    Duplicates within one document, or among rows with the same id, are not removed. Null ids sort last. The input is
    read more than once, so it must not change between reads.
    """
    df, n_blocks = partition_into_blocks(
        documents, settings.block_bytes, struct("*").dropFields("text").alias("row")
    )
    with steps(documents.sparkSession, "repeats") as checkpoint:
        schema = "block int, route bigint, passage binary, first_id bigint, places array<bigint>"
        candidates = count_global_features(
            df.drop("row"), n_blocks, lambda block: _scan_block(block, settings), schema
        )
        occurrences = checkpoint(
            candidates.withColumn("digest", unhex(sha2("passage", 256)))
        )
        passages = checkpoint(
            occurrences.groupBy("digest", "route", "passage").agg(
                F.min("first_id").alias("first_id")
            )
        )
        total_bytes = passages.agg(F.sum(octet_length("passage"))).first()[0] or 0
        shards = passages.withColumn(
            "shard", pmod("route", lit(total_bytes // settings.shard_bytes + 1))
        )
        repeat_spans = shards.groupBy("shard").applyInArrow(
            lambda shard: _find_shard_repeats(shard, settings.window),
            "digest binary, first_id bigint, size bigint, starts array<bigint>, ends array<bigint>",
        )
        marks = (
            occurrences.select("digest", "block", "places")
            .join(checkpoint(repeat_spans), "digest")
            .drop("digest")
        )
        marks = materialize(marks, "repeat-marks")

    fields = StructType.fromDDL(
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    grouped = df.groupBy("block").cogroup(marks.groupBy("block"))
    return unpack_row_struct(
        grouped.applyInArrow(
            _remove_block_repeats, StructType([df.schema["row"], *fields])
        ),
        *fields.names,
    )


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``.

    Partial UTF-8 characters left at span boundaries are removed too. A document is dropped if all its text is removed;
    one that had no text is kept, with an empty string. All other columns are unchanged.
    """
    packed = documents.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )
    deduplicated = find_repeats(packed, settings).filter(
        "n_bytes = 0 OR length(kept) > 0"
    )
    text = col("kept").cast("string")
    # Decoding as Latin-1 maps each byte to one character. The first alternative matches a complete UTF-8 sequence.
    utf8_pattern = r"([\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"
    repaired = encode(
        regexp_replace(decode("kept", "ISO-8859-1"), utf8_pattern, "$1"), "ISO-8859-1"
    ).cast("string")
    valid_text = when(is_valid_utf8(text), text).otherwise(make_valid_utf8(repaired))
    return unpack_row_struct(
        deduplicated.select(col("document").withField("text", valid_text).alias("row"))
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that byte offsets are stable across passes."""
    return block.sort_by([("rank_id", "ascending"), ("text", "ascending")])


def _anchors(words: np.ndarray, settings: RepeatSettings) -> np.ndarray:
    """Return the anchor hash of every window in ``words``, which holds the 64-bit word starting at each byte offset."""
    words = words * GOLDEN
    words ^= words >> 29
    hashes = np.zeros(len(words) - settings.anchor_bytes + 8, np.uint64)
    for offset in range(0, settings.anchor_bytes, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= MIX_1
    n_covered = 1
    n_candidates = settings.window - settings.anchor_bytes + 1
    while step := min(n_covered, n_candidates - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _segments(
    texts: Texts, settings: RepeatSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor hash of each run of windows that share an anchor."""
    words = sliding_uint64(texts.data)
    n_windows = max(len(texts.data) - settings.window + 1, 0)
    lower = texts.offsets[:-1]
    upper = np.maximum(texts.offsets[1:] - settings.window, lower)
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[lower] = is_boundary[upper] = True
    anchors, prev_anchor = [words[:0]], np.uint64(0)
    for start in range(0, n_windows, _SCAN_WINDOWS):
        end = min(start + _SCAN_WINDOWS, n_windows)
        batch_anchors = _anchors(words[start : end + settings.window - 8], settings)
        is_boundary[start] |= batch_anchors[0] != prev_anchor
        is_boundary[start + 1 : end] |= batch_anchors[1:] != batch_anchors[:-1]
        anchors.append(batch_anchors[np.flatnonzero(is_boundary[start:end])])
        prev_anchor = batch_anchors[-1]
    starts = np.flatnonzero(is_boundary[:n_windows])
    valid_idx = concat_ranges(
        np.searchsorted(starts, lower),
        np.searchsorted(starts, upper) - np.searchsorted(starts, lower),
    )
    return (
        starts[valid_idx],
        np.diff(starts, append=n_windows)[valid_idx],
        mix_hash64(np.concatenate(anchors)[valid_idx]),
    )


def _scan_block(block: pa.Table, settings: RepeatSettings) -> BlockScan:
    block = _sort_block(block)
    texts = Texts.of(block["text"])
    block_id = block["block"][0]
    window = settings.window
    starts, lengths, anchors = _segments(texts, settings)
    counts = -(-lengths // (window - settings.anchor_bytes + 1))

    def build_passages(global_counts: np.ndarray, locations: np.ndarray) -> pa.Table:
        is_hot = global_counts > settings.frequent
        n_parts = np.where(global_counts > counts, np.where(is_hot, lengths, 1), 0)
        segment_idx = segment_ids(n_parts)
        part_starts = concat_ranges(starts, n_parts)
        routes = np.where(global_counts > settings.rare, anchors >> 32, locations)[
            segment_idx
        ]
        is_split = is_hot[segment_idx]
        routes[is_split] = (
            hash_spans(
                texts.data, part_starts[is_split], part_starts[is_split] + window
            )
            >> 32
        )
        positions, n_windows, routes = _merge_adjacent_runs(
            part_starts, np.where(is_split, 1, lengths[segment_idx]), routes
        )

        spans = map(
            slice, positions.tolist(), (positions + n_windows + window - 1).tolist()
        )
        encoded = pa.array(
            map(texts.data.tobytes().__getitem__, spans), pa.binary()
        ).dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        offsets = run_offsets(encoded.indices.to_numpy()[order])
        first_idx = order[offsets[:-1]]
        return pa.table(
            {
                "block": pa.repeat(block_id, len(first_idx)),
                "route": routes[first_idx].astype(np.int64),
                "passage": encoded.dictionary,
                "first_id": block["rank_id"].take(
                    np.searchsorted(texts.offsets, positions[first_idx], "right") - 1
                ),
                "places": list_column(positions[order], offsets),
            }
        )

    return BlockScan(
        anchors,
        counts,
        mix_hash64((block_id.as_py() << 32) + starts // _PASSAGE_WINDOWS).astype(
            np.uint32
        ),
        build_passages,
    )


def _merge_adjacent_runs(
    starts: np.ndarray, lengths: np.ndarray, routes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent runs with the same route, then split them into passages of at most ``_PASSAGE_WINDOWS`` windows."""
    bounds = run_offsets(routes, starts - lengths_to_offsets(lengths)[:-1])
    starts = starts[bounds[:-1]]
    lengths = sums(lengths, bounds)
    routes = routes[bounds[:-1]]
    n_passages = -(-lengths // _PASSAGE_WINDOWS)
    run_idx = segment_ids(n_passages)
    offset_in_run = _PASSAGE_WINDOWS * concat_ranges(0, n_passages)
    return (
        starts[run_idx] + offset_in_run,
        np.minimum(lengths[run_idx] - offset_in_run, _PASSAGE_WINDOWS),
        routes[run_idx],
    )


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Find the spans of each passage that also occur in a document earlier than the passage's ``first_id``."""
    texts = Texts.of(shard["passage"])
    pointers, lengths = RunLengthIndex.build(
        texts.data, texts.offsets
    ).matching_statistics()
    # Pointer jumping along long matches resolves every occurrence of a window to the same root.
    active = np.flatnonzero(lengths >= window)
    roots = np.arange(len(pointers))
    roots[active] = pointers[active]
    while len(active := active[roots[roots[active]] != roots[active]]):
        roots[active] = roots[roots[active]]
    doc_ids = np.repeat(shard["first_id"].to_numpy(), np.diff(texts.offsets))
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, roots, doc_ids)
    starts, ends = true_runs(doc_ids > min_doc_ids[roots])
    starts, ends, offsets = _split_spans_by_text(
        texts, *merge_spans(starts, ends + window - 1)
    )
    spans = {"starts": list_column(starts, offsets), "ends": list_column(ends, offsets)}
    sizes = np.diff(texts.offsets) - 1
    return pa.table(
        {
            "digest": shard["digest"],
            "first_id": shard["first_id"],
            "size": sizes,
            **spans,
        }
    )


def _split_spans_by_text(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sorted spans to text-relative starts and ends, plus the offsets that group them by text."""
    offsets = np.searchsorted(starts, texts.offsets)
    base = np.repeat(texts.offsets[:-1], np.diff(offsets))
    return starts - base, ends - base, offsets


def _remove_block_repeats(block: pa.Table, marks: pa.Table) -> pa.Table:
    block = _sort_block(block)
    texts = Texts.of(block["text"])
    starts, ends = _resolve_repeat_spans(texts, block["rank_id"].to_numpy(), marks)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[texts.offsets[1:] - 1] = False
    starts, ends, offsets = _split_spans_by_text(texts, starts, ends)
    n_bytes = np.diff(texts.offsets) - 1
    return pa.table(
        {
            "row": block["row"],
            "n_bytes": n_bytes,
            "spans": list_column(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
            ),
            "kept": binary_column(
                texts.data[keep_mask],
                lengths_to_offsets(n_bytes - sums(ends - starts, offsets)),
            ),
        }
    )


def _resolve_repeat_spans(
    texts: Texts, doc_ids: np.ndarray, marks: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans to remove: a passage's marked spans in its first document, and the whole passage in later ones."""
    if not marks.num_rows:
        return texts.offsets[:0], texts.offsets[:0]
    positions, position_offsets = list_values(marks["places"])
    (starts, span_offsets), (ends, _) = list_values(marks["starts"]), list_values(
        marks["ends"]
    )
    passage_idx = segment_ids(np.diff(position_offsets))
    is_duplicate = (
        doc_ids[np.searchsorted(texts.offsets, positions, "right") - 1]
        > marks["first_id"].to_numpy()[passage_idx]
    )
    n_spans = np.where(is_duplicate, 0, np.diff(span_offsets)[passage_idx])
    span_idx = concat_ranges(span_offsets[passage_idx], n_spans)
    base = np.repeat(positions, n_spans)
    passage_starts = positions[is_duplicate]
    passage_ends = (positions + marks["size"].to_numpy()[passage_idx])[is_duplicate]
    return merge_spans(
        np.append(passage_starts, base + starts[span_idx]),
        np.append(passage_ends, base + ends[span_idx]),
    )
