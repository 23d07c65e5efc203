"""An exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

1. Sort each document's shingles by ascending document frequency. Shingles unique to one document are only counted,
   and documents with too many of them to reach the threshold are pruned. Identical sets are deduplicated.
2. Generate candidates by prefix filtering. A *large* set probes the posting lists of its prefix shingles. A *small*
   set instead enumerates fixed-size subsets of its prefix, which yields far fewer false positives when short texts
   consist of common phrases. The size boundary is chosen to minimize the estimated cost.
3. Verify the candidates that pass the size and positional filters by computing their exact similarity.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfcast.llm.arrays import (
    list_column,
    list_values,
    mix_hash64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sums,
)
from shelfcast.llm.census import (
    BLOCK_BYTES,
    MAX_ID,
    BlockScan,
    partition_into_blocks,
    rank_id,
    count_global_features,
)
from shelfcast.llm.components import connected_components, relabel
from shelfcast.llm.tables import Materializer, steps, unpack_row_struct
from shelfcast.llm.texts import Texts, iter_chunks
from shelfcast.sources.storage import materialize

# Subset enumeration is never worthwhile for sets of this size or larger, which bounds the cost table.
_MAX_BOUNDARY = 256

# To limit skew, long posting lists are salted into buckets of about this many entries, each scanned in its own task.
_LIST_PART = 1024


@dataclass(frozen=True)
class JaccardSettings:
    """Match criteria and tuning options for the join. Only ``width`` and ``threshold`` affect the result.

    Attributes:
        width: Words per shingle.
        threshold: Minimum Jaccard similarity (intersection over union) for a match.
        subset_size: Shingles per subset enumerated for a small set.
        row_cost: Cost of shuffling one subset or posting, relative to scanning one.
        block_bytes: Bytes of text that a task shingles at a time.
    """

    width: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    row_cost: float = 50.0
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not (
            1 <= self.width <= 64 and self.subset_size >= 1 and 0 < self.threshold <= 1
        ):
            raise ValueError(
                "width must be 1 to 64, subset_size at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        numerator, denominator = self.ratio
        return -(-numerator * size // denominator)


class SimilarPairs(NamedTuple):
    """The similarity join result, with exact duplicates collapsed to one representative instead of listed pairwise.

    Attributes:
        members: ``doc_id, n_shingles, representative_id``. The representative is the smallest id with an identical set.
        pairs: ``left_id, right_id, jaccard`` for each pair of matching representatives, smaller id on the left.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_classes(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id, n_shingles, component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Each set contains the distinct shingles of the
    full ``text`` after ASCII lowercasing. Text shorter than the shingle width becomes a single shingle; text that is
    null or has no words matches nothing. Duplicate rows match like any other exact duplicates. Rows that share only an
    id are separate documents, and null ids sort last. Other columns are ignored.

    Sets already known to be connected are not compared, so the cost stays linear for huge near-duplicate clusters.
    """
    clusters = _assign_clusters(documents, settings)
    return clusters.select(
        _id("rank_id", "doc_id"), "n_shingles", _id("first.rank_id", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`similarity_classes` cluster, preserving all columns.

    Ties are broken by the smallest text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    canonical = _assign_clusters(documents, settings).select("first.*").distinct()
    rows = documents.select(
        struct("*").alias("row"), rank_id(), xxhash64("text").alias("text_hash")
    )
    return unpack_row_struct(
        rows.join(canonical, canonical.columns, "left_semi").dropDuplicates(
            canonical.columns
        )
    )


def similar_pairs(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarPairs:
    """Find all matching pairs of distinct shingle sets, built as in :func:`similarity_classes`.

    ``members`` also includes ``n_links``, the number of other rows that each row matches, including exact duplicates.
    The number of pairs, and therefore the cost, is quadratic in the size of a near-duplicate cluster.
    """
    with steps(documents.sparkSession, "similar-pairs") as store:
        members, sets = _distinct_sets(documents, settings, store)
        postings = _build_inverted_index(sets, settings, store).withColumn(
            "label", col("set_id")
        )
        edges = store(
            _verify_pairs(_find_candidate_pairs(postings, postings), sets, settings)
        )
        for side in ("a", "b"):
            set_attrs = sets.selectExpr(
                f"set_id AS {side}",
                f"first.rank_id AS {side}_id",
                f"n_copies AS {side}_copies",
            )
            edges = edges.join(set_attrs, side)
        pairs = edges.select(
            _id("least(a_id, b_id)", "left_id"),
            _id("greatest(a_id, b_id)", "right_id"),
            "jaccard",
        )
        endpoints = edges.selectExpr(
            "stack(2, a, b_copies, b, a_copies) AS (set_id, n)"
        )
        set_stats = sets.join(
            endpoints.groupBy("set_id").agg(F.sum("n").alias("n_others")),
            "set_id",
            "left",
        )
        member_stats = _join_set_attributes(
            members, set_stats.select("fingerprint", "first", "n_copies", "n_others")
        ).select(
            _id("rank_id", "doc_id"),
            "n_shingles",
            _id("first.rank_id", "representative_id"),
            expr("coalesce(n_copies - 1, 0) + coalesce(n_others, 0) AS n_links"),
        )
        return SimilarPairs(
            materialize(member_stats, "pair-members"), materialize(pairs, "pairs")
        )


def _id(rank_expr: str, name: str) -> Column:
    return expr(f"nullif({rank_expr}, {MAX_ID}L) AS {name}")


def _assign_clusters(documents: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's ``rank_id, text_hash, n_shingles`` and its cluster representative, ``first``."""
    with steps(documents.sparkSession, "similarity-classes") as store:
        members, sets = _distinct_sets(documents, settings, store)
        postings = _build_inverted_index(sets, settings, store).filter(
            "set_id != leader.set_id"
        )

        # First compare each set with the leader (most typical set) of each posting list. This connects most clusters.
        candidates = postings.filter("size <= leader.reach AND leader.size <= reach")
        leader_edges = _verify_pairs(
            candidates.selectExpr("set_id AS a", "leader.set_id AS b").distinct(),
            sets,
            settings,
        )
        components = connected_components(store(leader_edges), store)

        # In any pair that is still disconnected, at least one set is outside the leader's component. Only those probe.
        postings = postings.withColumns(
            {"label": col("set_id"), "leader": col("leader.set_id")}
        ).filter("length > 2")
        postings = store(
            relabel(relabel(postings, components, "label"), components, "leader")
        )
        cross_edges = _verify_pairs(
            _find_candidate_pairs(postings.filter("label != leader"), postings),
            sets,
            settings,
        )
        merged_components = connected_components(
            store(relabel(relabel(cross_edges, components, "a"), components, "b")),
            store,
        )

        labelled = sets.selectExpr("fingerprint", "first", "set_id AS label")
        labelled = store(
            relabel(relabel(labelled, components, "label"), merged_components, "label")
        )
        clusters = labelled.drop("first").join(
            labelled.groupBy("label").agg(F.min("first").alias("first")), "label"
        )
        return materialize(
            _join_set_attributes(members, clusters.drop("label")), "similarity-classes"
        )


def _join_set_attributes(members: DataFrame, set_attrs: DataFrame) -> DataFrame:
    """Join set attributes to documents by fingerprint. A pruned document is its own representative (``first``)."""
    members = members.select("rank_id", "text_hash", "n_shingles", "fingerprint")
    rows = members.join(set_attrs, "fingerprint").unionByName(
        members.filter("fingerprint IS NULL"), True
    )
    return rows.withColumn(
        "first", expr("coalesce(first, struct(rank_id, text_hash))")
    ).drop("fingerprint")


def _distinct_sets(
    documents: DataFrame, settings: JaccardSettings, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of all documents and of the distinct sets with enough shared shingles to possibly match."""
    blocks, n_blocks = partition_into_blocks(
        documents, settings.block_bytes, xxhash64("text").alias("text_hash")
    )
    schema = (
        "rank_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, shared array<bigint>,"
        " n_prefix bigint, strangers bigint, rarity float"
    )
    members = store(
        count_global_features(
            blocks, n_blocks, lambda block: _scan_block(block, settings), schema
        )
    )
    matchable = members.filter("fingerprint IS NOT NULL")
    sets = matchable.groupBy("fingerprint").agg(
        expr("min(struct(rank_id, text_hash)) AS first"),
        expr("count(*) AS n_copies"),
        *[
            first(name).alias(name)
            for name in ("n_shingles", "shared", "n_prefix", "strangers", "rarity")
        ],
    )
    return members, store(sets.withColumn("set_id", monotonically_increasing_id()))


def _shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, with per-text offsets."""
    shingles, sizes = [], []
    for chunk in iter_chunks(block.to_batches()):
        hashes, counts = (
            Texts.of(chunk["text"])
            .ascii_lower()
            .words()
            .grams(range(width), keep_short=True)
        )
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        run_starts = run_offsets(hashes, segment_ids(counts))[:-1]
        shingles.append(hashes[run_starts])
        sizes.append(np.diff(np.searchsorted(run_starts, lengths_to_offsets(counts))))
    return np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes))


def _scan_block(block: pa.Table, settings: JaccardSettings) -> BlockScan:
    shingles, offsets = _shingle_sets(block, settings.width)
    sizes = np.diff(offsets)

    def finalize(doc_freq: np.ndarray, _: np.ndarray) -> pa.Table:
        n_shared = sums(doc_freq > 1, offsets)
        n_prefix = np.where(
            sizes > 0, np.maximum(n_shared - settings.least_overlap(sizes) + 1, 0), 0
        )
        fingerprints = [None] * len(sizes)
        shared = [shingles[:0]]
        false_positives = np.zeros(len(sizes), np.int64)
        for row in np.flatnonzero(n_prefix).tolist():
            doc_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(doc_freq[doc_slice], kind="stable")[-n_shared[row] :]
            fingerprints[row] = xxh3_128_digest(shingles[doc_slice].tobytes())
            shared.append(shingles[doc_slice][order])
            # The shortest posting list approximates the true matches, which either method has to scan.
            lengths = doc_freq[doc_slice][order[: n_prefix[row]]]
            false_positives[row] = np.sum(lengths - lengths[0])
        return pa.table(
            {
                "rank_id": block["rank_id"],
                "text_hash": block["text_hash"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shared": list_column(
                    np.concatenate(shared).view(np.int64),
                    lengths_to_offsets(n_shared * (n_prefix > 0)),
                ),
                "n_prefix": n_prefix,
                "strangers": false_positives,
                "rarity": (sums(1 / doc_freq, offsets) / np.maximum(sizes, 1)).astype(
                    np.float32
                ),
            }
        )

    return BlockScan(
        shingles,
        np.ones(len(shingles), np.uint8),
        np.zeros(len(shingles), np.uint32),
        finalize,
    )


def _cheapest_boundary(sets: DataFrame, settings: JaccardSettings) -> int:
    """Return the size boundary with the lowest estimated cost. Sets of at least this size are treated as large."""
    by_size = sets.filter(col("n_shingles") < _MAX_BOUNDARY).groupBy(
        "n_shingles", "n_prefix"
    )
    extra_cost_if_small = [0.0] * _MAX_BOUNDARY
    for size, n_prefix, n_sets, false_positives in by_size.agg(
        count("*"), F.sum("strangers")
    ).collect():
        n_subsets = comb(n_prefix + settings.subset_size - 1, settings.subset_size)
        extra_cost_if_small[size] += (
            settings.row_cost * n_sets * (n_subsets - n_prefix) - false_positives
        )
    costs = list(accumulate(extra_cost_if_small, initial=0.0))
    return costs.index(min(costs))


def _signatures(
    sets: pa.RecordBatch, boundary: int, settings: JaccardSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of row indices, signatures, and the maximum overlap if that signature is a pair's first match."""
    shared, offsets = list_values(sets["shared"])
    sizes = sets["n_shingles"].to_numpy()
    n_prefix = sets["n_prefix"].to_numpy()
    n_shared = np.diff(offsets)
    n_extra = settings.subset_size - 1

    # Also index single shingles for small sets that could match a large set, and for sets too small to use subsets.
    is_indexed = (sizes >= settings.least_overlap(boundary)) | (
        settings.least_overlap(sizes) <= n_extra
    )
    rows = segment_ids(n_prefix * is_indexed)
    positions = concat_ranges(0, n_prefix * is_indexed)
    yield rows, shared[offsets[rows] + positions], n_shared[rows] - positions

    prefix_lengths = np.where(
        sizes < boundary, np.minimum(n_prefix + n_extra, n_shared), 0
    )
    for length in np.unique(prefix_lengths[prefix_lengths > n_extra]).tolist():
        indices = np.flatnonzero(prefix_lengths == length)
        subsets = np.array(list(combinations(range(length), settings.subset_size)))
        hashes = np.zeros((len(indices), len(subsets)), np.int64)
        for positions in subsets.T:
            hashes = mix_hash64(
                hashes + shared[offsets[indices, None] + positions]
            ).view(np.int64)
        yield np.repeat(indices, len(subsets)), hashes.ravel(), (
            n_shared[indices, None] - subsets[:, -1] + n_extra
        ).ravel()


def _build_inverted_index(
    sets: DataFrame, settings: JaccardSettings, store: Materializer
) -> DataFrame:
    """Build postings (``signature, set_id, size, reach``) with each list's ``length, leader``, dropping singletons.

    ``reach`` is the maximum size of a matching set if this signature is the first that the two have in common.
    """
    boundary, (numerator, denominator) = (
        _cheapest_boundary(sets, settings),
        settings.ratio,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shared", 1 << 17):
            for rows, signatures, overlap in _signatures(chunk, boundary, settings):
                postings = chunk.select(["rarity", "set_id", "n_shingles"]).take(rows)
                max_match_size = (
                    overlap * (numerator + denominator) // numerator
                    - postings["n_shingles"].to_numpy()
                )
                yield pa.record_batch(
                    [*postings.columns, max_match_size, signatures],
                    [*fields, "signature"],
                )

    fields = ["rarity", "set_id", "size", "reach"]
    projected = sets.select("set_id", "n_shingles", "n_prefix", "rarity", "shared")
    postings = store(
        projected.mapInArrow(
            emit_postings,
            "rarity float, set_id bigint, size bigint, reach bigint, signature bigint",
        )
    )
    list_stats = postings.groupBy("signature").agg(
        expr("count(*) AS length"), F.min(struct(*fields)).alias("leader")
    )
    return store(
        postings.drop("rarity").join(list_stats.filter("length > 1"), "signature")
    )


def _find_candidate_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join probes to postings by signature, returning pairs ``a, b`` with different labels and compatible sizes."""
    n_buckets = f"(length DIV {_LIST_PART} + 1)"
    replicated_probes = probes.withColumn(
        "part", expr(f"explode(sequence(0, {n_buckets} - 1))")
    ).alias("x")
    salted_postings = postings.withColumn(
        "part", expr(f"pmod(xxhash64(set_id), {n_buckets})")
    ).alias("y")
    joined = replicated_probes.join(salted_postings, ["signature", "part"])
    candidates = joined.filter(
        "x.label != y.label AND x.size <= y.reach AND y.size <= x.reach"
    )
    return candidates.selectExpr(
        "least(x.set_id, y.set_id) AS a", "greatest(x.set_id, y.set_id) AS b"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact ``jaccard`` similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.selectExpr(
                f"set_id AS {side}", f"shared AS {side}_set", f"n_shingles AS {side}_n"
            ),
            side,
        )
    numerator, denominator = settings.ratio
    # Wrapping the overlap in explode() computes it once, rather than again for the filter.
    overlaps = pairs.selectExpr(
        "a",
        "b",
        "a_n + b_n AS n",
        "explode(array(size(array_intersect(a_set, b_set)))) AS k",
    )
    return overlaps.filter(f"{denominator}L * k >= {numerator}L * (n - k)").selectExpr(
        "a", "b", "k / (n - k) AS jaccard"
    )
