"""Toxicity scoring with a sparse logistic regression trained by FTRL-Proximal (McMahan et al., KDD 2013).

Features are the hashed unigrams, bigrams and 1-skip bigrams of a text, each counted once per text. Nearly all of them
occur in a single text, so a feature is selected only if it is significantly more frequent in toxic texts.
L1 regularisation then leaves a few hundred non-zero weights, which are shipped in each scoring task's closure.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shelfcast.llm.arrays import (
    HashSet,
    list_column,
    list_values,
    segment_ids,
    concat_ranges,
    run_offsets,
    sums,
)
from shelfcast.llm.counting import compute_partial_counts
from shelfcast.llm.model_tables import read_model, write_model
from shelfcast.llm.tables import Materializer, approx_top_rows, steps
from shelfcast.llm.texts import CharacterTable, Kernel, Texts, annotate, iter_chunks

# Word offsets of each n-gram pattern: unigram, bigram and 1-skip bigram.
PATTERNS = ((0,), (0, 1), (0, 2))

_BATCH_ROWS = 16
_MODEL_SCHEMA = "features array<bigint>, weights array<double>, bias double"


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters for the classifier.

    Attributes:
        max_examples: Maximum number of labelled ids to train on, sampled by hash.
        max_features: Maximum number of candidate features, ranked by document frequency in toxic examples.
        min_evidence: Minimum G statistic for a feature to be selected; 11 is about p = 0.001.
        alpha: Scale of the per-coordinate learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``.
        beta: Smoothing term that keeps the initial learning rate finite.
        l1: L1 regularisation strength, which keeps weights at exactly 0.
        l2: L2 regularisation strength, which keeps weights small.
        shard_examples: Target number of examples per training task.
        rounds: Number of training rounds. Shard states are averaged after each one.
        epochs: Number of passes over each shard per round.
    """

    max_examples: int = 100_000
    max_features: int = 1_000_000
    min_evidence: float = 11.0
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    shard_examples: int = 10_000
    rounds: int = 3
    epochs: int = 5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL state: adjusted gradient sums ``z`` and sums of squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear classifier: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: FtrlSettings = FtrlSettings(),
    ) -> ToxicityModel:
        """Train on the full ``text`` of the documents that have a ``toxic`` label, joined on ``doc_id``.

        Null ids and null labels are ignored, and null text is treated as empty. An id with several labels takes the
        maximum, and an id with several texts keeps the one with the smallest hash. Examples are then deduplicated by
        text and label. With no training examples, every text scores 0.5.
        """
        sampled_labels = _sample_labels(labels, settings.max_examples)
        labelled = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        with steps(documents.sparkSession, "toxicity") as materialize:
            texts = _deduplicate_examples(labelled, materialize)
            features, scales = _select_features(texts, settings, materialize)

            def make_kernel() -> Kernel:
                matcher = _FeatureMatcher(features)
                return lambda column: {"features": list_column(*matcher(column))}

            examples = materialize(
                annotate(texts, col("text"), "features array<int>", make_kernel).drop(
                    "text"
                )
            )
            weights = _train(examples, np.append(scales, 1.0), settings)
        nonzero = np.flatnonzero(weights[:-1])
        return cls(features[nonzero], weights[nonzero], float(weights[-1]))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full ``text`` is toxic. Null text is treated as empty."""
        features = self.features
        weights = self.weights
        bias = self.bias

        def make_kernel() -> Kernel:
            matcher = _FeatureMatcher(features)

            def score_batch(column: pa.Array) -> dict:
                feature_ids, offsets = matcher(column)
                return {"score": _logistic(bias + sums(weights[feature_ids], offsets))}

            return score_batch

        return annotate(documents, make_valid_utf8("text"), "score double", make_kernel)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_model(
            spark, path, _MODEL_SCHEMA, [(self.features, self.weights, self.bias)]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        return cls(*read_model(spark, path, _MODEL_SCHEMA)[0])


class _FeatureMatcher:
    """Matches texts against a fixed vocabulary of feature hashes."""

    def __init__(self, features: np.ndarray) -> None:
        self._features = HashSet(features)
        self._folding = CharacterTable(_normalise_char)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices of each text as a flat array, with per-text offsets."""
        hashes, text_ids = _extract_features(column, self._folding)
        positions, feature_ids = self._features.find(hashes)
        pairs = np.sort(text_ids[positions] << 32 | feature_ids)
        pairs = pairs[run_offsets(pairs)[:-1]]
        return pairs.astype(np.int32), np.searchsorted(
            pairs >> 32, np.arange(len(column) + 1)
        )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return ``doc_id, toxic`` for the ``sample_size`` labelled ids with the smallest hashes."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    id_hash, (n_ids,) = (
        xxhash64("doc_id"),
        valid_labels.agg(approx_count_distinct("doc_id")).first(),
    )
    # The limit collects every partition's top rows in one task, so pre-filter to about twice the sample size.
    candidates = valid_labels.filter(
        (id_hash / 2.0**64 + 0.5) * n_ids < 2 * sample_size + 50
    )
    return (
        candidates.groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(id_hash)
        .limit(sample_size)
    )


def _deduplicate_examples(labelled: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate by id, then by text and label. Return ``toxic, text`` and the id hash ``lot``.

    Duplicates of a toxic text would otherwise inflate the significance of its words. Only hashes are shuffled.
    """
    key_exprs = (
        "xxhash64(doc_id) AS lot",
        "xxhash64(text) AS digest",
        "monotonically_increasing_id() AS row_no",
    )
    keyed = materialize(
        labelled.selectExpr("toxic", "make_valid_utf8(text) AS text", *key_exprs)
    )
    per_id = keyed.groupBy("lot", "toxic").agg(
        expr("min(struct(digest, row_no)) AS first")
    )
    deduped = per_id.groupBy("first.digest", "toxic").agg(
        expr("min_by(first.row_no, lot) AS row_no")
    )
    return keyed.join(
        broadcast(materialize(deduped.select("row_no"))), "row_no", "left_semi"
    ).select("toxic", "text", "lot")


def _normalise_char(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit. Any other character maps to a space."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
    )


def _extract_features(
    column: pa.Array, char_table: CharacterTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every feature occurrence."""
    words = Texts.of(column).mapped(char_table).words()
    hashes, counts = zip(*map(words.grams, PATTERNS), strict=True)
    return np.concatenate(hashes), np.concatenate(
        [segment_ids(per_text) for per_text in counts]
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -700, 700)))


def _select_features(
    texts: DataFrame, settings: FtrlSettings, materialize: Materializer
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test. Return their hashes and scaled log odds ratios, which serve as feature values."""
    chars_by_class = dict(texts.groupBy("toxic").agg(F.sum(length("text"))).collect())
    # Under the null hypothesis, a feature occurs in each class in proportion to that class's total text length.
    priors = np.array(
        [[chars_by_class.get(False) or 1], [chars_by_class.get(True) or 1]], float
    )
    priors /= priors.sum()
    # A feature in fewer toxic texts than this cannot be significant, even if no non-toxic text contains it.
    min_doc_freq = max(2.0, settings.min_evidence / (-2 * math.log(priors[1, 0])))

    def iter_distinct_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        char_table = CharacterTable(_normalise_char)
        for chunk in iter_chunks(batches):
            hashes, text_ids = _extract_features(chunk["text"], char_table)
            order = np.argsort(dedup_keys := hashes + text_ids.view(np.uint64))
            yield (), hashes[order[run_offsets(dedup_keys[order])[:-1]]]

    by_feature = compute_partial_counts(
        texts.filter("toxic"), iter_distinct_hashes, "feature bigint, n bigint"
    ).groupBy("feature")
    frequent = materialize(
        by_feature.agg(F.sum("n").alias("n")).filter(col("n") >= min_doc_freq)
    )
    top_features = approx_top_rows(frequent, "n", settings.max_features)
    candidates = np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))

    def iter_matches_by_class(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        matcher = _FeatureMatcher(candidates)
        for chunk in iter_chunks(batches):
            for toxic in (False, True):
                yield (toxic,), matcher(
                    chunk["text"].filter(pc.equal(chunk["toxic"], toxic))
                )[0]

    by_class = (
        compute_partial_counts(
            texts, iter_matches_by_class, "toxic boolean, number bigint, n bigint"
        )
        .groupBy("toxic", "number")
        .sum("n")
    )
    toxic, feature_ids, counts = (
        column.to_numpy() for column in by_class.toArrow().columns
    )
    observed = np.zeros((2, len(candidates)))
    observed[toxic.astype(int), feature_ids] = counts
    g_statistic = 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * priors)),
        axis=0,
    )
    log_odds = np.diff(np.log(observed / priors + 2), axis=0)[0]
    is_selected = (g_statistic >= settings.min_evidence) & (log_odds > 0)
    return candidates[is_selected], log_odds[is_selected] / 3


def _train(
    examples: DataFrame, scales: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Train shards in parallel, averaging their states each round. Return the scaled weights, with the bias last."""
    n_shards = examples.count() // settings.shard_examples + 1
    shards = examples.withColumn("shard", pmod("lot", lit(n_shards))).repartition(
        n_shards, "shard"
    )

    def run_round(state: np.ndarray, round_idx: int) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            updated_state = _ftrl_update(
                shard.sort_by("lot"), scales, state.copy(), settings, round_idx
            )
            return pa.table({"state": [updated_state.tobytes()]})

        rows = sorted(
            shards.groupBy("shard").applyInArrow(train_shard, "state binary").collect()
        )
        return np.mean(
            [np.frombuffer(row.state).reshape(state.shape) for row in rows] or [state],
            axis=0,
        )

    state = np.zeros((2, len(scales)))
    for round_idx in range(settings.rounds):
        state = run_round(state, round_idx)
    return settings.weights(*state) * scales


def _ftrl_update(
    shard: pa.Table,
    scales: np.ndarray,
    state: np.ndarray,
    settings: FtrlSettings,
    seed: int,
) -> np.ndarray:
    """Update ``state`` in place with mini-batch FTRL-Proximal. Each batch updates only its active coordinates."""
    (z, n), (features, offsets) = state, list_values(shard["features"])
    labels = shard["toxic"].to_numpy()
    lengths = np.diff(offsets)
    rng = np.random.default_rng(seed)
    for _ in range(settings.epochs):
        for batch in np.array_split(
            rng.permutation(len(labels)), len(labels) // _BATCH_ROWS + 1
        ):
            feature_ids = features[concat_ranges(offsets[batch], lengths[batch])]
            active, inverse = np.unique(
                np.append(feature_ids, np.full(len(batch), len(scales) - 1)),
                return_inverse=True,
            )
            row_ids = np.append(segment_ids(lengths[batch]), np.arange(len(batch)))
            weights = settings.weights(z[active], n[active])
            errors = (
                _logistic(np.bincount(row_ids, (weights * scales[active])[inverse]))
                - labels[batch]
            )
            gradients = np.bincount(inverse, errors[row_ids]) * scales[active]
            updated_n = n[active] + gradients**2
            z[active] += (
                gradients
                - weights * (np.sqrt(updated_n) - np.sqrt(n[active])) / settings.alpha
            )
            n[active] = updated_n
    return state
