"""Language identification using interpolated Kneser-Ney character models, with calibrated rejection.

Text is lowercased and each run of non-letters is collapsed to a single space. Each character is predicted from the
previous three, and the language with the lowest cross-entropy (bits per character) is selected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shelfcast.llm.arrays import (
    find_sorted,
    list_column,
    mix_hash64,
    lengths_to_offsets,
    sums,
)
from shelfcast.llm.counting import compute_partial_counts
from shelfcast.llm.model_tables import read_model, write_model
from shelfcast.llm.tables import approx_top_rows, steps
from shelfcast.llm.texts import CharacterTable, Kernel, Texts, annotate, iter_chunks

UNDETERMINED = "und"

# An n-gram packs four 16-bit symbols into one integer, with the predicted symbol in the lowest bits.
_ORDER, _BITS = 4, 16
_SPACE = ord(" ")

# One in this many training texts is held out to calibrate the rejection thresholds.
_CALIBRATION_FOLDS = 8

# Texts with fewer symbols than this are too short to be informative for calibration.
_MIN_CALIBRATION_SYMBOLS = 100

# Minimum documents for a language to be split into two folds, and maximum languages to split (largest first).
_MIN_SPLIT_DOCUMENTS = 20
_MAX_SPLIT_LANGUAGES = 1000

# A saved identifier has one row per language and n-gram order.
_MODEL_SCHEMA = (
    "lang string, max_bits double, slack double,"
    " gram_keys array<bigint>, probabilities array<double>, context_keys array<bigint>, backoffs array<double>"
)


@dataclass(frozen=True)
class _NgramLevel:
    """Discounted n-gram probabilities and per-context backoff weights for one model order.

    Both arrays are looked up by sorted hash keys. Their last element is the default for missing keys.
    """

    gram_keys: np.ndarray
    probabilities: np.ndarray
    context_keys: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> _NgramLevel:
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = np.clip(
            (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.1, 0.9
        )
        context_keys, context_ids = np.unique(
            mix_hash64(ngrams >> _BITS), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        order = np.argsort(gram_keys := mix_hash64(ngrams))
        probabilities = ((counts - discount) / totals[context_ids])[order]
        backoffs = discount * np.bincount(context_ids) / totals
        return cls(
            gram_keys[order],
            np.append(probabilities, 0.0),
            context_keys,
            np.append(backoffs, 1.0),
        )


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated Kneser-Ney model of one language, with levels stored lowest order first."""

    levels: tuple[_NgramLevel, ...]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct n-grams and their counts. Lower orders use continuation counts."""
        levels = []
        for order in range(_ORDER, 0, -1):
            levels.insert(0, _NgramLevel.of(ngrams, counts))
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, order - 1), return_counts=True
            )
        return cls(tuple(levels))

    def bits(self, ngrams: np.ndarray, max_order: int = _ORDER) -> np.ndarray:
        """Return the code length (negative log2 probability) of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 2.0**-_BITS)
        for order, level in enumerate(self.levels[:max_order], 1):
            suffix = _ngram_suffix(ngrams, order)
            probability *= level.backoffs[
                find_sorted(level.context_keys, mix_hash64(suffix >> _BITS))
            ]
            probability += level.probabilities[
                find_sorted(level.gram_keys, mix_hash64(suffix))
            ]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one model and cross-entropy rejection threshold per language, sorted by language name.

    Attributes:
        limits: Per-language rejection thresholds for long texts, in bits per symbol.
        slack: Raises the threshold by ``slack / sqrt(n)`` for a text of n symbols, as short texts have higher variance.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    limits: np.ndarray
    slack: float = 6.0

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_ngrams: int = 2_000_000
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``. Rows where either is null are skipped; duplicates are counted each time.

        All n-grams are counted, but only the ``max_ngrams`` with the highest relative frequency in their language are
        kept, so that the models are small enough to send to every task. The rest back off to lower orders.

        Each language's threshold is calibrated on held-out texts. It is the midpoint between the median cross-entropy
        of its own texts and that of other languages' texts, with the latter floored at the language's unigram
        cross-entropy. If there are too few texts, the unigram cross-entropy is used as the threshold.
        """
        rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select(
            "lang",
            make_valid_utf8("text").alias("text"),
            (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias("is_held"),
        )
        counts = _ngram_counts(rows, max_ngrams)
        final = cls._of(counts, "n")
        provisional = cls._of(counts, "n_not_held")
        calibrated = provisional._calibrate(rows.filter("is_held"))
        limits = [
            calibrated.get(name, limit)
            for name, limit in zip(final.languages, final.limits, strict=True)
        ]
        return replace(final, limits=np.array(limits))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred, score, cross_entropy, rejected``, using only each row's full ``text``.

        ``lang_pred`` is the most likely language, with ties broken by name. It is ``rejected`` if its cross-entropy, in
        bits per symbol, exceeds its threshold. ``score`` is its posterior probability times a logistic function of the
        margin to the threshold, so rejected texts score below 0.5. If the text is null or has no letters, or no
        languages were trained, the prediction is ``und`` and rejected, with score 0 and a null cross-entropy.
        """
        names = np.array([*self.languages, UNDETERMINED], object)
        limits = np.append(self.limits, 0.0)
        models, slack = self.models, self.slack

        def make_kernel() -> Kernel:
            scorer = _TextScorer(models)

            def predict_batch(column: pa.Array) -> dict:
                entropies, lengths = scorer(column)
                has_letter = pc.match_substring_regex(column, r"\p{L}").to_numpy(
                    zero_copy_only=False
                )
                entropies = np.column_stack(
                    [entropies, np.where(has_letter, np.finfo(np.float32).max, -1.0)]
                )
                best = entropies.argmin(axis=1)
                min_entropy = entropies.min(axis=1)
                is_und = best == len(models)
                margin = limits[best] + slack / np.sqrt(lengths) - min_entropy
                posterior = 1 / np.exp2(
                    (min_entropy[:, None] - entropies) * lengths[:, None]
                ).sum(axis=1)
                return {
                    "lang_pred": names[best],
                    "score": np.where(
                        is_und, 0.0, posterior * (1 + np.tanh(margin)) / 2
                    ),
                    "cross_entropy": pa.array(min_entropy, mask=is_und),
                    "rejected": is_und | (margin < 0),
                }

            return predict_batch

        fields = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return annotate(
            documents, make_valid_utf8(coalesce("text", lit(""))), fields, make_kernel
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models and their thresholds to a new directory."""
        rows = [
            (
                language,
                limit,
                self.slack,
                level.gram_keys,
                level.probabilities,
                level.context_keys,
                level.backoffs,
            )
            for language, model, limit in zip(
                self.languages, self.models, self.limits, strict=True
            )
            for level in model.levels
        ]
        write_model(spark, path, _MODEL_SCHEMA, rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load an identifier written by :meth:`save`."""
        levels, limits, slack = {}, {}, cls.slack
        for language, limit, slack, *arrays in read_model(spark, path, _MODEL_SCHEMA):
            levels[language], limits[language] = (
                *levels.get(language, ()),
                _NgramLevel(*arrays),
            ), limit
        return cls(
            tuple(levels),
            tuple(map(CharacterModel, levels.values())),
            np.array([*limits.values()]),
            slack,
        )

    @classmethod
    def _of(cls, counts: pa.Table, count_col: str) -> LanguageIdentifier:
        counts = counts.filter(pc.field(count_col) > 0)
        languages = sorted(counts["lang"].unique().to_pylist())
        models = []
        limits = []
        for language in languages:
            lang_counts = counts.filter(pc.field("lang") == language).sort_by("gram")
            ngrams = lang_counts["gram"].to_numpy().view(np.uint64)
            n = lang_counts[count_col].to_numpy()
            models.append(CharacterModel.of(ngrams, n))
            limits.append(np.average(models[-1].bits(ngrams, max_order=1), weights=n))
        return cls(tuple(languages), tuple(models), np.array(limits))

    def _calibrate(self, holdout: DataFrame) -> dict[str, float]:
        if not (models := self.models):
            return {}

        def make_kernel() -> Kernel:
            scorer = _TextScorer(models)

            def score_batch(column: pa.Array) -> dict:
                bits, lengths = scorer(column)
                return {
                    "bits": list_column(
                        bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
                    ),
                    "n": lengths,
                }

            return score_batch

        scored = annotate(
            holdout, col("text"), "bits array<double>, n bigint", make_kernel
        )
        exploded = scored.selectExpr(
            "lang", f"posexplode(if(n >= {_MIN_CALIBRATION_SYMBOLS}, bits, NULL))"
        )
        model_scores = exploded.withColumn(
            "model", get(lit(list(self.languages)), "pos")
        )
        medians = model_scores.groupBy("model").agg(
            expr("percentile_approx(col, 0.5) FILTER (WHERE lang = model)"),
            expr("percentile_approx(col, 0.5) FILTER (WHERE lang != model)"),
        )
        unigram_bits = dict(zip(self.languages, self.limits, strict=True))
        return {
            name: (own + max(other or 0, unigram_bits[name])) / 2
            for name, own, other in medians.collect()
            if own
        }


def identify_out_of_fold(documents: DataFrame) -> DataFrame:
    """Train on the documents' ``lang`` labels and run :meth:`~LanguageIdentifier.identify` out of fold on every row.

    A model would memorize mislabelled or foreign texts in its training data. To avoid this leakage, texts are split
    into two folds, with duplicates in the same fold, and each fold is scored by models trained on the other. Languages
    with very few documents are trained on all of them.
    """
    lang_counts = (
        documents.groupBy("lang")
        .count()
        .filter(f"lang IS NOT NULL AND count >= {_MIN_SPLIT_DOCUMENTS}")
    )
    top_languages = lang_counts.orderBy(desc("count"), "lang").take(
        _MAX_SPLIT_LANGUAGES
    )
    is_split = col("lang").isin([row.lang for row in top_languages])
    first_fold, second_fold = (
        LanguageIdentifier.fit(documents.filter(~(in_fold & is_split))).identify(
            documents.filter(in_fold)
        )
        for in_fold in (xxhash64("text") < 0, xxhash64("text") >= 0)
    )
    return first_fold.union(second_fold)


class _TextScorer:
    """Scores texts against multiple models, caching n-gram code lengths within each task."""

    _MAX_REMEMBERED = 1 << 22

    def __init__(self, models: tuple[CharacterModel, ...]) -> None:
        self._models = models
        self._symbols = CharacterTable(_char_to_symbol)
        self._grams = np.empty(0, np.uint64)
        self._bits = np.empty((len(models), 0), np.float32)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol as a (texts, models) matrix, and each text's symbol count (at least 1)."""
        ngrams, offsets = _ngrams(Texts.of(column), self._symbols)
        encoded = pa.array(ngrams).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.maximum(np.diff(offsets), 1)
        totals = [
            sums(bits.take(indices), offsets)
            for bits in self._code_lengths(encoded.dictionary.to_numpy())
        ]
        return (
            np.reshape(totals, (len(self._models), len(lengths))).T / lengths[:, None],
            lengths,
        )

    def _code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        if self._bits.size > self._MAX_REMEMBERED:
            self._grams, self._bits = self._grams[:0], self._bits[:, :0]
        uncached = np.sort(ngrams[find_sorted(self._grams, ngrams) < 0])
        bits = np.reshape(
            [model.bits(uncached) for model in self._models],
            (len(self._models), len(uncached)),
        )
        positions = np.searchsorted(self._grams, uncached)
        self._grams, self._bits = np.insert(
            self._grams, positions, uncached
        ), np.insert(self._bits, positions, bits, axis=1)
        return self._bits.take(np.searchsorted(self._grams, ngrams), axis=1)


def _char_to_symbol(character: str) -> int:
    """Map a letter or combining mark to its lowercase code point, and anything else to a space.

    Code points beyond 16 bits are mapped into the surrogate range, where they may collide.
    """
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point < 1 << _BITS else 0xD800 + code_point % 0x800


def _ngram_suffix(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _BITS * n_symbols) - 1)


def _ngrams(texts: Texts, table: CharacterTable) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, with per-text offsets. Each text's initial context is a space."""
    code_points, offsets = texts.code_points()
    symbols = table[code_points].astype(np.uint16)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    lengths = sums(keep_mask, offsets)
    reversed_symbols = np.concatenate(
        [symbols[keep_mask][::-1], np.zeros(_ORDER, "<u2")]
    )
    ngrams = np.ndarray(lengths.sum(), "<u8", reversed_symbols, strides=(2,))[
        ::-1
    ].copy()
    offsets = lengths_to_offsets(lengths)
    for n_symbols in range(1, _ORDER):
        positions = offsets[:-1][lengths >= n_symbols] + n_symbols - 1
        ngrams[positions] = _ngram_suffix(ngrams[positions], n_symbols) | np.uint64(
            _SPACE << _BITS * n_symbols
        )
    return ngrams, offsets


def _ngram_counts(rows: DataFrame, max_ngrams: int) -> pa.Table:
    """Return ``lang, gram, n, n_not_held`` for the n-grams with the highest relative frequency in their language."""

    def emit_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        symbols = CharacterTable(_char_to_symbol)
        for batch in batches:
            for group in (
                pa.Table.from_batches([batch])
                .group_by(["lang", "is_held"])
                .aggregate([])
                .to_pylist()
            ):
                mask = pc.and_(
                    pc.equal(batch["lang"], group["lang"]),
                    pc.equal(batch["is_held"], group["is_held"]),
                )
                for chunk in iter_chunks([batch.filter(mask)]):
                    yield (group["lang"], group["is_held"]), _ngrams(
                        Texts.of(chunk["text"]), symbols
                    )[0]

    with steps(rows.sparkSession, "language-counts") as store:
        partial_counts = compute_partial_counts(
            rows, emit_ngrams, "lang string, is_held boolean, gram bigint, n bigint"
        )
        agg_exprs = expr("sum(n) AS n"), expr("sum(if(is_held, 0, n)) AS n_not_held")
        counts = store(partial_counts.groupBy("lang", "gram").agg(*agg_exprs))
        with_totals = counts.join(
            counts.groupBy("lang").agg(F.sum("n").alias("n_symbols")), "lang"
        )
        frequencies = with_totals.withColumn("share", expr("n / n_symbols"))
        return (
            approx_top_rows(frequencies, "share", max_ngrams)
            .select(counts.columns)
            .toArrow()
        )
