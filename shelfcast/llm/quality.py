"""Text quality rules based on repetition counts and distance from per-language reference distributions.

Prose in a given language has stable frequencies of character classes and common words. Keyword lists, all-caps text
and symbol noise do not. Both histograms are compared with a reference by Jensen-Shannon distance, from 0 to 1.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, make_valid_utf8, row_number

from shelfcast.llm.arrays import (
    HashSet,
    hash_spans,
    mix_hash64,
    segment_ids,
    concat_ranges,
    sums,
)
from shelfcast.llm.counting import compute_partial_counts
from shelfcast.llm.model_tables import read_model, write_model
from shelfcast.llm.tables import steps
from shelfcast.llm.texts import (
    CharacterTable,
    Kernel,
    Texts,
    Words,
    annotate,
    histograms,
    iter_chunks,
)

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "prose mark", "other")
SYMBOLS = b"#*$%&|<>"

# Punctuation found in ordinary prose.
_PROSE_PUNCTUATION = ".,;:'\"()-‘’“”«»–—、。，"

_PROFILE_SCHEMA = "lang string, class_shares array<double>, common_words array<bigint>, word_shares array<double>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to be kept.

    Attributes:
        min_words: Minimum word count. Shorter texts fail, and their distances are not reported.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        max_character_distance: Maximum distance of a long text's character class distribution from the reference.
        max_word_distance: Maximum distance of a long text's common word distribution from the reference.
        noise_allowance: Tolerance for sampling noise in short texts. The squared distance thresholds increase by this
            multiple of the expected divergence for a sample of the text's length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.22
    noise_allowance: float = 1.5


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions of character classes and of common words (sorted hashes, then a bin for the rest)."""

    language: str | None
    class_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


def fit_profiles(
    documents: DataFrame, n_common_words: int = 16, max_languages: int = 500
) -> list[LanguageProfile]:
    """Fit a reference profile per ``lang`` on the full ``text`` of every document, in descending order of word count.

    Documents with a null language form a profile only if no document has a language. Only the ``max_languages``
    largest languages get a profile.
    """

    def extract_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        class_lookup = CharacterTable(_character_class)
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in iter_chunks(
                    [batch.filter(pc.is_in(batch["lang"], pa.array([language])))]
                ):
                    texts = Texts.of(chunk["text"])
                    code_points, offsets = texts.code_points()
                    yield (language.as_py(), False), np.delete(
                        class_lookup[code_points], offsets[1:] - 1
                    )
                    yield (language.as_py(), True), texts.words().hashes

    rows = documents.select("lang", make_valid_utf8("text").alias("text"))
    with steps(documents.sparkSession, "language-profiles") as store:
        partial_counts = compute_partial_counts(
            rows, extract_features, "lang string, is_word boolean, key bigint, n bigint"
        )
        counts = store(
            partial_counts.groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n"))
        )
        word_totals = (
            counts.filter("is_word").groupBy("lang").agg(F.sum("n").alias("n"))
        )
        n_words = dict(
            word_totals.orderBy(desc("n"), "lang").limit(max_languages).collect()
        )
        languages = [language for language in n_words if language is not None]
        rank = row_number().over(
            Window.partitionBy("lang", "is_word").orderBy(desc("n"), "key")
        )
        ranked = counts.filter(
            col("lang").isin(languages) if languages else isnull("lang")
        ).withColumn("rank", rank)
        top_features = ranked.filter(
            col("rank") <= max(n_common_words, len(CHARACTER_CLASSES))
        ).collect()

    def build_profile(language: str | None) -> LanguageProfile:
        features = [row for row in top_features if row.lang == language]
        count_by_class = {row.key: row.n for row in features if not row.is_word}
        class_hist = np.array(
            [
                count_by_class.get(class_id, 0)
                for class_id in range(len(CHARACTER_CLASSES))
            ]
        )
        top_words = sorted(
            (row.key % 2**64, row.n)
            for row in features
            if row.is_word and row.rank <= n_common_words
        )
        hashes, frequencies = zip(*top_words, strict=True)
        word_hist = np.array([*frequencies, n_words[language] - sum(frequencies)])
        return LanguageProfile(
            language,
            class_hist / class_hist.sum(),
            np.array(hashes, np.uint64),
            word_hist / word_hist.sum(),
        )

    return [build_profile(language) for language in languages or n_words]


def save_profiles(
    spark: SparkSession, path: str, profiles: list[LanguageProfile]
) -> None:
    """Write the profiles to a new directory, so that a trusted corpus can serve as the reference for others."""
    write_model(spark, path, _PROFILE_SCHEMA, map(astuple, profiles))


def load_profiles(spark: SparkSession, path: str) -> list[LanguageProfile]:
    """Load the profiles written by :func:`save_profiles`."""
    return [LanguageProfile(*row) for row in read_model(spark, path, _PROFILE_SCHEMA)]


def evaluate_quality(
    documents: DataFrame,
    profiles: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics on each row's full ``text``, adding or replacing these columns:

    - ``n_words, word_chars, n_symbols``: counts of words, code points in words, and characters in :data:`SYMBOLS`.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by word trigrams that occur more than once.
    - ``base_failed``: the text has too few words, or too many repeated ones.
    - ``reference_lang, character_distance, word_distance``: the nearest profile (the first on ties) and the distances
      from it. The row's own ``lang`` is not trusted. All three are null if the text is too short or no profile exists.
    - ``kept``: the text passes the base rules and both distances are within their thresholds.

    Null text is treated as empty, so it fails. Words and lines are compared by 64-bit hash. Rows are not deduplicated.
    """

    def make_kernel() -> Kernel:
        class_lookup = CharacterTable(_character_class)

        def evaluate_batch(column: pa.Array) -> dict:
            texts = Texts.of(column)
            words = texts.words()
            base_counts = _base_counts(texts, words)
            too_short = words.counts < rules.min_words
            failed = too_short | (
                100 * base_counts["n_repeat_words"]
                > rules.max_repeat_percent * words.counts
            )
            if not profiles:
                nulls = dict.fromkeys(
                    ("reference_lang", "character_distance", "word_distance"),
                    pa.nulls(len(texts)),
                )
                return {**base_counts, **nulls, "base_failed": failed, "kept": ~failed}
            code_points, offsets = texts.code_points()
            class_hist = histograms(
                class_lookup[code_points], offsets, len(CHARACTER_CLASSES)
            )
            class_hist[:, CHARACTER_CLASSES.index("space")] -= 1
            divergences = np.array(
                [_divergences(class_hist, words, profile) for profile in profiles]
            )
            nearest = divergences.sum(axis=1).argmin(axis=0)
            class_divergence, word_divergence = divergences[
                nearest, :, np.arange(len(texts))
            ].T
            n_bins = np.array([len(profile.word_shares) for profile in profiles])[
                nearest
            ]
            class_noise = rules.noise_allowance * _expected_divergence(
                len(CHARACTER_CLASSES), class_hist.sum(axis=1)
            )
            word_noise = rules.noise_allowance * _expected_divergence(
                n_bins, words.counts
            )
            within_limits = (
                class_divergence <= rules.max_character_distance**2 + class_noise
            )
            within_limits &= word_divergence <= rules.max_word_distance**2 + word_noise
            languages = np.array([profile.language for profile in profiles], object)
            return {
                **base_counts,
                "base_failed": failed,
                "kept": ~failed & within_limits,
                "reference_lang": pa.array(
                    languages[nearest], pa.string(), mask=too_short
                ),
                "character_distance": pa.array(
                    np.sqrt(class_divergence), mask=too_short
                ),
                "word_distance": pa.array(np.sqrt(word_divergence), mask=too_short),
            }

        return evaluate_batch

    fields = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " base_failed boolean, kept boolean, reference_lang string, character_distance double, word_distance double"
    )
    return annotate(documents, make_valid_utf8("text"), fields, make_kernel)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon divergence (squared distance), in bits, of each ``counts`` row from ``reference``."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.clip(
        _entropy((observed + reference) / 2)
        - (_entropy(observed) + _entropy(reference)) / 2,
        0,
        1,
    )


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -np.sum(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1)), axis=-1
    )


def _expected_divergence(
    n_bins: np.ndarray | int, sample_size: np.ndarray
) -> np.ndarray:
    """Return the expected divergence of a sample from the distribution it was drawn from."""
    return (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))


def _divergences(
    class_hist: np.ndarray, words: Words, profile: LanguageProfile
) -> tuple[np.ndarray, np.ndarray]:
    positions, bins = HashSet(profile.common_words).find(words.hashes)
    word_hist = histograms(
        bins, np.searchsorted(positions, words.offsets), len(profile.word_shares)
    )
    word_hist[:, -1] = words.counts - word_hist[:, :-1].sum(axis=1)
    return jensen_shannon(class_hist, profile.class_shares), jensen_shannon(
        word_hist, profile.word_shares
    )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    class_matches = (
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        category[0] == "L",
        category[0] == "N",
        character.isspace(),
        character in _PROSE_PUNCTUATION,
        True,
    )
    return class_matches.index(True)


def _base_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    in_word = texts.in_word()
    is_symbol = texts.translated(bytes(byte in SYMBOLS for byte in range(256))).data
    return {
        "n_words": words.counts,
        "word_chars": sums(in_word & ((texts.data & 0xC0) != 0x80), texts.offsets),
        "n_symbols": sums(is_symbol, texts.offsets),
        "n_dup_lines": _duplicate_lines(texts, in_word),
        "n_repeat_words": _repeated_words(words),
    }


def _duplicate_lines(texts: Texts, in_word: np.ndarray) -> np.ndarray:
    starts, ends = texts.lines()
    has_word = np.logical_or.reduceat(in_word, starts)
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    _, first_occurrences = np.unique(
        hash_spans(texts.data, starts, ends) + mix_hash64(text_idx), return_index=True
    )
    return np.bincount(np.delete(text_idx, first_occurrences), minlength=len(texts))


def _repeated_words(words: Words) -> np.ndarray:
    trigrams, n_trigrams = words.grams((0, 1, 2))
    keys = trigrams + segment_ids(n_trigrams).view(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = concat_ranges(words.offsets[:-1], n_trigrams)[
        order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(3):
        is_repeated[starts + offset] = True
    return sums(is_repeated, words.offsets)
