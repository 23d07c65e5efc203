"""Tests for held-out language ID and toxicity accuracy, and for the quality rules against a Python reference."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from shelfcast.llm.language import CharacterModel, LanguageIdentifier
from shelfcast.llm.quality import jensen_shannon, evaluate_quality, fit_profiles
from shelfcast.llm.queries import (
    language_predictions,
    quality_verdicts,
    toxicity_scores,
)
from shelfcast.llm.toxicity import FtrlSettings, ToxicityModel, _sample_labels
from tests.helpers import data_folder, make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def join_query_with_input(spark, query, table_name):
    """Run a query on 1,000 generated documents and join the result to an input table on ``doc_id``."""
    data_dir = data_folder("sf0.01")
    return (
        query(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/{table_name}.parquet"), "doc_id")
        .toPandas()
    )


def test_kneser_ney_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    symbols = [ord(character) for character in generate_text(Random(6), 300)]
    ngrams = [
        a << 48 | b << 32 | c << 16 | d
        for a, b, c, d in zip(symbols, symbols[1:], symbols[2:], symbols[3:])
    ]
    model = CharacterModel.of(
        *np.unique(np.array(ngrams, np.uint64), return_counts=True)
    )
    for context in (ngrams[0] >> 16, ngrams[9] >> 16 & 0xFFFF, 0x111122223333):
        assert np.exp2(
            -model.bits(np.arange(1 << 16, dtype=np.uint64) | context << 16)
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_ngrams", [2_000_000, 400])
def test_identifies_known_languages_and_rejects_unknown(spark, max_ngrams):
    rng, known_langs = Random(7), ["aa", "bb", "cc"]
    train = [
        (i, generate_text(rng, 60, known_langs[i % 3]), known_langs[i % 3])
        for i in range(240)
    ]
    train += [
        (None, None, "zz"),
        (1, "123 ...", "zz"),
        (2, generate_text(rng, 60, "dd"), None),
        train[0],
    ]
    identifier = LanguageIdentifier.fit(make_documents(spark, train), max_ngrams)
    cases = [
        (generate_text(rng, n_words, language), language, False)
        for language in known_langs
        for n_words in (5, 100_000)
    ]
    cases += [
        (generate_text(rng, 30, "bb").upper().replace(" ", "!! "), "bb", False)
    ] * 2
    cases += [(text, "und", True) for text in (None, "", " \n", "12 + 3 😀 \u0301")]
    unknown_texts = [
        generate_text(rng, 40, "dd"),
        "The quick brown fox jumps over the lazy dog by the wharf. " * 3,
    ]
    rows = list(enumerate([text for text, *_ in cases] + unknown_texts))
    predictions = (
        identifier.identify(with_clashing_columns(make_documents(spark, rows), "score"))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, row.lang_pred, row.rejected) for row in predictions[:-2]
    ] == cases
    assert all(
        row.rejected and row.lang_pred in known_langs for row in predictions[-2:]
    )
    assert all(
        0 <= row.score <= 1 and (row.score < 0.5) == row.rejected for row in predictions
    )


def test_language_ties_break_alphabetically_and_untrained_model_returns_und(spark):
    text = generate_text(Random(8), 50)
    documents = make_documents(spark, [(1, text, "y"), (2, text, "x")])
    assert (
        collect_sorted_rows(
            LanguageIdentifier.fit(documents).identify(documents),
            "lang_pred",
            "rejected",
        )
        == [("x", False)] * 2
    )
    untrained = LanguageIdentifier.fit(documents.limit(0))
    assert (
        collect_sorted_rows(untrained.identify(documents), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert untrained.identify(documents.limit(0)).collect() == []


def test_language_accuracy_on_held_out_data(spark):
    rows = join_query_with_input(spark, language_predictions, "documents").query(
        "held_out"
    )
    assert (
        200 < len(rows) < 300
        and (rows.lang == rows.lang_pred).mean() >= 0.99
        and not rows.rejected.any()
    )


@pytest.mark.parametrize(
    "settings", [FtrlSettings(), FtrlSettings(max_examples=500, shard_examples=200)]
)
def test_learns_toxic_unigrams_bigrams_and_skip_grams(spark, settings):
    # These insults are synthetic. Only the first is a word that never appears in non-toxic texts.
    insults = ["Zorp!", "blim blam", "grok {} snarf"]
    rng = Random(9)

    def make_text(doc_id: int) -> str:
        benign_phrase = rng.choice(["blam blim", "snarf grok"])
        phrase = (
            insults[doc_id % 3].format(generate_text(rng, 1))
            if doc_id % 4 == 0
            else benign_phrase
        )
        return f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}"

    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
        (700, 0),
    ]
    train = make_documents(
        spark, [*((i, make_text(i)) for i in range(600)), (700, None), (None, "Zorp")]
    )
    model = ToxicityModel.fit(
        with_clashing_columns(train, "toxic", "lot"),
        make_df(spark, LABELS_SCHEMA, labels),
        settings,
    )
    assert 3 <= len(model.weights) <= 30
    rows = [(i, make_text(i)) for i in range(100)] + [
        (100, generate_text(rng, 20) * 9000 + " zorp")
    ]
    rows += [(101, text) for text in EDGE_CASE_TEXTS]
    scores = collect_sorted_rows(
        model.score(with_clashing_columns(make_documents(spark, rows), "score")),
        "doc_id",
        "score",
    )
    assert [(doc_id, score >= 0.7) for doc_id, score in scores] == [
        (doc_id, doc_id % 4 == 0) for doc_id, _ in rows
    ]


@pytest.mark.parametrize("count", [1, 300, 9000])
def test_sample_selects_distinct_ids_with_smallest_hashes(spark, count):
    labels = spark.range(50_000).selectExpr(
        "id % 5000 AS doc_id", "int(id % 2) AS toxic"
    )
    expected = (
        labels.selectExpr("doc_id", "toxic = 1")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(count)
    )
    assert _sample_labels(labels, count).collect() == expected.collect()


def test_toxicity_training_ignores_duplicate_rows_and_texts(spark):
    # The insult is synthetic.
    rng = Random(14)
    rows = [(i, generate_text(rng, 30) + " zorp" * (i % 4 == 0)) for i in range(200)]
    labels = spark.range(400).selectExpr(
        "id AS doc_id", "int(id % 4 = 0 OR id >= 200) AS toxic"
    )
    baseline = ToxicityModel.fit(make_documents(spark, rows), labels)
    dup_rows_model = ToxicityModel.fit(
        make_documents(spark, rows + [rows[0]] * 200), labels
    )
    dup_texts_model = ToxicityModel.fit(
        make_documents(spark, rows + [(i, rows[0][1]) for i in range(200, 400)]), labels
    )
    assert (list(dup_rows_model.weights), dup_rows_model.bias) == (
        list(baseline.weights),
        baseline.bias,
    )
    assert (
        list(dup_texts_model.features)
        == list(dup_rows_model.features)
        == list(baseline.features)
        != []
    )


def test_untrained_toxicity_model_scores_one_half(spark):
    model = ToxicityModel.fit(
        make_documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        model.score(make_documents(spark, [(1, "any text")])), "score"
    ) == [(0.5,)]


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark):
    rows = join_query_with_input(spark, toxicity_scores, "labels").query("held_out")
    assert (
        rows.predicted[rows.toxic == 1].mean() >= 0.7
        and rows.predicted[rows.toxic == 0].mean() <= 0.01
    )


def expected_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_python_reference(spark):
    rng = Random(10)
    noise = [
        "".join(rng.choices(["a", "A", "é#", "<>", " ", "\n", "\r\n", "\t"], k=n))
        for n in range(300)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *noise,
                "a b c",
                "a b c",
                "x x x x",
                generate_text(rng, 100_000),
            ]
        )
    )
    rows += [(None, "a")] * 2
    actual = evaluate_quality(
        with_clashing_columns(make_documents(spark, rows), "n_words"), []
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert sort_rows(actual.select(columns).collect()) == sort_rows(
        (doc_id, *expected_base_counts(text)) for doc_id, text in rows
    )


def test_quality_filter_rejects_divergent_texts_and_keeps_short_clean_texts(spark):
    rng = Random(11)
    clean_rows = [
        (i, generate_text(rng, 55 + i, language), language)
        for i in range(100)
        for language in ("aa", "dd")
    ]
    profiles = fit_profiles(
        make_documents(spark, [*clean_rows, (1, None, "zz"), (2, "no label", None)]),
        n_common_words=8,
    )
    assert sorted(profile.language for profile in profiles) == ["aa", "dd"]
    words = generate_text(rng, 600).split()
    divergent_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 2),
    ]
    rows = [(doc_id, text, "wrong") for doc_id, text, _ in clean_rows] + [
        (-1, text) for text in [*divergent_texts, " ".join(words[:49]), None]
    ]
    actual = evaluate_quality(make_documents(spark, rows), profiles).collect()
    assert [row.kept for row in actual] == [doc_id >= 0 for doc_id, *_ in rows]
    assert [row.reference_lang for row in actual if row.kept] == [
        language for *_, language in clean_rows
    ]
    assert [row.base_failed for row in actual[-5:]] == [False, False, False, True, True]
    assert (
        fit_profiles(make_documents(spark, []))
        == evaluate_quality(make_documents(spark, []), profiles).collect()
        == []
    )


def test_jensen_shannon_matches_hand_computed_values():
    counts = np.array([[4, 0], [0, 7], [1, 1]])
    assert jensen_shannon(counts, np.array([1.0, 0.0])) == pytest.approx(
        [0, 1, 1.5 - 0.75 * np.log2(3)]
    )


def test_quality_verdicts_match_labels(spark):
    rows = join_query_with_input(spark, quality_verdicts, "labels").query(
        "n_words >= 50"
    )
    assert (rows.kept == (rows.quality == 1)).mean() >= 0.99
