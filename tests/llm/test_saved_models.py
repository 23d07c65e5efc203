"""Test that models produce identical results after a save/load round trip."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shelfcast.llm.language import LanguageIdentifier
from shelfcast.llm.multi_index import MultiIndex
from shelfcast.llm.quality import (
    evaluate_quality,
    fit_profiles,
    load_profiles,
    save_profiles,
)
from shelfcast.llm.toxicity import ToxicityModel
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text


@pytest.fixture
def documents(spark):
    rng = Random(15)
    rows = [
        (generate_text(rng, 70, language), language) for language in ("aa", "dd") * 20
    ]
    return make_documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate([*rows, *zip(EDGE_CASE_TEXTS)])],
    )


def test_language_identifier_round_trip(spark, documents, tmp_path):
    fitted = LanguageIdentifier.fit(documents)
    fitted.save(spark, f"{tmp_path}/model")
    loaded = LanguageIdentifier.load(spark, f"{tmp_path}/model")
    assert loaded.languages == ("aa", "dd")
    assert loaded.identify(documents).collect() == fitted.identify(documents).collect()


def test_quality_profiles_round_trip(spark, documents, tmp_path):
    fitted = fit_profiles(documents)
    save_profiles(spark, f"{tmp_path}/model", fitted)
    loaded = load_profiles(spark, f"{tmp_path}/model")
    assert (
        evaluate_quality(documents, loaded).collect()
        == evaluate_quality(documents, fitted).collect()
    )


@pytest.mark.parametrize("shape", [(100, 5), (3, 1), (0, 0)])
def test_multi_index_round_trip(spark, tmp_path, shape):
    vectors = np.random.default_rng(3).normal(size=shape).tolist()
    original = MultiIndex.build(
        make_df(spark, "vec_id bigint, embedding array<double>", enumerate(vectors))
    )
    original.save(f"{tmp_path}/index")
    loaded = MultiIndex.load(spark, f"{tmp_path}/index")
    assert all(
        map(np.array_equal, vars(loaded.cells).values(), vars(original.cells).values())
    )
    assert collect_sorted_rows(loaded.entries) == collect_sorted_rows(original.entries)


def test_empty_models_round_trip(spark, tmp_path):
    LanguageIdentifier((), (), np.empty(0)).save(spark, f"{tmp_path}/languages")
    save_profiles(spark, f"{tmp_path}/profiles", [])
    assert LanguageIdentifier.load(spark, f"{tmp_path}/languages").languages == ()
    assert load_profiles(spark, f"{tmp_path}/profiles") == []


def test_saved_model_preserves_64_bit_values_and_rejects_overwrite_and_wrong_loader(
    spark, tmp_path
):
    model = ToxicityModel(
        np.array([5, 2**64 - 1], np.uint64), np.array([0.5, 2.0]), -3.0
    )
    path = f"{tmp_path}/model"
    model.save(spark, path)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)
    with pytest.raises(ValueError, match="another kind of table"):
        load_profiles(spark, path)
    loaded = ToxicityModel.load(spark, path)
    assert (loaded.features.tolist(), loaded.weights.tolist(), loaded.bias) == (
        [5, 2**64 - 1],
        [0.5, 2.0],
        -3.0,
    )
