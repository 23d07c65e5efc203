"""End-to-end tests for the corpus CLI commands, from Parquet input to written output."""

from __future__ import annotations

from random import Random

import pytest

from shelfcast.llm.cli import main
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import make_documents, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temp directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that reads columns from a Parquet table in the test's temp directory as sorted rows."""
    return lambda name, *columns: collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{name}"), *columns
    )


def test_fitted_models_tag_unseen_documents(spark, tmp_path, run, read):
    # The insult is synthetic.
    rng, languages = Random(16), ("aa", "aa", "dd")
    rows = [
        (
            i,
            generate_text(rng, 90, languages[i % 3]) + " kalt" * (i % 2),
            languages[i % 3],
        )
        for i in range(126)
    ]
    make_documents(spark, rows[6:]).write.parquet(f"{tmp_path}/known")
    make_documents(spark, [row[:2] for row in rows[:6]]).write.parquet(
        f"{tmp_path}/new"
    )
    spark.range(126).selectExpr("id AS doc_id", "int(id % 2) AS toxic").write.parquet(
        f"{tmp_path}/labels"
    )
    for task, extra_args in (
        ("languages", ""),
        ("quality", ""),
        ("toxicity", "--labels @labels --max-examples 100"),
    ):
        run(f"fit-{task} --documents @known --model @{task}-model {extra_args}")
        run(f"tag-{task} --documents @new --model @{task}-model --output @{task}")
    assert read("languages", "doc_id", "lang_pred") == [
        (doc_id, language) for doc_id, _, language in rows[:6]
    ]
    assert read("quality", "doc_id", "reference_lang") == [
        (doc_id, language) for doc_id, _, language in rows[:6]
    ]
    assert [score >= 0.7 for _, score in read("toxicity", "doc_id", "score")] == [
        False,
        True,
    ] * 3


def test_pipeline_from_raw_documents_to_token_counts(spark, tmp_path, run, read):
    text = generate_text(Random(17), 40)
    rows = [(1, text), (2, text.upper()), (3, f"{text[:30]}!")]
    make_documents(spark, [(*row, None, "web") for row in rows]).write.parquet(
        f"{tmp_path}/raw"
    )
    run("deduplicate --documents @raw --output @unique")
    run("cut-repeats --documents @unique --window 30 --output @cut")
    run('mix --documents @cut --weights {"web":1} --total 2 --output @mixed')
    run("encode --documents @mixed --output @tokens")
    run("count-tokens --tokens @tokens --output @counts")
    assert read("mixed", "doc_id", "text") == [(1, text)] * 2 + [(3, "!")] * 2
    counts = [n for (n,) in read("counts", "n_tokens")]
    assert counts[:2] == [1, 1] and counts[2] == counts[3] >= 40


def test_extracts_page_text_and_searches_saved_index(spark, tmp_path, run, read):
    page = (1, "https://a.example/", "<nav>Home</nav><p>Fish &amp; chips</p>")
    make_df(spark, "page_id bigint, url string, html string", [page]).write.parquet(
        f"{tmp_path}/pages"
    )
    vectors = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])]
    make_df(spark, "vec_id bigint, embedding array<float>", vectors).write.parquet(
        f"{tmp_path}/vectors"
    )
    run("extract --pages @pages --output @texts")
    run("build-index --embeddings @vectors --index @index")
    run("search --queries @vectors --index @index --k 1 --output @nearest")
    assert read("texts", "text") == [("Fish & chips",)]
    assert read("nearest", "query_id", "vec_id") == [(1, 2), (2, 3), (3, 2)]
