"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from __future__ import annotations

from collections import Counter
from random import Random

from corpus_pipeline import STAGES, run
from shelfcast.llm.bpe import Tokenizer, decode_documents
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents, generate_text, with_clashing_columns


def test_pipeline_filters_deduplicates_and_preserves_clean_documents(spark, tmp_path):
    rng, languages = Random(13), ["aa", "bb"]
    clean = [
        (
            doc_id,
            generate_text(rng, 80, languages[doc_id % 2]),
            languages[doc_id % 2],
            f"source {doc_id % 3}",
        )
        for doc_id in range(120)
    ]
    clean += [(150, generate_text(rng, 60_000)), (None, generate_text(rng, 80))]
    unique_text = generate_text(rng, 80)
    rejected = [
        (200, None),
        (201, ""),
        (202, "12 34"),
        (203, generate_text(rng, 80, "dd")),
    ]
    duplicates = [clean[0], (210, clean[6][1].upper()), (211, f"{clean[2][1]} ka")]
    partial_duplicate = (220, f"{unique_text}.{clean[4][1][:200]}", "bb")
    documents = make_documents(
        spark, [*clean, *rejected, *duplicates, partial_duplicate]
    )
    documents = with_clashing_columns(
        documents, "score", "rejected", "size", "kept", "document", "token_ids"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    tokens = run(spark, str(tmp_path), f"{tmp_path}/stages")
    filtered, deduplicated, trimmed, mixed = (
        spark.read.parquet(f"{tmp_path}/stages/{name}") for name, _ in STAGES[:-1]
    )
    assert all(
        stage.dtypes == documents.dtypes
        for stage in (filtered, deduplicated, trimmed, mixed)
    )
    expected_texts = {row[0]: row[1] for row in clean}
    assert Counter(collect_sorted_rows(filtered, "doc_id")) == Counter(
        row[:1] for row in [*clean, *duplicates, partial_duplicate]
    )
    assert collect_sorted_rows(filtered.filter("doc_id = 220"), "lang") == [("aa",)]
    assert Counter(collect_sorted_rows(deduplicated, "doc_id", "text")) == Counter(
        [*expected_texts.items(), partial_duplicate[:2]]
    )
    expected_texts[220] = f"{unique_text}."
    assert set(collect_sorted_rows(trimmed, "doc_id", "text", "n_chars")) == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }
    mixed_rows = collect_sorted_rows(mixed, "doc_id", "text")
    assert (
        set(mixed_rows) <= set(expected_texts.items())
        and max(Counter(mixed_rows).values()) == 2
    )
    decoded = collect_sorted_rows(
        decode_documents(tokens, Tokenizer.from_rank_file()), "doc_id", "decoded"
    )
    assert [(doc_id, text.decode()) for doc_id, text in decoded] == mixed_rows


def test_empty_input_produces_no_tokens(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
