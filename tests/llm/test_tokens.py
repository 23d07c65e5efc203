"""Test BPE parity with tiktoken, encode/decode round trips, and token counts read from token files."""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken

from shelfcast.llm.bpe import (
    DEFAULT_VOCABULARY,
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from shelfcast.llm.queries import bpe_round_trip
from shelfcast.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_rank_file()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def texts() -> list[str | None]:
    rng = Random(5)
    random_texts = [
        "".join(rng.choices("ab '\n\t.1é▁中😀\x85\x1f\xa0\ufeff\u0301slt", k=200))
        for _ in range(100)
    ]
    bpe_edge_cases = [
        "<|endoftext|> <unk> <s>",
        "it's  I'LL   \n\n x ",
        " " * 500,
        "=" * 3001,
        "a" * 70_000,
        "12345678901",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *bpe_edge_cases,
        *random_texts,
        generate_text(rng, 100_000, "cc"),
    ]


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, tokenizer, expected_ids
):
    rows = [*enumerate(texts()), (3, "x"), (None, "x")]
    documents = with_clashing_columns(
        make_documents(spark, rows), "token_ids", "decoded"
    )
    result = decode_documents(encode_documents(documents, tokenizer), tokenizer)
    expected = [
        (doc_id, ids, len(ids), (text or "").encode())
        for doc_id, text in rows
        for ids in [expected_ids(text)]
    ]
    assert sort_rows(
        result.select("doc_id", "token_ids", "n_tokens", "decoded").collect()
    ) == sort_rows(expected)


def test_decode_skips_unknown_and_null_ids(spark, tokenizer):
    encoded = make_df(
        spark,
        "no int, token_ids array<int>",
        [(1, [64, 50256, None, -1, 65]), (2, None), (3, [])],
    )
    assert collect_sorted_rows(
        decode_documents(encoded, tokenizer), "no", "decoded"
    ) == [(1, b"ab"), (2, b""), (3, b"")]
    assert encode_documents(make_documents(spark, []), tokenizer).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.from_tokens([b"a", b"b", b"ab"])


def test_bpe_round_trip_hashes_token_ids_and_decoded_bytes(
    spark, generated_data, expected_ids
):
    documents = collect_sorted_rows(
        spark.read.parquet(f"{generated_data}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, text in documents
        for ids in [np.array(expected_ids(text), "<u4")]
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, generated_data)) == expected


@pytest.mark.parametrize("block_tokens", [1, 7, 10_000])
def test_count_tokens_handles_documents_spanning_blocks(spark, tmp_path, block_tokens):
    token_format = TokenFormat("<u4", 257)
    lengths = [0, 3, 0, 0, 6, 700, 1, 13, 0]
    # Two adjacent IDs contain the separator's byte pattern, misaligned by one byte.
    ids = [
        token
        for length in lengths
        for token in [*([1 << 24, 1] * length)[:length], token_format.separator]
    ]
    (tmp_path / "ended %20.bin").write_bytes(np.array(ids, token_format.kind).tobytes())
    (tmp_path / "open.bin").write_bytes(
        np.array([5, token_format.separator, *[5] * 20], token_format.kind).tobytes()
        + b"\x01"
    )
    (tmp_path / "unbroken.bin").write_bytes(
        np.array([5] * 9, token_format.kind).tobytes()
    )
    (tmp_path / "void.bin").touch()
    offsets = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
    expected = [
        (doc_no, offsets[doc_no], length, True) for doc_no, length in enumerate(lengths)
    ]
    expected += [(0, 0, 1, True), (1, 2, 20, False), (0, 0, 9, False)]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            count_tokens(spark, str(tmp_path), token_format, block_tokens)
        )
    ] == expected


def test_token_files_preserve_document_lengths(
    spark, tmp_path, tokenizer, expected_ids
):
    rows = [*enumerate(texts()[:-1]), (0, None)]
    encoded = encode_documents(
        with_clashing_columns(make_documents(spark, rows)), tokenizer, packed_as="<u2"
    )
    write_token_files(encoded.coalesce(1), f"{tmp_path}/tokens")
    (part_file,) = (tmp_path / "tokens").glob("part-*")
    assert np.fromfile(part_file, "<u2").tolist() == [
        token for _, text in rows for token in [*expected_ids(text), 50256]
    ]
    counts = collect_sorted_rows(
        count_tokens(spark, f"{tmp_path}/tokens", block_tokens=1000),
        "doc_no",
        "n_tokens",
    )
    assert counts == list(enumerate(len(expected_ids(text)) for _, text in rows))


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path)).collect() == []
