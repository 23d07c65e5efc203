"""Byte-level BPE using a SentencePiece model built directly from a ranked vocabulary.

SentencePiece merges characters in descending score order. With each byte mapped to one character, the negated rank as
the score and no normalisation, it reproduces the rank file's merges exactly, and each piece's id equals its rank.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import binary_column, binary_values, list_column, list_values
from shelfcast.llm.texts import Kernel, annotate

# Pre-tokenisation pattern of the public 50k byte-level vocabularies. Tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Byte b maps to the character U+0100 + b. SentencePiece treats none of these specially.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {0x100 + byte: byte for byte in range(256)}

# Limits of the per-task token id cache: approximate number of entries, and pre-token length in bytes.
_MAX_REMEMBERED = 500_000
_MAX_REMEMBERED_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece ``model`` whose ids run from 0 to ``n_tokens - 1``, and its split ``pattern``."""

    model: bytes
    n_tokens: int
    pattern: str

    @classmethod
    def from_tokens(
        cls, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Build the model from distinct tokens in rank order. All 256 single-byte tokens must be present."""
        if (
            len(set(tokens)) != len(tokens)
            or sum(len(token) == 1 for token in tokens) != 256
        ):
            raise ValueError(
                "A byte-level vocabulary needs distinct tokens, and one for each of the 256 bytes"
            )
        return cls(_serialise(tokens), len(tokens), pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line; by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = [line.split() for line in file.read_bytes().splitlines() if line]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens_by_rank.keys() != set(range(len(lines))):
            raise ValueError(
                f"The ranks in {file} must run from 0 without gaps or repeats"
            )
        return cls.from_tokens(
            [tokens_by_rank[rank] for rank in range(len(lines))], pattern
        )


def encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    packed_as: str | None = None,
    decode_again: bool = False,
) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens`` for each row's full ``text``, without special tokens.

    A null or empty text has no tokens, and invalid UTF-8 is read as U+FFFD. Rows are never merged or shuffled.

    Args:
        packed_as: A NumPy dtype such as ``"<u2"``. If set, ids are packed into one binary value instead of a list.
        decode_again: Also add ``decoded``, the bytes that the ids decode to, to verify the round trip in one pass.
    """
    if packed_as and np.iinfo(packed_as).max < tokenizer.n_tokens - 1:
        raise ValueError(f"{tokenizer.n_tokens} token ids do not fit into {packed_as}")
    schema = (
        f"token_ids {'binary' if packed_as else 'array<int>'}, n_tokens bigint"
        + ", decoded binary" * decode_again
    )

    def make_kernel() -> Kernel:
        encoder = _Encoder(tokenizer)
        token_bytes = _token_bytes(tokenizer) if decode_again else None

        def encode(texts: pa.Array) -> dict:
            ids, offsets = encoder.encode(texts.to_pylist())
            column = (
                binary_column(ids.astype(packed_as), offsets)
                if packed_as
                else list_column(ids, offsets)
            )
            decoded = (
                {"decoded": _decode(token_bytes, ids, offsets)} if decode_again else {}
            )
            return {"token_ids": column, "n_tokens": np.diff(offsets), **decoded}

        return encode

    return annotate(
        documents, make_valid_utf8(coalesce("text", lit(""))), schema, make_kernel
    )


def decode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` list to bytes, adding or replacing the ``decoded`` column.

    Null lists are treated as empty. Null and out-of-vocabulary ids, such as separators, are skipped.
    """

    def make_kernel() -> Kernel:
        token_bytes = _token_bytes(tokenizer)
        return lambda id_lists: {
            "decoded": _decode(token_bytes, *list_values(id_lists))
        }

    return annotate(documents, col("token_ids"), "decoded binary", make_kernel)


class _Encoder:
    """Encodes batches of texts, calling SentencePiece once per batch and only for uncached pre-tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = SentencePieceProcessor(model_proto=tokenizer.model)
        self._split = regex.compile(tokenizer.pattern).findall
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        pre_token_lists = pa.array(
            [self._split(text, concurrent=False) for text in texts],
            pa.large_list(pa.large_binary()),
        )
        pre_tokens = pre_token_lists.values.dictionary_encode()
        packed = self._packed_ids(
            pre_tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = binary_values(
            pa.array(packed, pa.large_binary()).take(pre_tokens.indices), np.int32
        )
        return ids, offsets[pre_token_lists.offsets.to_numpy()]

    def _packed_ids(self, pre_tokens: list[bytes]) -> list[bytes]:
        if len(self._remembered) >= _MAX_REMEMBERED:
            self._remembered.clear()
        packed = list(map(self._remembered.get, pre_tokens))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        encoded = self._model.encode(
            [_bytes_to_chars(pre_tokens[i]) for i in cache_misses], num_threads=1
        )
        for i, ids in zip(cache_misses, encoded, strict=True):
            packed[i] = array("i", ids).tobytes()
            if len(pre_tokens[i]) <= _MAX_REMEMBERED_LENGTH:
                self._remembered[pre_tokens[i]] = packed[i]
        return packed


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup table from the model's pieces, with a trailing empty entry for unknown ids."""
    pieces = SentencePieceProcessor(model_proto=tokenizer.model).id_to_piece(
        list(range(tokenizer.n_tokens))
    )
    return pa.array(
        [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in [*pieces, ""]],
        pa.large_binary(),
    )


def _decode(token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
        np.int32
    )
    data, token_offsets = binary_values(token_bytes.take(lookup_ids), np.uint8)
    return binary_column(data, token_offsets[offsets])


def _serialise(tokens: Sequence[bytes]) -> bytes:
    """Serialise tokens as a SentencePiece ``ModelProto``. The literals are its field numbers and enum values."""
    pieces = [
        _field(1, _bytes_to_chars(token).encode()) + _field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    unknown_piece = _field(1, b"<unk>") + _field(3, 2)
    bpe_model_type = _field(3, 2)
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normalizer_spec = (
        _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    )
    vocabulary = b"".join(_field(1, piece) for piece in [*pieces, unknown_piece])
    return vocabulary + _field(2, bpe_model_type) + _field(3, normalizer_spec)


def _field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return _varint(field_number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _varint(field_number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _varint(value >> 7)
    )
