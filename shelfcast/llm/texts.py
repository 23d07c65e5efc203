"""Flat-array representations of text batches, and helpers for applying vectorised functions to a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    GOLDEN,
    binary_values,
    hash_spans,
    mix_hash64,
    segment_ids,
    concat_ranges,
    run_offsets,
    true_runs,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text is processed in chunks of about this many bytes to keep temporary arrays small.
CHUNK_BYTES = 1 << 19

Kernel = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]

_NEWLINE, _SPACE = ord("\n"), ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a batch as 64-bit hashes. The words of text ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def grams(
        self, positions: Sequence[int], keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes and the number of n-grams in each text.

        ``positions`` are relative to the n-gram's first word: (0, 1, 2) gives trigrams and (0, 2) gives skip-grams. With
        ``keep_short``, a text with at least one word but too few for an n-gram produces one n-gram of all its words.
        """
        padding, counts = max(positions), self.counts
        padded = np.zeros(len(self.hashes) + padding * (len(counts) + 1), np.uint64)
        starts = self.offsets[:-1] + padding * np.arange(len(counts))
        padded[concat_ranges(starts, counts)] = self.hashes
        combined = np.zeros(len(padded) - padding, np.uint64)
        for pos in positions:
            combined *= GOLDEN
            combined += padded[pos : len(combined) + pos]
        n_grams = np.maximum(counts - padding, np.minimum(counts, int(keep_short)))
        return (
            mix_hash64(
                combined[concat_ranges(starts, n_grams)]
                + np.uint64(sum(1 << pos for pos in positions))
            ),
            n_grams,
        )


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of a batch. Each text is followed by one newline so that no word or line spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        empty, newline = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        return cls(*binary_values(terminated, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translated(self, table: bytes) -> Texts:
        """Return the texts with each byte mapped through a 256-entry translation table."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def ascii_lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return self.translated(bytes(range(256)).lower())

    def in_word(self) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a word."""
        return (self.data != _SPACE) & (self.data - np.uint8(9) > 4)

    def words(self) -> Words:
        """Split each text on ASCII whitespace and hash the words."""
        starts, ends = true_runs(self.in_word())
        return Words(
            hash_spans(self.data, starts, ends), np.searchsorted(starts, self.offsets)
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all lines, excluding their newlines."""
        ends = np.flatnonzero(self.data == _NEWLINE)
        return np.concatenate([[0], ends[:-1] + 1]), ends

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points, including each text's trailing newline, and per-text offsets. Requires valid UTF-8."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        return code_points, self.offsets - np.searchsorted(continuations, self.offsets)

    def mapped(self, table: CharacterTable) -> Texts:
        """Return the texts with each code point mapped through ``table``. Requires valid UTF-8."""
        code_points, offsets = self.code_points()
        code_points = table[code_points]
        multibyte = np.flatnonzero(code_points > 0x7F)
        continuations = np.repeat(
            multibyte,
            1 + (code_points[multibyte] > 0x7FF) + (code_points[multibyte] > 0xFFFF),
        )
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        return Texts(data, offsets + np.searchsorted(continuations, offsets))


class CharacterTable:
    """Lazy lookup table that applies a character-to-integer function to code point arrays, caching each result."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._known = np.full(0x110000, -1, np.int32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]).tolist():
            self._known[code_point] = self._function(chr(code_point))
        return self._known.take(code_points)


def histograms(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Count each text's elements per bin, returning one row per text."""
    n_texts = len(offsets) - 1
    return np.bincount(
        segment_ids(np.diff(offsets)) * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def chunk_bounds(
    column: pa.Array | pa.ChunkedArray, chunk_size: int = CHUNK_BYTES
) -> Iterable[tuple[int, int]]:
    """Return row ranges of about ``chunk_size`` bytes or list elements. Rows are never split, regardless of size."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + 128
    return pairwise(run_offsets((np.cumsum(sizes) - sizes) // chunk_size).tolist())


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of ``column``."""
    for batch in batches:
        for start, end in chunk_bounds(batch[column], chunk_size):
            yield batch[start:end]


def annotate(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Add the columns defined by ``schema_ddl`` to ``df``, replacing any with the same name.

    Each task calls ``kernel_factory`` once and applies the resulting kernel to each chunk of ``input_col``. Other
    columns stay in the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for start, end in chunk_bounds(batch):
                columns = kernel(batch[start:end])
                arrays = [
                    pa.array(columns[field.name]).cast(field.type)
                    for field in arrow_type
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    result = arrow_udf(apply_kernel, schema)(input_col)
    return df.withColumns({name: result[name] for name in schema.names})
