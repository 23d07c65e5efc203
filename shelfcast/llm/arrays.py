"""Vectorised building blocks for the work inside tasks: ragged arrays, runs, spans and 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = (
    np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of the given lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1`` laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of ``values``; 0 for an empty one."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(offsets) - 1, kind)
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted array, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[places] == keys, places, -1)


class HashSet:
    """Sorted 64-bit hashes, behind a table of their first bits that turns most other hashes away at once."""

    def __init__(self, members: np.ndarray) -> None:
        n_bits = min(len(members).bit_length() + 8, 24)
        self._members = members
        self._shift = 64 - n_bits
        self._is_used = np.zeros(1 << n_bits, bool)
        self._is_used[members >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``hashes`` of those that are members, and their places among the members."""
        likely = np.flatnonzero(
            self._is_used.take((hashes >> self._shift).view(np.int64))
        )
        places = find_sorted(self._members, hashes[likely])
        return likely[places >= 0], places[places >= 0]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, MIX_1), (27, MIX_2)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position of a byte array, the eight bytes from there on as one integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix_hash64(chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) >> 3
    skipped = 8 * concat_ranges(1, n_more)
    span = np.repeat(long, n_more)
    more = (
        chunks[starts[span] + skipped]
        & _LOW_BYTES[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix_hash64(more + skipped.view(np.uint64) * GOLDEN),
        lengths_to_offsets(n_more)[:-1],
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column with the raw bytes of one piece of ``values`` per row."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def binary_values(
    column: pa.Array | pa.ChunkedArray, kind: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that :func:`binary_column` packed."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return values, (offsets - offsets[0]) // values.itemsize


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow column with one piece of ``values`` per row, as a list."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_values(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column. A null list is empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )
