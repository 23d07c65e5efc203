"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a few megabytes of passages.

The index stores three integers per run of equal BWT symbols, so it shrinks as the passages become more repetitive
(Gagie, Navarro and Prezza, SODA 2018). Matching statistics are computed in two passes, positions first and then lengths
(Bannai, Gagie and I, 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import sliding_uint64, lengths_to_offsets, run_offsets

# Prefix length for the initial suffix sort. The prefix and its byte count fit in a single integer key.
_INITIAL_PREFIX_BYTES = 7


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length BWT index over a set of passages. Its rows are the suffixes of all passages, in sorted order.

    Attributes:
        symbols: The concatenated passages. Each ends with a unique terminator that sorts before every byte.
        closers: The positions of the terminators. Row ``i`` is the empty suffix of passage ``i``.
        run_starts: The first row of each BWT run.
        landings: The LF mapping of each run's first row, i.e. the row of its suffix extended left by one symbol.
        samples: The text position of the row preceding each row in ``landings``. It is derived from the suffix array
            sample at the end of the previous run in LF order.
    """

    symbols: np.ndarray
    closers: np.ndarray
    run_starts: np.ndarray
    landings: np.ndarray
    samples: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Build the index. Each passage must be followed by one placeholder byte for its terminator."""
        terminators = offsets[1:] - 1
        symbols = data.astype(np.int32) + len(terminators)
        symbols[terminators] = np.arange(len(terminators))
        suffix_array = _sort_suffixes(data, offsets)
        bwt = symbols[suffix_array - 1]
        run_bounds = run_offsets(bwt)
        run_end_samples = suffix_array[run_bounds[1:] - 1]
        lf_order = np.argsort(bwt[run_bounds[:-1]], kind="stable")
        lf_starts = np.empty_like(lf_order)
        samples = np.empty_like(lf_order)
        lf_starts[lf_order] = lengths_to_offsets(np.diff(run_bounds)[lf_order])[:-1]
        samples[lf_order] = (np.roll(run_end_samples[lf_order], 1) - 1) % len(data)
        return cls(symbols, terminators, run_bounds[:-1], lf_starts, samples)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        All passages are traversed in lockstep, from right to left. Within a run, the previous row has the same BWT
        symbol, so the match extends by one. At the start of a run, the match pointer is reset to a sample.
        """
        sizes = np.diff(self.closers, prepend=-1) - 1
        rows = np.argsort(-sizes)
        positions = self.closers[rows]
        matches = self.closers[rows - 1]
        pointers = np.arange(len(self.symbols))
        is_reset = np.ones(len(self.symbols), bool)
        for n_active in np.searchsorted(
            -sizes[rows], -np.arange(sizes.max(initial=0))
        ).tolist():
            run_idx = np.searchsorted(self.run_starts, rows[:n_active], "right") - 1
            offset_in_run = rows[:n_active] - self.run_starts[run_idx]
            rows = self.landings[run_idx] + offset_in_run
            positions = positions[:n_active] - 1
            matches = np.where(
                offset_in_run, matches[:n_active] - 1, self.samples[run_idx]
            )
            pointers[positions], is_reset[positions] = matches, offset_in_run == 0
        resets = np.flatnonzero(is_reset)
        match_ends = resets + self._common_prefix(resets, pointers[resets])
        return pointers, np.repeat(match_ends, np.diff(resets, prepend=-1)) - np.arange(
            len(pointers)
        )

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(left != right)
        offset = 0
        while len(
            active := active[
                self.symbols[left[active] + offset]
                == self.symbols[right[active] + offset]
            ]
        ):
            lengths[active] = offset = offset + 1
        return lengths


def _sort_suffixes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    rows = np.arange(len(data), dtype=np.int32)
    passage_ends = np.repeat(offsets[1:].astype(np.int32) - 1, np.diff(offsets))
    n_bytes = np.minimum(passage_ends - rows, _INITIAL_PREFIX_BYTES).astype(np.uint8)
    unused_bits = 8 * (_INITIAL_PREFIX_BYTES - n_bytes)
    keys = (
        sliding_uint64(data)[:-1].byteswap() >> 8 >> unused_bits << unused_bits << 3
        | n_bytes
    )
    keys += np.uint64(len(offsets))
    keys[offsets[1:] - 1] = np.arange(len(offsets) - 1)
    tied = np.argsort(keys)
    keys = keys[tied]
    rank = np.empty(len(data), np.int32)
    prefix_len = _INITIAL_PREFIX_BYTES
    while len(tied):
        group_bounds = run_offsets(keys)
        rank[tied] = np.repeat(
            rows[group_bounds[:-1]], group_sizes := np.diff(group_bounds)
        )
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        rows, tied = rows[is_tied], tied[is_tied]
        keys = (
            rank[tied].astype(np.int64) << 32
            | rank[np.minimum(tied + prefix_len, passage_ends[tied])]
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        tied = tied[order]
        prefix_len = 2 * prefix_len
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[rank] = np.arange(len(data))
    return suffix_array
