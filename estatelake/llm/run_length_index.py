"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

The BWT is run-length encoded, and the suffix array is sampled only at the first and last row
of each run (Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text
searching in BWT-runs bounded space", 2020). These samples are sufficient to stream a pattern
(Boucher et al., "PHONI: streamed matching statistics with multi-genome references", 2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from estatelake.llm.arrays import group_positions, run_starts

# Symbols are encoded as byte value + 1 so that no pattern contains the terminator.
TERMINATOR = 0
SYMBOL_BITS = 9
LANE_BYTES = 256


class RunLengthIndex:
    """An index over the texts `data[offsets[i]:offsets[i + 1]]`. Matches never span two texts."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self._text = np.insert(_encode_symbols(data), offsets[1:], TERMINATOR)
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]

        self._first_rows = run_starts(bwt)
        self._last_rows = np.append(self._first_rows[1:], len(bwt)) - 1
        self._heads = bwt[self._first_rows]
        self._first_samples = suffixes[self._first_rows]
        self._last_samples = suffixes[self._last_rows]

        # LF mapping moves each run as a contiguous block to its position in this order.
        self._by_head = np.argsort(self._heads, kind="stable")
        self._sorted_keys = _run_keys(self._heads[self._by_head], self._by_head)
        run_lengths = (self._last_rows - self._first_rows + 1)[self._by_head]
        self._shifts = -self._first_rows
        target_rows = np.cumsum(run_lengths) - run_lengths
        self._shifts[self._by_head] += target_rows
        # Most runs are short, so a row usually maps to the same run as the first row of its run.
        self._target_runs = np.empty_like(self._by_head)
        self._target_runs[self._by_head] = self._runs_of(target_rows)

    @property
    def run_count(self) -> int:
        """The number of BWT runs. Duplicating a text does not increase it."""
        return len(self._heads)

    def matching_statistics(
        self, data: bytes, offsets: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest match length starting at each pattern byte, capped at `max_length`.

        Patterns are scanned right to left in vectorized lanes, which overlap enough to contain any
        match of `max_length` bytes.
        """
        pattern_ids, lane_ids = group_positions(-(-np.diff(offsets) // LANE_BYTES))
        starts = offsets[pattern_ids] + lane_ids * LANE_BYTES
        positions = np.minimum(
            starts + LANE_BYTES + max_length - 1, offsets[pattern_ids + 1]
        )
        runs, rows, lengths = np.zeros((3, len(positions)), np.int64)

        symbols = _encode_symbols(data)
        pattern_windows = _sliding_windows(symbols, max_length)
        text_windows = _sliding_windows(self._text, max_length)
        statistics = np.zeros(len(data), np.int32)
        while len(positions):
            positions = positions - 1
            past_run_end = np.flatnonzero(rows > self._last_rows[runs])
            runs[past_run_end] = self._runs_of(rows[past_run_end])
            if len(
                mismatched := np.flatnonzero(self._heads[runs] != symbols[positions])
            ):
                runs[mismatched], rows[mismatched], lcp_lengths = self._jump(
                    runs[mismatched],
                    symbols[positions[mismatched]],
                    pattern_windows[positions[mismatched] + 1],
                    text_windows,
                )
                lengths[mismatched] = np.minimum(lengths[mismatched], lcp_lengths)
            rows = rows + self._shifts[runs]
            lengths = np.minimum(lengths + 1, max_length)
            runs = self._target_runs[runs]
            statistics[positions] = np.maximum(statistics[positions], lengths)
            if not (is_active := positions > starts).all():
                lane_state = starts, positions, runs, rows, lengths
                starts, positions, runs, rows, lengths = (
                    values[is_active] for values in lane_state
                )
        return statistics

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_rows, rows, "right") - 1

    def _jump(
        self,
        runs: np.ndarray,
        symbols: np.ndarray,
        pattern_windows: np.ndarray,
        text_windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the run, row and longest common prefix (LCP) length to resume after a mismatch.

        The row with the longest LCP against the pattern window either ends the symbol's previous
        run or starts its next run. The length is -1 if the symbol is not in the index.
        """
        position = np.searchsorted(self._sorted_keys, _run_keys(symbols, runs))
        prev_runs = self._by_head[position - 1]
        next_runs = self._by_head[position % self.run_count]

        def compute_lcp(candidates: np.ndarray, samples: np.ndarray) -> np.ndarray:
            is_mismatch = text_windows[samples[candidates]] != pattern_windows
            is_mismatch[:, -1] = True
            return np.where(
                self._heads[candidates] == symbols, is_mismatch.argmax(axis=1), -1
            )

        prev_lcp = compute_lcp(prev_runs, self._last_samples)
        next_lcp = compute_lcp(next_runs, self._first_samples)
        rows = np.where(
            prev_lcp >= next_lcp,
            self._last_rows[prev_runs],
            self._first_rows[next_runs],
        )
        return (
            np.where(prev_lcp >= next_lcp, prev_runs, next_runs),
            rows,
            np.maximum(prev_lcp, next_lcp),
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_length = len(text), 63 // SYMBOL_BITS
    padded = np.pad(text.astype(np.int64) + 1, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << SYMBOL_BITS | padded[offset : offset + size]

    order = np.arange(size)
    rows = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(rows):
        sort_indices = np.argsort(keys)
        suffixes = order[rows] = order[rows][sort_indices]
        group_starts = run_starts(keys[sort_indices])
        group_sizes = np.diff(group_starts, append=len(rows))
        ranks[suffixes] = np.repeat(rows[group_starts] + 1, group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def _encode_symbols(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8) + np.uint16(1)


def _run_keys(symbols: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return symbols.astype(np.int64) << 32 | runs


def _sliding_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row i contains the `width` symbols starting at position i."""
    return sliding_window_view(
        np.pad(symbols, (0, width), constant_values=TERMINATOR), width
    )
