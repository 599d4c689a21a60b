"""Find maximal repetitions in a numeric sequence using an enhanced suffix array.

A square (tandem repeat) at i with period d is branching if the longest common prefix (LCP) of
suffixes i and i + d has length exactly d. They then lie in different children of the LCP interval
of depth d (Stoye and Gusfield, 2002; Abouelhoda, Kurtz and Ohlebusch, 2004). Only suffixes in the
smaller child are tested for such a partner, giving O(n log n) tests. Every run ends with a
branching square, and the run's other squares are its successive left rotations.

The sequence must end with a unique sentinel symbol. All arrays are linear in the sequence length.
"""

from collections.abc import Iterator

import numpy as np

from estatelake.llm.arrays import group_positions, run_starts

TESTS_PER_BATCH = 1 << 20


def maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Find runs of at least two periods as rows `start, end, period`, sorted by start and period."""
    suffixes, ranks = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    squares = np.hstack(
        [np.empty((2, 0), int), *_branching_squares(suffixes, ranks, lcp)]
    )
    ends, periods = squares[:, np.lexsort(squares[::-1])]
    runs = [np.empty((3, 0), int)]
    # Among squares with the same end, the shortest is primitive and those within its run are its
    # powers. Primitive periods grow geometrically, so this takes O(log n) iterations.
    while len(ends):
        shortest_idx = run_starts(ends)
        end = ends[shortest_idx]
        period = periods[shortest_idx]
        square_start = end - 2 * period
        start = square_start - _common_extension_lengths(
            symbols, square_start - 1, square_start + period - 1, direction=-1
        )
        runs.append(np.array([start, end, period]))
        exceeds_run = 2 * periods > np.repeat(
            end - start, np.diff(shortest_idx, append=len(ends))
        )
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    all_runs = np.hstack(runs)
    return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and rank array by prefix doubling, re-sorting only tied suffixes."""
    suffixes = np.argsort(symbols)
    ranks = np.empty(len(symbols), int)
    tied = np.arange(len(symbols))
    keys = symbols[suffixes]
    prefix_length = 1
    while len(tied):
        group_starts = run_starts(keys)
        group_sizes = np.diff(group_starts, append=len(keys))
        ranks[suffixes[tied]] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        unsorted = suffixes[tied]
        keys = ranks[unsorted] * len(symbols) + ranks[unsorted + prefix_length]
        order = np.argsort(keys)
        suffixes[tied], keys = unsorted[order], keys[order]
        prefix_length *= 2
    return suffixes, ranks


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute the LCP lengths of adjacent sorted suffixes, padded with a zero at each end.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of
    the suffixes starting one position earlier. Only the remaining (irreducible) pairs are compared
    directly, for O(n log n) symbol comparisons in total (Kärkkäinen et al., 2009).
    """
    prev_symbols = symbols[suffixes - 1]
    irreducible = np.flatnonzero(prev_symbols[1:] != prev_symbols[:-1])
    current = suffixes[irreducible + 1]
    previous = suffixes[irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[current] += _common_extension_lengths(
        symbols, current, previous, direction=1
    )
    return np.concatenate(
        [[0], (np.maximum.accumulate(match_ends)[suffixes] - suffixes)[1:], [0]]
    )


def _branching_squares(
    suffixes: np.ndarray, ranks: np.ndarray, lcp: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each branching square exactly once, in arrays with rows `end, period`.

    A boundary between adjacent sorted suffixes splits an LCP interval into the child before it and
    the children after it, so boundaries can be used instead of explicit tree nodes.
    """
    boundaries = np.flatnonzero(lcp)
    depth = lcp[boundaries]
    num_suffixes = len(suffixes)
    lows = num_suffixes - _first_below(
        lcp[::-1], num_suffixes - boundaries + 1, depth + 1
    )
    highs = _first_below(lcp, boundaries + 1, depth)
    is_left_smaller = boundaries - lows <= highs - boundaries
    small_start, large_start = np.where(
        is_left_smaller, [lows, boundaries], [boundaries, lows]
    )
    small_size = np.minimum(boundaries - lows, highs - boundaries)
    large_size = highs - lows - small_size

    batch_starts = run_starts(np.cumsum(small_size) // TESTS_PER_BATCH)
    for start, end in zip(batch_starts, [*batch_starts[1:], len(boundaries)]):
        boundary_idx, offset = group_positions(small_size[start:end])
        boundary_idx += start
        suffix = suffixes[small_start[boundary_idx] + offset]
        period = depth[boundary_idx]
        for partner in (suffix - period, suffix + period):
            offset = ranks[np.maximum(partner, -1)] - large_start[boundary_idx]
            hits = np.flatnonzero((offset >= 0) & (offset < large_size[boundary_idx]))
            yield np.array(
                [np.maximum(suffix[hits], partner[hits]) + period[hits], period[hits]]
            )


def _first_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each start whose value is below the corresponding limit.

    The last value must be below every limit. Each query ascends a tree of block minima until it
    finds one below its limit, then descends into that block. A query is stored only at the level
    where its descent begins, which keeps memory usage linear.
    """
    indices = starts.copy()
    active = np.flatnonzero(values[starts] >= limits)
    levels = []
    while len(active):
        padded = np.append(values, values[-1]) if len(values) % 2 else values
        block_minima = np.minimum(padded[0::2], padded[1::2])
        indices[active] = blocks = (indices[active] + 1) // 2
        has_match = block_minima[blocks] < limits[active]
        levels.append((values, active[has_match]))
        values, active = block_minima, active[~has_match]
    for values, matched in reversed(levels):
        active = np.append(active, matched)
        left_child = 2 * indices[active]
        indices[active] = left_child + (values[left_child] >= limits[active])
    return indices


def _common_extension_lengths(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, direction: int
) -> np.ndarray:
    """Return the longest common extension lengths of positions `a` and `b` in `direction`."""
    lengths = np.zeros(len(a), int)
    active, num_matched = np.flatnonzero(symbols[a] == symbols[b]), 1
    while len(active):
        width = min(num_matched, max(TESTS_PER_BATCH // len(active), 1))
        offsets = direction * np.arange(num_matched, num_matched + width)
        left, right = (
            symbols.take(pos[active, None] + offsets, mode="wrap") for pos in (a, b)
        )
        mismatches = left != right
        lengths[active] = num_matched + mismatches.argmax(axis=1)
        active, num_matched = active[~mismatches.any(axis=1)], num_matched + width
    return lengths
