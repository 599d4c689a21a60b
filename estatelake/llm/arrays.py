"""NumPy and Arrow helpers for the work that tasks do on batches of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays take tens of bytes per byte of text; at this size they stay in the CPU's caches.
BATCH_BYTES = 256 * 1024
ROW_BYTES = 64
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def row_ranges(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows, each holding `max_bytes` at most besides its last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    firsts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """`batches` cut into the `row_ranges` of one of their columns."""
    return (
        batch[rows]
        for batch in batches
        for rows in row_ranges(batch[column], max_bytes)
    )


def concat_with_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Binary values end to end, and where each starts, followed by their total length."""
    values = texts.to_pylist()
    return b"".join(values), np.cumsum([0, *map(len, values)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of each run of rows that agree in all `columns`."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(opens)


def group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end, each member's group and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose element i is `data[i:i + 8]`, zero-padded, as a little-endian number."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
