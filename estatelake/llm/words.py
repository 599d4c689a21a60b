"""Vectorized tokenization and hashing of text batches, without a Python object per token."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from estatelake.llm.arrays import (
    GOLDEN_RATIO,
    concat_with_offsets,
    sliding_uint64_view,
    group_positions,
    mix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
UINT64_MASK = np.uint64(2**64 - 1)


class WordTokens:
    """Tokens from splitting UTF-8 `texts` on ASCII `separators`, with ASCII letters lowercased.

    Token indices span the whole batch: text i has `counts[i]` tokens, starting at `firsts[i]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        values = texts.to_pylist()
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = b" ".join([b"", *values, b""]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        offsets = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in values)])
        )
        self.firsts = offsets[:-1]
        self.counts = np.diff(offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each token's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each token, packed as a little-endian uint64."""
        return self._read(self._starts, self._ends)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full token."""
        lengths = self._ends - self._starts
        hashes = mix64(self.heads + lengths.view(np.uint64) * GOLDEN_RATIO)
        token_idx, chunk_idx = group_positions((lengths - 1) // 8)
        chunks = self._read(
            self._starts[token_idx] + 8 * (chunk_idx + 1), self._ends[token_idx]
        )
        np.add.at(hashes, token_idx, mix64(mix64(chunks) + chunk_idx.view(np.uint64)))
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every `size`-token shingle within a single text."""
        count = max(len(self.hashes) - size + 1, 0)
        combined = self.hashes[:count]
        for offset in range(1, size):
            combined = combined * GOLDEN_RATIO + self.hashes[offset : offset + count]
        starts = np.flatnonzero(self.rows[:count] == self.rows[size - 1 :])
        return starts, mix64(combined[starts])

    def phrase(self, start: int, end: int) -> bytes:
        """Join the tokens from `start` to `end` (exclusive) with single spaces."""
        if start >= end:
            return b""
        span = self._data[self._starts[start] : self._ends[end - 1]]
        return b" ".join(filter(None, span.split(b" ")))

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        unused_bits = 8 * np.maximum(8 - (ends - starts), 0)
        return sliding_uint64_view(self._data)[starts] & (
            UINT64_MASK >> unused_bits.view(np.uint64)
        )


class CharacterTokens(WordTokens):
    """Character-level tokens of UTF-8 `texts`, including whitespace."""

    def __init__(self, texts: pa.Array):
        data, offsets = concat_with_offsets(texts)
        self._data = data.lower()
        is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        is_char_start[offsets] = True
        boundaries = np.flatnonzero(is_char_start)
        self._starts = boundaries[:-1]
        self._ends = boundaries[1:]
        offsets = np.searchsorted(self._starts, offsets)
        self.firsts = offsets[:-1]
        self.counts = np.diff(offsets)
