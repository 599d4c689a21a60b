"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, "One permutation hashing", 2012). An empty bin copies the first non-empty bin in its
probe sequence (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
Only the lowest bits are stored, and the estimate is corrected for random collisions (Li and König,
"b-bit minwise hashing", 2010).
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.llm.arrays import GOLDEN_RATIO, concat_with_offsets, mix64, row_ranges
from estatelake.llm.words import WHITESPACE, CharacterTokens, WordTokens
from estatelake.scaling.sizing import repartition_for_parallelism

EMPTY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Fingerprints are comparable only if computed with the same settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0
    # Treat each character as a word, for scripts written without spaces.
    by_characters: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 8 or self.bins < 1 or self.bins * self.bits % 8:
            raise ValueError(
                "bins must have 1 to 8 bits each, and add up to whole bytes"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of `text` as `bins * bits / 8` bytes.

        Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than
        the shingle size produces one shingle, so all texts without words, including null, have
        the same fingerprint.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            packed_chunks = (
                self._packed(texts[row_range]) for row_range in row_ranges(texts)
            )
            return pa.array(
                [row.tobytes() for chunk in packed_chunks for row in chunk], texts.type
            )

        return F.arrow_udf(compute_fingerprints, "binary")(
            F.coalesce(text, F.lit("")).cast("binary")
        )

    def similarity(self, a: Column | str, b: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""

        def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            differing_bits = np.unpackbits(self._as_bytes(left) ^ self._as_bytes(right))
            match_rate = 1 - differing_bits.reshape(-1, self.bins, self.bits).any(
                axis=2
            ).mean(axis=1)
            collision_prob = 0.5**self.bits
            is_null = pc.or_(left.is_null(), right.is_null()).to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                np.maximum((match_rate - collision_prob) / (1 - collision_prob), 0),
                mask=is_null,
            )

        return F.arrow_udf(estimate_similarity, "double")(a, b)

    def _as_bytes(self, fingerprints: pa.Array) -> np.ndarray:
        num_bytes = self.bins * self.bits // 8
        data, offsets = concat_with_offsets(fingerprints.fill_null(bytes(num_bytes)))
        if (np.diff(offsets) != num_bytes).any():
            raise ValueError(f"A fingerprint with these settings has {num_bytes} bytes")
        return np.frombuffer(data, np.uint8)

    def _packed(self, texts: pa.Array) -> np.ndarray:
        words = (
            CharacterTokens(texts)
            if self.by_characters
            else WordTokens(texts, WHITESPACE)
        )
        rows, hashes = self._shingles(words)
        hashes = mix64(hashes + np.uint64(self.seed))
        bin_ids = ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, EMPTY)
        np.minimum.at(min_hashes, rows * self.bins + bin_ids, hashes >> 1)

        # Rehash with a per-bin salt so that bins copying the same value collide independently.
        salts = np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO
        low_bytes = mix64(
            self._densified(min_hashes).reshape(-1, self.bins) + salts
        ).astype(np.uint8)
        low_bits = np.unpackbits(low_bytes[:, :, None], axis=2)[:, :, 8 - self.bits :]
        return np.packbits(low_bits.reshape(len(texts), -1), axis=1)

    def _shingles(self, words: WordTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every shingle. Each text has at least one."""
        sizes = np.minimum(words.counts, self.shingle_words)
        rows = [np.flatnonzero(sizes == 0)]
        hashes = [np.zeros(len(rows[0]), np.uint64)]
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts, shingles = words.shingles(size)
            shingle_rows = words.rows[starts]
            matches_size = sizes[shingle_rows] == size
            rows.append(shingle_rows[matches_size])
            hashes.append(shingles[matches_size])
        return np.concatenate(rows), np.concatenate(hashes)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill empty bins. A bin's probe sequence depends only on its index, not on the text."""
        filled = min_hashes.copy()
        pending = np.flatnonzero(min_hashes == EMPTY)
        bin_ids = pending % self.bins
        for attempt in itertools.count(1):
            if not len(pending):
                return filled
            probe_hashes = mix64(
                np.arange(self.bins, dtype=np.uint64) + np.uint64(attempt << 32)
            )
            probe_bins = (probe_hashes % np.uint64(self.bins)).view(np.int64)
            filled[pending] = probed_values = min_hashes[
                pending - bin_ids + probe_bins[bin_ids]
            ]
            pending = pending[probed_values == EMPTY]
            bin_ids = bin_ids[probed_values == EMPTY]


def fingerprint_documents(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add a `fingerprint` of each document's full text, replacing any column of that name.

    Each input row is returned once. Identical texts get identical fingerprints, and null is
    treated as empty.
    """
    return repartition_for_parallelism(docs).withColumn(
        "fingerprint", config.fingerprint("text")
    )
