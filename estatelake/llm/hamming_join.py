"""Exact Hamming distance self-join of 64-bit fingerprints, using a distributed trie traversal.

A single large trie cannot be pruned near the root, where all short prefixes are within the
distance threshold. The bits are therefore split into blocks, some of which must be identical in
any matching pair. Each combination of identical blocks gets its own trie, which puts those blocks
first and requires them to match exactly.

Range partitioning and sorting split every trie into slices of bounded size, even when prefixes
are skewed. Each slice is joined with itself and with the slices whose prefix is within the
distance threshold of its own.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estatelake.llm.arrays import run_starts
from estatelake.llm.hamming_trie import HammingTrie, bits_below_prefix
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.sizing import task_count

SLICE_KEYS = 10_000
KEYS_PER_PREFIX = 256
MAX_EXACT_BLOCKS = 4
SIGN_BIT = np.uint64(1 << 63)


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `max_distance`.

    `fingerprints` is a materialized table with a distinct long `fingerprint` per row. A cluster of
    n similar values produces about n edges per trie rather than all of its pairs.
    """
    if not 0 <= max_distance <= 64 - MAX_EXACT_BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {64 - MAX_EXACT_BLOCKS}")
    key_exprs, exact_bits = _trie_keys(fingerprints.count(), max_distance)
    num_partitions = task_count(fingerprints)
    keys_per_slice = SLICE_KEYS
    slices = scratch_table(
        fingerprints.selectExpr(
            f"posexplode(array({', '.join(key_exprs)})) AS (trie, key)", "*"
        )
        .select("trie", "key", "fingerprint")
        .repartitionByRange(num_partitions, "trie", "key")
        .sortWithinPartitions("trie", "key")
        .mapInArrow(
            lambda batches: _slice_keys(batches, keys_per_slice),
            "trie int, low long, high long, open_bits long, keys array<long>, values array<long>",
        ),
        "trie-slices",
    )
    self_join_slices = slices.selectExpr("keys", "values", "0 AS split")
    return (
        self_join_slices.unionByName(
            _candidate_slice_pairs(slices, max_distance, exact_bits)
        )
        .repartition(num_partitions)
        .mapInArrow(
            lambda batches: _traverse_tries(batches, max_distance, exact_bits),
            "a long, b long",
        )
    )


def _trie_keys(num_fingerprints: int, max_distance: int) -> tuple[list[str], int]:
    """Return the SQL key expression for each trie and the number of leading bits that must match.

    Larger inputs use more blocks, which gives longer prefixes and more tries.
    """
    for exact_blocks in range(1, MAX_EXACT_BLOCKS + 1):
        block_count = max_distance + exact_blocks
        exact_bits = exact_blocks * (64 // block_count)
        if num_fingerprints <= KEYS_PER_PREFIX << exact_bits:
            break
    blocks = list(
        itertools.pairwise(64 * i // block_count for i in range(block_count + 1))
    )

    def build_key_sql(leading_blocks: tuple[tuple[int, int], ...]) -> str:
        shifted_blocks, remaining_bits = [], 64
        for low, high in sorted(blocks, key=lambda block: block not in leading_blocks):
            remaining_bits -= high - low
            block_sql = f"shiftrightunsigned(shiftleft(fingerprint, {64 - high}), {64 - high + low})"
            shifted_blocks.append(f"shiftleft({block_sql}, {remaining_bits})")
        return " | ".join(shifted_blocks)

    return [
        build_key_sql(leading_blocks)
        for leading_blocks in itertools.combinations(blocks, exact_blocks)
    ], exact_bits


def _slice_keys(
    batches: Iterator[pa.RecordBatch], keys_per_slice: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trie_ids = batch["trie"].to_numpy()
        keys = batch["key"].to_numpy()
        slice_starts = run_starts(trie_ids, np.arange(len(batch)) // keys_per_slice)
        offsets = np.append(slice_starts, len(batch)).astype(np.int32)
        low = keys[slice_starts]
        high = keys[offsets[1:] - 1]
        suffix_mask = bits_below_prefix(low.view(np.uint64), high.view(np.uint64))
        yield pa.record_batch(
            {
                "trie": trie_ids[slice_starts],
                "low": low,
                "high": high,
                "open_bits": suffix_mask.view(np.int64),
                "keys": pa.ListArray.from_arrays(offsets, batch["key"]),
                "values": pa.ListArray.from_arrays(offsets, batch["fingerprint"]),
            }
        )


def _candidate_slice_pairs(
    slices: DataFrame, max_distance: int, exact_bits: int
) -> DataFrame:
    """Find slice pairs that cannot be pruned by prefix, and concatenate their keys and values."""
    slice_ends = slices.selectExpr(
        "trie", f"high >> {64 - exact_bits} AS prefix", "low", "open_bits"
    )
    slice_starts = slices.selectExpr(
        "trie",
        f"low >> {64 - exact_bits} AS prefix",
        "low AS next_low",
        "open_bits AS next_open",
    )
    prefix_distance_sql = "bit_count((low ^ next_low) & ~(open_bits | next_open))"
    next_slices = slices.selectExpr(
        "trie", "low AS next_low", "keys AS next_keys", "values AS next_values"
    )
    return (
        slice_ends.join(slice_starts, ["trie", "prefix"])
        .filter(f"low < next_low AND {prefix_distance_sql} <= {max_distance}")
        .select("trie", "low", "next_low")
        .join(slices, ["trie", "low"])
        .join(next_slices, ["trie", "next_low"])
        .selectExpr(
            "concat(keys, next_keys) AS keys",
            "concat(values, next_values) AS values",
            "size(keys) AS split",
        )
    )


def _traverse_tries(
    batches: Iterator[pa.RecordBatch], max_distance: int, exact_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, values, split in zip(*batch.columns):
            # Spark sorted the keys as signed integers. Flipping the sign bit puts them in
            # unsigned order and preserves Hamming distances.
            trie = HammingTrie(
                keys.values.to_numpy().view(np.uint64) ^ SIGN_BIT, split.as_py()
            )
            labels = trie.link(max_distance, exact_bits)
            values = values.values.to_numpy()
            has_parent = labels != np.arange(len(labels))
            if has_parent.any():
                yield pa.record_batch(
                    {"a": values[has_parent], "b": values[labels[has_parent]]}
                )
