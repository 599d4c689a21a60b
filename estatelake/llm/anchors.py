"""Find candidate duplicate passages in a corpus and the source region to compare each with.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer), so identical
windows have identical anchors and adjacent windows usually share one. The first document that
contains an anchor is its owner. Anchors only generate candidates; they never confirm a match.

Regions are hash-partitioned into shards of bounded size. Each shard deduplicates its anchors
before emitting them, so even a passage repeated in a third of the corpus causes no task skew.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from estatelake.llm.arrays import (
    GOLDEN_RATIO,
    concat_with_offsets,
    sliding_uint64_view,
    mix64,
    row_ranges,
    run_starts,
)

REGION_BYTES = 64 * 1024
SHARD_BYTES = 16 * 1024 * 1024
BYTES_PER_ANCHOR = 16
HASH_BATCH_SIZE = 32 * 1024

ANCHOR_LISTS_SCHEMA = "anchor array<long>, doc array<long>, region array<int>"
PASSAGES_SCHEMA = (
    "doc long, text_key long, start long, data binary, owner long, is_source boolean"
)


class AnchorConfig(NamedTuple):
    """Minimizer parameters: window length, hashed substring length and hash seed."""

    window_bytes: int
    anchor_bytes: int
    seed: int


def find_shared_passages(regions: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return passages of `regions(doc, text_key, start, data)` that share anchors across documents.

    The anchors of all windows in a passage have the same `owner`, which identifies a document
    region. Passages from that document are flagged `is_source`; the rest are from later documents.
    """
    num_shards = _shard_count(regions, config)
    sharded = regions.selectExpr(
        "*", f"int(pmod(xxhash64(doc, text_key, start), {num_shards})) AS shard"
    )
    shard_anchors = sharded.groupBy("shard").applyInArrow(
        lambda shard: _emit_shard_anchors(shard, config, num_shards),
        f"bucket int, shard int, {ANCHOR_LISTS_SCHEMA}, is_shared array<boolean>",
    )
    owners = shard_anchors.groupBy("bucket").applyInArrow(
        _assign_anchor_owners, f"shard int, {ANCHOR_LISTS_SCHEMA}"
    )
    return (
        sharded.groupBy("shard")
        .cogroup(owners.groupBy("shard"))
        .applyInArrow(
            lambda shard, shard_owners: _extract_passages(shard, shard_owners, config),
            PASSAGES_SCHEMA,
        )
    )


def window_anchors(data: bytes, config: AnchorConfig) -> np.ndarray:
    """Compute the anchor of every window in `data`, which must be at least one window long."""
    window_bytes, anchor_bytes, seed = config
    block_bytes = min(anchor_bytes, 8)
    block_hashes = (
        (sliding_uint64_view(data) << (64 - 8 * block_bytes)) + np.uint64(seed)
    ) * GOLDEN_RATIO
    block_hashes ^= block_hashes >> 32
    num_hashes = len(data) - anchor_bytes + 1
    hashes = block_hashes[anchor_bytes - block_bytes :][:num_hashes].copy()
    for offset in range(0, anchor_bytes - block_bytes, block_bytes):
        hashes *= GOLDEN_RATIO
        hashes += block_hashes[offset : offset + num_hashes]

    covered = 1
    hashes_per_window = window_bytes - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _shard_count(regions: DataFrame, config: AnchorConfig) -> int:
    anchors_per_window = 2 / (config.window_bytes - config.anchor_bytes + 2)
    num_rows, total_bytes = regions.selectExpr(
        "count(*)", "coalesce(sum(length(data)), 0)"
    ).first()
    num_windows = total_bytes - num_rows * (config.window_bytes - 1)
    min_shards = math.ceil(
        (total_bytes + BYTES_PER_ANCHOR * anchors_per_window * num_windows)
        / SHARD_BYTES
    )
    return max(min_shards, 4 * regions.sparkSession.sparkContext.defaultParallelism)


def _pieces(shard: pa.Table, config: AnchorConfig) -> np.ndarray:
    """Return the row, first window, window count and anchor of each run of same-anchor windows."""
    run_batches = []
    for row_slice in row_ranges(shard["data"], HASH_BATCH_SIZE):
        data, offsets = concat_with_offsets(shard["data"][row_slice])
        anchors = window_anchors(data, config)
        window_ends = offsets[1:] - config.window_bytes + 1
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        anchor = mix64(anchors[starts]).view(np.int64)
        runs = np.stack(
            [
                row_idx + row_slice.start,
                starts - offsets[row_idx],
                np.diff(boundaries),
                anchor,
            ]
        )
        run_batches.append(runs[:, starts < window_ends[row_idx]])
    return np.concatenate(run_batches, axis=1)


def _emit_shard_anchors(
    shard: pa.Table, config: AnchorConfig, num_buckets: int
) -> pa.Table:
    """Emit each distinct anchor with its first document in the shard, grouped by anchor bucket."""
    row_idx, _, _, anchor = _pieces(shard, config)
    doc = shard["doc"].to_numpy()[row_idx]
    region = (shard["start"].to_numpy() // REGION_BYTES).astype(np.int32)[row_idx]
    first_idx, is_shared = _find_first_occurrences(
        anchor, doc, np.zeros(len(anchor), bool)
    )
    is_first = first_idx == np.arange(len(anchor))
    columns = {"anchor": anchor, "doc": doc, "region": region, "is_shared": is_shared}
    bucketed = _collect_lists_by_key("bucket", anchor % num_buckets, columns, is_first)
    return bucketed.add_column(1, "shard", pa.repeat(shard["shard"][0], len(bucketed)))


def _assign_anchor_owners(reports: pa.Table) -> pa.Table:
    """Return, for each shard, the owners of its anchors that occur in multiple documents."""
    anchor, doc, region, is_shared = (
        reports[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("anchor", "doc", "region", "is_shared")
    )
    report_idx = reports["anchor"].combine_chunks().value_parent_indices().to_numpy()
    first_idx, is_shared = _find_first_occurrences(anchor, doc, is_shared)
    columns = {"anchor": anchor, "doc": doc[first_idx], "region": region[first_idx]}
    return _collect_lists_by_key(
        "shard", reports["shard"].to_numpy()[report_idx], columns, is_shared
    )


def _extract_passages(
    shard: pa.Table, owners: pa.Table, config: AnchorConfig
) -> pa.Table:
    """Merge a shard's adjacent runs with the same owner into passages and extract their bytes."""
    shared_anchors, owner_doc, owner_region = (
        owners[name].combine_chunks().flatten().to_numpy()
        for name in ("anchor", "doc", "region")
    )
    runs = _pieces(shard, config)
    owner_idx = pd.Index(shared_anchors).get_indexer(runs[3])
    (row_idx, starts, window_counts, _), owner_idx = (
        runs[:, owner_idx >= 0],
        owner_idx[owner_idx >= 0],
    )
    windows_skipped = starts - (np.cumsum(window_counts) - window_counts)
    first_runs = run_starts(
        row_idx, windows_skipped, owner_doc[owner_idx], owner_region[owner_idx]
    )
    row_idx, starts, owner_idx = (
        row_idx[first_runs],
        starts[first_runs],
        owner_idx[first_runs],
    )
    ends = starts + np.add.reduceat(window_counts, first_runs) + config.window_bytes - 1

    texts = shard["data"].to_pylist()
    doc = shard["doc"].to_numpy()[row_idx]
    data = [texts[i][start:end] for i, start, end in zip(row_idx, starts, ends)]
    return pa.table(
        {
            "doc": doc,
            "text_key": shard["text_key"].to_numpy()[row_idx],
            "start": shard["start"].to_numpy()[row_idx] + starts,
            "data": pa.array(data, shard["data"].type),
            "owner": mix64(owner_doc[owner_idx].view(np.uint64)).view(np.int64)
            + owner_region[owner_idx],
            "is_source": owner_doc[owner_idx] == doc,
        }
    )


def _find_first_occurrences(
    anchor: np.ndarray, doc: np.ndarray, is_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per occurrence, its anchor's first index in the lowest `doc` and a shared flag."""
    codes, uniques = pd.factorize(anchor)
    min_doc = np.full(len(uniques), np.iinfo(np.int64).max)
    np.minimum.at(min_doc, codes, doc)
    in_min_doc = doc == min_doc[codes]
    first_idx = np.full(len(uniques), len(anchor))
    any_shared = np.zeros(len(uniques), bool)
    np.minimum.at(first_idx, codes[in_min_doc], np.flatnonzero(in_min_doc))
    any_shared[codes[is_shared | ~in_min_doc]] = True
    return first_idx[codes], any_shared[codes]


def _collect_lists_by_key(
    key_column: str, keys: np.ndarray, columns: dict[str, np.ndarray], mask: np.ndarray
) -> pa.Table:
    """Collect values selected by `mask` into per-key lists, far cheaper to shuffle than rows."""
    order = np.flatnonzero(mask)[np.argsort(keys[mask], kind="stable")]
    group_starts = run_starts(keys[order])
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    lists = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return pa.table({key_column: keys[order][group_starts].astype(np.int32), **lists})
