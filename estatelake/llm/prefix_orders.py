"""Build each text's shingle set and its prefixes under multiple global shingle orderings.

Prefix filtering: under any global ordering, two sets with Jaccard similarity >= t must overlap in
their first `n - ceil(t n) + 1` shingles. Each ordering here puts rare shingles first, but scales
each frequency by its own random factor, so a false positive under one ordering rarely recurs under
another (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

Frequencies are corpus-wide. Each chunk of texts sends its distinct shingles, packed into arrays, to
hash buckets for aggregation, and gets counts back only for shingles that occur in multiple texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from estatelake.llm.arrays import mix64, row_ranges, run_starts
from estatelake.llm.words import WHITESPACE, WordTokens
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.sizing import core_count

CHUNK_BYTES = 4 * 1024 * 1024
BUCKET_BYTES = 16 * 1024 * 1024
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33
# Range of the random factors that each ordering applies to shingle frequencies.
FACTORS = range(256, 2048)
REQUESTS_SCHEMA = "bucket int, chunk int, keys array<int>, counts array<int>"
REPLIES_SCHEMA = "chunk int, keys array<long>, counts array<int>"
SETS_SCHEMA = (
    "size long, typicality float, shared array<long>, prefixes array<array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    `orders` is the number of orderings. It affects how many pairs are verified, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or not 1 <= self.orders <= 64
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, to avoid floating-point error at the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def prefix_size(self, size: int) -> int:
        """Return the prefix length that any match must overlap, for a set of `size` shingles."""
        return size - math.ceil(self.ratio * size) + 1


def build_prefixed_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace the binary `text` column of the materialized `texts` with the `SETS_SCHEMA` columns.

    `text_id` must be a `monotonically_increasing_id`. `shared` lists the shingles that may also
    occur in other texts, and `prefixes` lists the shared shingles in each ordering's prefix. Both
    are null if a text has too many unshared shingles to match any other. `typicality` is the mean
    log frequency of the text's shingles.
    """
    row_count, total_bytes = texts.selectExpr(
        "count(*)", "nvl(sum(length(text)), 0) + 1"
    ).first()
    chunked = _with_chunk_ids(
        texts, rows_per_chunk=max(CHUNK_BYTES * row_count // total_bytes, 1)
    )
    bucket_bits = (total_bytes // BUCKET_BYTES).bit_length()

    def repartition_and_group(
        df: DataFrame, column: str, num_partitions: int
    ) -> GroupedData:
        num_partitions = max(num_partitions, core_count(texts.sparkSession))
        return df.repartitionById(num_partitions, column).groupBy(column)

    # Count shingles by the high bits of their hash. A collision can only overestimate a frequency.
    shift = 32 - bucket_bits
    requests = chunked.select("chunk", "text").mapInArrow(
        lambda batches: _requests(batches, similarity.shingle_words, shift),
        REQUESTS_SCHEMA,
    )
    by_bucket = repartition_and_group(requests, "bucket", 1 << bucket_bits)
    replies = scratch_table(
        by_bucket.applyInArrow(_count_shared_keys, REPLIES_SCHEMA), "frequencies"
    )
    num_partitions = total_bytes // BUCKET_BYTES + 1
    return (
        repartition_and_group(chunked, "chunk", num_partitions)
        .cogroup(repartition_and_group(replies, "chunk", num_partitions))
        .applyInArrow(
            lambda chunk, chunk_replies: _with_prefixes(
                chunk, chunk_replies, similarity, shift
            ),
            f"{texts.drop('text').schema.toDDL()}, {SETS_SCHEMA}",
        )
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A short text forms a single shingle."""
    for row_slice in row_ranges(texts):
        words = WordTokens(texts[row_slice], WHITESPACE)
        sizes = np.clip(words.counts, 1, shingle_words)
        shingles_by_size = {size: words.shingles(size) for size in set(sizes.tolist())}
        for offset, count, size in zip(
            words.firsts.tolist(), words.counts.tolist(), sizes.tolist()
        ):
            starts, hashes = shingles_by_size[size]
            text_hashes = np.sort(
                hashes[starts.searchsorted(offset) :][: count - size + 1]
            )
            yield text_hashes[run_starts(text_hashes)]


def _with_chunk_ids(texts: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Add a consecutive `chunk` ID for even partitioning, without shuffling the text."""
    # The table has one file per writer task, which bounds the broadcast size.
    file_counts = texts.groupBy(F.expr(f"text_id >> {ROW_BITS} AS file")).count()
    offsets = file_counts.selectExpr(
        "file", "sum(count) OVER (ORDER BY file) - count AS first"
    )
    chunk_expr = (
        f"int((first + text_id % {2**ROW_BITS}L) DIV {rows_per_chunk}) AS chunk"
    )
    with_file_id = texts.selectExpr("*", f"text_id >> {ROW_BITS} AS file")
    return with_file_id.join(F.broadcast(offsets), "file").selectExpr(
        *texts.columns, chunk_expr
    )


def _requests(
    batches: Iterable[pa.RecordBatch], shingle_words: int, shift: int
) -> Iterator[pa.RecordBatch]:
    """Yield shingle keys and their partial document frequencies for each chunk and bucket."""
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        for start, end in pairwise([*run_starts(chunk_ids), len(chunk_ids)]):
            hashes = np.concatenate(
                list(shingle_sets(batch["text"][start:end], shingle_words))
            )
            keys, counts = np.unique(hashes >> shift, return_counts=True)
            buckets = (keys >> 32).astype(np.int32)
            offsets = run_starts(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[offsets],
                    "chunk": np.full(len(offsets), chunk_ids[start]),
                    "keys": _to_list_array(keys.astype(np.int32), offsets),
                    "counts": _to_list_array(counts.astype(np.int32), offsets),
                }
            )


def _count_shared_keys(requests: pa.Table) -> pa.Table:
    """Sum one bucket's counts and return each chunk's keys whose total exceeds one, with totals."""
    keys = pc.list_flatten(requests["keys"]).to_numpy().view(np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, pc.list_flatten(requests["counts"]).to_numpy())[
        key_indices
    ]
    shared = np.flatnonzero(totals > 1)
    request_rows = pc.list_parent_indices(requests["keys"].combine_chunks()).to_numpy()[
        shared
    ]
    offsets = run_starts(request_rows)
    return pa.table(
        {
            "chunk": requests["chunk"].take(request_rows[offsets]),
            "keys": _to_list_array(
                np.int64(requests["bucket"][0].as_py() << 32) | keys[shared], offsets
            ),
            "counts": _to_list_array(
                np.minimum(totals[shared], 2**31 - 1).astype(np.int32), offsets
            ),
        }
    )


def _with_prefixes(
    chunk: pa.Table, replies: pa.Table, similarity: SimilarityConfig, shift: int
) -> pa.Table:
    keys, first_indices = np.unique(
        pc.list_flatten(replies["keys"]).to_numpy(), return_index=True
    )
    # Append the maximum uint64 as a sentinel so that searchsorted always returns a valid index.
    keys = np.append(keys, -1).view(np.uint64)
    counts = np.append(
        pc.list_flatten(replies["counts"]).to_numpy()[first_indices], 1
    ).astype(np.uint64)
    sizes = []
    typicalities = []
    shared_sets = []
    prefixes = []
    for hashes in shingle_sets(
        chunk["text"].combine_chunks(), similarity.shingle_words
    ):
        key_indices = keys.searchsorted(hashes >> shift)
        is_shared = keys[key_indices] == hashes >> shift
        shared = hashes[is_shared]
        frequencies = counts[key_indices[is_shared]]
        shared_prefix_size = similarity.prefix_size(len(hashes)) - (
            len(hashes) - len(shared)
        )
        can_match = shared_prefix_size > 0 and len(shared) > 0
        sizes.append(len(hashes))
        typicalities.append(
            np.log(frequencies).sum() / len(hashes) if can_match else None
        )
        shared_sets.append(shared.view(np.int64) if can_match else None)
        prefixes.append(
            _prefixes(shared, frequencies, shared_prefix_size, similarity.orders)
            if can_match
            else None
        )
    hash_list_type = pa.list_(pa.int64())
    return (
        chunk.drop_columns(["chunk", "text"])
        .append_column("size", pa.array(sizes, pa.int64()))
        .append_column("typicality", pa.array(typicalities, pa.float32()))
        .append_column("shared", pa.array(shared_sets, hash_list_type))
        .append_column("prefixes", pa.array(prefixes, pa.list_(hash_list_type)))
    )


def _prefixes(
    hashes: np.ndarray, counts: np.ndarray, size: int, orders: int
) -> list[np.ndarray]:
    """Return the first `size` of the sorted `hashes` per ordering; ties go to the smaller hash."""
    random_values = mix64(hashes + np.arange(orders, dtype=np.uint64)[:, None])
    sort_keys = counts * (FACTORS.start + random_values % len(FACTORS))
    return list(hashes.view(np.int64)[np.argsort(sort_keys, kind="stable")[:, :size]])


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(offsets, len(values)), values)
