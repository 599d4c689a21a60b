"""Align the output of two tokenizers over a corpus for cross-tokenizer distillation.

Tokenizer A is byte-level and B is a SentencePiece model. A text is split into groups at the byte
offsets where both end a token, and each A token is linked to every B token in its group.

An `alignment` is a binary column of little-endian 32-bit codes. Each group stores its A ids
followed by its B ids, with B ids encoded as `-1 - id`. Use `token_groups` to unpack it.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelake.functions.names import unused_name
from estatelake.llm.arrays import (
    concat_with_offsets,
    group_positions,
    row_ranges,
    run_starts,
    split_batches,
)
from estatelake.llm.token_spans import CODE_DTYPE, Aligner
from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import releasing_shuffles, scratch_table
from estatelake.scaling.sizing import repartition_for_parallelism

ID_BITS = 21
ID_MASK = 2**ID_BITS - 1
PAIR_BITS = 2 * ID_BITS
PAIR_KEY_SQL = f"shiftleft(bigint(id_a), {ID_BITS}) | id_b"
# Groups with more links than this have their ids deduplicated before pairing.
LARGE_GROUP_LINKS = 256
PAIRS_PER_AGGREGATION = 4_000_000
# 34 MB at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000
ALIGNMENT_SCHEMA = "alignment binary, n_a long, n_b long, n_groups long"
SCORES_SCHEMA = "n_links long, n_best long, count_sum long, rare array<struct<pair: long, links: long>>"


def align_tokens(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Replace `text` with its `alignment`, token counts `n_a` and `n_b`, and `n_groups`.

    Both paths are tokenizer files on the driver. A space is prepended to the text for A, while B
    adds that space itself. Special token strings are treated as plain text. Texts that are null,
    empty, or do not round-trip byte for byte through both tokenizers produce no tokens.
    Rows are aligned independently, so ids may be null or duplicated.
    """
    with open(byte_level_path, "rb") as file_a, open(
        sentencepiece_path, "rb"
    ) as file_b:
        broadcast_models = docs.sparkSession.sparkContext.broadcast(
            (file_a.read(), file_b.read())
        )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = None
        for batch in split_batches(batches, "text"):
            aligner = aligner or Aligner(*broadcast_models.value)
            alignments = pa.array(aligner.align(batch["text"].to_pylist()), pa.binary())
            passthrough = batch.drop_columns("text")
            columns = [
                *passthrough.columns,
                alignments,
                *_count_tokens_and_groups(alignments),
            ]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *added_schema.names]
            )

    added_schema = StructType.fromDDL(ALIGNMENT_SCHEMA)
    valid_text = F.expr("coalesce(try_validate_utf8(text), '')")
    df = (
        repartition_for_parallelism(docs)
        .drop(*added_schema.names)
        .withColumn("text", valid_text)
    )
    return df.mapInArrow(
        align_batches, StructType([*df.drop("text").schema, *added_schema])
    )


def link_counts(alignments: DataFrame) -> DataFrame:
    """Count the rows linking each token pair, returning `(id_a, id_b, documents, is_best)`.

    `is_best` marks the pairs with the highest count for their A id. Duplicate rows all count.
    """
    partial_counts_df = alignments.select("alignment").mapInArrow(
        _count_pairs, "pair long, documents long"
    )
    with releasing_shuffles(alignments.sparkSession):
        # Each `id_a` window partition is bounded by B's vocabulary size, regardless of corpus size.
        return scratch_table(
            partial_counts_df.groupBy("pair")
            .agg(F.expr("sum(documents) AS documents"))
            .selectExpr(
                f"int(pair >> {ID_BITS}) id_a",
                f"int(pair & {ID_MASK}) id_b",
                "documents",
            )
            .selectExpr(
                "*", "documents = max(documents) OVER (PARTITION BY id_a) AS is_best"
            ),
            "link-counts",
        )


def score_links(
    alignments: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace `alignment` with scores measuring agreement with precomputed `link_counts`.

    `n_links` is the number of links, `n_best` counts those whose pair is marked `is_best`, and
    `count_sum` sums the document counts of all links (0 for pairs missing from `counts_df`). The
    most frequent pairs are broadcast and the rest are joined, so the result does not depend on
    `max_broadcast_pairs`.
    """
    counts_df = counts_df.selectExpr(f"{PAIR_KEY_SQL} AS pair", "documents", "is_best")
    threshold = _broadcast_count_threshold(counts_df, max_broadcast_pairs)
    frequent_pairs = counts_df.where(f"documents > {threshold}").toArrow()
    lookup = counts_df.sparkSession.sparkContext.broadcast(
        [col.to_numpy() for col in frequent_pairs]
    )
    score_udf = F.arrow_udf(
        lambda batch: _score_alignments(batch, *lookup.value), SCORES_SCHEMA
    )
    score_col, rare_col, row_id_col = (
        unused_name(name, alignments.columns) for name in ("own", "rest", "row")
    )
    scored_df = alignments.withColumn(score_col, score_udf("alignment")).drop(
        "alignment"
    )
    totals = {
        name: F.col(score_col)[name] for name in ("n_links", "n_best", "count_sum")
    }
    if threshold:
        scored_df = scratch_table(
            scored_df.withColumn(row_id_col, F.monotonically_increasing_id()), "scores"
        )
        rare_df = salted_join(
            scored_df.selectExpr(row_id_col, f"inline({score_col}.rare)"),
            counts_df,
            ["pair"],
            "inner",
        )
        sums_sql = "struct(sum(links * int(is_best)) AS n_best, sum(links * documents) AS count_sum)"
        scored_df = scored_df.join(
            rare_df.groupBy(row_id_col).agg(F.expr(f"{sums_sql} AS {rare_col}")),
            row_id_col,
            "left",
        )
        for name in ("n_best", "count_sum"):
            totals[name] += F.expr(f"coalesce({rare_col}.{name}, 0)")
    return scored_df.withColumns(totals).drop(score_col, rare_col, row_id_col)


def token_groups(alignment_col: str = "alignment") -> Column:
    """Unpack an alignment into an array of groups, each with token id arrays `a` and `b`."""

    @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def unpack_groups(alignments: pa.Array) -> pa.Array:
        codes, row_offsets = _unpack_codes(alignments)
        starts, sizes = _sides(codes)
        ids_a = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes[:, 0])), codes[codes >= 0]
        )
        ids_b = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes[:, 1])), ~codes[codes < 0]
        )
        groups = pa.StructArray.from_arrays([ids_a, ids_b], ["a", "b"])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[:, 0], row_offsets), groups
        )

    return unpack_groups(alignment_col)


def groups_digest(alignment_col: str = "alignment") -> Column:
    """Return the hex SHA-256 of an alignment serialized as `a1,a2|b1;a3|b2,b3`, or '' if empty."""

    @F.arrow_udf("string")
    def compute_digests(alignments: pa.Array) -> pa.Array:
        serialized = (
            text
            for rows in row_ranges(alignments)
            for text in _serialize_alignments(alignments[rows])
        )
        return pa.array(
            hashlib.sha256(text).hexdigest() if text else "" for text in serialized
        )

    return compute_digests(alignment_col)


def _unpack_codes(alignments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated codes and row offsets. The last offset is the total code count."""
    data, byte_offsets = concat_with_offsets(alignments)
    return np.frombuffer(data, CODE_DTYPE), byte_offsets // CODE_DTYPE.itemsize


def _sides(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and counts of the A and B tokens in each group."""
    starts = run_starts(codes < 0)
    return starts.reshape(-1, 2), np.diff(starts, append=len(codes)).reshape(-1, 2)


def _row_sums(values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[row_offsets])


def _count_tokens_and_groups(alignments: pa.Array) -> list[np.ndarray]:
    """Count the A tokens, B tokens and groups in each row."""
    codes, row_offsets = _unpack_codes(alignments)
    starts, sizes = _sides(codes)
    group_offsets = np.searchsorted(starts[:, 0], row_offsets)
    return [
        _row_sums(sizes[:, 0], group_offsets),
        _row_sums(sizes[:, 1], group_offsets),
        np.diff(group_offsets),
    ]


def _serialize_alignments(alignments: pa.Array) -> Iterator[bytes]:
    codes, row_offsets = _unpack_codes(alignments)
    is_b = codes < 0
    # Append a placeholder digit to each id, to be overwritten by its delimiter.
    id_strings = pc.cast(
        pa.array(np.where(is_b, ~codes, codes) * 10 + 1), pa.large_string()
    )
    id_strings = pc.ascii_lpad(id_strings, 2, "0")
    offsets = np.frombuffer(id_strings.buffers()[1], np.int64, len(id_strings) + 1)
    text = np.frombuffer(id_strings.buffers()[2] or b"", np.uint8).copy()
    delimiters = np.frombuffer(b",|;,", np.uint8)
    text[offsets[1:] - 1] = delimiters[2 * is_b.view(np.uint8) + np.roll(is_b, -1)]
    return (
        text[start:end][:-1].tobytes() for start, end in pairwise(offsets[row_offsets])
    )


def _extract_links(alignments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct token id pairs, their link counts, and the row offsets."""
    codes, row_offsets = _unpack_codes(alignments)
    starts, sizes = _sides(codes)
    row_keys = np.arange(len(row_offsets)) << PAIR_BITS
    keys_a = (
        np.repeat(row_keys[:-1], np.diff(row_offsets))
        | codes.astype(np.int64) << ID_BITS
    )
    keys_b = ~codes

    is_large = sizes[:, 0] * sizes[:, 1] > LARGE_GROUP_LINKS
    idx_a, idx_b = group_positions(
        np.repeat(np.where(is_large, 0, sizes[:, 1]), sizes[:, 0])
    )
    idx_b += np.repeat(starts[:, 1], sizes[:, 0])[idx_a]
    keys = [keys_a[codes >= 0][idx_a] | keys_b[idx_b]]
    weights = []
    for (start_a, start_b), size_b in zip(starts[is_large], sizes[is_large, 1]):
        ids_a, counts_a = np.unique(keys_a[start_a:start_b], return_counts=True)
        ids_b, counts_b = np.unique(
            keys_b[start_b : start_b + size_b], return_counts=True
        )
        keys.append(np.bitwise_or.outer(ids_a, ids_b).ravel())
        weights.append(np.outer(counts_a, counts_b).ravel())
    unique_keys, num_links = np.unique(np.concatenate(keys), return_counts=True)
    for group_keys, weight in zip(keys[1:], weights):
        num_links[np.searchsorted(unique_keys, group_keys)] += weight - 1
    return (
        unique_keys & (2**PAIR_BITS - 1),
        num_links,
        np.searchsorted(unique_keys, row_keys),
    )


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the rows linking each pair, pre-aggregating across batches before yielding to Spark."""
    pair_buffer, num_buffered = [], 0

    def aggregate_buffer() -> pa.RecordBatch:
        pairs, doc_counts = np.unique(np.concatenate(pair_buffer), return_counts=True)
        return pa.record_batch({"pair": pairs, "documents": doc_counts})

    for batch in split_batches(batches, "alignment"):
        pair_buffer.append(_extract_links(batch["alignment"])[0])
        num_buffered += len(pair_buffer[-1])
        if num_buffered >= PAIRS_PER_AGGREGATION:
            yield aggregate_buffer()
            pair_buffer, num_buffered = [], 0
    if pair_buffer:
        yield aggregate_buffer()


def _broadcast_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return a document count exceeded by at most `max_pairs` pairs, or 0 if all pairs fit."""
    histogram = (
        counts_df.groupBy(F.expr("length(bin(documents)) AS bits")).count().collect()
    )
    for bits, num_pairs in sorted(histogram, reverse=True):
        max_pairs -= num_pairs
        if max_pairs < 0:
            return 2**bits - 1
    return 0


def _score_alignments(
    alignments: pa.Array,
    frequent_pairs: np.ndarray,
    doc_counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    """Score links whose pair is in `frequent_pairs` and return the unmatched pairs in `rare`."""
    # `get_indexer` returns -1 for missing pairs, so append default values at that index.
    index, doc_counts, is_best = (
        pd.Index(frequent_pairs),
        np.append(doc_counts, 0),
        np.append(is_best, False),
    )

    def score_rows(rows: slice) -> pa.Array:
        pairs, num_links, row_offsets = _extract_links(alignments[rows])
        pair_idx = index.get_indexer(pairs)
        sums = [
            _row_sums(num_links * weight, row_offsets)
            for weight in (1, is_best[pair_idx], doc_counts[pair_idx])
        ]
        unmatched = np.flatnonzero(pair_idx < 0)
        entries = pa.StructArray.from_arrays(
            [pairs[unmatched], num_links[unmatched]], ["pair", "links"]
        )
        rare_pairs = pa.ListArray.from_arrays(
            np.searchsorted(unmatched, row_offsets), entries
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_pairs], ["n_links", "n_best", "count_sum", "rare"]
        )

    return pa.concat_arrays(list(map(score_rows, row_ranges(alignments))))
