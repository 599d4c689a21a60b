"""Exact substring deduplication across documents, using run-length indexes.

A corpus-wide index does not fit on one machine, so anchors first co-locate each candidate passage
with its earliest possible source document. Tasks index the sources and stream the candidates
through the index; a matching statistic that reaches the minimum length marks a duplicate. Copies
are never indexed, and identical passages in the same batch are streamed only once.

A window can share an anchor with a document that does not contain it. Such a window stays
unmatched and is compared with its other occurrences in a later pass that anchors on full windows.
That pass is much more expensive per byte, so anchors are longer than most common phrases.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.anchors import REGION_BYTES, AnchorConfig, find_shared_passages
from estatelake.llm.arrays import (
    concat_with_offsets,
    group_positions,
    row_ranges,
    run_starts,
    split_batches,
)
from estatelake.llm.documents import (
    DOC_KEY,
    KEY_COLUMNS,
    TEXT_BYTES_SQL,
    join_results,
    merge_spans,
)
from estatelake.llm.run_length_index import RunLengthIndex
from estatelake.operators.unions import union_batches
from estatelake.scaling.scratch import releasing_shuffles, scratch_table
from estatelake.scaling.sizing import shuffle_partition_count

INDEX_BYTES = 512 * 1024
STREAM_BYTES = 1536 * 1024
MIN_PART_BYTES = 16 * 1024


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add the `spans` from `find_repeated_spans` to `docs`, and the remaining bytes as `kept`.

    `kept` is binary because a span may split a multi-byte character. Null or empty text yields no
    spans and an empty `kept`. Each input row produces one output row, and duplicate rows get the
    same result. Existing `spans` and `kept` columns are replaced; all others are preserved.
    """
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary")
    with_spans = join_results(docs, find_repeated_spans(docs, min_bytes), "left")
    with_spans = with_spans.withColumn("spans", F.expr("coalesce(spans, array())"))
    return with_spans.withColumn(
        "kept", remove_spans_udf(F.expr(TEXT_BYTES_SQL), "spans")
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return the `spans` duplicated from earlier documents, omitting documents that have none.

    Spans cover the substrings of `min_bytes` UTF-8 bytes that also occur under a smaller `doc_id`.
    They are maximal, sorted, half-open byte ranges. Repeats within a document, or across rows with
    the same ID, are ignored. Null IDs sort last.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be 1 or more")
    regions = _split_into_regions(docs, min_bytes)
    matched = []
    with releasing_shuffles(docs.sparkSession):
        for seed in itertools.count():
            anchor_config = _make_anchor_config(min_bytes, seed)
            passages = scratch_table(
                find_shared_passages(regions, anchor_config), "passages"
            )
            segments = scratch_table(_search(passages, min_bytes), "stretches")
            matched.append(
                segments.filter("data IS NULL").select(*DOC_KEY, "start", "end")
            )
            regions = segments.filter("data IS NOT NULL").select(
                *DOC_KEY, "start", "data"
            )
            if regions.isEmpty():
                return merge_spans(union_batches(*matched))


def _make_anchor_config(min_bytes: int, seed: int) -> AnchorConfig:
    """Anchor on two thirds of a window in the first pass (seed 0), then on full windows."""
    return AnchorConfig(
        min_bytes, min_bytes if seed else (2 * min_bytes + 1) // 3, seed
    )


def _split_into_regions(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping regions of bounded size, with each window in exactly one."""
    start_expr = (
        f"explode(sequence(0L, length(data) - {min_bytes}, {REGION_BYTES})) AS start"
    )
    region_expr = f"substring(data, start + 1, {REGION_BYTES + min_bytes - 1}) AS data"
    return (
        docs.selectExpr(*KEY_COLUMNS, f"{TEXT_BYTES_SQL} AS data")
        .filter(f"length(data) >= {min_bytes}")
        .selectExpr("*", start_expr)
        .selectExpr(*DOC_KEY, "start", region_expr)
    )


def _search(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Split candidate passages into matched segments (null `data`) and unmatched segments."""
    num_partitions = shuffle_partition_count(passages.sparkSession)
    return (
        _with_groups(passages, 4 * num_partitions)
        .repartition(num_partitions, "group")
        .sortWithinPartitions("group", F.desc("is_source"), F.xxhash64("data"))
        .mapInArrow(
            lambda batches: _stream_groups(batches, min_bytes),
            "doc long, text_key long, start long, end long, data binary",
        )
    )


def _with_groups(passages: DataFrame, target_groups: int) -> DataFrame:
    """Group passages by owner, salting skewed owners across multiple groups.

    An owner's sources are replicated to each of its groups. Fewer than `target_groups` owners can
    exceed `1 / target_groups` of the total bytes, which bounds the broadcast size.
    """
    candidates = passages.filter("NOT is_source")
    total_bytes = candidates.selectExpr("coalesce(sum(length(data)), 0)").first()[0]
    group_bytes = max(total_bytes // target_groups + 1, MIN_PART_BYTES)
    salt_counts = candidates.groupBy("owner").agg(
        F.expr(f"ceil(sum(length(data)) / {group_bytes}) AS parts")
    )
    salts = "if(is_source, sequence(0, parts - 1), array(pmod(xxhash64(doc, start), parts)))"
    return (
        passages.join(F.broadcast(salt_counts.filter("parts > 1")), "owner", "left")
        .fillna({"parts": 1})
        .selectExpr("*", f"explode({salts}) AS part")
        .selectExpr(
            *DOC_KEY, "start", "data", "is_source", "xxhash64(owner, part) AS group"
        )
    )


def _stream_groups(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Match sorted passages batch by batch, carrying the last group's sources into the next batch.

    Groups can safely share an index: a window found in any source has that source's anchor, so the
    source document owns the anchor and must be the earlier document.
    """
    carryover = []
    for batch in split_batches(batches, "data", STREAM_BYTES):
        sources = pa.concat_batches([*carryover, batch.filter(batch["is_source"])])
        candidates = batch.filter(pc.invert(batch["is_source"]))
        if len(candidates):
            yield _match_passages(candidates, sources["data"].unique(), min_bytes)
        carryover = [sources.filter(pc.equal(sources["group"], batch["group"][-1]))]


def _match_passages(
    candidates: pa.RecordBatch, sources: pa.Array, min_bytes: int
) -> pa.RecordBatch:
    """Match each passage for its earliest document only; mark later copies as full duplicates."""
    passage_ids = candidates["data"].dictionary_encode().indices.to_numpy()
    doc_ids = candidates["doc"].to_numpy()
    min_doc_ids = np.full(len(candidates), doc_ids.max())
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    is_copy = doc_ids > min_doc_ids[passage_ids]
    segments = _find_unmatched_spans(candidates.filter(~is_copy), sources, min_bytes)
    copies = candidates.filter(is_copy)
    copy_segments = {
        **{name: copies[name] for name in (*DOC_KEY, "start")},
        "end": pc.add(copies["start"], pc.binary_length(copies["data"])),
        "data": pa.nulls(len(copies), candidates["data"].type),
    }
    return pa.concat_batches([segments, pa.record_batch(copy_segments)])


def _find_unmatched_spans(
    candidates: pa.RecordBatch, sources: pa.Array, min_bytes: int
) -> pa.RecordBatch:
    data, offsets = concat_with_offsets(candidates["data"])
    is_matched = np.zeros(len(data), bool)
    for row_slice in row_ranges(sources, INDEX_BYTES):
        index = RunLengthIndex(*concat_with_offsets(sources[row_slice]))
        is_matched |= index.matching_statistics(data, offsets, min_bytes) == min_bytes

    row_indices, window_offsets = group_positions(np.diff(offsets) - min_bytes + 1)
    run_offsets = run_starts(
        row_indices, is_matched[offsets[row_indices] + window_offsets]
    )
    lengths = np.diff(run_offsets, append=len(row_indices)) + min_bytes - 1
    row_indices, window_offsets = row_indices[run_offsets], window_offsets[run_offsets]
    starts = candidates["start"].to_numpy()[row_indices] + window_offsets
    unmatched = [
        None if is_matched[offset] else data[offset : offset + length]
        for offset, length in zip(
            (offsets[row_indices] + window_offsets).tolist(), lengths.tolist()
        )
    ]
    return pa.record_batch(
        {
            **{name: candidates[name].take(row_indices) for name in DOC_KEY},
            "start": starts,
            "end": starts + lengths,
            "data": pa.array(unmatched, candidates["data"].type),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    starts, ends = (field.to_pylist() for field in spans.flatten().flatten())
    offsets = itertools.accumulate(spans.value_lengths().to_pylist(), initial=0)

    def strip_spans(text: bytes, first_span: int, end_span: int) -> bytes:
        gaps = zip(
            [0, *ends[first_span:end_span]], [*starts[first_span:end_span], len(text)]
        )
        return b"".join(text[start:end] for start, end in gaps)

    rows = zip(texts, itertools.pairwise(offsets))
    return pa.array(
        [strip_spans(text.as_py(), *span_range) for text, span_range in rows],
        texts.type,
    )
