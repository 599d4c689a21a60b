"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles. A document that contains enough of them must
contain one of the window's first few in any fixed order, so shingles are sorted by ascending corpus
frequency and only that prefix is joined (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008). A common phrase in an item therefore generates no candidates.
Candidates that pass the length and position filters are verified word by word, so hash collisions
cannot cause false positives.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.arrays import split_batches
from estatelake.llm.documents import (
    DOC_KEY,
    KEY_COLUMNS,
    TEXT_BYTES_SQL,
    join_results,
    merge_spans,
    split_by_keys,
)
from estatelake.llm.hash_filter import HashFilter
from estatelake.llm.words import NOT_ALPHANUMERIC, WordTokens
from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.sizing import repartition_for_parallelism


class MatchConfig(NamedTuple):
    """Criteria for matching a benchmark item in a document."""

    # An item with fewer words is treated as a single window.
    window_words: int = 10
    shingle_words: int = 3
    # Fraction of a window's shingles that must match at the same offset; 1 requires an exact match.
    min_containment: float = 1.0


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, spans, item_ids, n_items)` for each row of `docs`.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lower-cased. `spans`
    are the merged half-open word ranges that match a window of `benchmark(item_id, text)`, and
    `n_hit` counts the words in them. `item_ids` are the distinct ids of the matched items, in
    ascending order. `n_items` counts them, plus one if any matched item has a null id. Items with
    no words match nothing, and duplicate items count once. A null text has no words. Duplicate
    documents each get a row, other columns are ignored, and either table may be empty.
    """
    word_counts, windows, hits = _find_occurrences(docs, benchmark, config)
    matched_items = (
        salted_join(
            hits.select(*DOC_KEY, "window").distinct(), windows, ["window"], "inner"
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
            F.expr("any(item_id IS NULL) AS has_nameless"),
        )
    )
    return word_counts.join(
        merge_spans(hits).join(matched_items, DOC_KEY), DOC_KEY, "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(aggregate(spans, 0L, (n, span) -> n + span.end - span.start), 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(array_size(item_ids) + bigint(has_nameless), 0) AS n_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match."""
    _, _, hits = _find_occurrences(docs, benchmark, config)
    contaminated_keys = scratch_table(hits.select(*DOC_KEY).distinct(), "contaminated")
    candidate_docs, clean_docs = split_by_keys(docs, contaminated_keys)
    return clean_docs.union(
        join_results(candidate_docs, contaminated_keys, "left_anti")
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document word counts, the benchmark windows and each window's occurrences."""
    if not 0 < config.min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts = repartition_for_parallelism(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id)", *KEY_COLUMNS, f"{TEXT_BYTES_SQL} AS data"
    )
    windows = scratch_table(_build_benchmark_windows(benchmark, config), "windows")
    shingle_sizes = [
        row[0] for row in windows.select("shingle_words").distinct().collect()
    ]
    shingles = (
        windows.drop("item_id")
        .distinct()
        .selectExpr("*", "posexplode(tokens) AS (offset, token)")
        .drop("tokens")
    )
    corpus_stats = scratch_table(
        _count_words_and_shingles(texts, shingles, shingle_sizes), "census"
    )
    prefixes = scratch_table(_prefixes(shingles, corpus_stats), "prefixes")
    probes = scratch_table(
        _find_candidate_positions(texts, prefixes, shingle_sizes, config), "probes"
    )
    hits = scratch_table(
        _verified(salted_join(probes, prefixes, ["token"], "inner")), "hits"
    )
    word_counts = corpus_stats.filter("token IS NULL").select(
        "doc_id", *DOC_KEY, "n_words"
    )
    return word_counts, windows.select("window", "item_id").distinct(), hits


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows, with shingle hashes (`tokens`) and the `required` match count."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            words = WordTokens(batch["data"], NOT_ALPHANUMERIC)
            window_lengths = np.minimum(words.counts, config.window_words)
            for length in np.unique(window_lengths[window_lengths > 0]).tolist():
                shingle_size = min(config.shingle_words, length)
                num_shingles = length - shingle_size + 1
                shingle_starts, tokens = words.shingles(shingle_size)
                window_starts, _ = words.shingles(length)
                window_starts = window_starts[
                    window_lengths[words.rows[window_starts]] == length
                ]
                shingle_idx = np.searchsorted(shingle_starts, window_starts)[
                    :, None
                ] + np.arange(num_shingles)
                phrases = [
                    words.phrase(start, start + length) for start in window_starts
                ]
                min_matches = math.ceil(round(config.min_containment * num_shingles, 9))
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.rows[window_starts]),
                        "window": pa.array(phrases, pa.string()),
                        "length": np.full(len(window_starts), length),
                        "shingle_words": np.full(len(window_starts), shingle_size),
                        "required": np.full(len(window_starts), min_matches),
                        "tokens": pa.array(list(tokens.view(np.int64)[shingle_idx])),
                    }
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.selectExpr("item_id", f"{TEXT_BYTES_SQL} AS data").mapInArrow(
        generate_windows,
        f"item_id {id_type}, window string, length long, shingle_words long, required long,"
        " tokens array<long>",
    )


def _count_words_and_shingles(
    texts: DataFrame, shingles: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Emit per-document `n_words` rows and per-shingle partial `count` rows in a single pass."""
    bloom_filter = HashFilter.of(shingles, "token")
    schema = pa.schema(
        dict.fromkeys(["doc_id", *DOC_KEY, "n_words", "token", "count"], pa.int64())
    )

    def pad_with_nulls(columns: dict) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
        return pa.record_batch(
            [columns.get(name, nulls) for name in schema.names], schema
        )

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            words = WordTokens(batch["data"], NOT_ALPHANUMERIC)
            _, tokens = _filter_shingles(words, shingle_sizes, bloom_filter)
            tokens, counts = np.unique(tokens, return_counts=True)
            yield pad_with_nulls(
                {
                    "n_words": words.counts,
                    **{name: batch[name] for name in ("doc_id", *DOC_KEY)},
                }
            )
            yield pad_with_nulls({"token": tokens, "count": counts})

    return texts.mapInArrow(
        emit_counts, ", ".join(f"{name} long" for name in schema.names)
    )


def _prefixes(shingles: DataFrame, corpus_stats: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    frequencies = (
        corpus_stats.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(F.expr("sum(count) AS count"))
    )
    rank_sql = "row_number() OVER (PARTITION BY window ORDER BY count NULLS FIRST, token, offset)"
    return (
        salted_join(shingles, frequencies, ["token"])
        .selectExpr(
            "*",
            f"{rank_sql} AS rarity",
            "length - shingle_words + 1 - required AS spare",
        )
        .filter("rarity <= spare + 1 AND count > 0")
        .drop("rarity", "spare", "count")
    )


def _find_candidate_positions(
    texts: DataFrame, prefixes: DataFrame, shingle_sizes: list[int], config: MatchConfig
) -> DataFrame:
    """Find each `position` where a prefix token may occur, with the context needed to verify it."""
    bloom_filter = HashFilter.of(prefixes, "token")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            words = WordTokens(batch["data"], NOT_ALPHANUMERIC)
            positions, tokens = _filter_shingles(words, shingle_sizes, bloom_filter)
            row_idx = words.rows[positions]
            doc_starts = words.firsts[row_idx]
            n_words = words.counts[row_idx]
            context_starts = np.maximum(positions - config.window_words + 1, doc_starts)
            context_ends = np.minimum(
                positions + config.window_words, doc_starts + n_words
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_idx) for name in DOC_KEY},
                    "token": tokens,
                    "n_words": n_words,
                    "position": positions - doc_starts,
                    "context_start": context_starts - doc_starts,
                    "context": pa.array(
                        list(map(words.phrase, context_starts, context_ends)),
                        pa.string(),
                    ),
                }
            )

    return texts.mapInArrow(
        probe,
        "doc long, text_key long, token long, n_words long, position long, context_start long,"
        " context string",
    )


def _filter_shingles(
    words: WordTokens, shingle_sizes: list[int], bloom_filter: HashFilter
) -> tuple[np.ndarray, np.ndarray]:
    positions = [np.empty(0, np.int64)]
    tokens = [np.empty(0, np.uint64)]
    for size in shingle_sizes:
        starts, hashes = words.shingles(size)
        candidate_idx = bloom_filter.passing(hashes)
        positions.append(starts[candidate_idx])
        tokens.append(hashes[candidate_idx])
    return np.concatenate(positions), np.concatenate(tokens).view(np.int64)


def _verified(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window fits in the document and meets the containment threshold."""
    doc_words_sql = (
        "slice(split(context, ' '), int(start - context_start + 1), int(length))"
    )
    match_count_sql = """
        size(filter(
            sequence(1, int(length - shingle_words + 1)),
            first -> NOT array_contains(slice(agrees, first, int(shingle_words)), false)
        ))
    """
    return (
        candidates.filter("n_words >= length")
        .selectExpr("*", "position - offset AS start", "start + length AS end")
        .filter("start >= 0 AND end <= n_words")
        # Use explode so the optimizer cannot inline the comparison into the filter below,
        # where it would be evaluated once per shingle.
        .selectExpr(
            "*",
            f"explode(array(zip_with({doc_words_sql}, split(window, ' '), (a, b) -> a = b))) AS agrees",
        )
        .filter(f"{match_count_sql} >= required")
        .select(*DOC_KEY, "start", "end", "window")
    )
