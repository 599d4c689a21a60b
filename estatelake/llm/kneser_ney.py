"""Two interpolated Kneser-Ney bigram models, one per class, with shared counts.

Independently fitted models differ on every rare word by chance, and that noise masks the few
discriminative words. Here both models fall back on counts pooled across the classes, and weight a
word's class-specific counts by the evidence that its usage really differs between them.

Spark computes and smooths the counts, and writes every word and bigram in the training examples.
Scoring tasks read those tables directly through Arrow file systems, so the models never pass
through the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from estatelake.llm.arrays import run_starts, split_batches
from estatelake.llm.words import NOT_ALPHANUMERIC, WordTokens
from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import releasing_shuffles, scratch_table
from estatelake.sources.files import Folder

CLASSES = (0, 1)
# Sentinel values used in place of a word hash.
TEXT_START, UNSEEN = 0, 1
# Evidence is pooled across words with the same prefix, so it generalizes to rare inflections.
STEM_BYTES = (4, 5, 6)
OCCURRENCES_SCHEMA = "label int, previous long, word long, head long, new boolean"


class SmoothingConfig(NamedTuple):
    """Smoothing parameters for converting counts to probabilities."""

    discount: float = 0.75
    # A word is distinctive if one class uses it about this many times as often as the other.
    contrast: float = 30.0
    # Prior probability that a word is distinctive.
    distinctive_share: float = 0.001


class ClassModels:
    """Per-class bigram models, loaded from the `uri` returned by `fit_class_models`.

    `P(word | previous) = kept[bigram] / total[previous] + backoff[previous] * unigram[word]`,
    where `kept` is the discounted count. Each array has one row per class.
    """

    def __init__(self, uri: str):
        bigram_columns = ["bigram", *_format_per_class("kept{c}")]
        bigrams = pq.read_table(
            f"{uri}/bigrams", columns=bigram_columns, use_threads=False
        )
        words = pq.read_table(f"{uri}/words", use_threads=False)
        self._words = pd.Index(np.array(words["word"]))
        self._unigram, self._total, self._backoff = (
            _stack_by_class(words, prefix) for prefix in ("unigram", "total", "backoff")
        )
        # Sorted arrays use a third of a hash table's memory. A sentinel keeps lookups in bounds.
        order = np.argsort(bigrams["bigram"].to_numpy())
        self._bigrams = np.append(
            bigrams["bigram"].to_numpy()[order], np.iinfo(np.int64).max
        )
        self._kept = np.pad(
            _stack_by_class(bigrams, "kept").take(order, axis=1), ((0, 0), (0, 1))
        )

    def probabilities(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return `P(word | previous)` per class for each pair of word hashes."""
        keys, inverse = np.unique(previous << 1 ^ word, return_inverse=True)
        indices = self._bigrams.searchsorted(keys)
        discounted = (self._kept[:, indices] * (self._bigrams[indices] == keys))[
            :, inverse
        ]
        previous = self._word_numbers(previous)
        word = self._word_numbers(word)
        backoff_probs = np.multiply(
            self._backoff[:, previous], self._unigram[:, word], dtype=float
        )
        return discounted / self._total[:, previous] + backoff_probs

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each UTF-8 text's mean word log-probability per class, or 0 if it has no words."""
        words = WordTokens(texts, NOT_ALPHANUMERIC)
        log_probs = np.log(self.probabilities(*_bigrams(words)))
        sums = np.stack([np.bincount(words.rows, row, len(texts)) for row in log_probs])
        return sums / np.maximum(words.counts, 1)

    def _word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._words.get_indexer(hashes)
        return np.where(indices < 0, self._words.get_loc(UNSEEN), indices)


def fit_class_models(
    examples: DataFrame, path: str, smoothing: SmoothingConfig = SmoothingConfig()
) -> str:
    """Fit both models to `examples(label, data)`, with labels 0 and 1 and UTF-8 encoded texts.

    Write the models to the new directory `path` and return its URI.
    """
    with releasing_shuffles(examples.sparkSession):
        bigrams, words = count_ngrams(examples)
        count_columns = [name for name in words.columns if name not in ("word", "head")]
        totals = words.selectExpr(
            "count(*) words", *(f"nvl(sum({name}), 0) {name}" for name in count_columns)
        )
        totals = totals.first()
        scored = _with_distinctiveness(words, totals, smoothing)
        words = scratch_table(
            _interpolate_counts(scored, "contexts", totals, smoothing), "unigrams"
        )
        scored = salted_join(bigrams, words.select("word", "own"), ["word"], "inner")
        interpolated = _interpolate_counts(
            scored, "count", totals, smoothing
        ).selectExpr(
            "previous",
            "shiftleft(previous, 1) ^ word AS bigram",
            *_format_per_class("kept{c}", "mass{c}"),
        )
        interpolated.write.parquet(f"{path}/bigrams")
        stored_bigrams = examples.sparkSession.read.schema(interpolated.schema).parquet(
            f"{path}/bigrams"
        )
        _build_word_table(words, stored_bigrams, totals.words).write.parquet(
            f"{path}/words"
        )
    return Folder(examples.sparkSession, path).uri()


def count_ngrams(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized count tables for all bigrams and all words in `examples`.

    A bigram is counted once per text. A word's `contexts` is its number of distinct preceding
    words. Its `sightings` is the minimum of that and its document frequency, so that neither one
    long text nor many duplicates of a passage can inflate the evidence.
    """
    agg_exprs = _format_per_class(
        "count_if(label = {c}) count{c}", "count_if(label = {c} AND new) texts{c}"
    )
    bigrams = scratch_table(
        examples.select("label", "data")
        .mapInArrow(_distinct_bigrams, OCCURRENCES_SCHEMA)
        .groupBy("previous", "word", "head")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("count", F.expr("count0 + count1")),
        "bigrams",
    )
    agg_exprs = _format_per_class(
        "sum(count{c}) AS count{c}",
        "count_if(count{c} > 0) AS contexts{c}",
        "least(count_if(count{c} > 0), sum(texts{c})) AS sightings{c}",
    )
    words = bigrams.groupBy("word", "head").agg(
        *map(F.expr, ["count(*) AS contexts", *agg_exprs])
    )
    return bigrams, scratch_table(words, "words")


def _format_per_class(*templates: str) -> list[str]:
    return [template.format(c=label) for template in templates for label in CLASSES]


def _class_proportions(totals: Row, prefix: str) -> np.ndarray:
    counts = np.array([totals[f"{prefix}{label}"] + 1 for label in CLASSES])
    return counts / counts.sum()


def _with_distinctiveness(
    words: DataFrame, totals: Row, smoothing: SmoothingConfig
) -> DataFrame:
    """Add `own`, the posterior probability that a word is distinctive given its `sightings`."""
    baseline_probs = _class_proportions(totals, "sightings")
    distinctive_probs = baseline_probs * np.where(
        np.eye(len(CLASSES)), smoothing.contrast, 1
    )
    distinctive_probs /= distinctive_probs.sum(axis=1, keepdims=True)

    def max_llr_sql(count_template: str) -> str:
        """Build SQL for the largest log-likelihood ratio, given SQL for the count in class `{c}`."""
        class_llrs = (
            " + ".join(
                f"{weight}D * {count}"
                for weight, count in zip(weights, _format_per_class(count_template))
            )
            for weights in np.log(distinctive_probs / baseline_probs)
        )
        return f"greatest({', '.join(class_llrs)})"

    # Pre-aggregate by the longest stem to bound the window partition size for shorter stems.
    masks = [f"{256**length - 1}L" for length in STEM_BYTES]
    stemmed = words.selectExpr("*", f"head & {masks[-1]} AS stem")
    partition_keys = (
        ", ".join(f"stem & {mask}" for mask in masks[: i + 1])
        for i in range(len(masks))
    )
    stem_llrs = (
        max_llr_sql(f"sum(sightings{{c}}) OVER (PARTITION BY {keys})")
        for keys in partition_keys
    )
    stems = (
        stemmed.groupBy("stem")
        .agg(*map(F.expr, _format_per_class("sum(sightings{c}) AS sightings{c}")))
        .selectExpr("stem", f"greatest({', '.join(stem_llrs)}) AS pooled")
    )
    prior_log_odds = math.log(
        smoothing.distinctive_share / (1 - smoothing.distinctive_share)
    )
    posterior_sql = f"1 / (1 + exp(-({prior_log_odds}D + greatest(pooled, {max_llr_sql('sightings{c}')}))))"
    joined = salted_join(stemmed, stems, ["stem"], "inner")
    return joined.selectExpr(*words.columns, f"{posterior_sql} AS own")


def _interpolate_counts(
    counts: DataFrame, count_col: str, totals: Row, smoothing: SmoothingConfig
) -> DataFrame:
    """Interpolate per-class and pooled `count_col` into `mass`, and discount that into `kept`."""
    for label, proportion in zip(CLASSES, _class_proportions(totals, "count")):
        counts = counts.selectExpr(
            "*",
            f"float(own * {count_col}{label} / {proportion}D + (1 - own) * {count_col}) AS mass{label}",
            f"float(greatest(mass{label} - {smoothing.discount}D, 0)) AS kept{label}",
        )
    return counts


def _build_word_table(
    words: DataFrame, bigrams: DataFrame, vocab_size: int
) -> DataFrame:
    """Compute each word's per-class `unigram` probability, context `total` and `backoff` weight."""
    sums = words.selectExpr(
        *_format_per_class("nvl(sum(kept{c}), 0)", "nvl(sum(mass{c}), 0) + 1")
    ).first()
    columns = []
    for label, discounted, mass in zip(CLASSES, sums, sums[len(CLASSES) :]):
        uniform_prob = (1 - discounted / mass) / (vocab_size + 1)
        total_sql = f"greatest(followers{label}, 1)"
        columns += [
            f"float(nvl(kept{label}, 0) / {mass}D + {uniform_prob}D) AS unigram{label}",
            f"float({total_sql}) AS total{label}",
            f"float(greatest(1 - nvl(direct{label}, 0) / {total_sql}, 1e-9)) AS backoff{label}",
        ]
    agg_exprs = _format_per_class(
        "sum(kept{c}) AS direct{c}", "sum(mass{c}) AS followers{c}"
    )
    contexts = bigrams.groupBy(F.expr("previous AS word")).agg(*map(F.expr, agg_exprs))
    unseen = words.sparkSession.range(UNSEEN, UNSEEN + 1, numPartitions=1).toDF("word")
    vocabulary = words.join(contexts, "word", "full").unionByName(
        unseen, allowMissingColumns=True
    )
    return vocabulary.selectExpr("word", *columns)


def _bigrams(words: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    word = words.hashes.view(np.int64)
    previous = np.roll(word, 1)
    previous[words.firsts[words.counts > 0]] = TEXT_START
    return previous, word


def _distinct_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct bigrams, flagging one per distinct second word as `new`."""
    for batch in split_batches(batches, "data"):
        words = WordTokens(batch["data"], NOT_ALPHANUMERIC)
        previous, word = _bigrams(words)
        order = np.lexsort([previous, word, words.rows])
        order = order[run_starts(words.rows[order], word[order], previous[order])]
        is_new = np.zeros(len(order), bool)
        is_new[run_starts(words.rows[order], word[order])] = True
        yield pa.record_batch(
            {
                "label": batch["label"].take(words.rows[order]),
                "previous": previous[order],
                "word": word[order],
                "head": words.heads.view(np.int64)[order],
                "new": is_new,
            }
        )


def _stack_by_class(table: pa.Table, prefix: str) -> np.ndarray:
    return np.stack([table[f"{prefix}{label}"].to_numpy() for label in CLASSES])
