"""Detect and collapse repeated word sequences from broken scrapers and degenerate model output.

A run is a sequence of words with minimal period q, meaning that words q positions apart are
identical. It spans at least two periods and cannot be extended in either direction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.arrays import row_ranges
from estatelake.llm.documents import TEXT_BYTES_SQL
from estatelake.llm.tandem_repeats import maximal_runs
from estatelake.llm.words import WHITESPACE
from estatelake.scaling.sizing import repartition_for_parallelism

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
IS_WORD_BYTE = bytes(code not in WHITESPACE for code in range(256))


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each document's `runs` of at least `min_words` words, and its `collapsed` text.

    Texts are split on ASCII whitespace and words are compared exactly. A run's zero-based `start`,
    `length` and `period` are measured in words. Runs are sorted by start, then period, and may
    overlap. Words after the first period of any run are removed along with their preceding
    whitespace, and the rest of the text is unchanged. A null text has no runs and collapses to an
    empty string. Rows are processed independently, without a shuffle, so ids may be null or
    duplicated.
    """

    @F.arrow_udf(f"runs {RUNS_TYPE}, collapsed binary")
    def collapse_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_and_collapse_runs(texts[row_range], min_words)
                for row_range in row_ranges(texts)
            ]
        )

    result = collapse_runs_udf(F.expr(TEXT_BYTES_SQL))
    collapsed = F.coalesce(result["collapsed"].cast("string"), "text", F.lit(""))
    return repartition_for_parallelism(docs).withColumns(
        {"runs": result["runs"], "collapsed": collapsed}
    )


def _find_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.Array:
    """Return each text's runs and its collapsed text, which is null if nothing was removed.

    All texts share one suffix array. Each uses a disjoint symbol range, so runs cannot span texts.
    """
    values = texts.to_pylist()
    data = b" ".join([b"", *values, b""])
    text_starts = np.cumsum([1, *(len(text) + 1 for text in values)])
    in_word = np.frombuffer(data.translate(IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_offsets = np.searchsorted(boundaries[0::2], text_starts)

    word_rows = np.repeat(np.arange(len(values)), np.diff(word_offsets))
    symbols = np.append(
        word_rows * len(boundaries) + _word_numbers(data, boundaries), -1
    )
    runs = maximal_runs(symbols)
    start, end, period = runs[:, runs[1] - runs[0] >= min_words]
    run_offsets = np.searchsorted(start, word_offsets)
    run_structs = pa.StructArray.from_arrays(
        [start - word_offsets[word_rows[start]], end - start, period],
        ["start", "length", "period"],
    )

    word_ends = boundaries[1::2]
    repeat_ranges = np.array([word_ends[start + period - 1], word_ends[end - 1]]).T
    collapsed = [None] * len(values)
    for row in np.flatnonzero(np.diff(run_offsets)):
        relative_ranges = (
            repeat_ranges[run_offsets[row] : run_offsets[row + 1]] - text_starts[row]
        )
        collapsed[row] = b"".join(
            _exclude_ranges(values[row], relative_ranges.tolist())
        )
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(run_offsets, run_structs),
            pa.array(collapsed, pa.binary()),
        ],
        ["runs", "collapsed"],
    )


def _word_numbers(data: bytes, boundaries: np.ndarray) -> np.ndarray:
    """Dictionary-encode the words in `data`. `boundaries` alternates word start and end offsets."""
    offsets = np.append(boundaries, len(data))
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return (
        words_and_gaps.take(np.arange(0, len(boundaries), 2))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _exclude_ranges(text: bytes, byte_ranges: list[list[int]]) -> Iterator[bytes]:
    """Yield the segments of `text` not covered by any of `byte_ranges`."""
    position = 0
    for start, end in sorted(byte_ranges):
        yield text[position:start]
        position = max(position, end)
    yield text[position:]
