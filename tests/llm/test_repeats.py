import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelake.llm import repeats
from estatelake.llm.anchors import REGION_BYTES, AnchorConfig, window_anchors
from estatelake.llm.arrays import concat_with_offsets
from estatelake.llm.repeats import _stream_groups, _with_groups, remove_repeats
from estatelake.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import collect_dicts

byte_strings = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab", b"a" * 90]), max_size=12
).map(b"".join)


def brute_force_remove_repeats(rows, min_bytes):
    encoded = [
        (2**63 if row[0] is None else row[0], (row[1] or "").encode()) for row in rows
    ]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_by_window.setdefault(data[offset : offset + min_bytes], doc_id)
    for row, (doc_id, data) in zip(rows, encoded):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if first_doc_by_window[data[offset : offset + min_bytes]] < doc_id:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield row[0], bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ), spans


def assert_equals_brute_force(result_df, rows, min_bytes):
    actual = [
        (
            row["doc_id"],
            row["kept"],
            [(span["start"], span["end"]) for span in row["spans"]],
        )
        for row in collect_dicts(result_df.select("doc_id", "kept", "spans"))
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, min_bytes))


@settings(deadline=None)
@given(byte_strings)
def test_suffixes_are_sorted(data):
    order = suffix_array(np.frombuffer(data, np.uint8))
    assert order.tolist() == sorted(range(len(data)), key=lambda offset: data[offset:])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(byte_strings, min_size=1, max_size=4),
    st.lists(byte_strings, max_size=3),
    st.sampled_from([1, 2, 7, 120]),
)
def test_matching_statistics_returns_longest_match_lengths(texts, patterns, max_length):
    index = RunLengthIndex(*concat_with_offsets(pa.array(texts)))
    actual = index.matching_statistics(
        *concat_with_offsets(pa.array(patterns, pa.binary())), max_length
    )

    def get_match_length(suffix):
        return max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in text for text in texts)
        )

    assert actual.tolist() == [
        get_match_length(p[offset : offset + max_length])
        for p in patterns
        for offset in range(len(p))
    ]


def test_duplicate_texts_do_not_increase_index_run_count():
    text = generate_text(1, 200).encode()
    single_index, duplicated_index = (
        RunLengthIndex(*concat_with_offsets(pa.array([text] * n))) for n in (1, 50)
    )
    assert duplicated_index.run_count == single_index.run_count < len(text)


@pytest.mark.parametrize("size, anchor_bytes", [(50, 25), (50, 50), (5, 3)])
def test_anchor_depends_only_on_its_window(size, anchor_bytes):
    data = generate_text(2, 40).encode()
    config = AnchorConfig(size, anchor_bytes, seed=1)
    windows = [data[offset : offset + size] for offset in range(len(data) - size + 1)]
    expected = [window_anchors(window, config)[0] for window in windows]
    assert window_anchors(data, config).tolist() == expected


def test_removal_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr("estatelake.llm.repeats.MIN_PART_BYTES", 500)
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 25_000)
    excerpts = [passage[rng.randrange(99) :] for _ in range(60)]
    rows = [
        (n, f"{generate_text(n, 9)} {excerpt} {generate_text(n + 60, 9)}")
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [(100 + n, generate_text("copy", 50)) for n in range(60)]
    rows += [(200, long_text), (201, "x" * 49), (202, "x" * 50), (203, "x" * 51)]
    cross_region_bytes = long_text.encode()[REGION_BYTES - 30 : REGION_BYTES + 30]
    rows += [
        (204, cross_region_bytes.decode(errors="ignore")),
        (205, generate_text("self", 20) * 3),
    ]
    # Matches must not span document boundaries: neither half contains the concatenated string.
    halves = "abcdefghij" * 3, "klmnopqrst" * 3
    rows += [
        (300, halves[0]),
        (301, halves[1]),
        (302, "".join(halves)),
        *EDGE_CASE_DOCUMENTS,
    ]

    result_df = remove_repeats(documents(spark, rows))
    assert_equals_brute_force(result_df, rows, 50)
    assert_other_columns_preserved(result_df, "spans", "kept")


def test_detects_repeated_windows_missing_from_anchor_owner(spark, without_broadcast):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    assert_equals_brute_force(remove_repeats(documents(spark, rows), 13), rows, 13)


def test_source_passages_are_retained_across_batches_and_indexes(monkeypatch):
    monkeypatch.setattr("estatelake.llm.repeats.INDEX_BYTES", 1)
    passages = [
        (1, True, b"abcd"),
        (1, True, b"wxyz"),
        (1, False, b"wxy"),
        (1, False, b"abcq"),
    ]
    batches = [
        pa.RecordBatch.from_pylist(
            [
                dict(
                    doc=n,
                    text_key=0,
                    start=10,
                    group=group,
                    is_source=is_source,
                    data=data,
                )
            ]
        )
        for n, (group, is_source, data) in enumerate(passages)
    ]
    actual = (
        pa.Table.from_batches(_stream_groups(batches, 3))
        .drop_columns("text_key")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == [
        (2, 10, 13, None),
        (3, 10, 13, None),
        (3, 11, 14, b"bcq"),
    ]


def test_only_earliest_passage_copies_are_forwarded_to_next_pass():
    passages = [(0, b"abcd"), *((doc_id, b"abcq") for doc_id in (7, 3, 9, 3))]
    batch = pa.RecordBatch.from_pylist(
        [
            dict(
                doc=doc_id,
                text_key=0,
                start=10 * n,
                group=1,
                is_source=doc_id == 0,
                data=data,
            )
            for n, (doc_id, data) in enumerate(passages)
        ]
    )
    actual = (
        pa.Table.from_batches(_stream_groups([batch], 3))
        .drop_columns("text_key")
        .to_pylist()
    )
    assert sort_rows(tuple(row.values()) for row in actual) == [
        *(
            (3, 20, 23, None),
            (3, 21, 24, b"bcq"),
            (3, 40, 43, None),
            (3, 41, 44, b"bcq"),
        ),
        *((7, 10, 14, None), (9, 30, 34, None)),
    ]


def test_short_common_phrase_generates_no_search_candidates(spark, monkeypatch):
    candidate_counts = []
    original_search = repeats._search

    def search_spy(passages_df, min_bytes):
        candidate_counts.append(passages_df.count())
        return original_search(passages_df, min_bytes)

    monkeypatch.setattr(repeats, "_search", search_spy)
    rows = [
        (n, f"{chr(n) * 30}on the other side of the road{chr(n) * 30}")
        for n in range(48, 90)
    ]
    assert repeats.find_repeated_spans(
        documents(spark, rows)
    ).isEmpty() and candidate_counts == [0]


def test_skewed_source_is_replicated_across_groups(spark):
    passages_df = spark.range(3001).selectExpr(
        "id AS doc",
        "0L AS text_key",
        "0L AS start",
        "binary(repeat('a', 100)) AS data",
        "7L AS owner",
        "id = 0 AS is_source",
    )
    group_counts = collect_dicts(
        _with_groups(passages_df, 16).groupBy("group", "is_source").count()
    )
    assert sum(row["is_source"] for row in group_counts) == 16
    assert max(row["count"] for row in group_counts) < 300


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
