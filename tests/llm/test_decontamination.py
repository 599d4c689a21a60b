import math
import re

import pytest

from estatelake.llm import decontamination
from estatelake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples

BENCHMARK_ITEM_WORDS = generate_text("item", 30).split()
BENCHMARK = [
    (10, " ".join(BENCHMARK_ITEM_WORDS)),
    (9, ", ".join(BENCHMARK_ITEM_WORDS[5:20])),
    (9, ", ".join(BENCHMARK_ITEM_WORDS[5:20])),
    (2, "Short ITEM"),
    (3, "one"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, generate_text("nameless", 12)),
]
DOCUMENTS = [
    (
        1,
        f"{generate_text(1, 20)} {' '.join(BENCHMARK_ITEM_WORDS)} {generate_text(2, 20)}",
    ),
    (2, " ".join(BENCHMARK_ITEM_WORDS[:9])),
    (3, "_-\n".join(BENCHMARK_ITEM_WORDS[20:]).replace("ka", "KA")),
    (
        4,
        " ".join(
            [
                *BENCHMARK_ITEM_WORDS[:9],
                "changed",
                *BENCHMARK_ITEM_WORDS[10:19],
                "again",
                *BENCHMARK_ITEM_WORDS[20:29],
            ]
        ),
    ),
    (5, "short"),
    (6, "item short: item, SHORT item"),
    (7, "la " * 25),
    (8, generate_text("nameless", 12)),
    (9, " ".join(BENCHMARK_ITEM_WORDS[:10] + ["and"] + BENCHMARK_ITEM_WORDS[:12])),
    (9, " ".join(BENCHMARK_ITEM_WORDS[:10] + ["and"] + BENCHMARK_ITEM_WORDS[:12])),
    (9, generate_text("clean namesake", 20)),
    (None, " ".join(BENCHMARK_ITEM_WORDS[3:14])),
    *((100 + n, " ".join(BENCHMARK_ITEM_WORDS[8:19])) for n in range(60)),
    *(row[:2] for row in EDGE_CASE_DOCUMENTS),
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, containment=1.0):
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK
    ):
        window_size = min(len(item_words), 10)
        ngram_size, vocabulary = min(window_size, 3), set(item_words)
        ngram_count = window_size - ngram_size + 1
        for doc_start in range(len(words) - window_size + 1 if item_words else 0):
            doc_window = words[doc_start : doc_start + window_size]
            for item_start in range(
                0
                if vocabulary.isdisjoint(doc_window)
                else len(item_words) - window_size + 1
            ):
                item_window = item_words[item_start : item_start + window_size]
                match_count = sum(
                    doc_window[n : n + ngram_size] == item_window[n : n + ngram_size]
                    for n in range(ngram_count)
                )
                if match_count >= math.ceil(containment * ngram_count):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
        len(matched_item_ids),
    )


@pytest.fixture
def benchmark_items(spark):
    return make_df(spark, "item_id bigint, text string", BENCHMARK)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_contamination_matches_brute_force(
    spark, benchmark_items, without_broadcast, containment
):
    config = MatchConfig(min_containment=containment)
    result_df = find_contamination(documents(spark, DOCUMENTS), benchmark_items, config)
    expected = sort_rows(
        (doc_id, *brute_force_contamination(text, containment))
        for doc_id, text in DOCUMENTS
    )
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "n_items"
        )
        == expected
    )


def test_saturated_hash_filter_does_not_affect_results(
    spark, benchmark_items, monkeypatch
):
    monkeypatch.setattr("estatelake.llm.hash_filter.MAX_CELL_BITS", 1)
    clean_df = drop_contaminated(documents(spark, DOCUMENTS), benchmark_items)
    expected = [row for row in DOCUMENTS if not brute_force_contamination(row[1])[1]]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(expected)
    assert_other_columns_preserved(clean_df)


def test_common_phrase_in_benchmark_item_generates_no_candidates(
    spark, benchmark_items, monkeypatch
):
    candidate_counts = []
    original_verified = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda df: candidate_counts.append(df.count()) or original_verified(df),
    )
    rows = [
        (0, " ".join(BENCHMARK_ITEM_WORDS[:10])),
        *((n, " ".join(BENCHMARK_ITEM_WORDS[:8] * 3)) for n in range(1, 200)),
    ]
    assert drop_contaminated(documents(spark, rows), benchmark_items).count() == 199
    assert candidate_counts == [1]


def test_handles_empty_documents_or_benchmark(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).count() == 0
    result_df = find_contamination(
        documents(spark, [(1, "one")]), benchmark_items.limit(0)
    )
    assert collect_sorted_tuples(result_df) == [(1, 1, 0, [], [], 0)]
