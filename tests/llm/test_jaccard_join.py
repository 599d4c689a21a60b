"""Test the Jaccard join against a brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from estatelake.llm import jaccard_join, prefix_orders
from estatelake.llm.jaccard_join import (
    count_copies_and_links,
    find_similar_groups,
    find_similar_pairs,
)
from estatelake.llm.prefix_orders import SimilarityConfig
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, generate_text
from tests.llm.test_simhash import find_connected_components
from tests.support import group_by_key, collect_sorted_tuples

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.9)


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= similarity.ratio * (len(a) + len(b) - overlap):
            yield i, j, overlap, len(a) + len(b) - overlap


def brute_force_groups(rows, similarity):
    edges = [
        pair[:2]
        for pair in brute_force_similar_pairs([row[1] for row in rows], similarity)
    ]
    components = find_connected_components(range(len(rows)), edges)
    for members in group_by_key(range(len(rows)), components.get).values():
        min_doc_id = min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        )
        for doc_id, text, *_ in (rows[i] for i in members):
            yield doc_id, len(shingle_set(text, similarity.shingle_words)), min_doc_id


def generate_near_duplicates(seed, num_copies, num_words, max_edits):
    """Repeatedly copy and lightly edit earlier texts so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).split()]
    for _ in range(num_copies):
        variant = rng.choice(texts).copy()
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = rng.sample(
                ["und", "oder", "x"], rng.randint(0, 1)
            )
        texts.append(variant)
    return list(map(" ".join, texts))


@pytest.fixture(scope="module")
def rows():
    # The 11-word text shares 9 of the 12-word text's 10 trigrams, so their similarity is exactly 0.9.
    texts = [
        *(generate_text("tie", num_words) for num_words in (12, 11, 10)),
        "One\ttwo",
        "one TWO ",
        "two one",
    ]
    texts += generate_near_duplicates("crowd", 250, 90, 3)
    texts += [
        text
        for seed in range(40)
        for text in generate_near_duplicates(seed, 3, 20 + 3 * seed, 2)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower the size limits to force many chunks, buckets and tiles, as in a large corpus."""
    monkeypatch.setattr(prefix_orders, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(prefix_orders, "BUCKET_BYTES", 100_000)
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 20_000)


@pytest.mark.parametrize("similarity", [STRICT_SIMILARITY, SimilarityConfig(orders=1)])
def test_groups_match_brute_force(spark, rows, similarity):
    actual = collect_sorted_tuples(
        find_similar_groups(documents(spark, rows), similarity)
    )
    assert actual == sort_rows(brute_force_groups(rows, similarity))


def test_partitioning_dense_cluster_preserves_groups(
    spark, rows, small_pieces, without_broadcast
):
    actual = collect_sorted_tuples(
        find_similar_groups(documents(spark, rows), STRICT_SIMILARITY)
    )
    assert actual == sort_rows(brute_force_groups(rows, STRICT_SIMILARITY))


def test_pairs_match_brute_force(spark, rows, small_pieces):
    texts = list(dict.fromkeys(row[1] or "" for row in rows))
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, list(enumerate(texts))), STRICT_SIMILARITY
    )
    text_to_doc_id = dict(collect_sorted_tuples(membership_df, "text_id", "doc_id"))

    actual = [
        (*sorted([text_to_doc_id[a], text_to_doc_id[b]]), *sizes)
        for a, b, *sizes in collect_sorted_tuples(pairs_df)
    ]
    assert sorted(actual) == list(brute_force_similar_pairs(texts, STRICT_SIMILARITY))
    assert (9, 10) in {pair[2:] for pair in actual}


def test_copy_and_link_counts_match_brute_force(spark, rows):
    texts = [row[1] or "" for row in rows]
    pairs = (pair[:2] for pair in brute_force_similar_pairs(texts, STRICT_SIMILARITY))
    link_counts = Counter(
        node for i, j in pairs if texts[i] != texts[j] for node in (i, j)
    )
    expected = [
        (row[0], texts.count(texts[i]) - 1, link_counts[i])
        for i, row in enumerate(rows)
    ]
    result_df = count_copies_and_links(
        *find_similar_pairs(documents(spark, rows), STRICT_SIMILARITY)
    )
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_additional_prefix_orders_prune_false_positive_candidates(spark):
    # Sample from a shared vocabulary so each word appears in a few texts but no two texts are similar.
    rng = random.Random(1)
    texts = [" ".join(map(str, rng.sample(range(4000), 40))) for _ in range(600)]
    docs_df = documents(spark, list(enumerate(texts)))
    candidate_counts = []
    for similarity in (
        SimilarityConfig(1, 0.9, orders=1),
        SimilarityConfig(1, 0.9, orders=4),
    ):
        shingle_sets = jaccard_join._distinct_sets(docs_df, similarity)
        candidate_counts.append(
            jaccard_join._assign_buckets(shingle_sets, similarity).count()
        )
    assert candidate_counts[1] < candidate_counts[0] / 5


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="Not a usable"):
        SimilarityConfig(threshold=90)
