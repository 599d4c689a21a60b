import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelake.llm.hamming_join import hamming_links
from estatelake.llm.hamming_trie import HammingTrie
from estatelake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples

MASK = 2**64 - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) & MASK).bit_count() <= max_distance
    ]


def random_walks(seed, num_walks, num_steps):
    """Generate chains and clusters of 64-bit values by flipping a few bits of earlier values."""
    rng = random.Random(seed)
    values = [0, MASK, *(rng.getrandbits(64) for _ in range(num_walks))]
    for _ in range(num_steps):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(values))


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(0), []
    for seed in range(4):
        words = generate_text(seed, 300).split()
        for _ in range(25):
            words[rng.randrange(300)] = "edit"
            texts.append(" ".join(words))
    texts += [
        texts[0].replace("ka", "KA").replace(" ", "\t\n"),
        *[generate_text("copy", 9)] * 50,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *(row[:2] for row in EDGE_CASE_DOCUMENTS)]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint):
        return min(
            i
            for i, other in doc_fingerprints
            if components[other] == components[fingerprint] and i is not None
        )

    return sort_rows(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(), st.integers(0, 6), st.sampled_from([0, 5, 20]), st.integers(0, 4))
def test_trie_components_match_brute_force(seed, max_distance, exact_bits, split):
    keys = random_walks(seed, 3, 60)
    pairs = [
        (a, b)
        for a, b in find_pairs_within_distance(keys, max_distance)
        if (a ^ b) >> (64 - exact_bits) == 0 and (not split or a < keys[split] <= b)
    ]
    labels = HammingTrie(np.array(keys, np.uint64), split).link(
        max_distance, exact_bits
    )
    assert [keys[label] for label in labels] == list(
        find_connected_components(keys, pairs).values()
    )


def test_trie_avoids_pairwise_traversal_of_dense_cluster(monkeypatch):
    trie = HammingTrie(np.arange(2**14, dtype=np.uint64))
    visit_counts = []
    original_descend = trie._descend
    monkeypatch.setattr(
        trie,
        "_descend",
        lambda a, b: visit_counts.append(len(a)) or original_descend(a, b),
    )
    assert not trie.link(4, 13).any()
    matching_pair_count = 2**14 * (14 + 91 + 364 + 1001) // 2
    assert sum(visit_counts) < matching_pair_count / 10


@pytest.mark.parametrize("keys_per_prefix, distance", [(256, 4), (0, 2)])
def test_hamming_links_preserve_components_across_slices(
    spark, monkeypatch, keys_per_prefix, distance
):
    monkeypatch.setattr("estatelake.llm.hamming_join.SLICE_KEYS", 16)
    monkeypatch.setattr("estatelake.llm.hamming_join.KEYS_PER_PREFIX", keys_per_prefix)
    fingerprints = [to_signed_int64(value) for value in random_walks(0, 3, 400)]
    links_df = hamming_links(
        make_df(spark, "fingerprint long", zip(fingerprints)), distance
    )
    assert find_connected_components(
        fingerprints, collect_sorted_tuples(links_df)
    ) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_groups_match_brute_force(spark, rows, expected, without_broadcast):
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected})
    assert (
        collect_sorted_tuples(find_near_duplicate_groups(documents(spark, rows)))
        == expected
    )


@pytest.mark.parametrize("few_keys", [True, False])
def test_deduplication_keeps_one_document_per_group(
    spark, rows, expected, monkeypatch, few_keys
):
    monkeypatch.setattr(
        "estatelake.llm.documents.is_broadcast_size", lambda keys: few_keys
    )
    deduped_df = drop_near_duplicates(documents(spark, rows))
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in expected
        if doc_id == component
    }
    assert collect_sorted_tuples(deduped_df, "doc_id") == sorted(
        (doc_id,) for doc_id, _ in representatives
    )
    assert_other_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
