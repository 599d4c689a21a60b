import random
from functools import reduce
from itertools import count
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm.minhash import EMPTY, MinHashConfig, fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def split_mix(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value %= 2**64
        value = (value ^ value >> shift) * factor
    return value


def word_hash(word):
    head, *rest = (
        int.from_bytes(word[offset : offset + 8], "little")
        for offset in range(0, len(word), 8)
    )
    tail_hash = sum(
        split_mix(split_mix(block) + index) for index, block in enumerate(rest)
    )
    return split_mix(head + len(word) * GOLDEN_RATIO) + tail_hash


def reference_fingerprint(text, minhash):
    """Compute the MinHash fingerprint in pure Python, looping over shingles and bins."""
    tokens = map(str.encode, text) if minhash.by_characters else text.encode().split()
    hashes = [word_hash(token.lower()) for token in tokens]
    shingle_size = min(len(hashes), minhash.shingle_words)
    min_hashes = {}
    packed = 0
    for start in range(len(hashes) - shingle_size + 1):
        shingle_hash = reduce(
            lambda acc, x: acc * GOLDEN_RATIO + x,
            hashes[start : start + shingle_size],
            0,
        )
        value = split_mix(split_mix(shingle_hash) + minhash.seed)
        bin_index = (value >> 32) * minhash.bins >> 32
        min_hashes[bin_index] = min(min_hashes.get(bin_index, 2**64), value >> 1)
    for bin_index in range(minhash.bins):
        probes = (
            split_mix(bin_index + (n << 32)) % minhash.bins if n else bin_index
            for n in count()
        )
        value = min_hashes[next(probe for probe in probes if probe in min_hashes)]
        packed = (
            packed << minhash.bits
            | split_mix(value + bin_index * GOLDEN_RATIO) % 2**minhash.bits
        )
    return packed.to_bytes(minhash.bins * minhash.bits // 8)


def jaccard(a, b):
    shingles_a, shingles_b = (
        set(zip(*(text.split()[n:] for n in range(5)))) for text in (a, b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


@pytest.mark.parametrize(
    "minhash", [MinHashConfig(), MinHashConfig(1024, 1), MinHashConfig(192, 8, seed=5)]
)
def test_estimates_are_unbiased_for_sparse_and_dense_sketches(spark, minhash):
    pairs = [
        (
            shared_words,
            *(
                f"{generate_text(n, shared_words)} {generate_text(f'{side}{n}', suffix_words)}"
                for side in "ab"
            ),
        )
        for shared_words, suffix_words in [(8, 2), (60, 50), (2000, 200), (0, 5)]
        for n in range(30)
    ]
    fingerprints_df = make_df(
        spark, "words int, a string, b string", pairs
    ).withColumns({"x": minhash.fingerprint("a"), "y": minhash.fingerprint("b")})
    estimates = collect_sorted_tuples(
        fingerprints_df.select("words", "a", "b", minhash.similarity("x", "y"))
    )
    for shared_words in (8, 60, 2000, 0):
        errors = [
            estimate - jaccard(a, b)
            for n, a, b, estimate in estimates
            if n == shared_words
        ]
        assert abs(mean(errors)) < 0.025 and max(map(abs, errors)) < 0.2


@pytest.mark.parametrize(
    "minhash", [MinHashConfig(), MinHashConfig(72, 3, 4, seed=9, by_characters=True)]
)
def test_fingerprints_match_reference_implementation(spark, minhash):
    result_df = fingerprint_documents(documents(spark, EDGE_CASE_DOCUMENTS), minhash)
    expected = [
        (doc_id, reference_fingerprint(text or "", minhash))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "fingerprint") == sort_rows(
        expected
    )


def test_character_shingles_estimate_similarity_of_texts_without_spaces(spark):
    # Synthetic text made of random CJK ideographs.
    text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5600), k=10_000)))
    base_text = text[:5_000]
    minhash = MinHashConfig(by_characters=True)
    other_texts = [
        text[5_000:],
        text[2_500:7_500],
        f"{base_text[:99]}x{base_text[100:]}",
    ]
    pairs_df = make_df(
        spark, "a string, b string", [(base_text, other) for other in other_texts]
    )
    similarity_df = pairs_df.select(
        minhash.similarity(minhash.fingerprint("a"), minhash.fingerprint("b"))
    )
    assert [
        value for (value,) in collect_sorted_tuples(similarity_df)
    ] == pytest.approx([0, 1 / 3, 1], abs=0.1)


def test_fingerprints_depend_only_on_normalized_words(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "ONE\n"),
        (2, generate_text("long", 25_000)[:-9000] + generate_text("end", 1000)),
    ]
    result_df = fingerprint_documents(documents(spark, rows))
    actual = collect_sorted_tuples(result_df, "doc_id", "fingerprint")
    fingerprints = dict(actual)
    assert len(actual) == len(rows) and {
        len(value) for value in fingerprints.values()
    } == {128}
    assert (
        fingerprints[9001]
        == fingerprints[9002]
        == fingerprints[9003]
        != fingerprints[9004]
        == fingerprints[1]
    )
    assert (
        fingerprints[9006] == fingerprints[None] and fingerprints[2] != fingerprints[-3]
    )
    assert_other_columns_preserved(result_df, "fingerprint")


def test_similarity_reads_input_columns_and_propagates_nulls(spark):
    rows = [(bytes(128), bytes(64) + b"\x11" * 64), (bytes(128), None)]
    result_df = make_df(spark, "a binary, b binary", rows).select(
        F.hex("a").alias("a"),
        F.hex("b").alias("b"),
        MinHashConfig().similarity("a", "b").alias("near"),
    )
    assert collect_sorted_tuples(result_df, "near") == [
        (None,),
        (pytest.approx(7 / 15),),
    ]


def test_densification_fills_empty_bins_uniformly_from_non_empty_bins():
    min_hashes = np.full(256, EMPTY)
    min_hashes[:4] = range(4)
    densified = MinHashConfig()._densified(min_hashes)
    assert densified[:4].tolist() == [0, 1, 2, 3]
    assert np.bincount(densified.astype(int)).tolist() == pytest.approx(
        [64] * 4, abs=25
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        MinHashConfig(bins=5, bits=3)
