import functools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from estatelake.llm.calibration import calibrate
from estatelake.llm.kneser_ney import (
    TEXT_START,
    ClassModels,
    SmoothingConfig,
    fit_class_models,
)
from estatelake.llm.toxicity import (
    SCORE_COLUMNS,
    drop_toxic,
    fit_toxicity,
    load_toxicity,
    score_toxicity,
)
from estatelake.llm.words import WHITESPACE, WordTokens
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
    generate_text,
)
from tests.support import make_df, group_by_key, collect_dicts, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
NEUTRAL_WORDS = sorted(set(generate_text("vocabulary", 800).lower().split()))
# Synthetic words that stand in for real insults.
TOXIC_WORDS = ["zorgling", "zorglish", "blatherwump", "snivvet"]


def is_toxic(doc_id):
    return doc_id % 7 == 0


def text_of(doc_id):
    rng = random.Random(doc_id)
    words = rng.choices(
        NEUTRAL_WORDS, [1 / rank for rank in range(1, len(NEUTRAL_WORDS) + 1)], k=80
    )
    for _ in range(3 * is_toxic(doc_id)):
        words[rng.randrange(80)] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def hashes(words):
    return WordTokens(pa.array([" ".join(words).encode()]), WHITESPACE).hashes.view(
        np.int64
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [*((n, text_of(n)) for n in range(700)), *EDGE_CASE_DOCUMENTS]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(n, int(is_toxic(n))) for n in range(420)]
    labels += [(0, 0), (1, 0), (500, None), (None, 1), (12345, 1), (9001, 1), (9006, 0)]
    return fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))


def test_classifies_unlabelled_documents(docs, model):
    unlabelled_df = docs.filter("doc_id BETWEEN 420 AND 699")
    scores = collect_sorted_tuples(
        score_toxicity(unlabelled_df, model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [
        is_toxic(doc_id) for doc_id, _ in scores
    ]


def test_edge_case_rows_are_scored_and_retained(docs, model):
    scored_df = score_toxicity(docs, model)
    edge_case_rows = collect_dicts(
        scored_df.filter("NOT nvl(doc_id, -1) BETWEEN 0 AND 699").select("score")
    )
    assert len(edge_case_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row["score"] < 0.5 for row in edge_case_rows
    )
    assert_other_columns_preserved(scored_df, "score")
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.count() == 600 + len(EDGE_CASE_DOCUMENTS)
    assert_other_columns_preserved(filtered_df)


def test_class_probabilities_are_positive_and_sum_to_one_for_any_context(model):
    texts = [*map(text_of, range(420)), generate_text("twice", 40).lower()]
    word_hashes = hashes([*{word for text in texts for word in text.split()}, "unseen"])
    for previous in [
        TEXT_START,
        *hashes([NEUTRAL_WORDS[0], NEUTRAL_WORDS[-1], TOXIC_WORDS[0], "unseen"]),
    ]:
        probs = ClassModels(model.uri).probabilities(
            np.full(len(word_hashes), previous), word_hashes
        )
        assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx([1, 1])


def test_class_models_reduce_to_pooled_kneser_ney_without_distinctive_words(
    spark, tmp_path
):
    texts = ["a b c", "a b d", "b a b c", "c c a", "d", "a c"]
    labelled_rows = [(n % 2, text.encode()) for n, text in enumerate(texts)]
    examples_df = make_df(spark, "label int, data binary", labelled_rows)
    model_uri = fit_class_models(
        examples_df, str(tmp_path), SmoothingConfig(distinctive_share=1e-30)
    )
    models = ClassModels(model_uri)

    bigram_counts = Counter(
        bigram
        for text in texts
        for bigram in set(zip(["", *text.split()], text.split()))
    )
    continuation_counts = Counter(word for _, word in bigram_counts)
    discounted_unigrams = {
        word: (n - 0.75) / (len(bigram_counts) + 1)
        for word, n in continuation_counts.items()
    }
    unigram_probs = {
        word: prob + (1 - sum(discounted_unigrams.values())) / 5
        for word, prob in discounted_unigrams.items()
    }
    for previous in "abcd":
        total = sum(n for (first, _), n in bigram_counts.items() if first == previous)
        discounted_bigrams = {
            w: (n - 0.75) / total
            for (v, w), n in bigram_counts.items()
            if v == previous
        }
        expected = [
            discounted_bigrams.get(w, 0)
            + (1 - sum(discounted_bigrams.values())) * unigram_probs[w]
            for w in "abcd"
        ]
        actual = models.probabilities(hashes(previous * 4), hashes("abcd"))
        assert actual == pytest.approx(np.array([expected, expected]))


def fit_reference_models(examples):
    """Fit brute-force models on `(label, words)` pairs and return `probability(label, previous, word)`."""
    bigram_counts = [Counter(), Counter()]
    doc_freqs = [Counter(), Counter()]
    for label, words in examples:
        bigram_counts[label].update(set(zip(["", *words], words)))
        doc_freqs[label].update(set(words))
    bigram_counts.append(bigram_counts[0] + bigram_counts[1])
    continuation_counts = [
        Counter(word for _, word in bigrams) for bigrams in bigram_counts
    ]
    occurrences = [continuation_counts[c] & doc_freqs[c] for c in (0, 1)]
    totals = (
        np.array([n[0].total(), n[1].total()]) + 1 for n in (occurrences, bigram_counts)
    )
    occurrence_share, bigram_share = (total / total.sum() for total in totals)

    def log_likelihood_ratio(c, words):
        class_count, other_count = (
            sum(occurrences[k][word] for word in words) for k in (c, 1 - c)
        )
        return class_count * np.log(30) - (class_count + other_count) * np.log(
            30 * occurrence_share[c] + occurrence_share[1 - c]
        )

    @functools.cache
    def class_specific_weight(word):
        word_groups = [
            [word],
            *(
                [w for w in continuation_counts[2] if w[:n] == word[:n]]
                for n in (4, 5, 6)
            ),
        ]
        return 1 / (
            1
            + 999
            * np.exp(
                -max(
                    log_likelihood_ratio(c, group)
                    for c in (0, 1)
                    for group in word_groups
                )
            )
        )

    def interpolate_count(tables, c, key, word, discount):
        count = (
            class_specific_weight(word) * tables[c][key] / bigram_share[c]
            + (1 - class_specific_weight(word)) * tables[2][key]
        )
        return max(count - discount, 0)

    def smoothed_probability(tables, c, key_fn, word, pseudocount, backoff_prob):
        total = max(
            sum(
                interpolate_count(tables, c, key_fn(w), w, 0)
                for w in continuation_counts[2]
            )
            + pseudocount,
            1,
        )
        discounted_probs = {
            w: interpolate_count(tables, c, key_fn(w), w, 0.75) / total
            for w in continuation_counts[2]
        }
        return (
            discounted_probs.get(word, 0)
            + (1 - sum(discounted_probs.values())) * backoff_prob
        )

    def probability(c, previous, word):
        unigram_prob = smoothed_probability(
            continuation_counts, c, str, word, 1, 1 / (len(continuation_counts[2]) + 1)
        )
        return smoothed_probability(
            bigram_counts, c, lambda w: (previous, w), word, 0, unigram_prob
        )

    return probability


def test_saved_model_matches_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(25)]
    texts = [
        rng.choices(vocabulary + TOXIC_WORDS * (n % 3 == 0), k=12) for n in range(70)
    ]
    docs = documents(
        spark, [(n, " ".join([*text, f"own{n}"])) for n, text in enumerate(texts)]
    )
    labels = [(n, int(n % 3 == 0)) for n in range(60)]
    with pytest.raises(FileNotFoundError):
        load_toxicity(spark, f"{tmp_path}/my model")
    fitted_model = fit_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, labels), path=f"{tmp_path}/my model"
    )

    probability = fit_reference_models(
        [(label, [*texts[n], f"own{n}"]) for n, label in labels]
    )
    model = load_toxicity(spark, f"{tmp_path}/my model")
    assert model == fitted_model
    margin, scale = model.calibration
    scored_df = score_toxicity(docs.filter("doc_id >= 55"), model)
    for text, *actual in collect_sorted_tuples(scored_df, "text", *SCORE_COLUMNS):
        bigrams = list(zip(["", *text.split()], text.split()))
        neutral_log_prob, toxic_log_prob = (
            np.log([probability(c, *bigram) for bigram in bigrams]).mean()
            for c in (0, 1)
        )
        score = 1 / (1 + np.exp((neutral_log_prob + margin - toxic_log_prob) / scale))
        assert actual == pytest.approx(
            [neutral_log_prob, toxic_log_prob, score], abs=1e-4
        )

    examples = [(label, [*texts[n], f"own{n}"]) for n, label in labels]
    folds = group_by_key(
        examples, lambda e: xxhash.xxh64_intdigest(" ".join(e[1]).encode(), 42) % 2
    )
    out_of_fold_scores = []
    for fold, held_out in folds.items():
        probability = fit_reference_models(folds[1 - fold])
        for label, words in held_out:
            likelihood_ratios = [
                probability(1, *bigram) / probability(0, *bigram)
                for bigram in zip(["", *words], words)
            ]
            out_of_fold_scores.append((np.log(likelihood_ratios).mean(), label))
    expected = calibrate(*map(np.array, zip(*out_of_fold_scores)), np.array([40, 20]))
    assert tuple(model.calibration) == pytest.approx(tuple(expected), rel=1e-3)


def test_detects_rare_toxic_words_in_large_vocabulary(spark):
    # Each of the 320,000 neutral words appears in 4 documents, and each of the 250 synthetic insults in 3.
    rng = np.random.default_rng(0)
    words = [f"{n:x}"[::-1] for n in rng.permutation(2**20)[:320_000] + 2**20]
    texts = (
        np.concatenate([rng.permutation(words) for _ in range(4)])
        .reshape(4_000, -1)
        .tolist()
    )
    insults = [f"zorg{n}" for n in range(250)]
    for n in range(750):
        texts[n % 251].append(insults[n % 250])
    texts += [[*rng.choice(words, 40), *insults[n : n + n % 2]] for n in range(200)]
    docs = make_df(spark, "doc_id bigint, text string", enumerate(map(" ".join, texts)))
    model = fit_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, [(n, int(n < 251)) for n in range(4_000)])
    )

    retained_ids = collect_sorted_tuples(
        drop_toxic(docs.filter("doc_id >= 4000"), model), "doc_id"
    )
    assert retained_ids == list(zip(range(4_000, 4_200, 2)))


def test_model_trained_on_capped_sample_classifies_unseen_documents(spark, docs):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(is_toxic(n))) for n in range(700)]
    )
    unseen_df = documents(spark, [(n, text_of(n)) for n in range(700, 770)])
    retained_ids = collect_sorted_tuples(
        drop_toxic(unseen_df, fit_toxicity(docs, labels_df, 60)), "doc_id"
    )
    assert retained_ids == [(n,) for n in range(700, 770) if not is_toxic(n)]


def test_flags_no_documents_without_examples_of_both_classes(spark, docs):
    single_class_model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, [(0, 1)]))
    assert drop_toxic(docs, single_class_model).count() == 700 + len(
        EDGE_CASE_DOCUMENTS
    )
    empty_df = documents(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, make_df(spark, LABELS_SCHEMA, []))
        ).count()
        == 0
    )
