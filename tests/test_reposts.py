"""Check near-duplicate description detection against a brute-force pairwise comparison."""

import random

from estatelake.operators import reposts
from estatelake.operators.reposts import near_duplicate_descriptions
from estatelake.plans import linking
from tests.support import make_df, table_rows, collect_sorted_tuples


def assert_reposts_found(matches, texts, threshold=0.8):
    tokens = {row_id: (text or "").lower().split() for row_id, text in texts}
    shingles = {
        row_id: set(zip(w, w[1:], w[2:])) for row_id, w in tokens.items() if len(w) >= 3
    }

    def jaccard(a, b):
        return len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])

    best_scores = {
        a: max((jaccard(a, b) for b in shingles if b < a), default=0) for a in shingles
    }
    expected_ids = {
        row_id for row_id, score in best_scores.items() if score >= threshold
    }
    detected_ids = {row_id for row_id, _, _ in matches}

    assert len(detected_ids) == len(matches) >= 0.95 * len(expected_ids) > 0
    assert detected_ids >= {
        row_id for row_id, score in best_scores.items() if score == 1
    }
    for row_id, earlier_id, score in matches:
        assert earlier_id < row_id and score == jaccard(row_id, earlier_id) >= threshold


def test_detects_reposts_in_board_listings(spark, data_dir):
    texts = [
        (row["row_id"], row["text"]) for row in table_rows(data_dir, "board_listings")
    ]
    assert_reposts_found(
        collect_sorted_tuples(linking.near_duplicate_descriptions(spark, data_dir)),
        texts,
    )


def test_detects_near_duplicates_across_chained_edits(spark):
    # Each synthetic text changes one word of a random earlier one, so most are unlike the first.
    rng = random.Random(5)
    variants = [[f"w{n}" for n in range(40)]]
    for n in range(300):
        variants.append(list(rng.choice(variants)))
        variants[-1][rng.randrange(40)] = f"edit{n}"
    texts = [" ".join(words) for words in variants] + [
        "Один и тот ЖЕ",
        "один и  тот же",
    ] * 70
    texts = list(enumerate([*texts, None, "два слова", "два слова"]))
    matches_df = near_duplicate_descriptions(
        make_df(spark, "row_id long, text string", texts), tile_size=5
    )
    assert_reposts_found(collect_sorted_tuples(matches_df), texts)


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_assign_tiles = reposts.assign_tiles

    def assign_tiles_spy(probes, members, key, **options):
        pair_counts.append(probes.select(key).join(members.select(key), key).count())
        return original_assign_tiles(probes, members, key, **options)

    monkeypatch.setattr(reposts, "assign_tiles", assign_tiles_spy)
    template = " ".join(f"w{n}" for n in range(40))
    texts = [
        f"{template} " + " ".join(f"own{n}-{i}" for i in range(5)) for n in range(400)
    ]
    texts = list(enumerate([*texts, texts[300] + " again"]))
    matches_df = near_duplicate_descriptions(
        make_df(spark, "row_id long, text string", texts)
    )
    assert_reposts_found(collect_sorted_tuples(matches_df), texts)
    assert pair_counts and sum(pair_counts) < len(texts)
