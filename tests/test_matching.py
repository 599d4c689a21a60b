"""Tests for fuzzy matching of addresses to buildings."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from estatelake.functions.addresses import ADDRESS_STOPWORDS
from estatelake.functions.similarity import find_best_matches, ratio
from estatelake.operators.offline_matching import match_registry_offline
from estatelake.plans import registry
from estatelake.scaling.tiles import gather_tiles
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_dicts, table_rows

SHORT_TEXT = st.text("абв ,1🙂", max_size=12)
ANY_TEXT = SHORT_TEXT | st.text("абв", min_size=60, max_size=80)


def extract_name_tokens(text):
    return set(re.findall(r"[^\W\d_]{5,}", text.lower())) - set(ADDRESS_STOPWORDS)


def brute_force_matches(listings, index):
    buildings = {(row["home_url"], row["address"]) for row in index}
    tokens_by_building = {
        building: extract_name_tokens(building[1])
        for building in buildings
        if None not in building
    }
    for street, house in {
        (row["street"] or "", row["house"] or "") for row in listings
    }:
        ranked = sorted(
            (
                -brute_force.similarity_score(building[1], f"{street}, {house}"),
                *building,
            )
            for building in tokens_by_building
            if tokens_by_building[building] & extract_name_tokens(street)
        )
        best_match = (*ranked[0][1:], -ranked[0][0]) if ranked else (None, None, None)
        yield {
            **dict(street=street, house=house, candidates=len(ranked)),
            **dict(zip(("home_url", "matched_address", "score"), best_match)),
        }


def test_ratio_is_asymmetric():
    assert (ratio("tide", "diet"), ratio("diet", "tide")) == (0.25, 0.5)


@settings(deadline=None)
@given(ANY_TEXT, ANY_TEXT)
def test_ratio_matches_difflib(candidate, target):
    assert ratio(candidate, target) == brute_force.similarity_score(candidate, target)


@settings(deadline=None)
@given(
    st.lists(ANY_TEXT, min_size=1, max_size=8),
    st.lists(ANY_TEXT, min_size=1, max_size=3),
)
def test_pruning_preserves_first_best_candidate(candidates, targets):
    scores = [
        [brute_force.similarity_score(text, target) for text in candidates]
        for target in targets
    ]
    assert find_best_matches(candidates, targets) == [
        (row.index(max(row)), max(row)) for row in scores
    ]


def test_best_search_result_matches_brute_force(spark, data_dir):
    matches = brute_force.best_matches(
        data_dir, table_rows(data_dir, "listing_history")
    )
    expected = [
        dict(zip(brute_force.ADDRESS_COLUMNS, address)) | best_match
        for address, best_match in matches.items()
    ]
    assert_same_rows(
        collect_dicts(registry.best_address_match(spark, data_dir)), expected
    )


def test_offline_registry_results_match_brute_force(spark, data_dir):
    listings = table_rows(data_dir, "listing_history")
    expected = list(brute_force_matches(listings, brute_force.registry_index(data_dir)))
    assert_same_rows(
        collect_dicts(registry.match_registry_offline(spark, data_dir)), expected
    )


def test_tiling_hot_token_preserves_matches(spark):
    rng = random.Random(1)
    tokens = ["Большая"] * 6 + ["Лесная", "Полевая", "Речная", "улица", "Мира"]
    streets = [" ".join(rng.sample(tokens, rng.randint(1, 3))) for _ in range(160)]
    listings = [
        {"street": street, "house": str(rng.randint(1, 9))} for street in streets[:60]
    ]
    index = [
        {
            "home_url": f"/{rng.randint(1, 50)}",
            "address": f"ул. {street}, {rng.randint(1, 9)}",
        }
        for street in streets[60:]
    ]
    matches = match_registry_offline(
        make_df(spark, "street string, house string", listings),
        make_df(spark, "home_url string, address string", index),
        tile_size=7,
    )
    assert_same_rows(collect_dicts(matches), list(brute_force_matches(listings, index)))


def generate_skewed_addresses(streets, houses, letters=8):
    """Generate addresses in listing and registry formats whose street names share a first token."""
    rng = random.Random(2)
    names = [
        "".join(rng.choices("бвгдеиклмнопрстух", k=letters)) for _ in range(streets)
    ]
    addresses = [
        (name, str(house)) for name in names for house in range(10, 10 + houses)
    ]
    listings = [
        {"street": f"Большая {name} улица", "house": house} for name, house in addresses
    ]
    index = [
        {"home_url": f"/{building_id}", "address": f"ул. Большая {name}, д. {house}"}
        for building_id, (name, house) in enumerate(addresses)
    ]
    return listings, index


def run_tiled_matching(spark, listings, index, tile_size):
    listings = make_df(spark, "street string, house string", listings)
    index = make_df(spark, "home_url string, address string", index)
    return collect_dicts(match_registry_offline(listings, index, tile_size))


def test_finds_best_match_that_shares_only_a_hot_token(spark, without_broadcast):
    listings, index = generate_skewed_addresses(streets=8, houses=5)
    streets = [
        "Большая Лесная",
        "Большая Речная",
        "Большая Новая",
        "Большая",
        "Малая",
        None,
    ]
    listings += [{"street": street, "house": "125"} for street in streets]
    extra_buildings = [
        ("/a", "ул. Лесная, д. 7"),
        ("/b", "Большая Лесной, 125"),
        ("/c", "Большая Лесной, 125"),
        # These tie on similarity, so the smaller URL wins even though it shares only the hot token.
        ("/d", "Большая Речнаю, 125"),
        ("/e", "Большаю Речная, 125"),
    ]
    index += [
        dict(zip(("home_url", "address"), building)) for building in extra_buildings
    ]
    matches = run_tiled_matching(spark, listings, index, tile_size=6)
    assert_same_rows(matches, list(brute_force_matches(listings, index)))
    assert {row["home_url"] for row in matches if row["street"] in streets[:2]} == {
        "/b",
        "/d",
    }


def test_hot_token_comparisons_grow_subquadratically(spark, monkeypatch):
    comparisons = []

    def spy_gather_tiles(*args):
        tiles = gather_tiles(*args)
        comparisons[-1] += (
            tiles.selectExpr("sum(size(probes) * size(members))").first()[0] or 0
        )
        return tiles

    monkeypatch.setattr(
        "estatelake.operators.offline_matching.gather_tiles", spy_gather_tiles
    )
    for num_streets, num_houses in ((30, 20), (120, 20)):
        comparisons.append(0)
        listings, index = generate_skewed_addresses(num_streets, num_houses)
        matches = run_tiled_matching(spark, listings, index, tile_size=50)
        assert {row["candidates"] for row in matches} == {len(index)}
        assert len({row["home_url"] for row in matches}) == len(index)
    assert comparisons[1] < 6 * comparisons[0] and comparisons[1] < len(index) ** 2 / 50


def test_prunes_blocks_for_addresses_with_only_hot_tokens(spark, monkeypatch):
    # Four-letter names are too short to be name tokens, so each address has only the hot token.
    listings, index = generate_skewed_addresses(streets=60, houses=5, letters=4)
    comparisons = []

    def spy_gather_tiles(*args):
        tiles = gather_tiles(*args)
        if "block" in args[0].columns:
            comparisons.append(
                tiles.selectExpr("sum(size(probes) * size(members))").first()[0]
            )
        return tiles

    monkeypatch.setattr(
        "estatelake.operators.offline_matching.gather_tiles", spy_gather_tiles
    )
    matches = run_tiled_matching(spark, listings[::5], index, tile_size=10)
    assert_same_rows(matches, list(brute_force_matches(listings[::5], index)))
    assert 0 < sum(comparisons) < len(matches) * len(index) / 4
