"""Check price reports that have no SQL equivalent against brute-force implementations."""

import bisect
import itertools
import math
import random
import re
import statistics

import numpy as np
import pytest

from estatelake.models.address_levels import address_price_levels
from estatelake.models.least_squares import Moments
from estatelake.models.price_statistics import repeat_price_index
from estatelake.operators.neighbourhood import find_nearest_addresses
from estatelake.plans import market
from estatelake.plans.inputs import load_current_flats
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    group_by_key,
    at_hour,
    collect_dicts,
    table_rows,
    collect_sorted_tuples,
)


def backfit_price_levels(flats, num_iterations):
    factors = [
        [f"{flat['street'] or ''}, {flat['house'] or ''}" for flat in flats],
        [brute_force.get_listing_month(flat) for flat in flats],
        [flat["rooms"] for flat in flats],
    ]
    group_indices = [
        group_by_key(range(len(flats)), labels.__getitem__) for labels in factors
    ]
    target = np.log([flat["rubm2"] for flat in flats])
    effects = np.zeros((3, len(flats)))
    for factor in [0, 1, 2] * num_iterations:
        partial_residuals = target - effects.sum(axis=0) + effects[factor]
        for group in group_indices[factor].values():
            effects[factor, group] = partial_residuals[group].mean()
    return [
        {
            "address_key": key,
            "listings": len(group),
            "level_rubm2": math.exp(effects[0, group[0]]),
        }
        for key, group in group_indices[0].items()
    ]


def haversine_mm(a, b):
    (lat1, lon1), (lat2, lon2) = np.radians([a, b])
    lat_term = math.sin((lat2 - lat1) / 2) ** 2
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_008_800 * math.asin(math.sqrt(lat_term + lon_term)))


def test_prices_by_building_age(spark, data_dir):
    def get_decade_and_wall_material(flat):
        attributes = brute_force.attributes(data_dir, flat["home_url"])
        year_match = re.fullmatch("[0-9]{4}", attributes.get("Год_постройки") or "")
        return year_match and int(year_match[0]) // 10 * 10, attributes.get(
            "Материал_стен"
        )

    expected = [
        {
            **dict(decade=decade, walls=walls, listings=len(flats)),
            "buildings": len({flat["home_url"] for flat in flats} - {None}),
            "median_rubm2": statistics.median(flat["rubm2"] for flat in flats),
        }
        for (decade, walls), flats in group_by_key(
            brute_force.get_latest_flats(data_dir), get_decade_and_wall_material
        ).items()
    ]
    assert_same_rows(
        collect_dicts(market.price_by_building_age(spark, data_dir)), expected
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    flats = [row for row in brute_force.featurized_history(data_dir) if row["rubm2"]]
    flats_by_okrug = group_by_key(flats, lambda flat: flat["okrug"] or "")
    actual = collect_sorted_tuples(market.approx_price_quantiles(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(
        itertools.product(flats_by_okrug, (5, 25, 50, 75, 95))
    )
    for okrug, pct, n, value in actual:
        values = sorted(flat["rubm2"] for flat in flats_by_okrug[okrug])
        min_rank = values.index(value) + 1
        max_rank = bisect.bisect_right(values, value)
        assert n == len(values)
        assert min_rank - 0.01 * n - 1 <= pct * n / 100 <= max_rank + 0.01 * n + 1


def test_address_price_levels_using_aggregates(spark, data_dir):
    expected = backfit_price_levels(brute_force.get_latest_flats(data_dir), 10)
    assert_same_rows(
        collect_dicts(market.address_price_levels(spark, data_dir)), expected
    )


def test_address_price_levels_using_joins(spark, data_dir):
    result = address_price_levels(
        load_current_flats(spark, data_dir), max_shared_effects=0
    )
    assert_same_rows(
        collect_dicts(result),
        backfit_price_levels(brute_force.get_latest_flats(data_dir), 10),
    )


def test_price_factors_match_least_squares_fit(spark, data_dir):
    flats = [
        flat
        for flat in brute_force.get_latest_flats(data_dir)
        if flat["text"] is not None
        and flat["lat"] is not None
        and flat["dist_to_center"] <= 100
    ]
    terms = {
        "intercept": [1 for _ in flats],
        "ln_m2": [math.log(flat["m2"]) for flat in flats],
        "first_floor": [flat["floor"] == 1 for flat in flats],
    }
    for name in ("dist_to_center", "is_max_floor", "is_jk", "has_park"):
        terms[name] = [flat[name] for flat in flats]
    design_matrix = np.array(list(terms.values())).T
    target = np.log([flat["rubm2"] for flat in flats])
    expected = [
        {"term": term, "coefficient": coefficient, "examples": len(flats)}
        for term, coefficient in zip(terms, np.linalg.lstsq(design_matrix, target)[0])
    ]
    assert_same_rows(collect_dicts(market.price_factors(spark, data_dir)), expected)


def test_least_squares_handles_constant_and_duplicate_features(spark):
    moments = Moments.of(spark.range(50), "3 + 2 * id", ["id", "id", "ln(54)", "NULL"])
    assert moments.solve() == pytest.approx([3, 1, 1, 0, 0], abs=1e-9)


def test_price_index_matches_least_squares_fit_over_all_pairs(spark, data_dir):
    priced_rows = [
        row for row in table_rows(data_dir, "listing_history") if row["price"] > 0
    ]
    pairs = []
    for rows in group_by_key(
        sorted(priced_rows, key=brute_force.time_of), lambda row: row["url"]
    ).values():
        monthly_prices = {
            brute_force.get_listing_month(row): row["price"] for row in rows
        }
        for (start, prev_price), (end, price) in itertools.pairwise(
            monthly_prices.items()
        ):
            if prev_price / 2 <= price <= prev_price * 2:
                pairs.append((start, end, math.log(price / prev_price)))
    start_months, end_months, log_ratios = zip(*pairs)
    months = sorted({*start_months, *end_months})
    design_matrix = [
        [(end == month) - (start == month) for month in months[1:]]
        for start, end, _ in pairs
    ]
    expected = [
        {
            "month_start": month,
            "pairs": end_months.count(month),
            "price_index": 100 * math.exp(log_index),
        }
        for month, log_index in zip(
            months, [0, *np.linalg.lstsq(design_matrix, log_ratios)[0]]
        )
    ]
    assert_same_rows(
        collect_dicts(market.repeat_price_index(spark, data_dir)), expected
    )


def test_price_index_is_null_for_months_disconnected_from_base_month(spark):
    prices = [
        ("a", 0, 10),
        ("a", 1, 20),
        ("b", 2, 10),
        ("b", 3, 11),
        ("c", 1, 10),
        ("c", 2, 21),
    ]
    history = [
        {
            "row_id": month,
            "url": url,
            "datetime": at_hour(800 * month).timestamp(),
            "price": price,
        }
        for url, month, price in prices
    ]
    index = collect_sorted_tuples(
        repeat_price_index(make_df(spark, "listing_history", history))
    )
    assert [row[1:] for row in index] == [
        (0, 100),
        (1, pytest.approx(200)),
        (0, None),
        (1, None),
    ]


def test_nearest_addresses_in_dense_clusters_near_pole_and_across_antimeridian(spark):
    rng = random.Random(4)
    points = [(55.75, 37.62)] * 150
    for width in (1e-7, 1e-4, 0.03):
        points += [
            (55.75 + width * rng.random(), 37.62 + width * rng.random())
            for _ in range(80)
        ]
    points += [(90 - 0.01 * rng.random(), rng.uniform(-180, 180)) for _ in range(20)]
    points += [
        (0.0, rng.choice([-1, 1]) * (180 - 0.01 * rng.random())) for _ in range(20)
    ]
    addresses = [(f"{rng.random():.9f}", *point) for point in points]

    expected = []
    for point in set(points):
        nearest = sorted(
            (haversine_mm(point, other[1:]), other[0]) for other in addresses
        )[:4]
        expected += [
            (*point, rank, key)
            for rank, (distance_mm, key) in enumerate(nearest, start=1)
            if distance_mm <= 500_000
        ]
    addresses_df = make_df(
        spark, "address_key string, lat double, long double", addresses
    )
    result = find_nearest_addresses(addresses_df, k=4, radius_m=500)
    assert collect_sorted_tuples(
        result, "lat", "long", "place", "neighbour.address_key"
    ) == sorted(expected)
