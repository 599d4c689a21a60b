"""Tests for title, text, location and building features."""

import time
from dataclasses import replace

import pytest

from estatelake.functions.geo import CITY_CENTER, Point, geodesic_km
from estatelake.jobs.lookups import load_lookups, save_lookups
from estatelake.operators.features import (
    enrich_addresses,
    geocode_join,
    geocoded_places,
    priced_flats,
    sanitize_columns,
    text_features,
    title_features,
)
from estatelake.operators.matching import distinct_addresses
from estatelake.plans import features
from estatelake.plans.inputs import lookups
from estatelake.sources.tables import scan_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)


def test_title_features(spark):
    cases = {
        "2-комн. кв., 54,3 м², 5/9 этаж": ("2-комн. кв.", 54, 5, 9, False),
        "Студия, 25 м², 12/12 этаж": ("студия", 25, 12, 12, True),
        "Видовая квартира": ("видовая квартира", None, None, None, False),
        None: (None, None, None, None, False),
    }
    titles = make_df(spark, "n int, title string", enumerate(cases))

    assert [row[2:] for row in collect_sorted_tuples(title_features(titles))] == list(
        cases.values()
    )
    assert collect_sorted_tuples(
        title_features(titles, fractional_area=True), "n", "m2"
    )[0] == (0, 54.3)


def test_titles_with_long_digit_sequences_parse_in_linear_time(spark):
    numbers = ["1" * 100_000, "1 " * 50_000, "1/1 " * 25_000]
    titles = make_df(
        spark, "title string", [(f"к, {n}\n7.5 м², {n}\n2/3 эт",) for n in numbers]
    )
    start_time = time.monotonic()
    for is_fractional, area in ((False, 7), (True, 7.5)):
        actual = collect_sorted_tuples(
            title_features(titles, is_fractional), "m2", "floor", "max_floor"
        )
        assert actual == [(area, 2, 3)] * 3
    assert time.monotonic() - start_time < 10


def test_existing_feature_columns_are_overwritten(spark):
    flats = priced_flats(
        make_df(spark, "title string, price double", [("Студия, 25 м²", 50.0)])
    )
    assert collect_dicts(priced_flats(flats)) == collect_dicts(flats)
    assert priced_flats(flats).columns == flats.columns


def test_text_features(spark):
    cases = {
        "ЖК Заря, рядом парк. Лот 123456. Санузел раздельный": (
            True,
            True,
            True,
            "раздельный",
        ),
        "Пятиэтажка, парковка, совмещенный санузел.": (
            False,
            True,
            False,
            "совмещенный",
        ),
        "Большой санузел раздельный": (False, False, False, "раздельныйбольшой"),
        "Дом 1975 года у лесопарка": (False, False, False, None),
        None: (None, None, None, None),
    }
    features_df = text_features(make_df(spark, "n int, text string", enumerate(cases)))
    actual = collect_sorted_tuples(
        features_df, "n", "is_lot", "is_jk", "has_park", "wc_type"
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize(
    ("origin", "distances"),
    [
        (
            CITY_CENTER,
            {CITY_CENTER: 0, (55.7539, 37.9): 17.530584, (55.9, 37.6208): 16.266581},
        ),
        # Equatorial arcs, the quarter meridian, and a near-antipodal point that returns null.
        (
            Point(0, 0),
            {(0, 1): 111.319491, (0, -170): 18924.313435, (90, 0): 10001.965729},
        ),
        (Point(0, 0), {(0.1, 179.9): None, (None, None): None}),
        # Worked example from the Australian geodetic manual: Flinders Peak to Buninyong.
        (
            Point(-37.951033417, 144.424867889),
            {(-37.652821139, 143.926495528): 54.972271},
        ),
    ],
)
def test_geodesic_km_matches_reference_distances(spark, origin, distances):
    points = make_df(spark, "lat double, lon double", distances)
    actual = collect_sorted_tuples(
        points.withColumn("km", geodesic_km("lat", "lon", origin))
    )
    assert {(lat, lon): km for lat, lon, km in actual} == pytest.approx(
        distances, abs=1e-6
    )


def test_geocode_join_key_can_include_city(spark):
    responses = [("А, Лесная, ", 1, "", 1.0, 1.0), ("Б, Лесная, ", 1, "", 2.0, 2.0)]
    listings = make_df(
        spark, "city string, street string, house string", [("Б", "Лесная", None)]
    )
    places = geocoded_places(make_df(spark, "gazetteer", responses))
    assert collect_sorted_tuples(
        geocode_join(listings, places, listings.columns), "lat"
    ) == [(2,)]


def test_backfill_preserves_all_rows_with_shuffle_joins(
    spark, data_dir, without_broadcast
):
    result = features.backfill_history_features(spark, data_dir)
    columns = result.columns
    expected = [
        {name: row[name] for name in columns}
        for row in brute_force.featurized_history(data_dir)
    ]
    assert_same_rows(collect_dicts(result), expected)


def test_matches_below_min_score_are_rejected(spark, data_dir):
    addresses = distinct_addresses(scan_table(spark, data_dir, "listing_history"))
    enriched_df = enrich_addresses(
        addresses, replace(lookups(spark, data_dir), min_score=0.8)
    )
    expected = {
        brute_force.address_of(row): (
            row["home_url"] if (row["score"] or 0) >= 0.8 else None
        )
        for row in brute_force.featurized_history(data_dir)
    }
    actual = collect_sorted_tuples(
        enriched_df, *brute_force.ADDRESS_COLUMNS, "home_url"
    )
    assert {row[:4]: row[4] for row in actual} == expected


def test_small_batch_prefilters_saved_lookups_without_losing_matches(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("estatelake.scaling.joins.SMALL_FACTS_BYTES", 0)
    save_lookups(lookups(spark, data_dir), str(tmp_path))
    rows = brute_force.featurized_history(data_dir)
    expected = {
        (*brute_force.address_of(row), row["lat"], row["home_url"])
        for row in rows[::400]
    }
    addresses = make_df(
        spark, "city string, okrug string, street string, house string", expected
    )
    enriched_df = enrich_addresses(addresses, load_lookups(spark, str(tmp_path)))

    assert get_physical_plan(enriched_df).count("LeftSemi") == 2
    assert (
        set(
            collect_sorted_tuples(
                enriched_df, *brute_force.ADDRESS_COLUMNS, "lat", "home_url"
            )
        )
        == expected
    )


def test_spaces_in_column_names_become_underscores(spark):
    assert sanitize_columns(make_df(spark, "`a b c` int, d int", [])).columns == [
        "a_b_c",
        "d",
    ]


def test_title_features_plan_prunes_columns_and_avoids_shuffle(spark, data_dir):
    plan = get_physical_plan(features.title_features(spark, data_dir))
    assert "ReadSchema: struct<row_id:bigint,price:double,title:string>" in plan
    assert "Exchange" not in plan and "Python" not in plan
