"""Check monitoring reports that have no SQL equivalent against brute-force implementations."""

import itertools
import statistics

from estatelake.plans import monitoring
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_by_key,
    collect_dicts,
    table_rows,
    collect_sorted_tuples,
)


def test_parse_health(spark, data_dir):
    fetches = table_rows(data_dir, "result_pages")
    newest_first = sorted(
        fetches, key=lambda f: (f["fetched_at"], f["fetch_id"]), reverse=True
    )
    first_fetch_ids = {
        (fetch["segment"], fetch["html"]): fetch["fetch_id"] for fetch in newest_first
    }.values()
    cards_by_fetch = group_by_key(
        brute_force.validate_cards(fetches), lambda card: card["fetch_id"]
    )

    expected = []
    groups = group_by_key(
        fetches, lambda fetch: (fetch["fetched_at"].date(), fetch["segment"])
    )
    for (day, segment), daily_fetches in groups.items():
        successful_ids = [
            fetch["fetch_id"] for fetch in daily_fetches if fetch["html"] is not None
        ]
        validation_results = [
            card["error"]
            for fetch_id in successful_ids
            for card in cards_by_fetch.get(fetch_id, [])
        ]
        errors = sorted(filter(None, validation_results))
        expected.append(
            {
                **dict(fetch_date=day, segment=segment, fetches=len(daily_fetches)),
                "failed": len(daily_fetches) - len(successful_ids),
                "repeated": sum(
                    fetch_id not in first_fetch_ids for fetch_id in successful_ids
                ),
                "without_cards": sum(
                    fetch_id not in cards_by_fetch for fetch_id in successful_ids
                ),
                **dict(cards=len(validation_results), rejected=len(errors)),
                "top_error": max(errors, key=errors.count, default=None),
            }
        )
    assert_same_rows(collect_dicts(monitoring.parse_health(spark, data_dir)), expected)


def test_enrichment_coverage(spark, data_dir):
    expected = []
    adverts_by_okrug = group_by_key(
        brute_force.get_latest_adverts(data_dir), lambda advert: advert["okrug"] or ""
    )
    for okrug, adverts in adverts_by_okrug.items():
        distances = [
            advert["dist_to_center"] for advert in adverts if advert["lat"] is not None
        ]
        scores = [
            advert["score"] for advert in adverts if advert["home_url"] is not None
        ]
        expected.append(
            {
                **dict(okrug=okrug, listings=len(adverts)),
                **dict(
                    geocoded=len(distances), far_away=sum(km > 100 for km in distances)
                ),
                **dict(
                    matched=len(scores),
                    weak_matches=sum(score < 0.6 for score in scores),
                ),
                "with_attributes": sum(
                    bool(advert["advanced_home_info"]) for advert in adverts
                ),
                "mean_score": statistics.fmean(scores) if scores else None,
            }
        )
    assert_same_rows(
        collect_dicts(monitoring.enrichment_coverage(spark, data_dir)), expected
    )


def test_pending_building_pages(spark, data_dir):
    pending_adverts = [
        advert
        for advert in brute_force.get_latest_adverts(data_dir)
        if advert["home_url"] is not None and advert["advanced_home_info"] is None
    ]
    expected = [
        (home_url, len(set(map(brute_force.address_of, adverts))), len(adverts))
        for home_url, adverts in group_by_key(
            pending_adverts, lambda advert: advert["home_url"]
        ).items()
    ]
    assert expected
    assert collect_sorted_tuples(
        monitoring.pending_building_pages(spark, data_dir)
    ) == sorted(expected)


def test_attribute_coverage(spark, data_dir):
    pages = brute_force.attribute_pairs(data_dir).values()
    deduplicated_pairs = [pair for pairs in pages for pair in dict(pairs).items()]
    expected = []
    for attribute, pairs in group_by_key(
        deduplicated_pairs, lambda pair: pair[0]
    ).items():
        values = sorted(value for _, value in pairs if value is not None)
        mode = statistics.mode(values) if values else None
        expected.append((attribute, len(pairs), len(values), len(set(values)), mode))
    assert collect_sorted_tuples(
        monitoring.attribute_coverage(spark, data_dir)
    ) == sorted(expected)


def test_approx_distinct_listings_is_within_five_percent(spark, large_data_dir):
    urls_by_group = {}
    for row in table_rows(large_data_dir, "listing_history"):
        for key in itertools.product(
            (brute_force.get_listing_month(row), None), (row["okrug"] or "", None)
        ):
            urls_by_group.setdefault(key, []).append(row["url"])
    actual = collect_sorted_tuples(
        monitoring.approx_distinct_listings(spark, large_data_dir)
    )

    assert {row[:2]: row[2] for row in actual} == {
        key: len(urls) for key, urls in urls_by_group.items()
    }
    for month, okrug, _, approx_count in actual:
        exact_count = len(set(urls_by_group[month, okrug]))
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)
