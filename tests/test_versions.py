"""Tests for new version detection, price periods and the current listings table."""

import pytest

from estatelake.jobs.current_listings import CurrentListings
from estatelake.operators import selection
from estatelake.operators.cards import clean_cards
from estatelake.operators.versions import new_listings, new_versions, price_periods
from estatelake.plans.history_sql import PRICE_PERIODS
from estatelake.scaling.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    make_card,
    run_duckdb_sql,
    make_df,
    at_hour,
    collect_dicts,
    collect_sorted_tuples,
)

VERSIONS_SCHEMA = "url string, price double"
HISTORY = [("a", 100), ("b", 100), ("d", 100), ("e", 100), ("e", 90)]
BATCH = [
    ("a", 100),
    ("b", 90),
    ("c", 50),
    ("c", 50),
    ("d", 100),
    ("d", 110),
    ("e", 100),
]


@pytest.mark.parametrize("copies", [1, 100], ids=["short history", "long history"])
def test_listing_with_any_new_price_keeps_all_rows(spark, monkeypatch, copies):
    monkeypatch.setattr("estatelake.scaling.joins.SMALL_FACTS_BYTES", 0)
    batch_df = make_df(spark, VERSIONS_SCHEMA, BATCH)
    history_df = make_df(spark, VERSIONS_SCHEMA, HISTORY * copies)

    assert collect_sorted_tuples(new_listings(batch_df, history_df)) == BATCH[1:-1]
    assert collect_sorted_tuples(new_listings(batch_df, history_df, "price")) == [
        ("b", 90),
        ("c", 50),
        ("d", 110),
    ]
    assert collect_sorted_tuples(new_versions(batch_df, history_df)) == [
        ("b", 90, "repriced"),
        ("c", 50, "new"),
        ("d", 110, "repriced"),
    ]


def test_all_listings_are_new_when_history_is_empty(spark):
    new_listings_df = new_listings(
        make_df(spark, VERSIONS_SCHEMA, BATCH), make_df(spark, VERSIONS_SCHEMA, [])
    )
    assert collect_sorted_tuples(new_listings_df) == BATCH


def test_price_periods_for_hot_key_split_across_slices(spark):
    rows = [
        {
            "row_id": n,
            "url": "pinned" if n % 10 else f"other-{n % 70}",
            "datetime": float(n * 7919 % 1000 // 100),
            "price": float(n % 3 if n < 3000 else n // 11_000),
        }
        for n in range(30_000)
    ]
    periods_df = price_periods(checkpoint(make_df(spark, "listing_history", rows)))
    assert_same_rows(
        collect_dicts(periods_df), run_duckdb_sql(PRICE_PERIODS, listing_history=rows)
    )


def test_merges_are_idempotent_and_order_independent(spark, tmp_path):
    noon = at_hour(12).timestamp()
    history = [
        {"row_id": 9, "url": url, "price": 1.0, "datetime": noon}
        for url in ("/a/", "/b/")
    ]
    noon_cards = [
        make_card(card_id=1, url="/a/", price="2", title="", seen_at=at_hour(12))
    ]
    late_cards = [
        make_card(card_id=n, url=url, price="3", title="t")
        for n, url in ((2, "/a/"), (3, "/c/"))
    ]
    expected = [
        ("/a/", 2, "", at_hour(0).timestamp(), noon),
        ("/b/", 1, None, noon, noon),
        ("/c/", 3, "t", at_hour(0).timestamp(), at_hour(0).timestamp()),
    ]
    for name, snapshots in {
        "once": [noon_cards, late_cards],
        "again": [late_cards, noon_cards, late_cards],
    }.items():
        table = CurrentListings(spark, f"{tmp_path}/{name}")
        table.merge_history(make_df(spark, "listing_history", history))
        for snapshot in snapshots:
            table.merge_snapshot(clean_cards(make_df(spark, "raw_cards", snapshot)))
        assert collect_sorted_tuples(table.read()) == expected


def test_large_offset_is_resolved_by_row_numbering(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_GATHERED_ROWS", 10)
    df = spark.range(1000).selectExpr("id * 7919 % 1000 * 2 AS row_id")

    assert collect_sorted_tuples(selection.rows_by_position(df, 998, 5)) == [
        (1996,),
        (1998,),
    ]
    assert selection.rows_by_position(df, 1000).isEmpty()


def test_negative_positions_match_no_rows(spark):
    df = spark.range(5).toDF("row_id")
    assert selection.select_rows(df, [], position=-1, head=-2).isEmpty()
    assert collect_sorted_tuples(selection.rows_by_position(df, -1, 2)) == [(0,)]
