"""Tests for extracting, validating and cleaning listing cards from both sites."""

from estatelake.functions.html import Field, TagSelector
from estatelake.operators.cards import clean_cards, explode_cards, quarantine_cards
from estatelake.plans import ingestion
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_card,
    make_card_html,
    make_df,
    at_hour,
    get_physical_plan,
    collect_dicts,
    table_rows,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "seen_at timestamp, html string"


def test_cards_match_reference_dom_parser(spark, data_dir):
    expected = [
        {"fetch_id": page["fetch_id"], **fields}
        for page in table_rows(data_dir, "result_pages")
        for fields in brute_force.parse_cards(page["html"])
    ]
    assert_same_rows(collect_dicts(ingestion.explode_cards(spark, data_dir)), expected)


def test_board_cards_match_reference_dom_parser(spark, data_dir):
    expected = [
        {
            "card_id": fragment["card_id"],
            "datetime": fragment["fetched_at"],
            **brute_force.parse_board_card(fragment["html"]),
        }
        for fragment in table_rows(data_dir, "board_cards")
    ]
    assert_same_rows(
        collect_dicts(ingestion.parse_board_cards(spark, data_dir)), expected
    )


def test_parses_card_into_typed_listing(spark):
    listings_df = clean_cards(
        explode_cards(
            make_df(spark, PAGES_SCHEMA, [(at_hour(0.5 / 3600), make_card_html())])
        )
    )
    [listing] = collect_dicts(listings_df)

    assert listing["datetime"] == 1_704_067_200.5
    assert (listing["id"], listing["price"]) == ("123", 12_500_000)
    assert listing["publish_delta"] == "2 часа назад"
    assert (listing["street"], listing["house"]) == ("Лесная улица", "12 корпус 2")
    assert (listing["metro_branch"], listing["metro_dist"]) == (
        "(0, 120, 190)",
        "5 минут пешком",
    )
    assert listing["img_list"] == ["a.jpg"]
    assert get_physical_plan(listings_df).count("ArrowEvalPython") == 1


def test_cards_are_accepted_or_quarantined_with_first_error(spark):
    cards_by_error = {
        "no_title": make_card(title=None, price=None),
        "no_price": make_card(price=None),
        "no_age": make_card(publish_delta=None),
        "no_link": make_card(url=None),
        "bad_link": make_card(url="123", text=None),
        "no_text": make_card(text=None),
        "no_gallery": make_card(img_srcs=None),
        "bad_image": make_card(img_srcs=[None], price="?"),
        "bad_price": make_card(price="договорная"),
    }
    invalid_cards = [
        {**fields, "segment": error} for error, fields in cards_by_error.items()
    ]
    minimal_card = make_card(title="", text="", img_srcs=[], geo_labels=None)
    valid_df, rejected_df = quarantine_cards(
        make_df(spark, "raw_cards", [*invalid_cards, minimal_card, minimal_card])
    )

    assert valid_df.count() == 2
    assert collect_sorted_tuples(rejected_df, "segment", "error") == sorted(
        zip(cards_by_error, cards_by_error)
    )


def test_explode_cards_supports_custom_selectors(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(None, "<li><b>a</b></li><li></li>"), (None, None)]
    )
    cards_df = explode_cards(
        pages_df, TagSelector("li"), {"name": Field((TagSelector("b"),))}
    )
    assert collect_sorted_tuples(cards_df, "card_pos", "name") == [(0, "a"), (1, None)]
