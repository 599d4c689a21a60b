"""Tests for the flat catalogue, using synthetic listings."""

import pytest

from estatelake.jobs.catalogue import FlatCatalogue
from tests.support import make_df, at_hour, collect_sorted_tuples

TITLE = "2-комн. кв., 54 м², 5/9 этаж"


def main(row_id, url, street="Лесная улица", price=10.0, hour=0, **overrides):
    epoch_seconds = at_hour(hour).timestamp()
    fields = {
        "row_id": row_id,
        "url": url,
        "street": street,
        "price": price,
        "datetime": epoch_seconds,
    }
    return {**fields, "house": "12 корпус 2", "title": TITLE, **overrides}


def make_board_listing(row_id, url, address="Лесная ул., 12к2", price="20", hour=0):
    fields = {"row_id": row_id, "url": url, "adress": address, "price": price}
    return {**fields, "datetime": at_hour(hour), "title": TITLE}


HISTORY = [
    main(1, "/a", price=99.0, hour=-5),
    main(2, "/a", img_list=["p.jpg"]),
    main(3, "/b", "Полевая улица", price=0.0, hour=9, img_list=["p.jpg"]),
    # Equal house numbers must not count as an address match without a usable street name.
    main(4, "/c", "ул. Мира"),
    main(5, "/d", "ул. Ока"),
]
BOARD_LISTINGS = [
    make_board_listing(1, "/a"),
    make_board_listing(2, "/x", "Полевая, 12к2", "договорная"),
    make_board_listing(3, None),
    # Both rows fall in the same second; the later one is current despite its lower row_id.
    make_board_listing(5, "/y", hour=0.0001),
    make_board_listing(4, "/y", "Речная, 1", "0", hour=0.0002),
]


def test_transitive_address_and_photo_matches_resolve_to_one_flat(
    spark, tmp_path, without_broadcast
):
    catalogue = FlatCatalogue(spark, str(tmp_path))
    catalogue.build(
        make_df(spark, "listing_history", HISTORY),
        make_df(spark, "board_listings", BOARD_LISTINGS),
    )

    assert collect_sorted_tuples(catalogue.flats()) == [
        ("board:/a", 2, 2, at_hour(-5), at_hour(9), 10, 20),
        ("board:/y", 0, 1, at_hour(0), at_hour(0), None, None),
        ("main:/c", 1, 0, at_hour(0), at_hour(0), 10, 10),
        ("main:/d", 1, 0, at_hour(0), at_hour(0), 10, 10),
    ]
    assert collect_sorted_tuples(
        catalogue.adverts().filter("flat_id = 'board:/a'"), "source", "url"
    ) == [("board", "/a"), ("board", "/x"), ("main", "/a"), ("main", "/b")]


def test_rebuild_replaces_both_tables_atomically(spark, tmp_path):
    def build(catalogue, rows):
        catalogue.build(
            make_df(spark, "listing_history", rows),
            make_df(spark, "board_listings", []),
        )

    def fail_commit(*_):
        raise InterruptedError

    interrupted, reopened = (FlatCatalogue(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(FileNotFoundError):
        reopened.flats()
    build(interrupted, HISTORY)
    interrupted._flats.commit = fail_commit
    with pytest.raises(InterruptedError):
        build(interrupted, HISTORY[:1])
    assert (reopened.flats().count(), reopened.adverts().count()) == (3, 4)
    build(reopened, HISTORY[:1])
    assert (reopened.flats().count(), reopened.adverts().count()) == (1, 1)
