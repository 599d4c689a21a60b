"""Tests for single-run, daily and streaming ingestion, including failure recovery at each step."""

import hashlib
import itertools
import statistics
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from estatelake.functions.addresses import search_url
from estatelake.jobs.ingest import Ingestion, featurize_new_listings
from estatelake.jobs.lookups import (
    LookupQueues,
    backlog,
    load_lookups,
    refresh_listings,
    save_lookups,
)
from estatelake.operators.features import Lookups
from estatelake.plans import ingestion as ingestion_queries
from estatelake.plans import streams
from estatelake.sources.batches import BATCH_COLUMN, BatchTable
from estatelake.sources.pages import land_raw_pages, open_page_store
from estatelake.streaming.ingest import IngestStream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_card_html,
    make_df,
    group_by_key,
    at_hour,
    collect_dicts,
    table_rows,
    collect_sorted_tuples,
)

FIRST_PAGE = (
    make_card_html("/a/", "1")
    + make_card_html("/a/", "1")
    + make_card_html("/b/", "договорная")
)
SECOND_PAGE = make_card_html("/a/", "1") + make_card_html("/c/", "3")


def version(row):
    return row["url"], row["price"]


def expected_ingested_cards(cards, known_versions):
    valid_cards = [card for card in cards if card["error"] is None]
    changed_urls = {
        card["url"] for card in valid_cards if version(card) not in known_versions
    }
    return [card for card in valid_cards if card["url"] in changed_urls]


def make_downloads(spark, html):
    return make_df(spark, "result_pages", [(1, "room1", 1, at_hour(0), html)])


def make_lookups(spark, **records):
    table_names = ("gazetteer", "search_hits", "house_pages")
    return Lookups.prepare(
        *(make_df(spark, name, records.get(name, [])) for name in table_names)
    )


def make_ingestion(spark, path, initial_history=None):
    return Ingestion(spark, f"{path}/ingestion", make_lookups(spark), initial_history)


def stop(*_):
    raise InterruptedError


def deduplicate_downloads(data_dir):
    fetched_pages = [
        page
        for page in table_rows(data_dir, "result_pages")
        if page["html"] is not None
    ]
    earliest_by_key = {
        f"{hashlib.md5(page['html'].encode()).hexdigest()}_{page['segment']}.html": page
        for page in sorted(
            fetched_pages, key=lambda page: page["fetched_at"], reverse=True
        )
    }
    return [{**page, "page_key": key} for key, page in earliest_by_key.items()]


@pytest.fixture(scope="module")
def pages(data_dir):
    return deduplicate_downloads(data_dir)


@pytest.fixture(scope="module")
def cards(spark, pages):
    return brute_force.validate_cards(pages)


@pytest.fixture
def known(data_dir):
    return set(map(version, table_rows(data_dir, "listing_history")))


def test_single_run_appends_featurized_cards_for_changed_adverts(
    spark, data_dir, cards, known
):
    result = ingestion_queries.featurize_new_listings(spark, data_dir)
    columns = result.columns
    featurized = brute_force.featurize(data_dir, expected_ingested_cards(cards, known))

    assert len(columns) == 34
    assert_same_rows(
        collect_dicts(result),
        [{name: row[name] for name in columns} for row in featurized],
    )


def test_daily_runs_deduplicate_against_previous_runs(
    spark, data_dir, pages, cards, known
):
    history_count = len(table_rows(data_dir, "listing_history"))
    expected = []
    for day, day_group in itertools.groupby(
        sorted(page["fetched_at"].date() for page in pages)
    ):
        daily_cards = [card for card in cards if card["fetched_at"].date() == day]
        ingested_cards = expected_ingested_cards(daily_cards, known)
        history_count += len(ingested_cards)
        expected.append(
            {
                "run_date": day,
                "pages": len(list(day_group)),
                "cards": len(daily_cards),
                "rejected": sum(card["error"] is not None for card in daily_cards),
                "new_versions": len(set(map(version, ingested_cards)) - known),
                "appended": len(ingested_cards),
                "history_rows": history_count,
            }
        )
        known.update(map(version, ingested_cards))
    assert_same_rows(
        collect_dicts(ingestion_queries.ingest_daily_runs(spark, data_dir)), expected
    )


def test_report_includes_historical_and_ingested_adverts(spark, data_dir, cards, known):
    historical_rows = brute_force.featurized_history(data_dir)
    appended_rows = brute_force.featurize(
        data_dir, expected_ingested_cards(cards, known)
    )
    keyed_rows = [
        ((row["datetime"], False, "", row["row_id"]), row) for row in historical_rows
    ]
    keyed_rows += [
        ((row["datetime"], True, row["page_key"], row["card_pos"]), row)
        for row in appended_rows
    ]
    latest_by_url = {
        row["url"]: row for _, row in sorted(keyed_rows, key=lambda pair: pair[0])
    }
    flats = [
        row
        for row in latest_by_url.values()
        if row["price"] > 0 and (row["m2"] or 0) > 0
    ]
    known_urls = {url for url, _ in known}
    rollup_columns = ("okrug", "district", "rooms")
    expected = []
    for depth in range(4):
        groups = group_by_key(
            flats,
            lambda flat: tuple(flat[name] or "" for name in rollup_columns[:depth]),
        )
        for group_key, rows in groups.items():
            new_count = sum(row["url"] not in known_urls for row in rows)
            expected.append(
                {
                    **dict(
                        itertools.zip_longest(rollup_columns, group_key),
                        depth=depth,
                        listings=len(rows),
                    ),
                    "median_price": statistics.median(row["price"] for row in rows),
                    "median_rubm2": statistics.median(row["rubm2"] for row in rows),
                    "mean_rubm2": statistics.fmean(row["rubm2"] for row in rows),
                    "new_adverts": new_count,
                    "updated_adverts": sum("page_key" in row for row in rows)
                    - new_count,
                }
            )
    assert expected[0]["new_adverts"] and expected[0]["updated_adverts"]
    assert_same_rows(
        collect_dicts(ingestion_queries.ingest_and_report(spark, data_dir)), expected
    )


def test_later_runs_skip_reading_initial_history_and_assign_unique_row_ids(
    spark, tmp_path
):
    initial_history = make_df(
        spark, "listing_history", [{"row_id": 41, "url": "/c/", "price": 3.0}]
    )
    unreadable_history = (
        spark.range(1)
        .selectExpr("bigint(raise_error('read')) AS row_id")
        .selectExpr("row_id", "string(row_id) AS url", "double(row_id) AS price")
    )
    for html, history in (
        (FIRST_PAGE, initial_history),
        (SECOND_PAGE + make_card_html("/d/"), unreadable_history),
    ):
        store = land_raw_pages(make_downloads(spark, html), f"{tmp_path}/pages")
        featurize_new_listings(store, make_ingestion(spark, tmp_path, history))

    full_history = make_ingestion(spark, tmp_path, initial_history).whole_history.read()
    ids, urls = zip(*collect_sorted_tuples(full_history, "row_id", "url"))
    assert urls == ("/c/", "/a/", "/a/", "/d/") and len(set(ids)) == 4


def test_new_address_is_queued_and_enriched_once_lookups_resolve(spark, tmp_path):
    path = f"{tmp_path}/lookups"
    load_saved_lookups = partial(load_lookups, spark, path)
    queues = LookupQueues(spark, path)
    save_lookups(make_lookups(spark), path)
    stream = IngestStream(Ingestion(spark, f"{tmp_path}/ingestion", load_saved_lookups))
    history = stream.ingestion.whole_history

    def enqueue_and_get_pending():
        queues.add_missing(history)
        return dict(collect_sorted_tuples(queues.pending(load_saved_lookups())))

    def collect_features():
        return collect_sorted_tuples(
            history.appended(), "url", "lat", "advanced_home_info.Лифты"
        )

    stream.store(make_downloads(spark, make_card_html("/a/")), 0)
    requests = enqueue_and_get_pending()
    assert requests.keys() == {"geocode", "search"}
    save_lookups(
        make_lookups(
            spark, search_hits=[(requests["search"], 0, "Лесная, 12", "/h/1")]
        ),
        path,
    )
    assert enqueue_and_get_pending() == {"geocode": requests["geocode"], "page": "/h/1"}

    place = (requests["geocode"], 1, "101000", 55.0, 37.0)
    page = (1, "/h/1", at_hour(0), "<table><tr><td>Лифты<td>2</table>")
    save_lookups(make_lookups(spark, gazetteer=[place], house_pages=[page]), path)
    stream.store(make_downloads(spark, make_card_html("/b/")), 1)
    assert collect_features() == [("/a/", None, None), ("/b/", 55, "2")]
    assert [refresh_listings(history, path) for _ in range(2)] == [1, 0]
    assert collect_features() == [("/a/", 55, "2"), ("/b/", 55, "2")]
    assert enqueue_and_get_pending() == {} and queues.read().count() == 3


def test_backlog_contains_only_new_rows_and_newly_resolved_addresses(spark, tmp_path):
    path = f"{tmp_path}/lookups"
    stream = IngestStream(make_ingestion(spark, tmp_path))
    history = stream.ingestion.whole_history

    def consume_backlog(**records):
        save_lookups(make_lookups(spark, **records), path)
        with backlog(history, path, "test") as (_, backlog_df):
            return [url for (url,) in collect_sorted_tuples(backlog_df, "url")]

    stream.store(
        make_downloads(
            spark, make_card_html("/a/") + make_card_html("/b/").replace("12К2", "7")
        ),
        0,
    )
    [(query_url,)] = collect_sorted_tuples(
        history.appended().filter("url = '/a/'").select(search_url())
    )
    assert consume_backlog(search_hits=[(query_url, 0, "Лесная, 12", "/h/1")]) == [
        "/a/",
        "/b/",
    ]
    stream.store(make_downloads(spark, make_card_html("/c/").replace("12К2", "9")), 1)
    with pytest.raises(InterruptedError), backlog(history, path, "test"):
        stop()
    assert consume_backlog(
        gazetteer=[("Лесная улица, 7", 1, "101000", 55.0, 37.0)]
    ) == ["/b/", "/c/"]
    page = (1, "/h/1", at_hour(0), "<table><tr><td>Лифты<td>2</table>")
    assert consume_backlog(house_pages=[page]) == ["/a/"]


def test_stream_appends_all_new_versions(spark, data_dir, cards, known):
    allowed_features = {}
    for row in brute_force.featurize(data_dir, expected_ingested_cards(cards, known)):
        home_url = row["home_url"] if row["advanced_home_info"] else None
        features = (
            row["id"],
            row["m2"],
            pytest.approx(row["dist_to_center"]),
            home_url,
        )
        allowed_features.setdefault(version(row), []).append(features)
    actual = collect_sorted_tuples(streams.ingest_stream(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(set(allowed_features) - known)
    assert all(row[2:] in allowed_features[row[:2]] for row in actual)


@pytest.mark.parametrize(
    "stopped_at", ["cards", "quarantine", "versions", "history", "retired"]
)
def test_interrupted_run_resumes_with_original_pages(spark, tmp_path, stopped_at):
    store = land_raw_pages(make_downloads(spark, FIRST_PAGE), f"{tmp_path}/pages")
    interrupted = make_ingestion(spark, tmp_path)
    getattr(interrupted, stopped_at).commit = stop
    with pytest.raises(InterruptedError):
        featurize_new_listings(store, interrupted)
    assert interrupted.retired.batches() == []

    land_raw_pages(make_downloads(spark, SECOND_PAGE), f"{tmp_path}/pages")
    restarted = make_ingestion(spark, tmp_path)
    featurize_new_listings(store, restarted)

    assert collect_sorted_tuples(restarted.history.read(), "url", "card_pos") == [
        ("/a/", 0),
        ("/a/", 1),
    ]
    assert collect_sorted_tuples(restarted.quarantine.read(), "url", "error") == [
        ("/b/", "bad_price")
    ]
    assert collect_sorted_tuples(
        restarted.retired.read(), "page_key"
    ) == collect_sorted_tuples(store.read([0]), "page_key")


def test_runs_without_pages_or_new_versions_succeed(spark, tmp_path):
    ingestion = make_ingestion(spark, tmp_path)
    store = open_page_store(spark, f"{tmp_path}/pages")
    appended_counts = [featurize_new_listings(store, ingestion).count()]
    for html in (FIRST_PAGE, FIRST_PAGE + " "):
        land_raw_pages(make_downloads(spark, html), f"{tmp_path}/pages")
        appended_counts += [
            featurize_new_listings(store, ingestion).count() for _ in range(2)
        ]

    assert appended_counts == [0, 2, 0, 0, 0]
    assert ingestion.retired.read().count() == 2
    with pytest.raises(RuntimeError, match="not appended"):
        ingestion.retire_consumed_pages(7, store.read_batch(0))


def test_micro_batch_replay_is_idempotent(spark, tmp_path):
    inbox = BatchTable(spark, f"{tmp_path}/inbox")
    inbox.append(make_downloads(spark, FIRST_PAGE))
    interrupted = make_ingestion(spark, tmp_path)
    interrupted.retired.commit = stop
    with pytest.raises(StreamingQueryException):
        IngestStream(interrupted, retire_pages=True).drain(f"{tmp_path}/inbox")

    inbox.append(
        make_downloads(spark, FIRST_PAGE).union(make_downloads(spark, SECOND_PAGE))
    )
    resumed = make_ingestion(spark, tmp_path)
    IngestStream(resumed, retire_pages=True).drain(f"{tmp_path}/inbox")

    assert collect_sorted_tuples(resumed.history.read(), BATCH_COLUMN, "url") == [
        (0, "/a/"),
        (0, "/a/"),
        (1, "/c/"),
    ]
    assert (resumed.quarantine.read().count(), resumed.retired.read().count()) == (1, 2)
    with pytest.raises(RuntimeError, match="belongs to a stream"):
        resumed.begin_run(5)
