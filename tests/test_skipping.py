"""Data skipping: scan metrics confirm that a small batch reads a fraction of large stored state."""

import pyarrow.parquet as pq
import pytest

from estatelake.functions.addresses import address_key, search_url
from estatelake.jobs.current_listings import CurrentListings
from estatelake.jobs.lookups import load_lookups, save_lookups
from estatelake.operators.features import Lookups, enrich_addresses
from estatelake.sources import keyed, skipping
from estatelake.sources.keyed import KeyedTable
from estatelake.sources.pages import land_raw_pages, find_missing_pages
from estatelake.sources.skipping import narrowed, filter_by_key_ranges
from estatelake.streaming.cards import HourlyActivity, ListingSpells
from tests.support import (
    make_card,
    make_df,
    at_hour,
    measure_scan_metric,
    collect_sorted_tuples,
)

VERSION_KEY = ["url", "price"]
# Number of listings on one results page.
PAGE = 28


def versions(spark, *bounds):
    return spark.range(*bounds).selectExpr(
        "concat('/', id, '/') AS url", "double(id) AS price"
    )


@pytest.fixture
def always_skipping(monkeypatch):
    monkeypatch.setattr(skipping, "MIN_TABLE_BYTES", 0)
    monkeypatch.setattr(skipping, "MIN_BYTES_PER_KEY", 1)


def test_rows_scanned_scale_with_batch_size_not_table_size(
    spark, tmp_path, always_skipping
):
    for size in (100_000, 1_600_000):
        table = KeyedTable(
            spark, f"{tmp_path}/{size}", "url string, price double", ["url"]
        )
        table.upsert(0, versions(spark, size))
        table.upsert(1, make_df(spark, "url string, price double", [("/0/", -1.0)]))
        result_df = table.read(keys_of=versions(spark, -1, PAGE - 1))

        assert sorted(price for _, price in collect_sorted_tuples(result_df)) == [
            -1,
            *range(1, PAGE - 1),
        ]
        assert measure_scan_metric(result_df) <= PAGE * 1_000 + 1


@pytest.mark.parametrize("new_job", [HourlyActivity, ListingSpells])
def test_small_micro_batch_scans_only_relevant_stream_state(
    spark, tmp_path, monkeypatch, always_skipping, new_job
):
    job = new_job(spark, str(tmp_path))
    rows_scanned = []

    def record_scan(*args):
        rows_scanned.append(measure_scan_metric(df := narrowed(*args)))
        return df

    def make_cards(count):
        template_df = make_df(spark, "raw_cards", [make_card()]).drop("url", "seen_at")
        seen_at = (
            f"timestamp_seconds({at_hour(0).timestamp()} + id % 2000 * 3600) AS seen_at"
        )
        return (
            spark.range(count)
            .selectExpr("concat('/', id, '/') AS url", seen_at)
            .join(template_df)
        )

    job.store(job.prepare(make_cards(400_000)), 0)
    monkeypatch.setattr(keyed, "narrowed", record_scan)
    job.store(job.prepare(make_cards(PAGE)), 1)
    count_col = "cards" if new_job is HourlyActivity else "sightings"
    assert job.read().selectExpr(f"sum({count_col})").first()[0] == 400_000 + PAGE
    assert 0 < max(rows_scanned) < 50_000


def test_page_ingestion_scans_only_matching_row_groups(
    spark, tmp_path, always_skipping, without_broadcast
):
    def make_pages(*bounds):
        return spark.range(*bounds).selectExpr(
            "'room1' AS segment",
            "timestamp_seconds(id) AS fetched_at",
            "string(id) AS html",
        )

    for start in range(0, 100_000, 20_000):
        store = land_raw_pages(make_pages(start // 2, start + 20_000), str(tmp_path))
    assert store.read().count() == 100_000
    assert find_missing_pages(make_pages(0), store).isEmpty()

    for landed_count, max_rows_scanned in ((0, 0), (1, 20_000)):
        missing_df = find_missing_pages(make_pages(-PAGE, landed_count), store)
        assert collect_sorted_tuples(missing_df, "html") == collect_sorted_tuples(
            make_pages(-PAGE, 0), "html"
        )
        assert measure_scan_metric(missing_df) <= max_rows_scanned


def test_enrichment_scans_only_relevant_saved_lookups(
    spark, tmp_path, monkeypatch, always_skipping
):
    monkeypatch.setattr("estatelake.scaling.joins.SMALL_FACTS_BYTES", 100_000)
    addresses_df = spark.range(300_000).selectExpr(
        "'' AS city", "'' AS okrug", "'Лесная' AS street", "string(id) AS house"
    )
    keyed_df = addresses_df.withColumns(
        {"address_key": address_key(), "link": search_url()}
    )
    lookup_tables = Lookups(
        keyed_df.selectExpr("address_key", "double(house) AS lat"),
        keyed_df.selectExpr(
            "md5(link) search_id", "house home_url", "address_key matched_address"
        ),
        keyed_df.selectExpr("house AS home_url", "map('Дом', house) AS attributes"),
    )
    save_lookups(lookup_tables, str(tmp_path))

    batch_df = make_df(
        spark,
        addresses_df.schema.toDDL(),
        [("", "", "Лесная", f"{n}") for n in range(PAGE)],
    )
    enriched_df = enrich_addresses(batch_df, load_lookups(spark, str(tmp_path)))
    actual = collect_sorted_tuples(enriched_df, "lat", "advanced_home_info.Дом")
    assert actual == [(n, f"{n}") for n in range(PAGE)]
    assert measure_scan_metric(enriched_df) < 60_000


def test_reopened_table_keeps_latest_price_when_merging_older_rows(
    spark, tmp_path, always_skipping
):
    def make_history(count, time):
        return versions(spark, count).selectExpr(
            "url",
            f"{time}D AS price",
            "'' AS title",
            f"{time}D AS datetime",
            "0L AS row_id",
        )

    CurrentListings(spark, str(tmp_path)).merge_history(make_history(5_000, time=2))
    reopened = CurrentListings(spark, str(tmp_path))
    for count in (PAGE, skipping.MAX_KEYS, 5_000):
        reopened.merge_history(make_history(count, time=1))
    assert set(
        collect_sorted_tuples(reopened.read(), "price", "first_seen", "last_seen")
    ) == {(2, 1, 2)}


def test_key_range_filter_returns_exactly_the_matching_rows(spark):
    df = spark.range(-20, 20)
    for ranges in ([], [(3, 3)], [(-9, -7), (0, 0), (1, 2), (5, 5), (18, 99)]):
        expected = [
            (n,)
            for n in range(-20, 20)
            if any(low <= n <= high for low, high in ranges)
        ]
        assert collect_sorted_tuples(filter_by_key_ranges(df, "id", ranges)) == expected
