"""Listing history queries: versions, snapshots and current state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs import featurized
from estatelake.jobs.current_listings import CurrentListings
from estatelake.operators import selection, unions, versions
from estatelake.operators.cards import clean_cards
from estatelake.plans.inputs import lookups, create_ingestion
from estatelake.scaling.scratch import scratch_path
from estatelake.sources.pages import land_raw_pages
from estatelake.sources.tables import run_sql, scan_table, scan_tables

BOROUGH_SUMMARY = """
    SELECT city, okrug, count(*) AS stored_rows, count(DISTINCT url) AS urls,
        min(price) AS min_price, max(price) AS max_price, max(datetime) AS last_datetime
    FROM listing_history
    GROUP BY city, okrug
"""
DAILY_FEATURE_SUMMARY = """
    SELECT day, okrug, count(*) AS stored_rows, count(page_key) AS ingested_rows,
        count(DISTINCT url) AS urls, avg(rubm2) AS mean_rubm2,
        avg(dist_to_center) FILTER (WHERE dist_to_center <= 100) AS mean_dist,
        count_if(has_park) AS with_park, count_if(array_size(postcode) > 0) AS with_postcode,
        count(try_element_at(advanced_home_info, 'Год_постройки')) AS with_year
    FROM featurized_history
    GROUP BY day, okrug
"""


def query_history_sql(
    spark: SparkSession, data_dir: str, statement: str = BOROUGH_SUMMARY
) -> DataFrame:
    """Run a SQL `statement` against `listing_history`. Defaults to a summary per borough."""
    return run_sql(
        spark, statement, listing_history=scan_table(spark, data_dir, "listing_history")
    )


def query_featurized_history(
    spark: SparkSession, data_dir: str, statement: str = DAILY_FEATURE_SUMMARY
) -> DataFrame:
    """Store earlier and new listings with all features, and run SQL on `featurized_history`."""
    downloads = scan_table(spark, data_dir, "result_pages")
    pages = land_raw_pages(downloads, scratch_path(spark, "pages"))
    ingestion = create_ingestion(spark, data_dir, lookups(spark, data_dir).stored())
    featurized.store_featurized_history(pages, ingestion)
    return featurized.query_featurized_history(spark, ingestion.path, statement)


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current listings table from history, then upsert the daily snapshots."""
    history, raw_cards = scan_tables(spark, data_dir, "listing_history", "raw_cards")
    table = CurrentListings(spark, scratch_path(spark, "current-listings"))
    table.merge_history(history)
    table.merge_daily_snapshots(clean_cards(raw_cards))
    return table.read()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cards from the latest snapshot."""
    return versions.latest_snapshot(scan_table(spark, data_dir, "raw_cards")).select(
        "card_id", "update_date", "seen_at", "segment", "url", "title", "price"
    )


def first_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first stored row for each listing."""
    return versions.first_per_url(
        scan_table(spark, data_dir, "listing_history")
    ).select(
        "url",
        "row_id",
        "datetime",
        "price",
        "title",
        "city",
        "okrug",
        "street",
        "house",
    )


def select_rows(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[int] = (179, 227, 341),
    position: int = 3,
    head: int = 5,
) -> DataFrame:
    """Select board listings to inspect by `keys` and by `position`, plus the first `head` rows."""
    listings = scan_table(spark, data_dir, "board_listings").select(
        "row_id", "url", "text"
    )
    return selection.select_rows(listings, keys, position, head)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the listings from both sites."""
    return unions.union_sources(
        *scan_tables(spark, data_dir, "listing_history", "board_listings")
    )


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `(url, price)` pairs in the listing history."""
    return versions.distinct_versions(scan_table(spark, data_dir, "listing_history"))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's constant-price periods."""
    return versions.price_periods(scan_table(spark, data_dir, "listing_history"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or repriced between consecutive snapshots."""
    return versions.snapshot_changes(
        clean_cards(scan_table(spark, data_dir, "raw_cards"))
    )
