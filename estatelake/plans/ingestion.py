"""Ingestion queries, from the crawl plan through to featurizing new listings."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.functions.cards import ADDRESS_LABELS
from estatelake.functions.text import BOARD_TEXT_FIELDS
from estatelake.jobs import ingest
from estatelake.jobs.board import BoardStore
from estatelake.jobs.features import validate_and_store_cards
from estatelake.operators import board, cards, versions
from estatelake.operators.features import price_per_m2, title_features
from estatelake.operators.market import ingested_price_rollup
from estatelake.operators.registry import map_entries
from estatelake.plans.inputs import (
    ingest_all_pages,
    load_full_history,
    lookups,
    create_ingestion,
)
from estatelake.scaling.scratch import scratch_path
from estatelake.sources import pages
from estatelake.sources.batches import BATCH_COLUMN, replace_table
from estatelake.sources.tables import scan_table, scan_tables


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of page URLs for the downloader to fetch."""
    manifest = pages.build_page_manifest(scan_table(spark, data_dir, "crawl_plan"))
    return replace_table(manifest, scratch_path(spark, "manifest"))


def land_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded pages, using a content hash to deduplicate them."""
    downloads = scan_table(spark, data_dir, "result_pages")
    store = pages.land_raw_pages(downloads, scratch_path(spark, "pages"))
    return store.read().selectExpr(
        "page_key", "segment", "bigint(octet_length(html)) AS n_bytes", "fetched_at"
    )


def scan_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export non-empty pages to a flat directory of HTML files and checksum each file."""
    export_dir = scratch_path(spark, "page-files")
    downloads = scan_table(spark, data_dir, "result_pages").filter("html != ''")
    pages.write_page_files(pages.deduplicate_pages(downloads), export_dir)
    return pages.scan_raw_pages(spark, export_dir).selectExpr(
        "page_key",
        "segment",
        "bigint(char_length(html)) AS n_chars",
        "md5(html) AS content_md5",
    )


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the downloaded pages into one row of raw fields per card."""
    return cards.explode_cards(
        scan_table(spark, data_dir, "result_pages").select("fetch_id", "html")
    )


def quarantine_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid cards separately and return the invalid ones with their `error`."""
    raw_cards = scan_table(spark, data_dir, "raw_cards")
    _, rejected = validate_and_store_cards(raw_cards, scratch_path(spark, "cards"))
    return rejected.select("card_id", "error", "url", "price")


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid cards with a numeric price, listing ID and image URLs."""
    return cards.clean_cards(scan_table(spark, data_dir, "raw_cards")).select(
        "card_id",
        "datetime",
        "title",
        "price",
        "publish_delta",
        "url",
        "id",
        "text",
        "img_list",
    )


def card_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the address and metro columns of every card, including invalid ones."""
    return cards.parse_card_locations(scan_table(spark, data_dir, "raw_cards")).select(
        "card_id", *ADDRESS_LABELS, "metro_branch", "metro_name", "metro_dist"
    )


def parse_board_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse board card fragments into records, stopping at each card's first missing field."""
    fragments = scan_table(spark, data_dir, "board_cards")
    return board.parse_board_cards(fragments).withColumnRenamed(
        "fetched_at", "datetime"
    )


def new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards' `(url, price)` pairs not in history, labelled 'new' or 'repriced'."""
    listings = cards.clean_cards(scan_table(spark, data_dir, "raw_cards"))
    return versions.new_versions(listings, load_full_history(spark, data_dir))


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards of new or repriced listings."""
    listings = cards.clean_cards(scan_table(spark, data_dir, "raw_cards"))
    new_or_repriced = versions.new_listings(
        listings, load_full_history(spark, data_dir)
    )
    return new_or_repriced.select("card_id", "url", "price", "title")


def new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest card of each new version, with price per m2 based on fractional area."""
    listings = cards.clean_cards(scan_table(spark, data_dir, "raw_cards"))
    offers = versions.new_listings(
        listings,
        load_full_history(spark, data_dir),
        one_per_version_by="seen_at, card_id",
    )
    return price_per_m2(title_features(offers, fractional_area=True)).select(
        "url", "price", "card_id", "seen_at", "okrug", "rooms", "m2", "rubm2"
    )


def featurize_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all pages, ingest them in one run, and return the rows appended to history."""
    history = ingest_all_pages(spark, data_dir, lookups(spark, data_dir))
    appended = history.appended().drop("row_id", "day", BATCH_COLUMN)
    return appended.withColumn("advanced_home_info", map_entries("advanced_home_info"))


def ingest_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages incrementally in daily batches and return a report of each run."""
    downloads = scan_table(spark, data_dir, "result_pages")
    store = pages.land_by_day(downloads, scratch_path(spark, "pages"))
    ingestion = create_ingestion(spark, data_dir, lookups(spark, data_dir).stored())
    ingest.ingest_each_landing(store, ingestion)
    return ingestion.run_report()


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pages, then roll up current prices across existing and new listings."""
    return ingested_price_rollup(
        ingest_all_pages(spark, data_dir, lookups(spark, data_dir)).read()
    )


def ingest_board_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new or repriced board cards into the searchable store in two batches, oldest first."""
    fragments = scan_table(spark, data_dir, "board_cards")
    store = BoardStore(spark, scratch_path(spark, "board"))
    store.create(*scan_tables(spark, data_dir, "board_listings", "word_vectors"))
    median_micros = fragments.selectExpr(
        "percentile_approx(unix_micros(fetched_at), 0.5)"
    ).first()[0]
    for op in ("<=", ">"):
        store.ingest(
            fragments.filter(f"unix_micros(fetched_at) {op} {median_micros or 0}")
        )
    appended = store.read().filter("card_id IS NOT NULL")
    return appended.select(
        "card_id", "datetime", "url", "price", "title", *BOARD_TEXT_FIELDS, "vector"
    )
