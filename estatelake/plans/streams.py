"""Run the streaming jobs to completion by replaying stored pages or listing cards."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.registry import PAGE_ATTRIBUTE
from estatelake.plans.inputs import load_full_history, lookups, create_ingestion
from estatelake.scaling.scratch import scratch_path
from estatelake.sources.tables import scan_table, scan_tables
from estatelake.streaming.cards import (
    HourlyActivity,
    ListingSpells,
    PriceTracker,
    RequestAlerts,
)
from estatelake.streaming.ingest import IngestStream


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as a stream, and return the listing versions added to history."""
    ingestion = create_ingestion(spark, data_dir, lookups(spark, data_dir).stored())
    IngestStream(ingestion).replay(scan_table(spark, data_dir, "result_pages"))
    return ingestion.first_appearances().selectExpr(
        "url",
        "price",
        "id",
        "m2",
        "dist_to_center",
        f"advanced_home_info['{PAGE_ATTRIBUTE}'] AS home_url",
    )


def stream_price_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listing's first, latest and lowest price as cards arrive."""
    job = PriceTracker(spark, scratch_path(spark, "price-tracker"))
    job.replay(scan_table(spark, data_dir, "raw_cards"))
    return job.read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards, rejects and distinct listings per hour and segment, including late data."""
    job = HourlyActivity(spark, scratch_path(spark, "hourly-activity"))
    job.replay(scan_table(spark, data_dir, "raw_cards"))
    return job.read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group observations into sessions to measure how long listings stay on the site."""
    job = ListingSpells(spark, scratch_path(spark, "listing-spells"))
    job.replay(scan_table(spark, data_dir, "raw_cards"))
    return job.read()


def stream_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per buyer request for each new or repriced listing that matches it."""
    requests, raw_cards = scan_tables(spark, data_dir, "buyer_requests", "raw_cards")
    path = scratch_path(spark, "request-alerts")
    job = RequestAlerts(spark, path, requests, load_full_history(spark, data_dir))
    job.replay(raw_cards)
    return job.read()
