"""Monitoring reports for downloads, parsing, stored data and lookups."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import monitoring
from estatelake.operators.registry import attributes_to_map
from estatelake.plans.inputs import load_current_adverts, lookups
from estatelake.scaling.scratch import scratch_path
from estatelake.sources.batches import replace_table
from estatelake.sources.tables import scan_table


def urls_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion throughput as distinct listings stored per second."""
    return monitoring.urls_per_second(scan_table(spark, data_dir, "listing_history"))


def parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily download and parse metrics by segment to detect blocking or layout changes."""
    return monitoring.parse_health(scan_table(spark, data_dir, "result_pages"))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that fail each data-quality rule, by month."""
    return monitoring.history_quality(scan_table(spark, data_dir, "listing_history"))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many listings per borough have a plausible geocode and a registry match."""
    return monitoring.enrichment_coverage(
        load_current_adverts(spark, data_dir), lookups(spark, data_dir)
    )


def pending_building_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfetched registry pages with the number of listings that depend on each."""
    return monitoring.pending_building_pages(
        load_current_adverts(spark, data_dir), lookups(spark, data_dir)
    )


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill rate and cardinality of each registry attribute for feature selection."""
    return monitoring.attribute_coverage(
        attributes_to_map(scan_table(spark, data_dir, "house_pages"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in price and area distributions relative to the first month."""
    return monitoring.feature_drift(scan_table(spark, data_dir, "listing_history"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store listing sketches per month and borough, and estimate all distinct counts from them."""
    sketches = monitoring.listing_sketches(
        scan_table(spark, data_dir, "listing_history")
    )
    stored_sketches = replace_table(sketches, scratch_path(spark, "listing-sketches"))
    return monitoring.approx_distinct_listings(stored_sketches)
