"""Shared helpers for loading and preparing query inputs from the data directory."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs.ingest import Ingestion, featurize_new_listings
from estatelake.operators.embedding import Embedding
from estatelake.operators.features import Lookups, geocoded_places, priced_flats
from estatelake.operators.versions import current_listings
from estatelake.scaling.scratch import scratch_path
from estatelake.sources.history import History
from estatelake.sources.pages import land_raw_pages
from estatelake.sources.tables import (
    scan_history,
    scan_table,
    scan_tables,
    union_ingested_history,
)


def load_base_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base listing history from `data_dir`. The table may not exist yet."""
    return scan_history(spark, f"{data_dir}/listing_history.parquet")


def load_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the base history with the rows from the ingestion configured for the session."""
    return union_ingested_history(load_base_history(spark, data_dir))


def load_current_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest history row for each listing."""
    return current_listings(scan_table(spark, data_dir, "listing_history"))


def load_current_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current listings that have a price and an area, with their title features."""
    return priced_flats(load_current_adverts(spark, data_dir))


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the top-ranked geocoding result for each address."""
    return geocoded_places(scan_table(spark, data_dir, "gazetteer"))


def lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Build lookup tables from the saved geocoder and registry responses."""
    return Lookups.prepare(
        *scan_tables(spark, data_dir, "gazetteer", "search_hits", "house_pages")
    )


def load_pretrained_embedding(
    spark: SparkSession, data_dir: str, equal_weights: bool = False
) -> Embedding:
    """Load the pretrained word vectors as an `Embedding`."""
    return Embedding.of(scan_table(spark, data_dir, "word_vectors"), equal_weights)


def create_ingestion(
    spark: SparkSession, data_dir: str, lookup_tables: Lookups
) -> Ingestion:
    """Create an `Ingestion` with no prior runs on top of the existing listing history."""
    return Ingestion(
        spark,
        scratch_path(spark, "ingestion"),
        lookup_tables,
        load_full_history(spark, data_dir),
    )


def ingest_all_pages(
    spark: SparkSession, data_dir: str, lookup_tables: Lookups
) -> History:
    """Land and ingest all downloaded pages in one run and return the updated history."""
    downloads = scan_table(spark, data_dir, "result_pages")
    ingestion = create_ingestion(spark, data_dir, lookup_tables)
    featurize_new_listings(
        land_raw_pages(downloads, scratch_path(spark, "pages")), ingestion
    )
    return ingestion.whole_history
