"""Building registry parsing and listing-to-building matching."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from estatelake.functions.buildings import COMMON_ATTRIBUTES
from estatelake.jobs import registry as jobs
from estatelake.operators import matching, offline_matching, registry
from estatelake.scaling.scratch import scratch_path
from estatelake.sources.batches import replace_table
from estatelake.sources.tables import scan_table, scan_tables


def explode_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each table cell, with its label and link, from registry list and building pages."""
    list_pages, house_pages = scan_tables(
        spark, data_dir, "registry_pages", "house_pages"
    )
    pages = list_pages.selectExpr("'list' AS source", "fetch_id", "html").union(
        house_pages.selectExpr("'house'", "fetch_id", "html")
    )
    return registry.explode_html_tables(pages)


def registry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract addresses and building page URLs from the registry's list pages."""
    return registry.registry_index(
        scan_table(spark, data_dir, "registry_pages")
    ).select("fetch_id", "row_pos", "page_no", "address", "home_url")


def export_registry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry index as CSV in two appends, and read back the distinct buildings."""
    path = scratch_path(spark, "registry-export")
    jobs.export_registry_index(
        scan_table(spark, data_dir, "registry_pages"), path, appends=2
    )
    return jobs.read_exported_buildings(spark, path)


def house_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute-value pairs from each building's latest page, in page order."""
    return registry.house_attributes(scan_table(spark, data_dir, "house_pages"))


def attributes_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one attribute map per building, and return each map's entries."""
    attribute_maps = registry.attributes_to_map(
        scan_table(spark, data_dir, "house_pages")
    )
    return (
        replace_table(attribute_maps, scratch_path(spark, "buildings"))
        .withColumn("entries", registry.map_entries("attributes"))
        .selectExpr("home_url", "size(attributes) AS n_attributes", "entries")
    )


def build_registry_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the details of every building in the index, and return one row per attribute."""
    pages = scan_tables(spark, data_dir, "registry_pages", "house_pages")
    details = jobs.build_registry_details(
        *pages, scratch_path(spark, "registry-details")
    )
    return details.selectExpr(
        "*", "explode(attributes) AS (attribute, setting)"
    ).select("home_url", "attribute", "building_id", "setting")


def build_listing_building_table(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, str] | None = COMMON_ATTRIBUTES,
) -> DataFrame:
    """Enrich each listing with the building attributes in `columns`, or all of them if None."""
    tables = scan_tables(
        spark, data_dir, "listing_history", "search_hits", "house_pages"
    )
    return jobs.build_listing_building_table(*tables, columns)


def address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's geocoder key and registry search URL, and flag pending lookups."""
    history, *lookup_tables = scan_tables(
        spark, data_dir, "listing_history", "gazetteer", "search_hits"
    )
    return matching.pending_lookups(
        matching.distinct_addresses(history), *lookup_tables
    )


def best_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each address to the most similar building in the saved registry search results."""
    history, search_hits = scan_tables(
        spark, data_dir, "listing_history", "search_hits"
    )
    addresses = matching.distinct_addresses(history)
    matches = matching.best_address_match(
        addresses, matching.search_candidates(search_hits)
    )
    return addresses.join(matches, addresses.columns, "left")


def match_registry_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each address to the most similar building in the full registry index."""
    history, list_pages = scan_tables(
        spark, data_dir, "listing_history", "registry_pages"
    )
    return offline_matching.match_registry_offline(
        history, registry.registry_index(list_pages)
    )
