"""Jobs that build tables and exports from the building registry."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.addresses import ADDRESS_FIELDS
from estatelake.operators.features import enrich_buildings
from estatelake.operators.registry import (
    attributes_to_map,
    attributes_wide,
    house_attributes_first,
    registry_index,
)
from estatelake.operators.versions import first_per_url
from estatelake.scaling.scratch import scratch_table
from estatelake.sources.batches import replace_table
from estatelake.sources.csv_files import append_csv, scan_csv

INDEX_EXPORT_SCHEMA = "address string, home_url string, page_no int"


def export_registry_index(list_pages: DataFrame, path: str, appends: int = 1) -> None:
    """Append the buildings in `list_pages` to the CSV export at `path`.

    The export is split by page range into `appends` writes, so a failure loses only one of them.
    """
    [(min_page, max_page)] = (
        list_pages.selectExpr("min(page_no)", "max(page_no)").fillna(0).collect()
    )
    bounds = [
        min_page + (max_page + 1 - min_page) * i // appends for i in range(appends + 1)
    ]
    for start, end in pairwise(bounds):
        pages = list_pages.filter(f"page_no >= {start} AND page_no < {end}")
        append_csv(registry_index(pages).select("address", "home_url", "page_no"), path)


def read_exported_buildings(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one row per building, with its `first_page`, `mentions` and `address`."""
    return (
        scan_csv(spark, path, INDEX_EXPORT_SCHEMA)
        .filter("home_url != ''")
        .groupBy("home_url")
        .agg(
            F.expr("min(page_no) AS first_page"),
            F.expr("count(*) AS mentions"),
            F.expr("min(address) AS address"),
        )
    )


def build_registry_details(
    list_pages: DataFrame, house_pages: DataFrame, path: str
) -> DataFrame:
    """Write one row of `attributes` per building in the registry index, and read the table back."""
    indexed_urls = registry_index(list_pages).select("home_url").distinct()
    details = house_attributes_first(house_pages).join(
        indexed_urls, "home_url", "left_semi"
    )
    return replace_table(details, path)


def build_listing_building_table(
    history: DataFrame,
    search_hits: DataFrame,
    house_pages: DataFrame,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enrich each advert with the building attributes in `columns` (all attributes by default)."""
    adverts = scratch_table(
        first_per_url(history).select("url", "row_id", *ADDRESS_FIELDS), "adverts"
    )
    enriched = enrich_buildings(adverts, search_hits, attributes_to_map(house_pages))
    return attributes_wide(
        enriched.drop(*ADDRESS_FIELDS), columns, "advanced_home_info"
    )
