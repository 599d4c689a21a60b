"""Record linkage queries that match listings for the same flat."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs.catalogue import FlatCatalogue
from estatelake.operators import linking, reposts
from estatelake.plans.inputs import load_current_adverts
from estatelake.scaling.scratch import scratch_path
from estatelake.sources.tables import scan_table, scan_tables


def cross_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match board and main-site listings for the same flat, regardless of address formatting."""
    board_listings = scan_table(spark, data_dir, "board_listings")
    return linking.cross_site_matches(
        board_listings, load_current_adverts(spark, data_dir)
    )


def relisted_flat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the URLs of relisted flats into connected components based on shared photos."""
    return linking.relisted_flat_groups(scan_table(spark, data_dir, "listing_history"))


def build_flat_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both sites' listings into one record per flat, write the catalogue and read it back."""
    catalogue = FlatCatalogue(spark, scratch_path(spark, "catalogue"))
    catalogue.build(*scan_tables(spark, data_dir, "listing_history", "board_listings"))
    return catalogue.flats()


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board listings whose description is a near-duplicate of an earlier one."""
    return reposts.near_duplicate_descriptions(
        scan_table(spark, data_dir, "board_listings")
    )
