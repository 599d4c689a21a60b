"""Feature extraction queries over the listing history."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.functions.geo import CITY_CENTER, Point
from estatelake.jobs import features as jobs
from estatelake.operators import features
from estatelake.operators.features import GEO_FEATURES, TEXT_FEATURES, TITLE_FEATURES
from estatelake.operators.registry import map_entries
from estatelake.plans.inputs import lookups
from estatelake.scaling.scratch import scratch_path
from estatelake.sources.tables import scan_table, scan_tables


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rooms, area and floors from each title and compute the price per square metre."""
    featurized = features.title_features(scan_table(spark, data_dir, "listing_history"))
    return features.price_per_m2(featurized).select("row_id", "title", *TITLE_FEATURES)


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bathroom type and lot number, housing estate and park flags from each description."""
    featurized = features.text_features(scan_table(spark, data_dir, "listing_history"))
    return featurized.select("row_id", "is_lot", "is_jk", "has_park", "wc_type")


def geo_features(
    spark: SparkSession, data_dir: str, center: Point = CITY_CENTER
) -> DataFrame:
    """Return each listing's postcodes, coordinates and distance to `center`."""
    history, gazetteer = scan_tables(spark, data_dir, "listing_history", "gazetteer")
    places = features.geocoded_places(gazetteer, Point(*center))
    return features.geocode_join(history, places).select("row_id", *GEO_FEATURES)


def backfill_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all features for the full history and read them back from the output table."""
    backfilled = jobs.backfill_history_features(
        scan_table(spark, data_dir, "listing_history"),
        lookups(spark, data_dir),
        scratch_path(spark, "history-features"),
    )
    return backfilled.select(
        "row_id",
        "url",
        "price",
        *TITLE_FEATURES,
        *GEO_FEATURES,
        *TEXT_FEATURES,
        "home_url",
        map_entries("advanced_home_info").alias("advanced_home_info"),
    )
