"""Reports on asking prices."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.models import address_levels, price_statistics
from estatelake.operators import market, neighbourhood
from estatelake.operators.features import priced_flats
from estatelake.operators.registry import attributes_to_map
from estatelake.plans.inputs import load_current_flats, places
from estatelake.sources.tables import scan_table, scan_tables


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current prices by borough, district and rooms, with subtotals and a grand total."""
    return market.price_rollup(load_current_flats(spark, data_dir))


def price_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price per square metre by distance from the city centre."""
    return market.price_by_distance(
        load_current_flats(spark, data_dir), places(spark, data_dir)
    )


def price_by_building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price per square metre by decade of construction and wall material."""
    search_hits, house_pages = scan_tables(
        spark, data_dir, "search_hits", "house_pages"
    )
    flats = load_current_flats(spark, data_dir)
    return market.price_by_building_age(
        flats, search_hits, attributes_to_map(house_pages)
    )


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price per square metre is an outlier for their district."""
    return market.price_anomalies(load_current_flats(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price per square metre by borough over the full history."""
    return market.approx_price_quantiles(
        priced_flats(scan_table(spark, data_dir, "listing_history"))
    )


def nearby_address_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reference price for each address from its five nearest neighbours within 1 km."""
    return neighbourhood.nearby_address_prices(
        load_current_flats(spark, data_dir), places(spark, data_dir)
    )


def address_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each address's price level, controlling for listing month and the mix of flats."""
    return address_levels.address_price_levels(load_current_flats(spark, data_dir))


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that is unaffected by changes in the mix of flats."""
    return price_statistics.repeat_price_index(
        scan_table(spark, data_dir, "listing_history")
    )


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how area, distance, floor and description affect price per square metre."""
    return price_statistics.price_factors(
        load_current_flats(spark, data_dir), places(spark, data_dir)
    )
