"""Add title, text, location and building features to listings without adding or dropping rows.

Existing feature columns are recomputed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import (
    ADDRESS_FIELDS,
    KEY_FIELDS,
    REGISTRY_SEARCH_URL,
    address_key,
    full_address,
    postcodes,
    search_url,
)
from estatelake.functions.evaluation import evaluate_once
from estatelake.functions.geo import CITY_CENTER, Point, geodesic_km
from estatelake.functions.text import bathroom_type, text_flags
from estatelake.functions.titles import parse_title_fields, split_title
from estatelake.operators.matching import (
    best_address_match,
    distinct_addresses,
    search_candidates,
    search_id,
)
from estatelake.operators.registry import attributes_to_map
from estatelake.scaling.concurrency import run_concurrently
from estatelake.scaling.joins import can_prefilter, salted_join
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.sizing import is_broadcast_size
from estatelake.sources.keyed import KeyedTable

TITLE_FEATURES = ("rooms", "m2", "floor", "max_floor", "is_max_floor", "rubm2")
TEXT_FEATURES = ("is_lot", "is_jk", "wc_type", "has_park")
GEO_FEATURES = ("postcode", "lat", "long", "dist_to_center")
BUILDING_FEATURES = ("home_url", "advanced_home_info")
LOOKUP_TABLES = ("buildings", "candidates", "places")


@dataclass(frozen=True)
class Lookups:
    """Lookup tables of saved geocoder and registry results, used to enrich addresses.

    Building matches scoring below `min_score` are ignored. `saved` maps lookup names to the keyed
    tables they were read from, if any.
    """

    places: DataFrame
    candidates: DataFrame
    buildings: DataFrame
    search_prefix: str = REGISTRY_SEARCH_URL
    min_score: float = 0.0
    saved: Mapping[str, KeyedTable] = field(default_factory=dict)

    @classmethod
    def prepare(
        cls,
        gazetteer: DataFrame,
        search_hits: DataFrame,
        house_pages: DataFrame,
        center: Point = CITY_CENTER,
    ) -> "Lookups":
        """Build lazily evaluated lookups from the raw tables."""
        places = geocoded_places(gazetteer, center)
        return cls(
            places, search_candidates(search_hits), attributes_to_map(house_pages)
        )

    def stored(self) -> "Lookups":
        """Return a materialized copy of the lookups for reuse across batches."""
        write_tasks = [
            partial(scratch_table, getattr(self, name), name) for name in LOOKUP_TABLES
        ]
        tables = run_concurrently(self.places.sparkSession, write_tasks)
        return replace(self, saved={}, **dict(zip(LOOKUP_TABLES, tables)))

    def answers_to(self, name: str, keys: DataFrame) -> DataFrame:
        """Filter lookup `name` to a small set of `keys`, avoiding a full scan of saved tables."""
        if name in self.saved:
            return self.saved[name].read(keys_of=keys)
        return getattr(self, name).join(keys, keys.columns, "left_semi")


def title_features(listings: DataFrame, fractional_area: bool = False) -> DataFrame:
    """Lowercase `title` and add `rooms`, `m2`, `floor`, `max_floor` and `is_max_floor`.

    The area is truncated to whole square metres (`54,3` becomes 54) unless `fractional_area` is set.
    """
    return (
        listings.withColumn("title", F.lower("title"))
        .withColumn("_pieces", evaluate_once(split_title("title")))
        .withColumns(parse_title_fields("_pieces", fractional_area))
        .withColumn("is_max_floor", F.expr("coalesce(floor = max_floor, false)"))
        .drop("_pieces")
    )


def price_per_m2(listings: DataFrame) -> DataFrame:
    """Add `rubm2`, the price per square metre, which is null where the area is missing or zero."""
    return listings.withColumn("rubm2", F.expr("try_divide(price, m2)"))


def priced_flats(listings: DataFrame) -> DataFrame:
    """Return listings with a positive price and area, adding title features and `rubm2`."""
    return price_per_m2(title_features(listings)).filter("price > 0 AND m2 > 0")


def text_features(listings: DataFrame) -> DataFrame:
    """Add `TEXT_FEATURES` extracted from the description; all are null when `text` is null."""
    return (
        listings.withColumn("_lowered", F.lower("text"))
        .withColumns({**text_flags("_lowered"), "wc_type": bathroom_type("_lowered")})
        .drop("_lowered")
    )


def geocoded_places(gazetteer: DataFrame, center: Point = CITY_CENTER) -> DataFrame:
    """Return the `GEO_FEATURES` for each `address_key`, using the top-ranked geocoder result."""
    return first_per_key(
        gazetteer, ["address_key"], "hit_rank, address, lat, lon"
    ).select(
        "address_key",
        postcodes("address").alias("postcode"),
        "lat",
        F.expr("lon AS long"),
        geodesic_km("lat", "lon", center).alias("dist_to_center"),
    )


def geocode_join(
    listings: DataFrame, places: DataFrame, key_fields: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Add `address_key` and the `geocoded_places` columns, which are null for unmatched addresses.

    For a multi-city gazetteer, include `city` in the `key_fields` that form its join key.
    Large `listings` are read twice, so pass a materialized table.
    """
    keyed = listings.withColumn("address_key", address_key(key_fields))
    return salted_join(keyed, places, ["address_key"])


def enrich_addresses(addresses: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich distinct addresses with `GEO_FEATURES`, `BUILDING_FEATURES` and the match `score`."""
    keyed = addresses.withColumn("address_key", address_key())
    places = lookups.places
    candidates = lookups.candidates
    buildings = lookups.buildings
    if should_prefilter := can_prefilter(addresses, places):
        search_ids = addresses.select(
            search_id(search_url(lookups.search_prefix)).alias("search_id")
        )
        places = lookups.answers_to("places", keyed.select("address_key"))
        candidates = lookups.answers_to("candidates", search_ids)
    matches = best_address_match(addresses, candidates, lookups.search_prefix)
    valid_matches = matches.filter(f"score >= {lookups.min_score}D")
    if should_prefilter:
        # Materialize the matches so Spark knows their size when deciding whether to broadcast keys.
        valid_matches = scratch_table(valid_matches, "matches")
        buildings = lookups.answers_to("buildings", valid_matches.select("home_url"))
    geocoded = keyed.join(places, "address_key", "left")
    enriched_matches = _join_building_attributes(
        valid_matches, buildings, are_few=is_broadcast_size(addresses)
    )
    return geocoded.join(enriched_matches, list(ADDRESS_FIELDS), "left")


def enrich_buildings(
    listings: DataFrame, search_hits: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Add the `home_url` of each listing's building, and its attributes as `advanced_home_info`.

    `listings` is read twice, so pass a materialized table.
    """
    matches = best_address_match(
        distinct_addresses(listings), search_candidates(search_hits)
    )
    enriched_matches = _join_building_attributes(
        matches, buildings, are_few=is_broadcast_size(listings)
    )
    return _join_by_address(listings, enriched_matches, *BUILDING_FEATURES)


def address_features(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the `GEO_FEATURES` and `BUILDING_FEATURES`.

    Features are looked up per distinct address and attached with a single join. This reads
    `listings` twice, so pass a materialized table.
    """
    enriched_addresses = enrich_addresses(distinct_addresses(listings), lookups)
    return _join_by_address(
        listings, enriched_addresses, *GEO_FEATURES, *BUILDING_FEATURES
    )


def featurize_listings(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the address, title and text features to a materialized table of listings."""
    return (
        listings.transform(address_features, lookups)
        .transform(title_features)
        .transform(price_per_m2)
        .transform(text_features)
        .transform(sanitize_columns)
    )


def sanitize_columns(rows: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores."""
    renames = {name: name.replace(" ", "_") for name in rows.columns if " " in name}
    return rows.withColumnsRenamed(renames)


def _join_building_attributes(
    matches: DataFrame, buildings: DataFrame, are_few: bool
) -> DataFrame:
    attributes = buildings.selectExpr("home_url", "attributes AS advanced_home_info")
    if are_few:
        return matches.join(attributes, "home_url", "left")
    # Salt the join to handle skew: one building can be the best match for many addresses.
    return salted_join(scratch_table(matches, "matches"), attributes, ["home_url"])


def _join_by_address(
    listings: DataFrame, enriched_addresses: DataFrame, *columns: str
) -> DataFrame:
    lookup = enriched_addresses.withColumn("_address", full_address()).selectExpr(
        "_address", *columns
    )
    if not is_broadcast_size(listings):
        # Materialize so Spark knows the size and can broadcast a small lookup, avoiding a shuffle.
        lookup = scratch_table(lookup, "addresses")
    keyed = listings.drop(*columns).withColumn("_address", full_address())
    return salted_join(keyed, lookup, ["_address"]).drop("_address")
