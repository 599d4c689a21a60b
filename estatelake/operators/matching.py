"""Fuzzy-match listing addresses to registry buildings, whose addresses are spelled differently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import (
    ADDRESS_FIELDS,
    REGISTRY_SEARCH_URL,
    address_key,
    search_url,
)
from estatelake.functions.similarity import similarity
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import first_per_key


def distinct_addresses(listings: DataFrame) -> DataFrame:
    """Return distinct `ADDRESS_FIELDS`, with nulls as '', so each address is looked up only once."""
    address_exprs = [f"coalesce({name}, '') AS {name}" for name in ADDRESS_FIELDS]
    return listings.selectExpr(*address_exprs).distinct()


def pending_lookups(
    addresses: DataFrame,
    gazetteer: DataFrame,
    search_hits: DataFrame,
    search_prefix: str = REGISTRY_SEARCH_URL,
) -> DataFrame:
    """Add each address's lookup keys and its `needs_geocode` and `needs_search` flags."""
    keyed = addresses.withColumns(
        {"address_key": address_key(), "search_url": search_url(search_prefix)}
    )
    geocoded = gazetteer.selectExpr("address_key", "true AS geocoded").distinct()
    searched = search_hits.selectExpr("search_url", "true AS searched").distinct()
    return (
        keyed.join(geocoded, "address_key", "left")
        .join(searched, "search_url", "left")
        .selectExpr(
            *keyed.columns,
            "geocoded IS NULL AS needs_geocode",
            "searched IS NULL AS needs_search",
        )
    )


def search_id(url: Column | str) -> Column:
    """Hash a search URL into a compact ID."""
    # Make the column non-nullable. Otherwise Spark recomputes the hash in a null filter and pushes
    # that filter down ahead of deduplication.
    return F.coalesce(F.md5(url), F.lit(""))


def search_candidates(search_hits: DataFrame) -> DataFrame:
    """Deduplicate search results. Invalid results are kept to record that the search was run."""
    return (
        search_hits.withColumn("search_id", search_id("search_url"))
        .withColumnRenamed("address", "matched_address")
        .groupBy("search_id", "home_url", "matched_address")
        .agg(F.expr("min(pos) AS pos"))
    )


def best_address_match(
    addresses: DataFrame,
    candidates: DataFrame,
    search_prefix: str = REGISTRY_SEARCH_URL,
) -> DataFrame:
    """Select the closest match to `street, house` for each distinct address with `search_candidates`.

    Adds `home_url`, `matched_address` and `score`. The highest-scoring candidate is selected, with
    no minimum score. Ties go to the earlier search result.
    """
    queries = addresses.withColumns(
        {"search_id": search_id(search_url(search_prefix)), "target": address_key()}
    )
    valid_candidates = candidates.filter(
        "matched_address IS NOT NULL AND home_url IS NOT NULL"
    )
    scored = salted_join(valid_candidates, queries, ["search_id"], "inner").withColumn(
        "score", similarity("matched_address", "target")
    )
    # The address determines `search_id`; including it in the key reuses the join's partitioning.
    best_matches = first_per_key(
        scored,
        ["search_id", *ADDRESS_FIELDS],
        "score DESC, pos, home_url, matched_address",
    )
    return best_matches.selectExpr(
        *ADDRESS_FIELDS, "home_url", "matched_address", "score"
    )
