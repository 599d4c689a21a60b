"""Asking price reports, computed from the output of `features.priced_flats`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import ADDRESS_FIELDS, KEY_FIELDS
from estatelake.functions.buildings import WALLS, year_built
from estatelake.operators.features import (
    enrich_buildings,
    geocode_join,
    priced_flats,
    text_features,
)
from estatelake.operators.versions import current_listings
from estatelake.scaling.joins import salted_join
from estatelake.scaling.quantiles import aggregate_with_medians
from estatelake.scaling.scratch import checkpoint, scratch_table

ROLLUP_LEVELS = ("okrug", "district", "rooms")
# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 0.6745
QUANTILE_ACCURACY = 2_000


def price_rollup(
    flats: DataFrame, levels: Sequence[str] = ROLLUP_LEVELS, flags: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, exact medians and means at each `depth` of `levels`, including the grand total.

    Null grouping values become '', so null in the output always marks a rolled-up level. Each
    boolean column in `flags` is aggregated to the number of flats where it is true.
    """
    level_exprs = [f"coalesce({level}, '') AS {level}" for level in levels]
    prices = checkpoint(flats.selectExpr(*level_exprs, "price", "rubm2", *flags))
    exploded = prices.selectExpr(
        "*", f"explode(sequence(0, {len(levels)})) AS depth"
    ).withColumns(
        {
            level: F.expr(f"if(depth > {index}, {level}, NULL)")
            for index, level in enumerate(levels)
        }
    )
    return aggregate_with_medians(
        exploded,
        ["depth", *levels],
        {"median_price": "price", "median_rubm2": "rubm2"},
        "count(*) AS listings",
        "avg(rubm2) AS mean_rubm2",
        *(f"count_if({flag}) AS {flag}" for flag in flags),
    ).select(
        "depth",
        *levels,
        "listings",
        "median_price",
        "median_rubm2",
        "mean_rubm2",
        *flags,
    )


def ingested_price_rollup(history: DataFrame) -> DataFrame:
    """Compute `price_rollup` over the current listings in a history with an `ingested` flag.

    `new_adverts` counts listings with only ingested records; `updated_adverts` counts existing
    listings whose latest record was ingested.
    """
    existing_urls = (
        history.filter("NOT ingested").selectExpr("url", "true AS was_known").distinct()
    )
    flats = (
        priced_flats(current_listings(history))
        .join(existing_urls, "url", "left")
        .selectExpr(
            "*",
            "was_known IS NULL AS new_adverts",
            "ingested AND was_known AS updated_adverts",
        )
    )
    return price_rollup(flats, flags=("new_adverts", "updated_adverts"))


def price_by_distance(
    flats: DataFrame, places: DataFrame, ring_width_km: int = 2, last_ring_km: int = 40
) -> DataFrame:
    """Compute median prices by distance ring around the centre; ring -1 means unknown distance."""
    ring_sql = f"least(floor(dist_to_center / {ring_width_km}) * {ring_width_km}, {last_ring_km})"
    projected = text_features(flats).select(*KEY_FIELDS, "rubm2", "m2", "has_park")
    geocoded = geocode_join(scratch_table(projected, "flats"), places).selectExpr(
        f"int(if(dist_to_center IS NULL, -1, {ring_sql})) AS ring_km",
        "rubm2",
        "m2",
        "has_park",
    )
    return aggregate_with_medians(
        checkpoint(geocoded),
        ["ring_km"],
        {"median_rubm2": "rubm2", "median_m2": "m2"},
        "count(*) AS listings",
        "count_if(has_park) / count(*) AS park_share",
    ).select("ring_km", "listings", "median_rubm2", "median_m2", "park_share")


def price_by_building_age(
    flats: DataFrame, search_hits: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compute median prices by construction `decade` and wall material (`walls`) from the registry."""
    materialized = scratch_table(flats.select(*ADDRESS_FIELDS, "rubm2"), "flats")
    enriched = enrich_buildings(materialized, search_hits, buildings).select(
        (F.floor(year_built("advanced_home_info") / 10) * 10)
        .cast("int")
        .alias("decade"),
        F.expr(f"advanced_home_info['{WALLS}'] AS walls"),
        "home_url",
        "rubm2",
    )
    return aggregate_with_medians(
        checkpoint(enriched),
        ["decade", "walls"],
        {"median_rubm2": "rubm2"},
        "count(*) AS listings",
        "count(DISTINCT home_url) AS buildings",
    )


def price_anomalies(
    flats: DataFrame, threshold: float = 3.5, min_listings: int = 10
) -> DataFrame:
    """Return flats whose `rubm2` is an outlier in their district by modified z-score (`score`).

    Districts with fewer than `min_listings` flats or zero median absolute deviation are skipped.
    """
    prices = checkpoint(
        flats.filter("district IS NOT NULL").select("url", "district", "rubm2")
    )
    medians = aggregate_with_medians(
        prices, ["district"], {"district_median": "rubm2"}, "count(*) AS listings"
    )
    eligible_districts = checkpoint(
        medians.filter(f"listings >= {min_listings}").drop("listings")
    )
    deviations = salted_join(
        prices, eligible_districts, ["district"], "inner"
    ).selectExpr("*", "abs(rubm2 - district_median) AS deviation")
    district_mads = aggregate_with_medians(
        deviations, ["district"], {"spread": "deviation"}
    )
    score_sql = f"try_divide({MAD_TO_SIGMA}D * (rubm2 - district_median), spread)"
    return (
        salted_join(deviations, district_mads, ["district"], "inner")
        .selectExpr(
            "url", "district", "rubm2", "district_median", f"{score_sql} AS score"
        )
        .filter(f"abs(score) > {threshold}D")
    )


def approx_price_quantiles(
    flats: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate `rubm2` quantiles per borough, with a rank error of at most 0.05%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        flats.groupBy(F.expr("coalesce(okrug, '') AS okrug"))
        .agg(
            F.expr("count(*) AS n_values"),
            F.percentile_approx("rubm2", probabilities, QUANTILE_ACCURACY).alias(
                "approx_rubm2"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("okrug", "n_values", "inline(arrays_zip(pct, approx_rubm2))")
        .select("okrug", "pct", "n_values", "approx_rubm2")
    )
