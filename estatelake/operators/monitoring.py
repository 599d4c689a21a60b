"""Monitoring reports for downloads, parsing, data quality and lookup coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import full_address
from estatelake.functions.dates import epoch_to_timestamp, utc_date, utc_month
from estatelake.operators.cards import validate_cards, explode_cards
from estatelake.operators.features import (
    Lookups,
    enrich_addresses,
    price_per_m2,
    title_features,
)
from estatelake.scaling.quantiles import values_at_ranks
from estatelake.scaling.scratch import checkpoint, scratch_table

# Maps each rule name to a SQL predicate that is true for history rows that violate it.
QUALITY_RULES = {
    "no_text": r"text IS NULL OR NOT regexp_like(text, r'(?U)\S')",
    "no_house": "house IS NULL OR house = ''",
    "no_photos": "img_list IS NULL OR size(img_list) = 0",
    "shifted_address": "NOT startswith(metro, 'м. ')",
    "no_area": "coalesce(m2, 0) = 0",
    "bad_floor": "floor > max_floor",
    "bad_price": "price <= 1",
}
DUPLICATE_VERSION_RULE = "repeated_version"
# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14
DRIFT_BINS = 10


def urls_per_second(history: DataFrame) -> DataFrame:
    """Count the distinct listing URLs parsed per second, ordered by time."""
    return (
        history.groupBy(epoch_to_timestamp("datetime").alias("parsed_at"))
        .agg(F.expr("count(DISTINCT url) AS urls"))
        .filter("parsed_at IS NOT NULL")
        .orderBy("parsed_at")
    )


def parse_health(downloads: DataFrame) -> DataFrame:
    """Compute download and parsing metrics per day and segment.

    Reports failed, duplicate and empty downloads, card counts, and the most common error.
    """
    group_keys = ["fetch_date", "segment"]
    pages = downloads.withColumn("fetch_date", utc_date("fetched_at")).selectExpr(
        *group_keys, "html IS NULL AS is_failed", "html"
    )
    counts_by_error = (
        validate_cards(explode_cards(pages, keep_empty_pages=True))
        .groupBy(*group_keys, F.expr("if(card_pos IS NULL, NULL, error) AS error"))
        .agg(
            F.expr("count_if(coalesce(card_pos, 0) = 0) AS fetches"),
            F.expr("count_if(is_failed) AS failed"),
            F.expr("count_if(card_pos IS NULL AND NOT is_failed) AS without_cards"),
            F.expr("count(card_pos) AS cards"),
        )
    )
    # Every successful fetch after the first of each distinct page counts as a duplicate.
    first_fetches = (
        pages.filter("NOT is_failed")
        .groupBy("segment", F.md5("html"))
        .agg(F.expr("min(fetch_date) AS fetch_date"))
        .selectExpr(*group_keys, "true AS is_first")
    )
    top_error_expr = (
        "min_by(error, struct(-cards, error)) FILTER (WHERE error IS NOT NULL)"
    )
    return (
        counts_by_error.unionByName(first_fetches, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(fetches) AS fetches"),
            F.expr("sum(failed) AS failed"),
            F.expr("sum(fetches - failed) - count(is_first) AS repeated"),
            F.expr("sum(without_cards) AS without_cards"),
            F.expr("sum(cards) AS cards"),
            F.expr("sum(if(error IS NULL, 0, cards)) AS rejected"),
            F.expr(f"{top_error_expr} AS top_error"),
        )
    )


def history_quality(
    history: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Count the `checked` and `failed` rows per month and data quality rule.

    In addition to `rules`, a row fails `repeated_version` if an earlier stored row has the same
    url and price.
    """
    with_month = history.withColumn("month_start", utc_month("datetime"))
    counts = (
        title_features(with_month)
        .groupBy("month_start")
        .agg(
            F.expr("count(*) AS checked"),
            *(
                F.expr(f"count_if({predicate}) AS {rule}")
                for rule, predicate in rules.items()
            ),
        )
    )
    distinct_counts = (
        with_month.groupBy("url", "price")
        .agg(F.expr("min_by(month_start, row_id) AS month_start"))
        .groupBy("month_start")
        .agg(F.expr("count(*) AS originals"))
    )
    return (
        counts.join(distinct_counts, "month_start", "left")
        .selectExpr(
            "*", f"checked - coalesce(originals, 0) AS {DUPLICATE_VERSION_RULE}"
        )
        .unpivot(
            ["month_start", "checked"],
            [*rules, DUPLICATE_VERSION_RULE],
            "rule",
            "failed",
        )
        .select("month_start", "rule", "checked", "failed")
    )


def enrichment_coverage(
    listings: DataFrame,
    lookups: Lookups,
    far_km: float = 100.0,
    weak_score: float = 0.6,
) -> DataFrame:
    """Report the coverage and quality of geocoding and registry matching per borough."""
    conditions = {
        "listings": "true",
        "geocoded": "lat IS NOT NULL",
        "far_away": f"dist_to_center > {far_km}D",
        "matched": "home_url IS NOT NULL",
        "weak_matches": f"home_url IS NOT NULL AND score < {weak_score}D",
        "with_attributes": "advanced_home_info IS NOT NULL",
    }
    matched_only = "FILTER (WHERE home_url IS NOT NULL)"
    return (
        enrich_addresses(_count_adverts_per_address(listings), lookups)
        .groupBy("okrug")
        .agg(
            *(
                F.expr(f"sum(if({condition}, adverts, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr(
                f"sum(score * adverts) {matched_only} / sum(adverts) {matched_only} AS mean_score"
            ),
        )
    )


def pending_building_pages(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Count the `addresses` and `listings` of each matched building that has no usable page."""
    return (
        enrich_addresses(_count_adverts_per_address(listings), lookups)
        .filter("home_url IS NOT NULL AND advanced_home_info IS NULL")
        .groupBy("home_url")
        .agg(F.expr("count(*) AS addresses"), F.expr("sum(adverts) AS listings"))
    )


def attribute_coverage(buildings: DataFrame) -> DataFrame:
    """Profile each attribute: building, non-null and distinct counts, and most common value."""
    non_null_only = "FILTER (WHERE setting IS NOT NULL)"
    return (
        buildings.selectExpr("explode(attributes) AS (attribute, setting)")
        .groupBy("attribute", "setting")
        .count()
        .groupBy("attribute")
        .agg(
            F.expr("sum(count) AS buildings"),
            F.expr(f"coalesce(sum(count) {non_null_only}, 0) AS with_value"),
            F.expr("count(setting) AS distinct_values"),
            F.expr(
                f"min_by(setting, struct(-count, setting)) {non_null_only} AS top_value"
            ),
        )
    )


def feature_drift(
    history: DataFrame, features: Sequence[str] = ("price", "m2", "rubm2")
) -> DataFrame:
    """Compute each feature's monthly population stability index (`psi`) against its first month.

    Bins are the first month's exact deciles. Each bin count is smoothed by adding 0.5.
    """
    monthly_features = scratch_table(
        price_per_m2(title_features(history)).select(
            utc_month("datetime").alias("month_start"), *features
        ),
        "drift-values",
    )
    values = monthly_features.unpivot(
        "month_start", list(features), "feature", "value"
    ).dropna()
    # Both broadcast tables have one row per feature.
    first_months = values.groupBy("feature").agg(
        F.expr("min(month_start) AS month_start")
    )
    baseline = values.join(
        F.broadcast(first_months), ["feature", "month_start"], "left_semi"
    )
    decile_ranks = (
        f"transform(sequence(1, {DRIFT_BINS - 1}), k -> ceil(k * n / {DRIFT_BINS}))"
    )
    bin_edges = (
        values_at_ranks(
            baseline.selectExpr("feature AS group_key", "value"), decile_ranks
        )
        .groupBy(F.expr("group_key AS feature"))
        .agg(F.expr("collect_list(value) AS edges"))
    )

    bin_expr = " + ".join(f"int(edges[{i}] < value)" for i in range(DRIFT_BINS - 1))
    proportions = ", ".join(
        f"(count_if(bin = {bin_index}) + 0.5D) / (count(*) + {DRIFT_BINS / 2}D)"
        for bin_index in range(DRIFT_BINS)
    )
    window = "(PARTITION BY feature ORDER BY month_start)"
    terms = (
        "zip_with(shares, baseline.shares, (now, was) -> (now - was) * ln(now / was))"
    )
    return (
        values.join(F.broadcast(bin_edges), "feature")
        .selectExpr("feature", "month_start", f"{bin_expr} AS bin")
        .groupBy("feature", "month_start")
        .agg(F.expr("count(*) AS n_values"), F.expr(f"array({proportions}) AS shares"))
        .selectExpr(
            "*", f"first(struct(month_start, shares)) OVER {window} AS baseline"
        )
        .filter("month_start > baseline.month_start")
        .selectExpr(
            "feature",
            "month_start",
            "n_values",
            f"aggregate({terms}, 0D, (a, b) -> a + b) AS psi",
        )
    )


def listing_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog `sketch` of URLs per month and borough."""
    return history.groupBy(
        utc_month("datetime").alias("month_start"),
        F.expr("coalesce(okrug, '') AS okrug"),
    ).agg(
        F.expr("count(*) AS stored_rows"),
        F.expr(f"hll_sketch_agg(xxhash64(url), {SKETCH_PRECISION}) AS sketch"),
    )


def approx_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listing counts from `listing_sketches`, cubed by month and borough."""
    return sketches.cube("month_start", "okrug").agg(
        F.expr("sum(stored_rows) AS stored_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_urls"),
    )


def _count_adverts_per_address(listings: DataFrame) -> DataFrame:
    counts = listings.groupBy(full_address().alias("address")).agg(
        F.expr("count(*) AS adverts")
    )
    return checkpoint(counts.select("address.*", "adverts"))
