"""Listing search by text similarity, structured filters, or both."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.vectors import DISTANCE_ORDER
from estatelake.operators.embedding import Embedding
from estatelake.operators.features import title_features
from estatelake.operators.nearest import nearest_vectors
from estatelake.operators.versions import TIME_ORDER
from estatelake.scaling.joins import salted_join
from estatelake.scaling.ordered import OrderedGroups, number_rows
from estatelake.scaling.picks import top_per_key
from estatelake.scaling.scratch import checkpoint
from estatelake.scaling.sizing import repartition_for_parallelism
from estatelake.scaling.small_tables import local_table


def create_requests_table(spark: SparkSession, query_texts: Sequence[str]) -> DataFrame:
    """Build a `(request_id, request_text)` DataFrame from text queries, with IDs starting at 1."""
    records = [
        {"request_id": n, "request_text": text}
        for n, text in enumerate(query_texts, start=1)
    ]
    return local_table(spark, records, "request_id bigint, request_text string")


def nearest_listings(
    listings: DataFrame, text: Column, query: str, embedding: Embedding, k: int = 1
) -> DataFrame:
    """Return the `k` listings whose `text` is nearest to `query`, with their `distance`."""
    scored = embedding.text_distance(
        repartition_for_parallelism(listings), text, F.lit(query)
    )
    return (
        scored.filter("distance IS NOT NULL")
        .orderBy(F.expr(DISTANCE_ORDER), "row_id")
        .limit(k)
    )


def rank_by_distance(
    listings: DataFrame,
    text: Column,
    query: str,
    embedding: Embedding,
    round_ties: bool = True,
) -> DataFrame:
    """Rank all listings by ascending distance to `query`, with nulls last.

    Returns `(row_id, distance, place)`. With `round_ties`, distances that are equal to nine
    decimal places are treated as ties and ordered by `row_id`.
    """
    scored = embedding.text_distance(
        repartition_for_parallelism(listings), text, F.lit(query)
    ).select("row_id", "distance")
    sort_expr = DISTANCE_ORDER if round_ties else "distance"
    with_sort_key = checkpoint(scored).selectExpr(
        "*", f"coalesce(double({sort_expr}), 1e300) AS remoteness"
    )
    return number_rows(with_sort_key, ["remoteness", "row_id"], "place").drop(
        "remoteness"
    )


def description_changes(history: DataFrame, embedding: Embedding) -> DataFrame:
    """Return each change to a listing's `text`, with the `distance` from its previous text."""
    descriptions = history.filter("text IS NOT NULL").select("url", "text", *TIME_ORDER)
    changed = (
        OrderedGroups.of(descriptions, ["url"], TIME_ORDER)
        .with_neighbours("row_id", "text")
        .to_frame()
        .filter("text != previous.text")
    )
    return embedding.text_distance(
        changed, F.col("text"), F.col("previous.text")
    ).selectExpr("row_id", "previous.row_id AS previous_row_id", "url", "distance")


def search_by_text(
    requests: DataFrame, listing_vectors: DataFrame, embedding: Embedding, k: int = 10
) -> DataFrame:
    """Return the `k` nearest neighbours in `listing_vectors` for each request's `request_text`."""
    query_vectors = embedding.text_vectors(requests, F.col("request_text"))
    neighbours = nearest_vectors(
        query_vectors.withColumnRenamed("request_id", "query_id"), listing_vectors, k
    )
    return neighbours.selectExpr(
        "query_id AS request_id", "place", "row_id", "distance"
    )


def match_requests(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each listing to every request whose filters it satisfies.

    `listings` must include title features. A null filter matches any value, and a null value fails
    a non-null filter. Each listing is exploded into every combination of its rooms and borough
    with null wildcards, so unset filters can use the same equi-join.
    """
    keyed_listings = listings.selectExpr(
        "*",
        """explode(array_distinct(array(
            array(rooms, okrug), array(rooms, NULL), array(NULL, okrug), array(NULL, NULL)
        ))) AS _wanted""",
    )
    keyed_requests = requests.selectExpr(
        "* EXCEPT (rooms, okrug)", "array(rooms, okrug) AS _wanted"
    )
    return (
        salted_join(keyed_listings, keyed_requests, ["_wanted"], "inner")
        .filter(
            "(min_m2 IS NULL OR m2 >= min_m2) AND (max_price IS NULL OR price <= max_price)"
        )
        .drop("_wanted", "min_m2", "max_price")
    )


def search_by_parameters(
    requests: DataFrame, listings: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` latest matching listings per request, with the total count in `matches`."""
    candidates = title_features(listings).select(
        "url", "price", "m2", "rooms", "okrug", *TIME_ORDER
    )
    matched = match_requests(checkpoint(candidates), requests)
    match_counts = matched.groupBy("request_id").agg(F.expr("count(*) AS matches"))
    latest = top_per_key(matched, ["request_id"], "datetime DESC, row_id DESC", k)
    return latest.join(match_counts, "request_id").select(
        "request_id", "place", "url", "price", "m2", "matches"
    )


def search_by_text_and_parameters(
    requests: DataFrame, listings: DataFrame, embedding: Embedding, k: int = 10
) -> DataFrame:
    """Apply each request's filters and return the `k` listings nearest to its `request_text`."""
    matched = match_requests(
        title_features(listings.filter("text IS NOT NULL")),
        requests.filter("request_text IS NOT NULL"),
    )
    scored = embedding.text_distance(matched, F.col("text"), F.col("request_text"))
    candidates = scored.filter("distance IS NOT NULL")
    return top_per_key(
        candidates, ["request_id"], f"{DISTANCE_ORDER}, row_id", k
    ).select("request_id", "place", "url", "price", "distance")
