"""Entity resolution: link listings that refer to the same flat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import address_key, address_signature
from estatelake.operators.features import title_features
from estatelake.operators.photos import listing_photos
from estatelake.operators.unions import union_sources
from estatelake.scaling.components import connected_components
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import top_per_key
from estatelake.scaling.scratch import scratch_table

HAS_COMPLETE_FLAT_KEY = (
    "flat.signature != '' AND flat.m2 + flat.floor + flat.max_floor IS NOT NULL"
)
MAX_PHOTO_ADVERTS = 20


def cross_site_matches(
    board_listings: DataFrame, main_listings: DataFrame
) -> DataFrame:
    """Return board rows that match a main-site listing on address signature, area and floors.

    `matches` counts the matching listings; `main_url` and `main_price` come from the latest one.
    """
    main_by_flat = (
        _with_flat_key(
            main_listings.withColumn("address_key", address_key()), "address_key"
        )
        .groupBy("flat")
        .agg(
            F.expr(f"count_if({HAS_COMPLETE_FLAT_KEY}) AS matches"),
            F.expr("max(struct(datetime, row_id, url, price)) AS latest"),
        )
        .filter("matches > 0")
    )
    board_keys = _with_flat_key(board_listings, "adress").select("row_id", "flat")
    return salted_join(board_keys, main_by_flat, ["flat"], "inner").selectExpr(
        "row_id", "matches", "latest.url AS main_url", "latest.price AS main_price"
    )


def relisted_flat_groups(
    history: DataFrame, max_listings_per_photo: int = MAX_PHOTO_ADVERTS
) -> DataFrame:
    """Group listings transitively by shared photos, returning `(url, group_url, group_size)` for each.

    Photos in more than `max_listings_per_photo` listings are ignored as stock images.
    `group_url` is the minimum URL in the group.
    """
    edges = _shared_photo_edges(history, max_listings_per_photo)
    components = connected_components(edges).withColumnRenamed("node", "url")
    groups = components.groupBy("component").agg(
        F.expr("min(url) AS group_url"), F.expr("count(*) AS group_size")
    )
    return (
        history.select("url")
        .distinct()
        .join(salted_join(components, groups, ["component"], "inner"), "url", "left")
        .selectExpr(
            "url",
            "coalesce(group_url, url) AS group_url",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def assign_flat_ids(
    history: DataFrame,
    board_listings: DataFrame,
    max_listings_per_photo: int = MAX_PHOTO_ADVERTS,
) -> DataFrame:
    """Return `(source, url, flat_id, first_seen, last_seen, price)` for each listing on both sites.

    Listings are linked if their latest records match on area, floors and address signature (which
    must include a street), or if they share a photo as in `relisted_flat_groups`. Each connected
    component is one flat, identified by its minimum `source:url`. Listings with the same flat key
    link to its minimum node, avoiding pairwise edges. `price` is the latest price.
    """
    records = union_sources(history, board_listings, with_order=True).filter(
        "url IS NOT NULL"
    )
    address = F.when(F.expr("source = 'main'"), address_key()).otherwise(
        F.col("adress")
    )
    latest_records = (
        records.withColumn("address", address)
        .groupBy("source", "url")
        .agg(
            F.expr("min(seen_at) AS first_seen"),
            F.expr("max(seen_at) AS last_seen"),
            F.expr("max_by(struct(price, title, address), time_order) AS latest"),
        )
        .selectExpr("* EXCEPT (latest)", "latest.*", "concat(source, ':', url) AS node")
    )
    output_cols = ["source", "url", "first_seen", "last_seen", "price"]
    listings = scratch_table(
        _with_flat_key(latest_records, "address").select("node", "flat", *output_cols),
        "adverts",
    )

    matchable = listings.filter(
        rf"{HAS_COMPLETE_FLAT_KEY} AND flat.signature RLIKE r'\p{{L}}'"
    )
    min_nodes = matchable.groupBy("flat").agg(F.expr("min(node) AS a"))
    key_edges = salted_join(matchable, min_nodes, ["flat"], "inner").selectExpr(
        "a", "node AS b"
    )
    photo_edges = _shared_photo_edges(history, max_listings_per_photo).selectExpr(
        "'main:' || a", "'main:' || b"
    )
    components = connected_components(key_edges.filter("a != b").union(photo_edges))
    flat_ids = components.groupBy("component").agg(F.expr("min(node) AS flat_id"))
    with_ids = listings.join(
        salted_join(components, flat_ids, ["component"], "inner"), "node", "left"
    )
    return with_ids.selectExpr(
        *output_cols[:2], "coalesce(flat_id, node) AS flat_id", *output_cols[2:]
    )


def _shared_photo_edges(history: DataFrame, max_listings_per_photo: int) -> DataFrame:
    """Return edges `(a, b)` from each photo's minimum listing URL to the other URLs sharing it."""
    # One listing over the limit is enough to detect a stock image.
    return (
        top_per_key(
            listing_photos(history), ["photo"], "url", max_listings_per_photo + 1
        )
        .groupBy("photo")
        .agg(F.expr("sort_array(collect_list(url)) AS urls"))
        .filter(f"size(urls) BETWEEN 2 AND {max_listings_per_photo}")
        .selectExpr("urls[0] AS a", "explode(slice(urls, 2, size(urls))) AS b")
        .distinct()
    )


def _with_flat_key(listings: DataFrame, address_col: str) -> DataFrame:
    """Add the `flat` struct, a composite join key that identifies a flat on either site."""
    with_signature = title_features(listings).withColumn(
        "signature", address_signature(address_col)
    )
    return with_signature.selectExpr(
        "*", "struct(signature, m2, floor, max_floor) AS flat"
    )
