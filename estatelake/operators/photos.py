"""Feature vectors and image similarity search for listing photos."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.pictures import image_feature_vector
from estatelake.functions.vectors import (
    DISTANCE_ORDER,
    row_distances,
    to_matrix,
    unit_rows,
)
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.small_tables import collect_if_small


def listing_photos(history: DataFrame) -> DataFrame:
    """Return the distinct `(photo, url)` pairs across all versions of each listing."""
    return history.selectExpr("explode(img_list) AS photo", "url").dropna().distinct()


def image_vectors(photos: DataFrame) -> DataFrame:
    """Replace each decoded `image` with its feature `vector`, dropping unreadable files."""
    decoded = photos.filter("image.height > 0")
    return decoded.withColumn("vector", image_feature_vector("image")).drop("image")


def search_by_image(
    query_image: DataFrame, photo_vectors: DataFrame, history: DataFrame, k: int = 10
) -> DataFrame:
    """Find the `k` listings with a photo most similar to the single `image` in `query_image`.

    Returns each listing's `url`, its nearest `photo` and that photo's cosine `distance`.
    """
    query_table = collect_if_small(
        image_vectors(query_image).select("vector"), max_rows=1
    )
    if not query_table:
        raise ValueError("Searching takes exactly one readable picture")
    query_vector = unit_rows(to_matrix(query_table["vector"]))

    @F.arrow_udf("double")
    def distance(vectors: pa.Array) -> pa.Array:
        return pa.array(row_distances(unit_rows(to_matrix(vectors)), query_vector))

    scored = photo_vectors.select("photo", distance("vector").alias("distance"))
    candidates = salted_join(listing_photos(history), scored, ["photo"], "inner")
    nearest = first_per_key(candidates, ["url"], f"{DISTANCE_ORDER}, photo")
    return (
        nearest.orderBy(F.expr(DISTANCE_ORDER), "url")
        .limit(k)
        .select("url", "photo", "distance")
    )
