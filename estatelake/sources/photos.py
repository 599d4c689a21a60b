"""Reader for downloaded listing photos."""

from pyspark.sql import DataFrame, SparkSession


def scan_photos(spark: SparkSession, path: str) -> DataFrame:
    """Read `(photo, image)` from a directory of JPEG, PNG or BMP files named by percent-encoded URL.

    `image` is the decoded image; its `height` is -1 if the file could not be decoded.
    """
    # Decode twice, because `image.origin` is a URI that percent-encodes the file name again.
    url_expr = "url_decode(url_decode(substring_index(image.origin, '/', -1)))"
    return (
        spark.read.format("image")
        .load(path)
        .selectExpr(f"{url_expr} AS photo", "image")
    )
