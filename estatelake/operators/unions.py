"""Unions of DataFrames with different schemas."""

from functools import reduce

from pyspark.sql import DataFrame

from estatelake.functions.dates import epoch_to_timestamp


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def union_sources(
    history: DataFrame, board_listings: DataFrame, with_order: bool = False
) -> DataFrame:
    """Union the listings from both sites into a common schema with a `source` column.

    `seen_at` is truncated to seconds. `with_order` adds `time_order`, a sort key that orders rows
    within a source by full-precision timestamp and then by `row_id`.
    """
    main = history.withColumn("seen_at", epoch_to_timestamp("datetime")).selectExpr(
        "'main' AS source",
        "row_id",
        "seen_at",
        "url",
        "price",
        "title",
        "metro",
        "street",
        "house",
        "struct(datetime AS seconds, 0L AS micros, row_id) AS time_order",
    )
    board = board_listings.selectExpr(
        "'board' AS source",
        "row_id",
        "timestamp_seconds(unix_seconds(datetime)) AS seen_at",
        "url",
        r"if(regexp_like(price, r'\A[0-9]+\z'), double(price), NULL) AS price",
        "title",
        "metro",
        "adress",
        "jk",
        "struct(0D AS seconds, unix_micros(datetime) AS micros, row_id) AS time_order",
    )
    combined = union_batches(main, board)
    return combined if with_order else combined.drop("time_order")
