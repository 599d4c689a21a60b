"""Helpers for tables that fit on the driver, with size checks on collection."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from estatelake.scaling.scratch import cached, scratch_table

SMALL_TABLE_ROWS = 20_000


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize a typically small DataFrame, or return None if it is empty.

    A small result becomes a local relation, which Spark broadcasts in joins. A large one is
    written to the scratch directory.
    """
    with cached(df) as cached_df:
        if (table := collect_if_small(cached_df)) is None:
            return scratch_table(cached_df, "summary")
    return df.sparkSession.createDataFrame(table, df.schema) if table.num_rows else None


def local_table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a small local relation that Spark can optimize and scan without Python workers."""
    if not records:
        return empty_table(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
