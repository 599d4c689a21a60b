"""Helpers for reading input tables, appending to catalog tables and running SQL on both."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.scaling.small_tables import empty_table
from estatelake.sources.batches import align_by_name
from estatelake.sources.files import Folder
from estatelake.sources.history import History
from estatelake.sources.schemas import INPUT_TABLES

# Set this to an ingestion path to include its appended rows in `listing_history`.
INGESTED_SETTING = "spark.estatelake.ingested"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `<data_dir>/<name>.parquet`."""
    path = f"{data_dir}/{name}.parquet"
    if name == "listing_history" and spark.conf.get(INGESTED_SETTING, None):
        return union_ingested_history(scan_history(spark, path))
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def scan_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [scan_table(spark, data_dir, name) for name in names]


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the listing history at `path`, or return an empty DataFrame if there is none yet.

    The schema is inferred from the files, so a corrupt or unrelated table fails the job instead
    of making every advert look new.
    """
    if not Folder(spark, path).names():
        return empty_table(spark, INPUT_TABLES["listing_history"])
    return spark.read.parquet(path)


def union_ingested_history(history_df: DataFrame) -> DataFrame:
    """Union `history_df` with the rows of the ingestion set in `INGESTED_SETTING`, if any."""
    path = history_df.sparkSession.conf.get(INGESTED_SETTING, None)
    if not path:
        return history_df
    if not Folder(history_df.sparkSession, path).exists():
        raise FileNotFoundError(f"Nothing has been ingested at {path}")
    return History(history_df.sparkSession, path, history_df).read().drop("ingested")


def append_catalog_table(df: DataFrame, name: str) -> None:
    """Append `df` by column name to a catalog table, creating it and its database if absent."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        align_by_name(df, spark.table(name).schema).write.insertInto(name)
        return
    if database := name.rpartition(".")[0]:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    df.write.saveAsTable(name)


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Run a read-only SQL query, registering each keyword argument as a temp view of that name.

    Statements that modify anything are rejected with a `ParseException`.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    # Spark's parser only accepts read-only statements in DESCRIBE QUERY.
    spark.sql(f"DESCRIBE QUERY ({statement.strip().rstrip(';')}\n)")
    return spark.sql(statement)
