"""Materialize the full featurized history as a single table and query it with SQL."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs.ingest import Ingestion, featurize_new_listings
from estatelake.scaling.concurrency import run_concurrently
from estatelake.sources.batches import BATCH_COLUMN, BatchTable
from estatelake.sources.files import Folder
from estatelake.sources.history import History
from estatelake.sources.tables import run_sql


def store_featurized_history(pages: BatchTable, ingestion: Ingestion) -> DataFrame:
    """Backfill the base history's features if they are missing, and ingest pending `pages`.

    Returns the appended rows. Rerunning is a no-op until more pages have landed.
    """
    steps = [ingestion.backfill, lambda: featurize_new_listings(pages, ingestion)]
    return run_concurrently(ingestion.spark, steps)[1]


def query_featurized_history(
    spark: SparkSession, path: str, statement: str, ingested_only: bool = False
) -> DataFrame:
    """Run a reading `statement` on the table `featurized_history` of the ingestion at `path`.

    It sees all rows appended so far, and needs neither pages nor lookups. With `ingested_only` it
    does not see the earlier rows, whose features then need not have been stored.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Nothing has been ingested at {path}")
    history = History(spark, path)
    df = (
        history.appended().drop(BATCH_COLUMN) if ingested_only else history.featurized()
    )
    return run_sql(spark, statement, featurized_history=df)
