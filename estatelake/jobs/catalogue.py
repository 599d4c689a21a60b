"""A persisted catalogue with one record per flat, deduplicated across adverts and sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.linking import assign_flat_ids
from estatelake.sources.batches import BatchTable


class FlatCatalogue:
    """The `flats` and `adverts` tables under `path`, replaced together on each build.

    A build writes adverts first, then flats under the same batch ID. Readers use the latest flats
    batch, so an interrupted build leaves the previous version of both tables visible.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._flats = BatchTable(spark, f"{path}/flats")
        self._adverts = BatchTable(spark, f"{path}/adverts")

    def build(self, history: DataFrame, board_listings: DataFrame) -> None:
        """Link adverts from both sites with `assign_flat_ids` and aggregate them by flat."""
        batch_id = self._adverts.append(assign_flat_ids(history, board_listings))
        flats = (
            self._adverts.read_batch(batch_id)
            .groupBy("flat_id")
            .agg(
                F.expr("count_if(source = 'main') AS main_adverts"),
                F.expr("count_if(source = 'board') AS board_adverts"),
                F.expr("min(first_seen) AS first_seen"),
                F.expr("max(last_seen) AS last_seen"),
                F.expr("min(price) FILTER (WHERE price > 0) AS min_price"),
                F.expr("max(price) FILTER (WHERE price > 0) AS max_price"),
            )
        )
        self._flats.commit(batch_id, flats)

    def flats(self) -> DataFrame:
        """Return each flat's advert counts by site, first/last seen and current price range."""
        return self._flats.read_batch(self._newest())

    def adverts(self) -> DataFrame:
        """Return the adverts from both sites with their `flat_id`."""
        return self._adverts.read_batch(self._newest())

    def _newest(self) -> int:
        if not (batch_ids := self._flats.batches()):
            raise FileNotFoundError(f"No catalogue has been built at {self._path}")
        return batch_ids[-1]
