"""A persisted table with the current state of every advert."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.sources.keyed import KeyedTable

STATE_SCHEMA = (
    "url string, price double, title string, first_seen double, last_seen double,"
    " from_card boolean, source_id bigint"
)


class CurrentListings:
    """Tracks each advert's latest `price` and `title`, and when it was first and last seen.

    Each row records its source observation, so merges are idempotent and order-independent.
    A merge upserts only the affected adverts, and readers see the previous state until it commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, STATE_SCHEMA, ["url"])

    def merge_history(self, history: DataFrame) -> None:
        """Merge listing history rows, e.g. for the initial load."""
        self._merge(history, "false AS from_card", "row_id AS source_id")

    def merge_snapshot(self, listings: DataFrame) -> None:
        """Merge cleaned cards, which take precedence over history rows with the same timestamp."""
        self._merge(listings, "true AS from_card", "card_id AS source_id")

    def merge_daily_snapshots(
        self, listings: DataFrame, days: Sequence[date] = ()
    ) -> None:
        """Merge cleaned cards day by day in `update_date` order, limited to `days` if given."""
        days = days or [
            day for (day,) in listings.select("update_date").distinct().collect()
        ]
        for day in sorted(days):
            self.merge_snapshot(listings.filter(f"update_date = '{day}'"))

    def read(self) -> DataFrame:
        """Return the current state, one row per advert."""
        return self._table.read().drop("from_card", "source_id")

    def _merge(self, df: DataFrame, *source_exprs: str) -> None:
        updates = df.selectExpr(
            "url",
            "price",
            "title",
            "datetime AS first_seen",
            "datetime AS last_seen",
            *source_exprs,
        )
        merged = (
            updates.unionByName(
                self._table.read(keys_of=updates.select("url").distinct())
            )
            .groupBy("url")
            .agg(
                F.expr("min(first_seen) AS first_seen"),
                F.expr(
                    "max(struct(last_seen, from_card, source_id, price, title)) AS latest"
                ),
            )
            .selectExpr("url", "first_seen", "latest.*")
        )
        self._table.upsert_next(merged)
