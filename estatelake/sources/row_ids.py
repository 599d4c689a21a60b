"""Stable surrogate row IDs for append-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.sources.batches import BatchTable


class RowIdGenerator:
    """Generates increasing `row_id` values, possibly with gaps, above those in `table` and `earlier`."""

    def __init__(self, table: BatchTable, earlier: DataFrame | None = None):
        self._table, self._earlier = table, earlier
        self._last: int | None = None
        self._newest_seen = -1

    def assign(self, df: DataFrame, *sort_columns: str) -> DataFrame:
        """Assign row IDs for the next batch, ordered by `sort_columns`, which must be a unique key."""
        start_id = self._last_id() + 1
        return df.orderBy(*sort_columns).withColumn(
            "row_id", F.monotonically_increasing_id() + start_id
        )

    def _last_id(self) -> int:
        """Return the maximum row ID so far. It is in the latest batch unless that batch is empty."""
        batch_ids = self._table.batches()
        unseen_batches = [
            batch_id for batch_id in batch_ids if batch_id > self._newest_seen
        ]
        batches_to_scan = batch_ids[-1:] if self._last is None else unseen_batches
        max_row_id = (
            _get_max_row_id(self._table.read(batches_to_scan))
            if batches_to_scan
            else None
        )
        if max_row_id is None and self._last is None:
            all_row_ids = self._table.read().select("row_id")
            if self._earlier is not None:
                all_row_ids = all_row_ids.union(self._earlier.select("row_id"))
            max_row_id = _get_max_row_id(all_row_ids) or 0
        self._last = self._last if max_row_id is None else max_row_id
        self._newest_seen = max(batch_ids, default=-1)
        return self._last


def _get_max_row_id(df: DataFrame) -> int | None:
    return df.select(F.max("row_id")).first()[0]
