"""Keyed state tables that support batch upserts and lookups without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from estatelake.scaling.joins import choose_salt_columns
from estatelake.scaling.scratch import cached
from estatelake.scaling.sizing import is_broadcast_size
from estatelake.sources.batches import BATCH_COLUMN, BatchTable
from estatelake.sources.skipping import narrowed, small_page_options

KEY_HASH_COLUMN = "lake_key"


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Batch IDs must increase. Each batch is sorted by key hash, so readers skip irrelevant Parquet
    pages and take each key from its latest batch. Every 8th batch compacts the previous 7, every
    64th the previous 63, and so on. Reads therefore touch few batches, and write amplification
    is logarithmic. `partition_by` lists the key columns used as partition columns.
    """

    # Part of the storage format, since it determines which batches each compaction covers.
    rewrite_every = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._folders = list(partition_by)
        self._hash = f"xxhash64({', '.join(keys)}) AS {KEY_HASH_COLUMN}"
        self._log = BatchTable(
            spark,
            path,
            f"{schema}, {KEY_HASH_COLUMN} bigint",
            partitionBy=self._folders,
            **small_page_options(),
        )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._log.batches()

    def upsert(self, batch_id: int, rows: DataFrame) -> bool:
        """Upsert `rows` as batch `batch_id` unless already committed. Return True if written."""
        if batch_id in self.batches():
            return False
        if ids_to_compact := [
            n for n in self._live_batches() if n >= self._first_held_by(batch_id)
        ]:
            updates_df = rows.selectExpr("*", f"{batch_id}L AS {BATCH_COLUMN}")
            rows = self._newest(
                self._log.read(ids_to_compact)
                .drop(KEY_HASH_COLUMN)
                .unionByName(updates_df)
            )
        hashed_df = rows.selectExpr("*", self._hash)
        sort_columns = [*self._folders, KEY_HASH_COLUMN]
        if is_broadcast_size(hashed_df):
            return self._log.commit(
                batch_id, hashed_df.repartition(1).sortWithinPartitions(sort_columns)
            )
        # Cache because the sort scans its input twice. Salt columns let a hot key span several files.
        with cached(hashed_df) as cached_df:
            sorted_df = cached_df.orderBy(
                *sort_columns, *choose_salt_columns(rows, self._keys)
            )
            return self._log.commit(batch_id, sorted_df)

    def upsert_next(self, rows: DataFrame) -> None:
        """Upsert `rows` using the next batch ID."""
        self.upsert(max(self.batches(), default=-1) + 1, rows)

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `keys_of` (scanned twice)."""
        live_ids = self._live_batches()
        rows = self._log.read(live_ids)
        if keys_of is not None:
            lookup_keys = keys_of.select(self._keys).to(rows.select(self._keys).schema)
            rows = narrowed(rows, lookup_keys.selectExpr(self._hash), KEY_HASH_COLUMN)
            rows = rows.join(lookup_keys, self._keys, "left_semi")
        return (self._newest(rows) if len(live_ids) > 1 else rows).drop(
            BATCH_COLUMN, KEY_HASH_COLUMN
        )

    def written_after(self, batch_id: int) -> DataFrame:
        """Read all batches after `batch_id`, a superset of the rows changed since that batch."""
        later_ids = [n for n in self.batches() if n > batch_id]
        return self._log.read(later_ids).drop(BATCH_COLUMN, KEY_HASH_COLUMN)

    def _first_held_by(self, batch_id: int) -> int:
        """Return the lowest batch ID in the compaction range of `batch_id`."""
        span = 1
        while (batch_id + 1) % (span * self.rewrite_every) == 0:
            span *= self.rewrite_every
        return batch_id + 1 - span

    def _live_batches(self) -> list[int]:
        """Return the IDs of batches not superseded by a later compaction, newest first."""
        live_ids = []
        for batch_id in reversed(self.batches()):
            if not live_ids or batch_id < self._first_held_by(live_ids[-1]):
                live_ids.append(batch_id)
        return live_ids

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_batch_expr = f"max({BATCH_COLUMN}) OVER (PARTITION BY {', '.join(self._keys)}) AS _newest"
        return (
            rows.selectExpr("*", latest_batch_expr)
            .filter(f"{BATCH_COLUMN} = _newest")
            .drop(BATCH_COLUMN, "_newest")
        )
