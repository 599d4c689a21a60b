"""Listing history that combines pre-existing rows with those appended by ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelake.functions.dates import utc_day
from estatelake.scaling.small_tables import empty_table
from estatelake.sources.batches import BATCH_COLUMN, BatchTable
from estatelake.sources.keyed import KeyedTable
from estatelake.sources.row_ids import RowIdGenerator
from estatelake.sources.schemas import (
    FEATURIZED_LISTINGS_SCHEMA,
    INPUT_TABLES,
    LOOKUP_FEATURE_FIELDS,
)

HISTORY_SCHEMA = f"{FEATURIZED_LISTINGS_SCHEMA}, row_id bigint, day date"
LATE_FEATURES_SCHEMA = f"day date, row_id bigint, {LOOKUP_FEATURE_FIELDS}"
ROW_KEY = ["day", "row_id"]
IS_INCOMPLETE = "lat IS NULL OR advanced_home_info IS NULL"


class History:
    """An immutable `earlier` history plus the rows appended under `path`.

    Featurized rows are partitioned by `day`, the UTC date of their `datetime`. Committed
    batches are never rewritten, so late-arriving lookup features go in a separate table.
    """

    def __init__(
        self, spark: SparkSession, path: str, earlier: DataFrame | None = None
    ):
        self.path = path
        self._nothing = empty_table(spark, INPUT_TABLES["listing_history"])
        self.earlier = self._nothing if earlier is None else earlier
        self.backfill = BatchTable(
            spark, f"{path}/backfill", HISTORY_SCHEMA, partitionBy="day"
        )
        self.batches = BatchTable(
            spark, f"{path}/history", HISTORY_SCHEMA, partitionBy="day"
        )
        self.late_features = KeyedTable(
            spark, f"{path}/late_features", LATE_FEATURES_SCHEMA, ROW_KEY, ["day"]
        )
        self._row_ids = RowIdGenerator(self.batches, self.earlier)

    def append(self, batch_id: int, listings: DataFrame) -> None:
        """Write featurized listings as batch `batch_id`, with row IDs above all existing ones."""
        dated_df = listings.withColumn("day", utc_day("datetime"))
        self.batches.commit(
            batch_id, self._row_ids.assign(dated_df, "day", "page_key", "card_pos")
        )

    def store_backfill(self, featurized_df: DataFrame) -> None:
        """Write the featurized `earlier` rows to the backfill table, unless already committed."""
        dated_df = featurized_df.withColumn("day", utc_day("datetime"))
        columns = [
            name
            for name in StructType.fromDDL(HISTORY_SCHEMA).names
            if name in dated_df.columns
        ]
        self.backfill.commit(0, dated_df.select(columns).hint("rebalance", "day"))

    def appended(self) -> DataFrame:
        """Return the appended rows with all their features, including late-arriving ones."""
        return self._with_late_features(self.batches.read())

    def incomplete(self) -> DataFrame:
        """Return the `appended` rows that are still missing coordinates or building details."""
        incomplete_df = self.batches.read().filter(IS_INCOMPLETE)
        return self._with_late_features(incomplete_df).filter(IS_INCOMPLETE)

    def featurized(self) -> DataFrame:
        """Return backfilled and appended rows with their stored features, without recomputing them.

        Backfilled rows have no `page_key` or `card_pos`. Filter on `day` for partition pruning.
        """
        if not self.backfill.batches():
            raise FileNotFoundError(
                f"The earlier history has not been stored at {self.path}"
            )
        return self.backfill.read().union(self.appended()).drop(BATCH_COLUMN)

    def read(self) -> DataFrame:
        """Return all rows in the `listing_history` schema, flagging appended ones as `ingested`."""
        columns = self._nothing.columns
        earlier_df = self.earlier.selectExpr(*columns, "false AS ingested")
        return earlier_df.union(
            self.batches.read().selectExpr(*columns, "true AS ingested")
        )

    def _with_late_features(self, df: DataFrame) -> DataFrame:
        if not self.late_features.batches():
            return df
        late_df = self.late_features.read().selectExpr(*ROW_KEY, "struct(*) AS late")
        feature_names = StructType.fromDDL(LOOKUP_FEATURE_FIELDS).names
        fill_exprs = {name: F.coalesce(name, f"late.{name}") for name in feature_names}
        return (
            df.join(late_df, ROW_KEY, "left").withColumns(fill_exprs).select(df.columns)
        )
