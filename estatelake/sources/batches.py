"""Append-only Parquet tables written in numbered batches.

A batch is a single Spark write to the partition `lake_batch=<number>`. It becomes visible once
the job commit writes its success marker, so commits are atomic even on storage without atomic
directory renames. Output from an interrupted write is never read or deleted; the retry zero-pads
the batch number to get a new directory. Assumes a single writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelake.scaling.scratch import cached
from estatelake.scaling.small_tables import empty_table
from estatelake.sources.files import SUCCESS_MARKER_OPTIONS, Folder

# Reserved for the partition column, so input rows must not contain it.
BATCH_COLUMN = "lake_batch"


class BatchTable:
    """An append-only table. If `schema` is omitted, it is inferred from the first batch.

    `layout` holds arguments for `DataFrameWriter.save`, such as `partitionBy` or Parquet options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        **layout,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = layout
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._paths: dict[int, str] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = self._folder.names()
        if unexpected := [
            name for name in names if not name.startswith(f"{BATCH_COLUMN}=")
        ]:
            raise ValueError(
                f"{self._folder.path} is not a table of batches: it has {unexpected[0]}"
            )
        self._paths = {
            int(name.partition("=")[2]): f"{self._folder.path}/{name}"
            for name in filter(self._folder.has_committed, names)
        }
        return sorted(self._paths)

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write `df` as batch `batch_id` unless already committed. Return True if written."""
        if batch_id in self.batches():
            return False
        if BATCH_COLUMN in map(str.lower, df.columns):
            raise ValueError(f"The column name {BATCH_COLUMN} is reserved")
        schema = self._stored_schema()
        if schema is not None and schema.simpleString() != df.schema.simpleString():
            df = align_by_name(df, schema)
        path = self._folder.unused_path(f"{BATCH_COLUMN}=", str(batch_id))
        df.write.save(path, "parquet", **self._layout, **SUCCESS_MARKER_OPTIONS)
        self._schema = df.schema
        return True

    def append(self, df: DataFrame) -> int:
        """Write `df` as a new batch and return its ID. IDs are never reused, even after expiry."""
        id_markers = Folder(self._spark, f"{self._folder.path}/_numbers")
        batch_id = max([*self.batches(), *map(int, id_markers.names())], default=-1) + 1
        self.commit(batch_id, df)
        id_markers.mark(str(batch_id))
        return batch_id

    def append_if_any(self, df: DataFrame) -> int | None:
        """Like `append`, but skip the write and return None if `df` is empty."""
        with cached(df) as cached_df:
            return self.append(cached_df) if cached_df.count() else None

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed so far, with the batch ID in `lake_batch`."""
        committed_ids = self.batches()
        if self._stored_schema() is None:
            raise FileNotFoundError(f"No table has been stored at {self._folder.path}")
        schema = StructType(list(self._schema)).add(BATCH_COLUMN, "long").toNullable()
        paths = [
            self._paths[batch_id]
            for batch_id in (committed_ids if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_table(self._spark, schema)
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        if extra_columns := [name for name in df.columns if name not in schema.names]:
            raise ValueError(
                f"{self._folder.path} has another layout: folders by {extra_columns[0]}"
            )
        # Restore the column order, since Spark moves partition columns to the end.
        return df.to(schema) if self._layout.get("partitionBy") else df

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch without the `lake_batch` column."""
        return self.read([batch_id]).drop(BATCH_COLUMN)

    def _stored_schema(self) -> StructType | None:
        if self._schema is None and self._paths:
            self._schema = self._spark.read.parquet(
                self._paths[max(self._paths)]
            ).schema
        return self._schema


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema` by name, filling missing columns with null and rejecting extras."""
    if unknown_columns := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"The stored table has no column {', '.join(unknown_columns)}")
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in df.columns
    }
    return df.withColumns(missing_columns).to(schema.toNullable())


def append_table(df: DataFrame, path: str) -> BatchTable:
    """Append `df` by column name to the table at `path`, creating the table if needed."""
    table = BatchTable(df.sparkSession, path)
    table.append(df)
    return table


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the latest version of the table at `path` and read it back.

    The previous version stays readable until the new one is committed.
    """
    table = BatchTable(df.sparkSession, path, df.schema)
    return table.read_batch(table.append(df))


def scan_replaced_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by `replace_table`."""
    table = BatchTable(spark, path)
    return table.read(table.batches()[-1:]).drop(BATCH_COLUMN)
