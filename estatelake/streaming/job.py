"""Base class for streaming jobs, covering the file source, triggers and checkpointing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from estatelake.scaling.scratch import passing_scratch
from estatelake.sources.files import Folder
from estatelake.sources.schemas import INPUT_TABLES

POLL_SECONDS = 600


class StreamJob(ABC):
    """Streams files from an input directory and keeps the tables under `path` up to date.

    The checkpoint is stored next to the tables because they use its batch IDs.
    """

    input_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def watch(
        self,
        input_dir: str,
        poll_seconds: int = POLL_SECONDS,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files every `poll_seconds` until the returned query is stopped."""
        return self._start(
            input_dir, max_files, processingTime=f"{poll_seconds} seconds"
        )

    def drain(self, input_dir: str, max_files: int | None = None) -> None:
        """Process all available files, at most `max_files` per micro-batch, then stop."""
        self._start(input_dir, max_files, availableNow=True).awaitTermination()

    def replay(self, source_df: DataFrame, num_batches: int = 3) -> None:
        """Backfill the job's tables by streaming `source_df` in `num_batches` batches.

        Rows are hash-partitioned on the first column, and the stream is resumed for each batch.
        """
        input_dir = f"{self.path}/inbox"
        bucket_expr = f"pmod(xxhash64({source_df.columns[0]}), {num_batches})"
        for bucket in range(num_batches):
            source_df.filter(f"{bucket_expr} = {bucket}").write.parquet(
                f"{input_dir}/delivery-{bucket}"
            )
            self.drain(input_dir)

    def arrivals(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the source stream. Defaults to Parquet files with the `input_table` schema."""
        schema = INPUT_TABLES[self.input_table]
        return reader.schema(schema).parquet(input_dir, recursiveFileLookup=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. May be called again with the same batch after a restart."""

    @abstractmethod
    def stored_batches(self) -> list[int]:
        """Return the IDs of the micro-batches stored so far."""

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(self.spark):
            self.store(batch_df, batch_id)

    def _start(
        self, input_dir: str, max_files: int | None, **trigger_options
    ) -> StreamingQuery:
        checkpoint = Folder(self.spark, f"{self.path}/checkpoint")
        if self.stored_batches() and not checkpoint.exists():
            # A new checkpoint restarts batch IDs at 0, so new batches would look like replays.
            raise RuntimeError(f"{self.path} has stored batches but no checkpoint")
        Folder(self.spark, input_dir).create()
        # By default Spark skips a file that is moved in with a modification time over a week old.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return (
            self.prepare(self.arrivals(reader, input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger_options)
            .start()
        )
