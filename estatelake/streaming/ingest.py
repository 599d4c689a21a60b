"""Streaming ingestion of result pages from a download log or HTML files."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from estatelake.jobs.ingest import Ingestion
from estatelake.scaling.scratch import cached, scratch_table
from estatelake.scaling.sizing import core_count, task_count
from estatelake.session import set_conf_if_unset
from estatelake.sources.pages import (
    PAGE_FILES_SCHEMA,
    deduplicate_pages,
    add_page_keys,
    files_to_pages,
)
from estatelake.sources.schemas import INPUT_TABLES
from estatelake.streaming.job import StreamJob

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class IngestStream(StreamJob):
    """Runs `ingestion` once per micro-batch of downloads.

    Known prices never expire, so they are kept in the stored tables. With `retire_pages`, pages are
    marked as processed once their batch is stored, and later duplicates are not parsed. New pages
    are detected with one state store lookup per incoming `page_key`. That state is part of the
    checkpoint, so the setting cannot change once the stream has started.
    """

    input_table = "result_pages"
    output_mode = "update"

    def __init__(self, ingestion: Ingestion, retire_pages: bool = False):
        super().__init__(ingestion.spark, ingestion.path)
        self.ingestion = ingestion
        self.retire_pages = retire_pages

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_page_stream(stream_df) if self.retire_pages else stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.retire_pages:
            self.ingestion.store_listings(batch_id, deduplicate_pages(batch_df))
            return
        # Spark only commits state if the batch is fully consumed, even on a replay.
        new_pages = scratch_table(batch_df, "new-pages")
        self.ingestion.store_listings(batch_id, self._fetched(new_pages))
        self.ingestion.retire_consumed_pages(batch_id, new_pages.drop("file"))

    def stored_batches(self) -> list[int]:
        return self.ingestion.cards.batches()

    def _fetched(self, new_pages: DataFrame) -> DataFrame:
        """Read the full records for `new_pages`, scanning only the files that contain them."""
        paths = [
            unquote(path) for (path,) in new_pages.select("file").distinct().collect()
        ]
        escaped_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
        downloads = self.spark.read.schema(INPUT_TABLES[self.input_table]).parquet(
            *escaped_paths
        )
        return deduplicate_pages(downloads).join(new_pages, "page_key", "left_semi")


class HtmlFolderStream(StreamJob):
    """Runs `ingestion` once per micro-batch of new HTML files in a directory.

    The file name is the `page_key`, and the modification time is the download time. Files must
    appear atomically, so write to a dot-prefixed name and then rename. The checkpoint tracks
    processed file names, so a file is never read again, even if it is redelivered.
    Once a batch's listings are stored, its files are recorded in the ingestion's `retired` table
    and their owner can delete them. Empty files are consumed but not recorded there.
    """

    def __init__(self, ingestion: Ingestion):
        super().__init__(ingestion.spark, ingestion.path)
        self.ingestion = ingestion

    def arrivals(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        # By default, Spark launches one file listing task per file in the batch.
        set_conf_if_unset(self.spark, LISTING_TASKS_SETTING, core_count(self.spark))
        return files_to_pages(
            reader.load(
                input_dir, "binaryFile", PAGE_FILES_SCHEMA, pathGlobFilter="*.html"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce, as Spark's 4 MB file open cost yields a task and an output file per few pages.
        with cached(batch_df.coalesce(task_count(batch_df))) as pages:
            self.ingestion.store_listings(batch_id, pages)
            self.ingestion.retire_consumed_pages(batch_id, pages)

    def stored_batches(self) -> list[int]:
        return self.ingestion.cards.batches()


def _deduplicate_page_stream(downloads: DataFrame) -> DataFrame:
    """Emit each page only in its first micro-batch, with its earliest fetch and source `file`.

    Unlike `dropDuplicates`, an aggregation controls which row is kept and combines rows before the
    shuffle, so a block page returned for a third of all requests costs one row per task. No HTML
    is shuffled or kept in state. `current_timestamp()` is fixed per micro-batch, even on replay.
    """
    arrival_struct = "struct(polled_at, fetched_at, segment, file)"
    with_metadata = downloads.selectExpr(
        "*", "_metadata.file_path file", "current_timestamp() polled_at"
    )
    return (
        add_page_keys(with_metadata)
        .groupBy("page_key")
        .agg(F.expr(f"min({arrival_struct}) AS first"))
        .filter("first.polled_at = current_timestamp()")
        .select("page_key", "first.segment", "first.fetched_at", "first.file")
    )
