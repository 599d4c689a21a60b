"""Download manifests and raw storage for search-result pages."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.dates import utc_date
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.sizing import is_broadcast_size
from estatelake.scaling.small_tables import materialize_if_nonempty
from estatelake.sources.batches import BatchTable
from estatelake.sources.files import Folder
from estatelake.sources.schemas import LANDED_PAGES_SCHEMA
from estatelake.sources.skipping import bloom_filter_options, narrowed

# Crawl plan parameters use this segment as a placeholder for the actual one.
TEMPLATE_SEGMENT = "room1"
PAGE_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def build_page_manifest(crawl_plan: DataFrame) -> DataFrame:
    """Return `(segment, page_no, url)` for every page the downloader has to fetch."""
    query_string_expr = """
        array_join(transform(params, p -> concat(
            coalesce(p.param, ''), '=',
            if(coalesce(p.param, '') = page_param, string(page_no), coalesce(p.setting, ''))
        )), '&')
    """
    return (
        crawl_plan.filter("fetch_pages >= 1")
        .selectExpr("*", "explode(sequence(1, fetch_pages)) AS page_no")
        .selectExpr(
            "segment",
            "page_no",
            f"replace(concat(start_url, {query_string_expr}), '{TEMPLATE_SEGMENT}', segment) AS url",
        )
    )


def add_page_keys(downloads: DataFrame) -> DataFrame:
    """Filter to successful downloads and add `page_key`: `<content MD5>_<segment>.html`."""
    key_expr = F.expr("concat(md5(html), '_', segment, '.html')")
    return downloads.filter("html IS NOT NULL").withColumn("page_key", key_expr)


def deduplicate_pages(downloads: DataFrame) -> DataFrame:
    """Deduplicate successful downloads by `page_key`, keeping the earliest fetch."""
    keyed_df = add_page_keys(downloads).select(
        "page_key", "segment", "fetched_at", "html"
    )
    return first_per_key(keyed_df, ["page_key"], "fetched_at")


def open_page_store(spark: SparkSession, path: str) -> BatchTable:
    """Open the landing table for raw pages at `path`. Each load is one batch."""
    return BatchTable(
        spark, path, LANDED_PAGES_SCHEMA, **bloom_filter_options("page_key")
    )


def find_missing_pages(downloads: DataFrame, store: BatchTable) -> DataFrame:
    """Return the deduplicated pages that are not yet in `store`.

    A large store is first filtered to the downloaded keys. With few keys, only row groups that
    contain one of them are read, and only the matching keys are anti-joined with the pages.
    """
    pages = deduplicate_pages(downloads)
    existing_keys = store.read().select("page_key")
    if not is_broadcast_size(existing_keys):
        if (
            incoming_keys := materialize_if_nonempty(
                add_page_keys(downloads).select("page_key").distinct()
            )
        ) is None:
            return pages
        existing_keys = narrowed(existing_keys, incoming_keys, "page_key").join(
            incoming_keys, "page_key", "left_semi"
        )
    return pages.join(existing_keys, "page_key", "left_anti")


def land_raw_pages(
    downloads: DataFrame, path: str, segment: str | None = None
) -> BatchTable:
    """Append new pages, optionally for one `segment`, to the store at `path` and return the store.

    No batch is written if there are no new pages. A stored page keeps its fetch time even if an
    earlier fetch arrives late, because its listings may already use that timestamp.
    """
    if segment is not None:
        downloads = downloads.filter(F.col("segment") == segment)
    store = open_page_store(downloads.sparkSession, path)
    store.append_if_any(find_missing_pages(downloads, store))
    return store


def land_by_day(downloads: DataFrame, path: str) -> BatchTable:
    """Like `land_raw_pages`, but write one batch per UTC date on which pages were first fetched."""
    store = open_page_store(downloads.sparkSession, path)
    new_pages = find_missing_pages(downloads, store).withColumn(
        "day", utc_date("fetched_at")
    )
    staged_pages = scratch_table(new_pages.sortWithinPartitions("day"), "pages")
    for (day,) in sorted(staged_pages.select("day").distinct().collect()):
        store.append(staged_pages.filter(f"day = '{day}'").drop("day"))
    return store


def write_page_files(pages: DataFrame, path: str) -> None:
    """Write each page as a UTF-8 file named by its `page_key`, directly from the executors.

    A file becomes visible only once fully written, and task retries are idempotent.
    """
    output_dir = Folder(pages.sparkSession, path)
    output_dir.create()
    uri = output_dir.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.partial-{uuid.uuid4().hex}"
        for batch in batches:
            for page_key, html in zip(batch["page_key"].to_pylist(), batch["html"]):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(html.as_buffer())
                file_system.move(temp_path, f"{root}/{page_key}")
            yield batch.select(["page_key"])

    pages.select("page_key", "html").mapInArrow(write_files, "page_key string").count()


def scan_raw_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat directory of saved pages into the page store schema, one row per file.

    The file modification time is used as the fetch time. Spark skips empty files.
    """
    return files_to_pages(spark.read.load(path, "binaryFile"))


def files_to_pages(files: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame from `PAGE_FILES_SCHEMA` to the page store schema."""
    return files.selectExpr(
        "substring_index(path, '/', -1) AS page_key",
        r"regexp_extract(page_key, r'_(.*)\.html$') AS segment",
        "modificationTime AS fetched_at",
        "string(content) AS html",
    )
