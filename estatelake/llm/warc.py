"""Read and write web pages as Zstandard-compressed WARC archives with deduplicated payloads.

Archives of any size are streamed through Arrow's file systems (local or mounted folders, HDFS, S3,
GCS).
"""

import datetime
import io
import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estatelake.llm.arrays import split_batches
from estatelake.llm.warc_format import format_record, read_archive, start_archive
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.sizing import repartition_for_parallelism
from estatelake.sources.files import Folder

SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

DICTIONARY_BYTES = 16 * 1024
DICTIONARY_SAMPLE_BYTES = 512 * 1024
# No Spark value exceeds this size, so a reader with this limit accepts every written page.
UNLIMITED_RECORD_BYTES = 2**32
OUTPUT_BATCH_BYTES = 4 * 1024 * 1024
RECORD_OVERHEAD_BYTES = 1024
RAW_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, http_head string, payload binary,"
    " error string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime.datetime | None = None,
) -> None:
    """Write one record per row of `pages(page_id, url, html)` to the empty folder `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: pages with the lowest id (nulls last)
    become response records and the rest become revisit records. A null `html` is written as an
    empty payload and a null `url` as `about:blank`. Duplicate rows produce duplicate records, extra
    columns are ignored, and empty input produces no archives. Each task writes one archive, which
    becomes visible only once complete and is overwritten on retry.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    captured_at = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    uri = folder.uri()
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    hashed_pages = repartition_for_parallelism(
        pages.select("page_id", "url", "html")
    ).selectExpr(
        "page_id",
        "url",
        "binary(coalesce(html, '')) AS payload",
        "sha2(payload, 256) AS digest",
    )
    originals = (
        hashed_pages.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(F.expr("min(page_id) AS original_id"), F.expr("count(*) AS copies"))
        .where("copies > 1")
        .drop("copies")
    )
    salted_join(hashed_pages, originals, ["digest"]).mapInArrow(
        lambda batches: _write_archive(batches, uri, date), "archive string"
    ).count()
    folder.mark("_SUCCESS")


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the `*.warc.zst` files at `path` (a folder or a single archive), one row per record.

    Columns are `archive`, `offset`, `record_type`, `record_id`, `url`, `page_id`, `refers_to_id`,
    `payload_bytes`, `payload_digest` (hex SHA-256), `payload`, `http_head`, `headers` and `error`.
    Payloads are returned as stored, so a revisit's is empty until `resolve_revisits` populates it.

    Frames that are corrupt or exceed `max_record_bytes`, and records with a missing header or a
    length or digest mismatch, produce a row with an `error` and no payload.
    """
    schema = StructType.fromDDL(RAW_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    records = files.select("path").mapInArrow(
        lambda batches: _to_record_batches(
            _read_files(batches, max_record_bytes), arrow_schema
        ),
        schema,
    )
    return records.selectExpr(
        "archive",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        f"try_cast(headers['{PAGE_ID_HEADER.lower()}'] AS bigint) AS page_id",
        "headers['warc-refers-to'] AS refers_to_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "payload",
        "http_head",
        "headers",
        "error",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its target record's payload columns and page id (`refers_to`).

    If the target is missing or corrupt, these columns are null and `error` is set. `records` is
    the output of `read_archives`, with or without `payload`. It is scanned several times, so pass
    a materialized table.
    """
    payload_cols = [
        c
        for c in ("payload_bytes", "payload_digest", "payload")
        if c in records.columns
    ]
    is_revisit = "record_type <=> 'revisit' AND error IS NULL"
    other_records = records.where(f"NOT ({is_revisit})")
    targets = first_per_key(
        other_records.where("error IS NULL"), ["record_id"], "archive, offset"
    )
    resolved = salted_join(
        records.where(is_revisit).drop(*payload_cols),
        targets.selectExpr(
            "record_id refers_to_id",
            "page_id refers_to",
            "true is_found",
            *payload_cols,
        ),
        ["refers_to_id"],
    )
    error = F.expr("if(is_found, NULL, 'the record that it refers to is missing')")
    validated = resolved.withColumn("error", error).drop("is_found")
    return other_records.unionByName(validated, allowMissingColumns=True)


def _write_archive(
    batches: Iterator[pa.RecordBatch], uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        [_format_page_record(**page, date=date) for page in batch.to_pylist()]
        for batch in split_batches(batches, "payload", DICTIONARY_SAMPLE_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, root = fs.FileSystem.from_uri(uri)
    temp_path = f"{root}/.partial-{uuid.uuid4().hex}"
    file_name = f"part-{TaskContext.get().partitionId():06}{SUFFIX}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        compressor = start_archive(stream, first_chunk, DICTIONARY_BYTES)
        for records in itertools.chain([first_chunk], chunks):
            stream.write(b"".join(map(compressor.compress, records)))
    file_system.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"archive": [file_name]})


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    def make_record_id(source_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{source_id}:{digest}').urn}>"

    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[dict]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with _open(path) as stream:
                for record in read_archive(stream, max_record_bytes):
                    yield {"archive": path, **record}


def _open(path: str) -> io.BufferedReader:
    uri = quote(unquote(path), safe="/:@").replace("s3a://", "s3://", 1)
    file_system, file_path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(file_path), OUTPUT_BATCH_BYTES)


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.get("payload", b"")) + RECORD_OVERHEAD_BYTES
        if buffered_bytes >= OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
