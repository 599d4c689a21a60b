"""Extract raw records and tables from an HTML column."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from estatelake.functions.html import Field, Page, TagSelector
from estatelake.functions.html_tables import read_tables
from estatelake.scaling.sizing import repartition_for_parallelism
from estatelake.session import set_conf_if_unset

CELL_TYPE = pa.struct([("text", pa.string()), ("href", pa.string())])
TABLE_TYPE = pa.struct(
    [("header", pa.list_(CELL_TYPE)), ("rows", pa.list_(pa.list_(CELL_TYPE)))]
)
PAGES_PER_BATCH = 32
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024


def prepare_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition `pages` across cores and default the session's Arrow batch size to a few MB.

    A worker uses several times the batch size while parsing and retains that memory afterwards.
    """
    set_conf_if_unset(pages.sparkSession, BATCH_BYTES_SETTING, BATCH_BYTES)
    return repartition_for_parallelism(pages)


def extract_record(html: str, layout: Mapping[str, Field]) -> Column:
    """Parse a single-record HTML fragment into a struct with the fields in `layout`."""
    fields = list(layout.values())
    return _apply_page_udf(
        html, _record_type(layout), lambda text: tuple(map(Page(text).read, fields))
    )


def records_of(html: str, selector: TagSelector, layout: Mapping[str, Field]) -> Column:
    """Return an array with one struct of `layout` fields per element matching `selector`."""
    fields = list(layout.values())

    def parse_records(text: str) -> list[tuple]:
        page = Page(text)
        elements = page.find_all(selector)
        return [
            tuple([page.read(field, element) for field in fields])
            for element in elements
        ]

    return _apply_page_udf(html, pa.list_(_record_type(layout)), parse_records)


def extract_tables(html: str) -> Column:
    """Return an array of a page's tables, each with its last `header` row and its body `rows`.

    A row is an array of `(text, href)` cells, with spanning cells repeated. Cell text has its
    whitespace collapsed and is null if empty. Header rows are those in `thead` or, if there is
    none, the leading rows that contain only `th` cells.
    """
    return _apply_page_udf(html, pa.list_(TABLE_TYPE), read_tables)


def _apply_page_udf(
    html: str, result_type: pa.DataType, parse: Callable[[str], object]
) -> Column:
    def read_batch(pages: pa.Array) -> pa.Array:
        # Convert in small chunks to limit the number of temporary Python objects.
        starts = range(0, len(pages), PAGES_PER_BATCH)
        chunks = (
            pages.slice(start, PAGES_PER_BATCH).fill_null("").to_pylist()
            for start in starts
        )
        return pa.concat_arrays(
            [pa.array(map(parse, chunk), result_type) for chunk in chunks]
        )

    # Marked nondeterministic only to keep filter pushdown from parsing each page twice.
    return F.arrow_udf(read_batch, from_arrow_type(result_type)).asNondeterministic()(
        html
    )


def _record_type(layout: Mapping[str, Field]) -> pa.DataType:
    str_type = pa.string()
    list_type = pa.list_(pa.string())
    return pa.struct(
        [
            (name, list_type if field.every else str_type)
            for name, field in layout.items()
        ]
    )
