"""Document keys, and helpers for joining per-document results back to the documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.names import unused_name
from estatelake.llm.hash_filter import HashFilter
from estatelake.scaling.sizing import is_broadcast_size

DOC_KEY = ["doc", "text_key"]
DOC_ID_SQL = f"coalesce(bigint(doc_id), {2**63 - 1}L)"
TEXT_KEY_SQL = "xxhash64(text)"
KEY_COLUMNS = (f"{DOC_ID_SQL} AS doc", f"{TEXT_KEY_SQL} AS text_key")
TEXT_BYTES_SQL = "binary(coalesce(text, ''))"


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `results` on `DOC_KEY`, avoiding column name collisions.

    Semi and anti joins only filter. Other joins add the result columns, overwriting any existing
    columns with the same name.
    """
    struct_column = unused_name("result", docs.columns)
    condition = F.expr(
        f"{DOC_ID_SQL} = {struct_column}.doc AND {TEXT_KEY_SQL} = {struct_column}.text_key"
    )
    joined = docs.join(
        results.select(F.struct("*").alias(struct_column)), condition, how
    )
    if struct_column not in joined.columns:
        return joined
    result_columns = {
        name: F.col(struct_column)[name]
        for name in results.columns
        if name not in DOC_KEY
    }
    return joined.withColumns(result_columns).drop(struct_column)


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `DOC_KEY` may be in the materialized `keys`, and the rest.

    Only the first DataFrame needs joining. If `keys` is too large to broadcast, a Bloom filter
    splits the rows so that the remaining texts are never shuffled. Both DataFrames scan `docs`.
    """
    if is_broadcast_size(keys):
        return docs, docs.limit(0)
    bloom_filter = HashFilter.of(
        keys.selectExpr("xxhash64(doc, text_key) AS hash"), "hash"
    )

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom_filter.passing(hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    is_candidate = might_contain(F.expr(f"xxhash64({DOC_ID_SQL}, {TEXT_KEY_SQL})"))
    return docs.filter(is_candidate), docs.filter(~is_candidate)


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` ranges into sorted `spans` per `DOC_KEY`."""
    window_sql = "PARTITION BY doc, text_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        ranges.selectExpr(
            *DOC_KEY,
            "start",
            "end",
            f"max(end) OVER ({window_sql} 1 PRECEDING) AS reach",
        )
        .selectExpr(
            "*", f"count_if(start > reach) OVER ({window_sql} CURRENT ROW) AS span"
        )
        .groupBy(*DOC_KEY, "span")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS extent"))
        .groupBy(*DOC_KEY)
        .agg(F.expr("sort_array(collect_list(extent)) AS spans"))
    )
