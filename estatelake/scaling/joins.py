"""Equi-join helpers for skewed keys and inputs of very different sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from estatelake.functions.names import quoted, unused_name
from estatelake.scaling.sizing import (
    estimated_bytes,
    is_broadcast_size,
    shuffle_partition_count,
)

# Up to this size, processing the left side in one task is faster than sampling it for skew.
SMALL_FACTS_BYTES = 4 * 1024 * 1024
PROBE_FRACTION = 0.01
MIN_ROWS_PER_SALT = 5_000
PREFILTER_SIZE_RATIO = 10


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `fact_df` to `lookup_df`, salting hot keys to spread them across tasks.

    Hot keys are detected from a sample of `fact_df`. Their rows get a salt, and their lookup rows
    are replicated once per salt; all other keys are joined as usual. Sampling affects only load
    balancing, never the result. `how` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return repeated lookup rows")
    join_keys = list(join_keys)
    if estimated_bytes(fact_df) <= SMALL_FACTS_BYTES or is_broadcast_size(lookup_df):
        return fact_df.join(lookup_df, join_keys, how)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    salt_counts = _salts_per_hot_key(fact_df, key_hash)
    if not salt_counts:
        return fact_df.join(lookup_df, join_keys, how)

    is_hot_key = f"{key_hash} IN ({', '.join(f'{key}L' for key in salt_counts)})"
    num_salts = f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})[{key_hash}]"
    row_hash = f"hash({', '.join(choose_salt_columns(fact_df, join_keys))})"
    salt_col = unused_name("salt", [*fact_df.columns, *lookup_df.columns])
    salted_df = fact_df.selectExpr(
        "*", f"if({is_hot_key}, pmod({row_hash}, {num_salts}), 0) AS {salt_col}"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot_key}, {num_salts} - 1, 0))) AS {salt_col}"
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def can_prefilter(batch: DataFrame, table: DataFrame) -> bool:
    """Return whether `batch` is small enough to broadcast and much smaller than `table`.

    If so, a semi join on its keys filters `table` during the scan, so a subsequent outer or anti
    join avoids shuffling all of `table` for each small batch.
    """
    return is_broadcast_size(batch) and (
        estimated_bytes(table)
        > max(PREFILTER_SIZE_RATIO * estimated_bytes(batch), SMALL_FACTS_BYTES)
    )


def _salts_per_hot_key(fact_df: DataFrame, key_hash: str) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets."""
    target_buckets = 4 * shuffle_partition_count(fact_df.sparkSession)
    top_keys = (
        fact_df.selectExpr(f"{key_hash} AS key")
        .sample(PROBE_FRACTION, seed=0)
        .groupBy("key")
        .agg(F.expr(f"count(*) / {PROBE_FRACTION}D AS size"))
        .filter(f"size > {MIN_ROWS_PER_SALT}")
        .orderBy(F.desc("size"))
        .take(target_buckets)
    )
    bucket_size = max(
        MIN_ROWS_PER_SALT, sum(row.size for row in top_keys) / target_buckets
    )
    return {
        row.key: math.ceil(row.size / bucket_size)
        for row in top_keys
        if row.size > bucket_size
    }


def choose_salt_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Choose columns that distinguish rows within a key, so salts are stable across task retries.

    Numeric columns (ids, times, prices) are preferred because they are cheap to read and hash.
    """
    non_key_fields = [field for field in df.schema if field.name not in keys]
    for data_type in (NumericType, AtomicType):
        if columns := [
            quoted(field.name)
            for field in non_key_fields
            if isinstance(field.dataType, data_type)
        ]:
            return columns
    return keys
