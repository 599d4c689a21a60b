"""Data skipping for key lookups in large Parquet tables.

Parquet stores min/max statistics for every page. In a file sorted by the key, predicate pushdown
therefore prunes all but one page per requested key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from estatelake.scaling.sizing import estimated_bytes
from estatelake.scaling.small_tables import collect_if_small

# Below this size, a full scan is faster than collecting the keys.
MIN_TABLE_BYTES = 8 * 1024 * 1024
# Data skipping only helps if the table has several pages per key.
MIN_BYTES_PER_KEY = 256 * 1024
# With more keys than this, the predicate takes too long to plan.
MAX_KEYS = 2_000


def small_page_options(rows: int = 1_000) -> dict[str, int | bool]:
    """Return Parquet write options that produce small pages for page-level skipping.

    Dictionary encoding is disabled because reading any page would load the whole dictionary.
    """
    return {
        "parquet.page.row.count.limit": rows,
        "parquet.page.size.row.check.min": min(rows, 100),
        "parquet.enable.dictionary": False,
    }


def bloom_filter_options(key: str) -> dict[str, int | float | bool]:
    """Return Bloom filter write options that let scans skip row groups with no requested key.

    Intended for tables whose many files all cover the same key range. Each filter is sized to its
    row group, with a false positive rate low enough for a lookup of `MAX_KEYS` keys at once.
    """
    return {
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": 0.0001 / MAX_KEYS,
        f"parquet.bloom.filter.candidates.number#{key}": 10,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def narrowed(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Prefilter `df` to a superset of the rows whose `keys` appear in `keys_df`.

    Other rows are only pruned when it is worthwhile, so the caller must still join the two. Key
    columns must be integer, string or binary.
    """
    if (size_bytes := estimated_bytes(df)) < MIN_TABLE_BYTES:
        return df
    local_keys = collect_if_small(
        keys_df.select(*keys).distinct(), min(size_bytes // MIN_BYTES_PER_KEY, MAX_KEYS)
    )
    for key in keys if local_keys is not None else ():
        values = sorted(set(local_keys[key].drop_null().to_pylist()))
        df = filter_by_key_ranges(df, key, list(zip(values, values)))
    return df


def filter_by_key_ranges(df: DataFrame, key: str, ranges: Sequence[tuple]) -> DataFrame:
    """Return rows whose `key` is in any of `ranges` (ascending, disjoint and inclusive)."""

    def to_sql_literal(value: int | str | bytes) -> str:
        if isinstance(value, str):
            return f"string({to_sql_literal(value.encode())})"
        return f"X'{value.hex()}'" if isinstance(value, bytes) else f"{value}L"

    # Build a binary search predicate, because Parquet would reduce an IN list to its min/max range.
    def build_predicate(subranges: Sequence[tuple]) -> str:
        middle = len(subranges) // 2
        low, high = map(to_sql_literal, subranges[middle])
        if middle:
            left = build_predicate(subranges[:middle])
            right = build_predicate(subranges[middle:])
            return f"({key} < {low} AND {left} OR {key} >= {low} AND {right})"
        return (
            f"{key} = {low}" if low == high else f"{key} >= {low} AND {key} <= {high}"
        )

    return df.filter(build_predicate(ranges) if ranges else "false")
