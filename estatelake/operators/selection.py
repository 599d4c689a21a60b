"""Row lookups by key or position for inspecting large tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.scaling.ordered import number_rows

# Spark executes a sorted OFFSET/LIMIT by collecting offset + limit rows in a single task.
MAX_GATHERED_ROWS = 10_000


def rows_by_key(rows: DataFrame, keys: Sequence, key: str = "row_id") -> DataFrame:
    """Return the rows whose `key` is in `keys`, ignoring keys with no match."""
    return rows.filter(F.col(key).isin(list(keys)))


def rows_by_position(
    rows: DataFrame, start: int, count: int = 1, key: str = "row_id"
) -> DataFrame:
    """Return `count` rows from the zero-based offset `start` when sorted by the unique `key`.

    Out-of-range positions, including negative ones, are ignored.
    """
    start, end = max(start, 0), max(start + count, start, 0)
    if end <= MAX_GATHERED_ROWS:
        return rows.orderBy(key).offset(start).limit(end - start)
    numbered = number_rows(rows.select(key), [key], "_place")
    selected_keys = numbered.filter(f"_place > {start} AND _place <= {end}")
    return rows.join(selected_keys, key, "left_semi")


def select_rows(
    rows: DataFrame, keys: Sequence, position: int, head: int, key: str = "row_id"
) -> DataFrame:
    """Union three row selections, labelled 'key', 'position' and 'head' in `selection`."""
    selections = {
        "key": rows_by_key(rows, keys, key),
        "position": rows_by_position(rows, position, 1, key),
        "head": rows_by_position(rows, 0, head, key),
    }
    labelled = [
        df.selectExpr(f"'{name}' AS selection", "*") for name, df in selections.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
