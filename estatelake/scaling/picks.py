"""Top-N rows per key.

Spark pushes a limit on `row_number` down into every map task, before the shuffle, so each task
shuffles at most `limit` rows per key regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from estatelake.functions.names import unused_name
from estatelake.scaling.joins import choose_salt_columns
from estatelake.scaling.sizing import shuffle_partition_count

LIMIT_PUSHDOWN_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `limit` rows per key by the SQL `order_by`, numbered from 1 in `rank_col`."""
    if limit > int(df.sparkSession.conf.get(LIMIT_PUSHDOWN_SETTING)):
        # Spark skips limit pushdown above this threshold, so limit each key per salt bucket first.
        row_hash = f"hash({', '.join(choose_salt_columns(df, keys))})"
        salt_expr = f"pmod({row_hash}, {shuffle_partition_count(df.sparkSession)})"
        df = _first_rows(df, [*keys, salt_expr], order_by, limit, rank_col).drop(
            rank_col
        )
    return _first_rows(df, keys, order_by, limit, rank_col)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on `keys`, keeping all columns of the first row by the SQL `order_by`."""
    rank_col = unused_name("place", df.columns)
    return _first_rows(df, keys, order_by, 1, rank_col).drop(rank_col)


def _first_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )
