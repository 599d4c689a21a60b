"""Exact medians and order statistics for groups too large for a single task.

Spark's `median` collects all of a group's values in one task. For large groups, this module
uses iterative histogram refinement instead: find the bucket that contains the target rank,
then subdivide it until it holds a single distinct value. Only counts are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.scaling.joins import salted_join
from estatelake.scaling.small_tables import materialize_if_nonempty

MAX_GATHERED_VALUES = 100_000
FINE_BUCKETS = 50_000
# The value range is unknown on the first pass, so use logarithmic buckets, each about 0.4% wide.
# The offset keeps positive and negative values in separate buckets.
COARSE_BUCKET = "signum(value) * (1e6 + floor(256 * ln(abs(value))))"


def aggregate_with_medians(
    rows: DataFrame, keys: Sequence[str], medians: Mapping[str, str], *agg_exprs: str
) -> DataFrame:
    """Group by `keys` and compute exact medians along with the SQL aggregates in `agg_exprs`.

    `medians` maps each output name to a numeric column. Null values are ignored, and null keys
    form groups. `rows` is scanned several times, so pass a stored or checkpointed table.
    """
    keyed_df = rows.selectExpr("*", f"struct({', '.join(keys)}) AS group_key")
    large_groups = materialize_if_nonempty(
        keyed_df.groupBy("group_key").count().filter(f"count > {MAX_GATHERED_VALUES}")
    )
    if large_groups is None:
        median_exprs = [
            f"median({column}) AS {name}" for name, column in medians.items()
        ]
    else:
        large_group_rows = salted_join(
            keyed_df, large_groups, ["group_key"], "left_semi"
        )
        medians_df = _histogram_medians(
            large_group_rows, list(dict.fromkeys(medians.values()))
        )
        median_lookup = materialize_if_nonempty(
            large_groups.select("group_key").join(medians_df, "group_key", "left")
        )
        keyed_df = salted_join(keyed_df, median_lookup, ["group_key"])
        median_exprs = [
            f"coalesce(max(counted.{column}), median({column}) FILTER (WHERE counted IS NULL))"
            f" AS {name}"
            for name, column in medians.items()
        ]
    return keyed_df.groupBy(*keys).agg(*map(F.expr, [*agg_exprs, *median_exprs]))


def values_at_ranks(values: DataFrame, ranks_expr: str) -> DataFrame:
    """Return the values at the given ranks within each group.

    `values` must have a non-null `group_key` and a finite `value`. `ranks_expr` is a SQL array
    of 1-based ranks, expressed in terms of the group size `n`. The result has `group_key`,
    `slot` (the index into that array) and `value`.
    """
    coarse_histogram = (
        _histogram(values, ["group_key"], COARSE_BUCKET)
        .selectExpr("*", "sum(size) OVER (PARTITION BY group_key) AS n")
        .selectExpr("*", f"posexplode({ranks_expr}) AS (slot, rank)")
    )
    ranges = _find_rank_buckets(coarse_histogram)
    while (materialized_ranges := materialize_if_nonempty(ranges)) is not None:
        joined_df = salted_join(values, materialized_ranges, ["group_key"], "inner")
        in_range_df = joined_df.filter("value BETWEEN low AND high")
        is_narrow = f"size <= {FINE_BUCKETS} OR low = high"
        bucket = f"if({is_narrow}, value, floor((value - low) / (high - low) * {FINE_BUCKETS}))"
        ranges = _find_rank_buckets(
            _histogram(in_range_df, ["group_key", "slot", "rank"], bucket)
        )
        if materialized_ranges.filter(f"NOT ({is_narrow})").isEmpty():
            break
    return ranges.selectExpr("group_key", "slot", "low AS value")


def _histogram_medians(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the median of each of `columns` per `group_key`, as the struct `counted`."""
    measures = ", ".join(f"double({column})" for column in columns)
    values = (
        rows.selectExpr(
            "group_key AS key", f"posexplode(array({measures})) AS (measure, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr("struct(key, measure) AS group_key", "value")
    )
    middle_values = values_at_ranks(values, "array((n + 1) div 2, n div 2 + 1)")
    fields = ", ".join(
        f"avg(value) FILTER (WHERE group_key.measure = {index}) AS {column}"
        for index, column in enumerate(columns)
    )
    return middle_values.groupBy(F.expr("group_key.key AS group_key")).agg(
        F.expr(f"struct({fields}) AS counted")
    )


def _histogram(values: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Compute each bucket's count, min and max, and the number of values in lower buckets."""
    cumulative_count = f"sum(size) OVER (PARTITION BY {', '.join(keys)} ORDER BY low)"
    return (
        values.groupBy(*keys, F.expr(f"{bucket} AS bucket"))
        .agg(
            *map(
                F.expr, ["count(*) AS size", "min(value) AS low", "max(value) AS high"]
            )
        )
        .selectExpr("*", f"{cumulative_count} - size AS below")
    )


def _find_rank_buckets(histogram: DataFrame) -> DataFrame:
    """Select the bucket containing each rank and make the rank relative to that bucket."""
    return histogram.filter("rank > below AND rank <= below + size").selectExpr(
        "group_key", "slot", "rank - below AS rank", "size", "low", "high"
    )
