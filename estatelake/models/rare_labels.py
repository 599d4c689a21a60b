"""Linear model weights for rare labels, stored in a DataFrame as their cardinality is unbounded.

Each label is encoded as the term `column=value`. Weight tables have `term` and one column per model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.names import quoted
from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import scratch_table


def most_frequent_terms(
    df: DataFrame, label_cols: Sequence[str], limit: int
) -> list[str]:
    """Return the `limit` most frequent label terms, in descending order of frequency."""
    term_counts = (
        df.selectExpr(f"explode({term_array_sql(label_cols)}) AS term")
        .groupBy("term")
        .count()
    )
    return [
        row.term for row in term_counts.orderBy(F.desc("count"), "term").take(limit)
    ]


def term_array_sql(label_cols: Sequence[str]) -> str:
    """Build a SQL expression for the array of a row's terms, one per label column."""
    terms_sql = ", ".join(f"'{column}=' || {column}" for column in label_cols)
    return f"cast(array({terms_sql}) AS array<string>)"


def with_weight_sums(
    df: DataFrame, label_cols: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Add each column of `weights`, summed over the row's terms. Missing weights count as 0."""
    weight_cols = [name for name in weights.columns if name != "term"]
    terms = (
        df.select(*label_cols)
        .distinct()
        .selectExpr("*", f"explode({term_array_sql(label_cols)}) AS term")
    )
    weight_sums = (
        salted_join(terms, weights, ["term"], "inner")
        .groupBy(*label_cols)
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
    )
    return salted_join(df, weight_sums, label_cols).selectExpr(
        *map(quoted, df.columns), *(f"nvl({name}, 0) AS {name}" for name in weight_cols)
    )


def update_weights(
    df: DataFrame, weights: DataFrame, penalties: Mapping[str, float]
) -> tuple[DataFrame, dict[str, float]]:
    """Apply one weighted ridge regression update to all rare terms simultaneously.

    `df` must have `rare_terms`, plus `<name>_residual` and `<name>_trust` (the sample weight) for
    each `weights` column named in `penalties`. Returns the updated weights and each column's
    maximum absolute change. Each row's contribution is split across its rare terms so that
    simultaneous updates never overshoot.
    """
    agg_exprs, steps = [], {}
    for name, penalty in penalties.items():
        agg_exprs += [
            f"sum({name}_trust * {name}_residual) AS {name}_pull",
            f"sum({name}_trust * size(rare_terms)) AS {name}_mass",
        ]
        neg_gradient = f"{name}_pull - {penalty}D * {name}"
        steps[name] = f"nvl(try_divide({neg_gradient}, {name}_mass + {penalty}D), 0)"
    term_stats = (
        df.withColumn("term", F.explode("rare_terms"))
        .groupBy("term")
        .agg(*map(F.expr, agg_exprs))
    )
    joined = scratch_table(weights.join(term_stats, "term"), "rare-weights")
    max_changes = joined.selectExpr(
        *(f"max(abs({step})) AS {name}" for name, step in steps.items())
    )
    updates = {name: F.expr(f"{name} + {step}") for name, step in steps.items()}
    return (
        joined.withColumns(updates).select(weights.columns),
        max_changes.first().asDict(),
    )
