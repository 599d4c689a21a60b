"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` for `select` or `withColumn` so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projection's expressions into the filter, but Spark cannot push
    a filter on a generator's output below the generator.
    """
    return F.explode_outer(F.array(expr))
