"""Least-squares price statistics: hedonic regression and a repeat-listing price index.

Spark aggregates the listings into sums over a few terms or months, and only the resulting small
systems are solved on the driver.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import KEY_FIELDS
from estatelake.functions.dates import utc_month
from estatelake.models.least_squares import Moments
from estatelake.operators.features import geocode_join, text_features
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.small_tables import local_table

# Features of the linear model of log price per square metre; null flags are treated as 0.
FACTOR_TERMS = {
    "ln_m2": "ln(m2)",
    "dist_to_center": "dist_to_center",
    "first_floor": "floor = 1",
    "is_max_floor": "is_max_floor",
    "is_jk": "is_jk",
    "has_park": "has_park",
}
FACTOR_INPUTS = ("rubm2", "m2", "floor", "is_max_floor", "is_jk", "has_park")


def price_factors(
    flats: DataFrame, places: DataFrame, max_km: float = 100.0
) -> DataFrame:
    """Regress ln(`rubm2`) on `FACTOR_TERMS` and return each `coefficient`, including the intercept.

    Only flats with a description and a location within `max_km` of the centre count as `examples`.
    """
    features = text_features(flats.filter("text IS NOT NULL")).select(
        *KEY_FIELDS, *FACTOR_INPUTS
    )
    examples = geocode_join(scratch_table(features, "flats"), places)
    moments = Moments.of(
        examples.filter(f"dist_to_center <= {max_km}D"),
        "ln(rubm2)",
        list(FACTOR_TERMS.values()),
    )
    records = [
        {"term": term, "coefficient": coefficient, "examples": moments.count}
        for term, coefficient in zip(["intercept", *FACTOR_TERMS], moments.solve())
        if moments.count
    ]
    return local_table(
        flats.sparkSession, records, "term string, coefficient double, examples long"
    )


def repeat_price_index(history: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Compute a monthly `price_index` with the repeat-sales method (Bailey, Muth and Nourse, 1963).

    A listing's latest price in each month is paired with that of its previous observed month,
    unless they differ by more than a factor of `max_ratio`. The first month is the base (100), and
    months not connected to it by a chain of pairs are null. `pairs` counts the pairs ending in
    each month.
    """
    priced = history.filter("price > 0").withColumn("month", utc_month("datetime"))
    # Deduplicate to one row per listing and month; the collected result has one per month pair.
    monthly = first_per_key(priced, ["url", "month"], "datetime DESC, row_id DESC")
    month_pairs = (
        monthly.selectExpr(
            "month",
            "price",
            "lag(struct(month, price)) OVER (PARTITION BY url ORDER BY month) AS was",
        )
        .filter(f"price BETWEEN was.price / {max_ratio}D AND was.price * {max_ratio}D")
        .groupBy(F.expr("was.month AS start"), F.expr("month AS end"))
        .agg(
            F.expr("count(*) AS pairs"), F.expr("sum(ln(price / was.price)) AS change")
        )
        .collect()
    )
    months = sorted({month for row in month_pairs for month in (row.start, row.end)})
    month_to_index = {month: index for index, month in enumerate(months)}
    pair_counts, log_changes = np.zeros((2, len(months), len(months)))
    for row in month_pairs:
        pair_counts[month_to_index[row.start], month_to_index[row.end]] = row.pairs
        log_changes[month_to_index[row.start], month_to_index[row.end]] = row.change
    records = [
        {
            "month_start": month,
            "pairs": int(count),
            "price_index": None if math.isnan(level) else 100 * math.exp(level),
        }
        for month, count, level in zip(
            months,
            pair_counts.sum(axis=0),
            _solve_monthly_levels(pair_counts, log_changes),
        )
    ]
    return local_table(
        history.sparkSession,
        records,
        "month_start date, pairs long, price_index double",
    )


def _solve_monthly_levels(
    pair_counts: np.ndarray, log_changes: np.ndarray
) -> np.ndarray:
    """Solve the normal equations with the first month fixed at 0; disconnected months are NaN."""
    weights = pair_counts + pair_counts.T
    connected = np.arange(len(pair_counts)) == 0
    while (frontier := weights[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    free_idx = np.flatnonzero(connected)[1:]
    laplacian = np.diag(weights.sum(axis=0)) - weights
    net_change = log_changes.sum(axis=0) - log_changes.sum(axis=1)
    levels = np.where(connected, 0.0, np.nan)
    levels[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_change[free_idx]
    )
    return levels
