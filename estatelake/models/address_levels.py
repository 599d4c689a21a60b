"""Estimate each address's price level, controlling for listing month and number of rooms.

Log price per square metre is modelled as the sum of address, month and rooms fixed effects. They
are estimated by backfitting: each factor's effects are set in turn to the mean residual after
subtracting the other two.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import address_key
from estatelake.functions.dates import utc_month
from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import checkpoint, scratch_table
from estatelake.scaling.small_tables import collect_if_small

FACTORS = ("address_key", "month", "rooms")
MAX_SHARED_EFFECTS = 300


def address_price_levels(
    flats: DataFrame, iterations: int = 10, max_shared_effects: int = MAX_SHARED_EFFECTS
) -> DataFrame:
    """Return the `listings` count and `level_rubm2` (exponentiated effect) per `address_key`.

    With at most `max_shared_effects` distinct month and rooms values in total, this takes two
    passes over the data regardless of `iterations`. Otherwise, each iteration is a series of joins.
    """
    cells = checkpoint(
        flats.withColumns(
            {"address_key": address_key(), "month": utc_month("datetime")}
        )
        .groupBy(*FACTORS)
        .agg(F.expr("count(*) AS n"), F.expr("sum(ln(rubm2)) AS total"))
    )
    marginals = collect_if_small(
        cells.groupBy("month", "rooms").agg(
            F.expr("sum(n) AS n"), F.expr("sum(total) AS total")
        )
    )
    if (
        marginals is None
        or sum(len(marginals[name].unique()) for name in FACTORS[1:])
        > max_shared_effects
    ):
        adjusted = _backfit_with_joins(cells, iterations - 1)
    else:
        adjusted = _backfit_with_aggregates(cells, marginals, iterations - 1)
    # Address effects are updated first in each iteration, so this is their final update.
    return adjusted.groupBy("address_key").agg(
        F.expr("sum(n) AS listings"),
        F.expr("exp(sum(total - n * shared) / sum(n)) AS level_rubm2"),
    )


def _backfit_with_joins(cells: DataFrame, iterations: int) -> DataFrame:
    """Add `shared`, each cell's month plus rooms effect, keeping all effects in DataFrames."""
    cells = cells.selectExpr("*", *(f"0D AS {factor}_effect" for factor in FACTORS))
    for factor in FACTORS * iterations:
        other_effects_sql = " + ".join(
            f"{other}_effect" for other in FACTORS if other != factor
        )
        effects = cells.groupBy(factor).agg(
            F.expr(
                f"sum(total - n * ({other_effects_sql})) / sum(n) AS {factor}_effect"
            )
        )
        updated = salted_join(cells.drop(f"{factor}_effect"), effects, [factor])
        cells = scratch_table(updated, "effects")
    return cells.selectExpr("*", "month_effect + rooms_effect AS shared")


def _backfit_with_aggregates(
    cells: DataFrame, marginals: pa.Table, iterations: int
) -> DataFrame:
    """Add `shared` as `_backfit_with_joins` does, eliminating the address effects algebraically.

    An address effect is linear in the month and rooms effects, so its contribution to them can be
    aggregated over all addresses once. The iterations then run on those aggregates on the driver.
    """
    months, rooms = (
        marginals[name].combine_chunks().dictionary_encode() for name in FACTORS[1:]
    )
    # A single vector holds all month effects followed by all rooms effects.
    size = len(months.dictionary) + len(rooms.dictionary)
    month_idx = months.indices.to_numpy()
    rooms_idx = rooms.indices.to_numpy() + len(months.dictionary)
    counts, totals = np.zeros((2, size, size))
    counts[month_idx, rooms_idx] = counts[rooms_idx, month_idx] = marginals[
        "n"
    ].to_numpy()
    totals[month_idx, rooms_idx] = totals[rooms_idx, month_idx] = marginals[
        "total"
    ].to_numpy()

    indexed_cells = _join_mix_columns(
        cells, marginals, month_no=month_idx, rooms_no=rooms_idx
    )
    coupling, address_totals = _aggregate_address_effects(indexed_cells, size)
    effects = np.zeros(size)
    for _ in range(iterations):
        partial_residuals = totals.sum(axis=1) - (address_totals - coupling @ effects)
        for idx in (month_idx, rooms_idx):
            effects[idx] = (
                (partial_residuals - counts @ effects) / counts.sum(axis=1)
            )[idx]
    return _join_mix_columns(
        cells, marginals, shared=effects[month_idx] + effects[rooms_idx]
    )


def _join_mix_columns(
    cells: DataFrame, marginals: pa.Table, **columns: np.ndarray
) -> DataFrame:
    """Broadcast join `columns` onto `cells` by month and rooms.

    `columns` are row-aligned with `marginals`, which is already known to be small.
    """
    lookup = pa.table(
        {"month": marginals["month"], "rooms": marginals["rooms"], **columns}
    )
    return cells.join(
        F.broadcast(cells.sparkSession.createDataFrame(lookup)), ["month", "rooms"]
    )


def _aggregate_address_effects(
    cells: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the address effects into a `coupling` matrix and a `totals` vector.

    Their contribution to each shared effect's listings is `totals - coupling @ effects`. An address
    has at most `size` shared effects, and at most `size` squared rows are collected.
    """
    pair_sums = (
        cells.selectExpr(
            "address_key", "n", "total", "explode(array(month_no, rooms_no)) AS effect"
        )
        .groupBy("address_key", "effect")
        .agg(F.expr("double(sum(n)) AS n"), F.expr("sum(total) AS total"))
        .groupBy("address_key")
        .agg(
            F.expr("collect_list(struct(effect, n, total)) AS uses"),
            F.expr("sum(n) / 2 AS listings"),
        )
        .selectExpr("listings", "explode(uses) AS a", "explode(uses) AS b")
        .groupBy("a.effect", F.expr("b.effect AS other"))
        .agg(
            F.expr("sum(a.n * b.n / listings)"),
            F.expr("sum(a.n * b.total / listings) / 2"),
        )
        .collect()
    )
    coupling = np.zeros((size, size))
    totals = np.zeros(size)
    for effect_idx, other_idx, weight, total in pair_sums:
        coupling[effect_idx, other_idx] = weight
        totals[effect_idx] += total
    return coupling, totals
