"""Comparable prices from each address's k nearest neighbours.

A city's area stays fixed as addresses are added, so grid cells as wide as the search radius would
produce ever more candidate pairs. Instead, each location bounds its radius using its neighbours on
a Z-order curve and searches a grid of that cell size, giving a few dozen candidates at any density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.addresses import address_key
from estatelake.functions.geo import cartesian_m, chord_m, great_circle_mm, z_order
from estatelake.scaling.joins import salted_join
from estatelake.scaling.ordered import SLICE, OrderedGroups
from estatelake.scaling.picks import top_per_key
from estatelake.scaling.quantiles import aggregate_with_medians
from estatelake.scaling.scratch import checkpoint

LOCATION_KEYS = ["lat", "long"]
GRID_CELL_KEYS = ["cell_size", "cell_x", "cell_y", "cell_z"]
# Distances are compared in whole millimetres; this margin keeps every tie inside the radius.
ROUNDING_MARGIN_M = 0.002


def nearby_address_prices(
    flats: DataFrame, geocodes: DataFrame, k: int = 5, radius_m: float = 1000.0
) -> DataFrame:
    """Return each geocoded address's median `rubm2` and the mean over its `k` nearest neighbours.

    Only neighbours within `radius_m` are used. Distance ties are broken by lowest `address_key`.
    """
    prices = checkpoint(flats.select(address_key().alias("address_key"), "rubm2"))
    median_prices = checkpoint(
        aggregate_with_medians(prices, ["address_key"], {"rubm2": "rubm2"}).join(
            geocodes.select("address_key", *LOCATION_KEYS), "address_key"
        )
    )
    # An address is a neighbour of its own location, so fetch k + 1 and drop the self-match.
    nearest = (
        find_nearest_addresses(median_prices, k + 1, radius_m)
        .groupBy(*LOCATION_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, neighbour))).neighbour AS nearest"
            )
        )
    )
    neighbour_prices = f"slice(filter(nearest, other -> other.address_key != address_key), 1, {k}).rubm2"
    return (
        salted_join(median_prices, nearest, LOCATION_KEYS)
        .selectExpr("address_key", "rubm2", f"{neighbour_prices} AS others")
        .selectExpr(
            "address_key",
            "rubm2",
            "size(others) AS neighbours",
            "try_divide(aggregate(others, 0D, (a, b) -> a + b), size(others)) AS neighbour_rubm2",
        )
    )


def find_nearest_addresses(addresses: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Find the `k` nearest addresses within `radius_m` of each distinct `(lat, long)`.

    Returns the location, the 1-based rank `place`, and the address row as the struct `neighbour`.
    """
    # When addresses share a location, only the first k can appear in any top-k result.
    candidates = checkpoint(
        top_per_key(addresses, LOCATION_KEYS, "address_key", k).select(
            *LOCATION_KEYS,
            "place",
            F.struct(*addresses.columns).alias("neighbour"),
            cartesian_m(*LOCATION_KEYS).alias("position"),
            z_order(*LOCATION_KEYS).alias("curve"),
        )
    )
    locations = checkpoint(_with_search_radius(candidates, k, radius_m))
    # Sizes are powers of two between the margin and the radius, so there are a few dozen at most.
    cell_sizes = [
        size for (size,) in locations.select("cell_size").distinct().collect()
    ]

    candidate_cells = candidates.select(
        "neighbour",
        "position",
        F.explode(F.lit(cell_sizes).cast("array<double>")).alias(GRID_CELL_KEYS[0]),
    ).selectExpr(
        "*", *(f"floor(position.{axis} / cell_size) AS cell_{axis}" for axis in "xyz")
    )
    search_cells = locations.selectExpr(
        "*",
        *(
            f"explode(sequence(floor((centre.{axis} - reach) / cell_size),"
            f" floor((centre.{axis} + reach) / cell_size))) AS cell_{axis}"
            for axis in "xyz"
        ),
    )
    within_radius = (
        salted_join(candidate_cells, search_cells, GRID_CELL_KEYS, "inner")
        .withColumn("chord", chord_m(F.col("centre"), F.col("position")))
        .filter("chord <= reach")
        .withColumn("millimetres", great_circle_mm("chord"))
        .filter(f"millimetres <= {round(radius_m * 1000)}")
    )
    return top_per_key(
        within_radius, LOCATION_KEYS, "millimetres, neighbour.address_key", k
    ).select(*LOCATION_KEYS, "place", "neighbour")


def _with_search_radius(candidates: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Compute each location's `centre`, search radius (`reach`) and grid `cell_size`.

    Any `k` addresses give an upper bound on the distance to the k-th nearest neighbour. Using
    adjacent addresses on the Z-order curve keeps that bound tight.
    """
    z_ordered = OrderedGroups.of(
        candidates, [], ["curve", *LOCATION_KEYS, "place"], min_slice_rows=100
    ).rows
    adjacent_positions = f"""collect_list(position) OVER (
        PARTITION BY {SLICE} ORDER BY curve ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING
    )"""
    chord_lengths = F.transform(
        "around", lambda other: chord_m(F.col("position"), other)
    )
    return (
        z_ordered.selectExpr("*", f"{adjacent_positions} AS around")
        .filter("place = 1")
        .withColumn("chords", F.sort_array(chord_lengths))
        .selectExpr(
            *LOCATION_KEYS,
            "position AS centre",
            f"least(get(chords, {k - 1}), {radius_m}D) + {ROUNDING_MARGIN_M}D AS reach",
        )
        .selectExpr("*", "pow(2, ceil(log2(2 * reach))) AS cell_size")
    )
