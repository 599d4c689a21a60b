"""Split searches among rows with the same key into bounded units of work (tiles)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.scaling.joins import salted_join
from estatelake.scaling.sizing import task_count
from estatelake.scaling.small_tables import materialize_if_nonempty

TILE = "tile"


def assign_tiles(
    probes: DataFrame,
    members: DataFrame,
    key: str,
    *,
    probe_id: str,
    member_id: str,
    size: int,
    weight: str = "1",
) -> tuple[DataFrame, DataFrame]:
    """Add a `tile` column to both sides of a search.

    A probe and a member with the same `key` share exactly one tile, and a tile holds at most
    roughly `size` rows per side. A non-skewed key maps to a single tile; a skewed key is split
    into a grid of tiles that run in different tasks. `probe_id` and `member_id` are SQL lists of
    the columns that identify a row, and the SQL expression `weight` gives each row's contribution
    to `size`. Both sides are scanned twice, so pass stored or checkpointed tables.
    """
    weights_df = probes.selectExpr(key, f"{weight} AS probes", "0 AS members").union(
        members.selectExpr(key, "0", weight)
    )
    grid_sizes = materialize_if_nonempty(
        weights_df.groupBy(key)
        .agg(
            F.expr(f"int(ceil(sum(probes) / {size})) AS tile_rows"),
            F.expr(f"int(ceil(sum(members) / {size})) AS tile_columns"),
        )
        .filter("tile_rows > 1 OR tile_columns > 1")
    )

    def add_tile_key(
        df: DataFrame, id_columns: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        if grid_sizes is None:
            tiled_df = df.selectExpr("*", "0 AS tile_row", "0 AS tile_column")
        else:
            tiled_df = salted_join(df, grid_sizes, [key]).selectExpr(
                "*",
                f"int(pmod(xxhash64({id_columns}), greatest({hash_axis}s, 1))) AS {hash_axis}",
                f"explode(sequence(0, greatest({replica_axis}s, 1) - 1)) AS {replica_axis}",
            )
        return tiled_df.selectExpr(
            *df.columns, f"struct({key}, tile_row, tile_column) AS {TILE}"
        )

    return (
        add_tile_key(probes, probe_id, "tile_row", "tile_column"),
        add_tile_key(members, member_id, "tile_column", "tile_row"),
    )


def gather_tiles(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate each tile that has both sides into one row of `probes` and ascending `members`.

    The inputs come from `assign_tiles` and have the struct columns `probe` and `member` respectively.
    """
    combined_df = probes.select(TILE, "probe").unionByName(
        members.select(TILE, "member"), allowMissingColumns=True
    )
    return (
        combined_df.repartition(task_count(combined_df), TILE)
        .groupBy(TILE)
        .agg(
            F.expr("collect_list(probe) AS probes"),
            F.expr("sort_array(collect_list(member)) AS members"),
        )
        .filter("size(probes) > 0 AND size(members) > 0")
    )
