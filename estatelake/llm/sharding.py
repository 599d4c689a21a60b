"""Size-balanced sharding based on a fixed number of virtual slots.

Each document id hashes to a stable slot, and a small persisted map assigns slots to shards.
Rebalancing updates that map, so only documents in reassigned slots change shard.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.names import unused_name
from estatelake.sources.batches import BatchTable

RECORD_OVERHEAD_BYTES = 8
RECORD_SIZE_SQL = f"coalesce(bigint(octet_length(text)), 0) + {RECORD_OVERHEAD_BYTES}"
SHARD_KEY_SQL = "coalesce(bigint(doc_id), xxhash64(text))"
SLOT_MAP_SCHEMA = "virtual_slot int, shard int, rows long, bytes long"


class SlotLoad(NamedTuple):
    """Row count and total size in bytes of one slot."""

    rows: int = 0
    bytes: int = 0


def shard_documents(
    docs: DataFrame,
    map_path: str,
    num_shards: int,
    num_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard` and the zero-based `position` within the shard.

    The latest slot map at `map_path` is reused if shard sizes differ by at most `tolerance` times
    their mean. Otherwise it is rebalanced, and any change is saved as a new version.

    `size` is the text's UTF-8 byte length (0 if null) plus 8. Rows with a null id are hashed by
    text. Rows with the same id share a slot, where duplicates are ordered after all first
    occurrences. Empty input yields no rows and a round-robin slot map.
    """
    spark = docs.sparkSession
    sized_df = docs.withColumns(
        {
            "size": F.expr(RECORD_SIZE_SQL),
            "virtual_slot": F.expr(
                f"int(pmod(xxhash64({SHARD_KEY_SQL}), {num_slots}))"
            ),
        }
    )
    loads = _compute_slot_loads(sized_df, num_slots)
    current_map = load_slot_map(spark, map_path)
    if current_map and len(current_map) != num_slots:
        raise ValueError(
            f"The map at {map_path} has {len(current_map)} slots, not {num_slots}"
        )
    new_map = rebalance(
        [load.bytes for load in loads], num_shards, current_map, tolerance
    )
    layout_df = _layout(spark, new_map, loads)
    if new_map != current_map:
        open_slot_map_table(spark, map_path).append(layout_df)
    return _assign_shard_positions(sized_df, layout_df)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`, with files and rows ordered by `position`."""
    ranged_df = sharded_df.repartitionByRange("shard", "position")
    ranged_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def open_slot_map_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the slot map table. Each batch holds one version and the loads it was balanced for."""
    return BatchTable(spark, path, SLOT_MAP_SCHEMA)


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> dict[int, int]:
    """Load a version of the slot-to-shard map (default: latest), or `{}` if none exists."""
    map_table = open_slot_map_table(spark, path)
    map_df = map_table.read(map_table.batches()[-1:] if version is None else [version])
    return dict(map_df.select("virtual_slot", "shard").collect())


def rebalance(
    sizes: Sequence[int],
    num_shards: int,
    current_map: Mapping[int, int],
    tolerance: float,
) -> dict[int, int]:
    """Return a map that balances the slot `sizes` with minimal changes to `current_map`.

    Unassigned slots go to the least loaded shard, largest first. Slots then move one at a time to
    the least loaded shard while doing so reduces a size gap that exceeds the tolerance.
    """
    if not 1 <= num_shards <= len(sizes):
        raise ValueError(f"shards must be from 1 to the number of slots, {len(sizes)}")
    shard_slots: list[set[int]] = [set() for _ in range(num_shards)]
    shard_bytes = [0] * num_shards
    max_gap = tolerance * sum(sizes) / num_shards

    def find_least_loaded_shard() -> int:
        return min(
            range(num_shards),
            key=lambda shard: (shard_bytes[shard], len(shard_slots[shard])),
        )

    def assign_slot(slot: int, shard: int) -> None:
        shard_slots[shard].add(slot)
        shard_bytes[shard] += sizes[slot]

    def move_one_slot(target: int) -> bool:
        for source in sorted(range(num_shards), key=lambda shard: -shard_bytes[shard]):
            gap = shard_bytes[source] - shard_bytes[target]
            if gap > max_gap and (
                candidates := [s for s in shard_slots[source] if 0 < sizes[s] < gap]
            ):
                slot = min(
                    candidates, key=lambda slot: (abs(2 * sizes[slot] - gap), slot)
                )
                shard_slots[source].remove(slot)
                shard_bytes[source] -= sizes[slot]
                assign_slot(slot, target)
                return True
        return False

    valid_assignments = {
        slot: shard for slot, shard in current_map.items() if shard < num_shards
    }
    for slot, shard in valid_assignments.items():
        assign_slot(slot, shard)
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        if slot not in valid_assignments:
            assign_slot(
                slot, find_least_loaded_shard() if sizes[slot] else slot % num_shards
            )
    while move_one_slot(find_least_loaded_shard()):
        pass
    return {slot: shard for shard, slots in enumerate(shard_slots) for slot in slots}


def _compute_slot_loads(sized_df: DataFrame, num_slots: int) -> list[SlotLoad]:
    totals = sized_df.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()
    loads = {slot: SlotLoad(row_count, size) for slot, row_count, size in totals}
    return [loads.get(slot, SlotLoad()) for slot in range(num_slots)]


def _layout(
    spark: SparkSession, slot_map: Mapping[int, int], loads: Sequence[SlotLoad]
) -> DataFrame:
    records = [
        {"virtual_slot": slot, "shard": slot_map[slot], **load._asdict()}
        for slot, load in enumerate(loads)
    ]
    records_array = F.from_json(
        F.lit(json.dumps(records)), f"array<struct<{SLOT_MAP_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records_array))


def _assign_shard_positions(sized_df: DataFrame, layout_df: DataFrame) -> DataFrame:
    """Number rows within each slot, offset by the row count of the shard's preceding slots.

    This avoids sorting a whole shard in one task and broadcasts only one row per slot.
    """
    entry_col, hash_col, copy_col = (
        unused_name(n, sized_df.columns) for n in ("entry", "hash", "copy")
    )
    offset_sql = (
        "sum(rows) OVER (PARTITION BY shard ORDER BY virtual_slot) - rows AS earlier"
    )
    offsets_df = layout_df.selectExpr(
        f"struct(virtual_slot, shard, {offset_sql}) AS {entry_col}"
    )
    id_window = f"OVER (PARTITION BY virtual_slot ORDER BY doc_id, {hash_col})"
    position_window = (
        f"OVER (PARTITION BY virtual_slot ORDER BY {copy_col}, doc_id, {hash_col})"
    )
    return (
        sized_df.withColumn(hash_col, F.xxhash64("text"))
        .join(
            F.broadcast(offsets_df), F.expr(f"virtual_slot = {entry_col}.virtual_slot")
        )
        .withColumn(copy_col, F.expr(f"row_number() {id_window} - rank() {id_window}"))
        .withColumn("shard", F.col(f"{entry_col}.shard"))
        .withColumn(
            "position",
            F.expr(f"{entry_col}.earlier + row_number() {position_window} - 1"),
        )
        .drop(entry_col, hash_col, copy_col)
    )
