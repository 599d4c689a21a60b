"""Skew-handling operations match their standard equivalents while keeping tasks balanced."""

import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from estatelake.scaling import components, quantiles
from estatelake.scaling.concurrency import run_concurrently
from estatelake.scaling.joins import salted_join
from estatelake.scaling.ordered import SLICE, OrderedGroups
from estatelake.scaling.picks import first_per_key, top_per_key
from estatelake.scaling.scratch import (
    checkpoint,
    passing_scratch,
    scratch_table,
    get_scratch_root,
)
from estatelake.scaling.small_tables import SMALL_TABLE_ROWS, materialize_if_nonempty
from estatelake.scaling.tiles import assign_tiles
from estatelake.sources.files import Folder
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with key 'hot', a sixth with null, the rest in small groups."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END AS key"
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id", key_expr, "id * 7919 % 40 AS time"
    )


def make_fake_session(master, checkpoint_dir):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_scratch_root(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert get_scratch_root(make_fake_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session("yarn", None))


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    def write_scratch_file():
        return scratch_table(spark.range(1), "numbers").inputFiles()[0]

    existing_file = write_scratch_file()
    with passing_scratch(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
    files = [existing_file, *scoped_files, write_scratch_file()]
    assert [Folder(spark, path).exists() for path in files] == [
        True,
        False,
        False,
        True,
    ]


def test_only_small_results_are_materialized_as_local_tables(spark):
    large_df = materialize_if_nonempty(spark.range(SMALL_TABLE_ROWS + 1))

    assert materialize_if_nonempty(spark.range(0)) is None
    assert "LocalTableScan" in get_physical_plan(
        materialize_if_nonempty(spark.range(3))
    )
    assert large_df.inputFiles() and large_df.count() == SMALL_TABLE_ROWS + 1


def test_large_materialized_table_is_computed_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(3 * SMALL_TABLE_ROWS).mapInArrow(count_rows, "id long")
    assert (
        materialize_if_nonempty(df).count() == rows_computed.value and not df.is_cached
    )


@pytest.mark.parametrize("min_slice_rows", [20, 10**6])
def test_runs_are_numbered_across_slices(skewed, min_slice_rows):
    df = skewed.selectExpr(
        "key", "id", "nullif(if(id < 1500, time % 3, id DIV 400), 5) AS value"
    )
    window = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = df.selectExpr(
        "*", f"lag(struct(value)) {window} AS previous"
    ).selectExpr(
        "id",
        "previous.value",
        f"count_if(previous IS DISTINCT FROM struct(value)) {window} AS run",
    )
    runs = OrderedGroups.of(df, ["key"], ["id"], min_slice_rows).with_runs(
        "run", "value"
    )
    assert get_physical_plan(runs.to_frame()).count("Range (") == (
        2 if min_slice_rows == 20 else 1
    )
    assert collect_sorted_tuples(
        runs.to_frame(), "id", "previous.value", "run"
    ) == collect_sorted_tuples(expected_df)


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        first_per_key(skewed, ["key"], "time, id")
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_per_key_above_window_group_limit_threshold(spark):
    df = spark.range(30_000).selectExpr("id", "int(id < 10) AS key")
    assert collect_sorted_tuples(
        top_per_key(df, ["key"], "id DESC", 1001), "key", "place", "id"
    ) == [
        *((0, rank, 30_000 - rank) for rank in range(1, 1002)),
        *((1, rank, 10 - rank) for rank in range(1, 11)),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, without_broadcast, how):
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("2", 3), (None, 4)]
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)

    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, without_broadcast
):
    joined_df = salted_join(skewed, skewed.groupBy("key").count(), ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        key_partitions = collect_sorted_tuples(
            joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) >= 6
    )


def test_sliced_windows_match_standard_windows(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"], min_slice_rows=100)
    sliced = groups.with_neighbours("id").with_running_sum(
        "total", "coalesce(previous.id, 0)"
    )
    window = "OVER (PARTITION BY key ORDER BY time, id)"
    expected_df = skewed.selectExpr("*", f"lag(id) {window} AS before").selectExpr(
        "id",
        "before",
        f"lead(id) {window} AS after",
        f"sum(coalesce(before, 0)) {window}",
    )

    result_df = sliced.to_frame().selectExpr(
        "id", "previous.id AS before", "next.id AS after", "total"
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)
    assert max(
        collect_sorted_tuples(groups.rows.groupBy("key", SLICE).count(), "count")
    ) < (300,)


def test_medians_of_large_groups_are_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_GATHERED_VALUES", 50)
    monkeypatch.setattr(quantiles, "FINE_BUCKETS", 10)
    rng = random.Random(2)
    groups = {
        "wide": [rng.gauss(0, 1e6) for _ in range(200)],
        "packed": [1e7 + rng.random() for _ in range(400)],
        "copies": [5.0] * 150 + [7.0] * 150,
        "signs": [-1.0, 0.0, 1.0] * 33,
        None: [float(n) for n in range(101)],
        "small": [1.0, 4.0],
    }
    records = [
        (key, value, None)
        for key, values in groups.items()
        for value in [*values, None]
    ]
    df = make_df(spark, "key string, x double, y double", records)
    result_df = quantiles.aggregate_with_medians(
        df, ["key"], {"mx": "x", "my": "y"}, "count(x) AS n"
    )

    assert set(collect_sorted_tuples(result_df)) == {
        (key, len(values), statistics.median(values), None)
        for key, values in groups.items()
    }


def test_tiled_join_emits_each_pair_once_with_bounded_tile_size(skewed):
    left_df = checkpoint(skewed.filter("id < 600 AND key IS NOT NULL").drop("time"))
    right_df = left_df.withColumnRenamed("id", "other")
    probes_df, members_df = assign_tiles(
        left_df, right_df, "key", probe_id="id", member_id="other", size=40
    )

    tiled_df = probes_df.join(members_df, "tile")
    expected_df = left_df.join(right_df, "key")
    assert collect_sorted_tuples(tiled_df, "id", "other") == collect_sorted_tuples(
        expected_df, "id", "other"
    )
    assert max(collect_sorted_tuples(probes_df.groupBy("tile").count(), "count")) < (
        80,
    )


def test_connected_components_of_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_NODES_PER_TASK", 10)
    edges = (
        [(n, n + 1) for n in range(899)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2)]
    )
    random.Random(3).shuffle(edges)
    nodes_by_label = {}
    for node, label in collect_sorted_tuples(
        components.connected_components(make_df(spark, "a int, b int", edges))
    ):
        nodes_by_label.setdefault(label, []).append(node)

    assert sorted(nodes_by_label.values()) == [
        [-2, -1],
        list(range(900)),
        list(range(1000, 1100)),
    ]
