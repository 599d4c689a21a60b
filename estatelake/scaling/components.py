"""Connected components by iterative graph contraction.

Each iteration maps every node to a representative from its own component and rewrites the edges
between representatives. Representatives are chosen with a new hash seed each time, so the graph
shrinks by a constant factor per iteration regardless of its diameter (Boegeholz, Brand and
Todor, "In-database connected component analysis", 2020).
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import scratch_table

MAX_NODES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in the undirected graph `edges(a, b)`.

    Each component is labelled with an arbitrary one of its nodes.
    """
    edges = scratch_table(edges.select("a", "b"), "edges")
    mappings = []
    for iteration in itertools.count():
        mapping = scratch_table(
            _find_representatives(edges, seed=iteration), "representatives"
        )
        mappings.append(mapping)
        contracted_edges = (
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        )
        edges = scratch_table(contracted_edges.distinct(), "edges")
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels.select("node", "component")


def _relabel(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.selectExpr(f"node AS {column}", "component AS _label")
    joined_df = salted_join(rows, lookup_df, [column])
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash root found for it by any partition-local union-find."""
    node_type = edges.schema["a"].dataType.simpleString()
    max_nodes = MAX_NODES_PER_TASK
    local_roots = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
    ).mapInArrow(
        lambda batches: _local_union_find(batches, max_nodes),
        f"node {node_type}, root {node_type}",
    )
    return local_roots.groupBy("node").agg(
        F.expr(f"min_by(root, xxhash64({seed}, root)) AS component")
    )


def _local_union_find(
    batches: Iterator[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find over a partition's edges, flushing state whenever it reaches `max_nodes`."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def flush(node_type: pa.DataType) -> pa.RecordBatch:
        nodes = pa.array([node for _, node in parents], node_type)
        roots = pa.array([find_root(node)[1] for node in parents], node_type)
        parents.clear()
        return pa.record_batch({"node": nodes, "root": roots})

    for batch in batches:
        node_type = batch["a"].type
        for a, b, a_hash, b_hash in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(
                (find_root((a_hash, a)), find_root((b_hash, b)))
            )
            parents[max_root] = min_root
            if len(parents) >= max_nodes:
                yield flush(node_type)
    if parents:
        yield flush(node_type)
