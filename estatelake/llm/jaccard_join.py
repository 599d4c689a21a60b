"""Exact Jaccard similarity join on word shingles, with prefix filtering under several orderings.

A candidate pair shares a prefix shingle under every global ordering (see `prefix_orders`). Pairs
are enumerated only for shingles that occur in few prefixes. Each set is then assigned to buckets
keyed by `home`, the id of the most typical set containing a shared shingle. This co-locates
near-duplicates and shuffles each set about once. Buckets are processed in tiles, each of which
applies all the prefix filters to its pairs and verifies the remaining candidates.

Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
shingle size produces one shingle. A null text or one without words produces none and has no links.
Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.arrays import group_positions, run_starts
from estatelake.llm.documents import TEXT_BYTES_SQL
from estatelake.llm.prefix_orders import SimilarityConfig, build_prefixed_sets
from estatelake.scaling.components import connected_components
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import releasing_shuffles, scratch_table
from estatelake.scaling.sizing import task_count
from estatelake.scaling.tiles import TILE, assign_tiles

DIGEST = f"unhex(md5({TEXT_BYTES_SQL})) AS digest"
# Above this prefix frequency, all of a shingle's sets go to its bucket without enumerating pairs.
MAX_SPARSE_FREQUENCY = 12
MAX_SETS_PER_TILE = 512
TILE_SHINGLES = 512 * 1024
SET_WEIGHT_SQL = (
    f"least(greatest(size, {TILE_SHINGLES // MAX_SETS_PER_TILE}), {TILE_SHINGLES})"
)
COLUMNS_PER_BLOCK = 4096
LINKS_SCHEMA = "a long, b long, intersection long, union long"


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` for each row of `docs`.

    `component_id` is the minimum id in the row's connected component, including its own, and is
    null only if there is no such id. Duplicate rows are preserved, other columns are ignored, and
    empty input gives empty output. Pairs already known to be connected are skipped, so the cost of
    a cluster of near-duplicates is linear in its size rather than quadratic.
    """
    with releasing_shuffles(docs.sparkSession):
        sets = _distinct_sets(docs, similarity)
        components = _find_components(
            _assign_buckets(sets, similarity), sets, similarity
        )
        labelled = scratch_table(
            _with_component_labels(
                sets.select("text_id", "digest", "doc_id", "size"), components
            ),
            "labelled",
        )
    min_doc_ids = labelled.groupBy("label").agg(F.expr("min(doc_id) AS first"))
    groups = salted_join(labelled.drop("doc_id"), min_doc_ids, ["label"], "inner")
    return salted_join(
        docs.selectExpr("doc_id", DIGEST), groups, ["digest"], "inner"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "if(size = 0, doc_id, first) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and a mapping from each row of `docs` to its text.

    Links are `(a, b, intersection, union)` with `a < b`, and the mapping is `(doc_id, text_id)`.
    Text ids are valid only within this result. The number of links can be quadratic;
    `find_similar_groups` avoids enumerating them.
    """
    with releasing_shuffles(docs.sparkSession):
        sets = _distinct_sets(docs, similarity)
        buckets = _assign_buckets(sets, similarity).selectExpr("*", "text_id AS label")
    links = _apply_per_tile(
        _build_probe_tiles(buckets, buckets),
        sets,
        partial(_find_tile_links, similarity),
        LINKS_SCHEMA,
    )
    texts = sets.select("digest", "text_id")
    membership = salted_join(
        docs.selectExpr("doc_id", DIGEST), texts, ["digest"], "inner"
    )
    return links.distinct(), membership.drop("digest")


def count_copies_and_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return `(doc_id, n_copies, n_links)` per member, given the output of `find_similar_pairs`.

    `n_copies` counts the other rows with the same text, treating null as empty. `n_links` counts
    the rows of all other texts linked to it. Duplicates are counted, never expanded into pairs.
    """
    members = scratch_table(members, "members")
    doc_counts = members.groupBy("text_id").count()
    directed_links = links.selectExpr("stack(2, a, b, b, a) AS (own, text_id)")
    neighbours = salted_join(
        scratch_table(directed_links, "link-ends"), doc_counts, ["text_id"], "inner"
    )
    link_counts = neighbours.groupBy("own").sum("count").toDF("text_id", "total")
    member_counts = salted_join(
        members, doc_counts.join(link_counts, "text_id", "left"), ["text_id"], "inner"
    )
    return member_counts.selectExpr(
        "doc_id", "count - 1 AS n_copies", "nvl(total, 0) AS n_links"
    )


def _distinct_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Run `build_prefixed_sets` on deduplicated texts, keeping `digest` and minimum `doc_id`."""
    hashed_docs = docs.selectExpr("doc_id", DIGEST, f"{TEXT_BYTES_SQL} AS text")
    deduplicated = first_per_key(hashed_docs, ["digest"], "doc_id NULLS LAST")
    texts = scratch_table(
        deduplicated.withColumn("text_id", F.monotonically_increasing_id()),
        "texts",
        "zstd",
    )
    return scratch_table(build_prefixed_sets(texts, similarity), "shingle-sets")


def _assign_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to buckets, returning `(home, text_id, size, leads)`.

    Any two linked sets share a bucket in which at least one has `leads` set. The flag means that
    the shingle occurs early enough in the set's prefix to allow a link with a set of equal size.
    This always holds for the smaller of two linked sets at their first common shingle.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def meets_threshold_sql(overlap: str, size_sum: str) -> str:
        return f"{overlap} * {numerator + denominator} >= ({size_sum}) * {numerator}"

    postings = (
        sets.filter("shared IS NOT NULL")
        .selectExpr(
            "*",
            "size(shared) AS n_shared",
            "posexplode(prefixes) AS (ordering, prefix)",
        )
        .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        .selectExpr(
            "ordering",
            "shingle",
            "text_id",
            "size",
            "typicality",
            "n_shared - place rest",
        )
        .selectExpr("*", f"{meets_threshold_sql('bigint(rest)', '2 * size')} AS leads")
    )
    token_keys = ["ordering", "shingle"]
    token_stats = (
        postings.groupBy(*token_keys)
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("any(leads) AS is_led"),
            F.expr("max_by(text_id, struct(typicality, text_id)) AS home"),
        )
        .filter("holders > 1 AND is_led")
    )
    bucketed_postings = scratch_table(
        salted_join(postings, token_stats, token_keys, "inner"), "postings"
    )

    sparse_postings = bucketed_postings.filter(f"holders <= {MAX_SPARSE_FREQUENCY}")
    partners = sparse_postings.selectExpr(
        *token_keys, "struct(text_id, size, rest) AS partner"
    )
    candidates = (
        sparse_postings.join(partners, token_keys)
        .filter("text_id < partner.text_id")
        .filter(
            meets_threshold_sql(
                "bigint(least(rest, partner.rest))", "size + partner.size"
            )
        )
        .groupBy(
            "text_id",
            "size",
            F.expr("partner.text_id b"),
            F.expr("partner.size b_size"),
        )
        .agg(
            F.expr("bit_or(shiftleft(1L, ordering)) AS passed"),
            F.expr("min(home) AS home"),
        )
        .filter(f"bit_count(passed) = {similarity.orders}")
        .selectExpr(
            "home",
            "stack(2, text_id, size, b, b_size) AS (text_id, size)",
            "true leads",
        )
    )
    dense_postings = bucketed_postings.filter(
        f"holders > {MAX_SPARSE_FREQUENCY}"
    ).select(candidates.columns)
    buckets = candidates.union(dense_postings).groupBy("home", "text_id", "size")
    return scratch_table(buckets.agg(F.expr("any(leads) AS leads")), "homes")


def _find_components(
    buckets: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components of the similarity graph in two passes.

    The first pass self-joins small buckets whole, several per tile, and large buckets in slices
    that each include the bucket's representative set. The second finds all remaining links by
    comparing the sets outside a bucket's largest component with the rest of that bucket.
    """

    def find_spanning_edges(assignments: DataFrame) -> DataFrame:
        edges = _apply_per_tile(
            assignments, sets, partial(_spanning_links, similarity), "a long, b long"
        )
        return scratch_table(edges, "links")

    bucket_sizes = buckets.groupBy("home").agg(
        F.expr(f"sum({SET_WEIGHT_SQL}) / {TILE_SHINGLES} AS tiles")
    )
    bucket_sizes = scratch_table(bucket_sizes, "home-sizes")
    total_tiles, max_tiles = bucket_sizes.selectExpr(
        "nvl(sum(tiles), 0)", "nvl(max(tiles), 0)"
    ).first()
    sized_buckets = salted_join(buckets, bucket_sizes, ["home"], "inner")
    parts_sql = f"""CASE
        WHEN tiles <= 1 THEN array(pmod(xxhash64(home), {math.ceil(2 * total_tiles) + 1}))
        WHEN text_id = home THEN sequence(0L, ceil(tiles) - 1)
        ELSE array(pmod(xxhash64(text_id), ceil(tiles)))
    END"""
    edges = find_spanning_edges(
        sized_buckets.selectExpr("*", f"explode({parts_sql}) AS part").selectExpr(
            f"struct(if(tiles <= 1, -1, home), part) AS {TILE}",
            "text_id",
            "text_id AS label",
        )
    )
    components = connected_components(edges)
    if max_tiles <= 1:
        return components

    large_buckets = scratch_table(
        _with_component_labels(sized_buckets.filter("tiles > 1"), components), "crowds"
    )
    largest_components = large_buckets.groupBy("home", "label").count().groupBy("home")
    largest_components = largest_components.agg(
        F.expr("max_by(label, struct(count, label)) AS label")
    )
    probes = scratch_table(
        salted_join(large_buckets, largest_components, ["home", "label"], "left_anti"),
        "apart",
    )
    missed_edges = find_spanning_edges(_build_probe_tiles(probes, large_buckets))
    return (
        components
        if missed_edges.isEmpty()
        else connected_components(edges.union(missed_edges))
    )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component `label` of each row's text, defaulting to its `text_id`."""
    labels = components.selectExpr("node AS text_id", "component AS label")
    return salted_join(rows, labels, ["text_id"]).withColumn(
        "label", F.expr("nvl(label, text_id)")
    )


def _build_probe_tiles(probes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build tiles pairing each probe with the sets in its bucket, where either has `leads` set."""
    target_leads_sql = "explode(if(leads, array(true, false), array(true))) AS sought"
    sides = assign_tiles(
        probes.selectExpr("*", target_leads_sql).selectExpr(
            "*", "struct(home, sought AS leads) AS side"
        ),
        buckets.selectExpr("*", "struct(home, leads) AS side"),
        "side",
        probe_id="text_id",
        member_id="text_id",
        size=TILE_SHINGLES,
        weight=SET_WEIGHT_SQL,
    )
    probe_side, member_side = (side.select(TILE, "text_id", "label") for side in sides)
    return probe_side.union(
        member_side.join(probe_side.select(TILE).distinct(), TILE, "left_semi")
    )


def _apply_per_tile(
    assignments: DataFrame,
    sets: DataFrame,
    tile_func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join `assignments(tile, text_id, label)` to `sets` and apply `tile_func` to each tile."""
    # Spark underestimates the size of tables with long arrays, so prevent it from broadcasting.
    shingle_arrays = sets.filter("shared IS NOT NULL").select(
        "text_id", "size", "shared", "prefixes"
    )
    # A large bucket's representative goes to all its tiles, so add a tile hash to salt the join.
    salted_assignments = assignments.distinct().withColumn("spot", F.xxhash64(TILE))
    joined = salted_join(
        salted_assignments, shingle_arrays.hint("merge"), ["text_id"], "inner"
    )
    tiles = joined.repartition(task_count(shingle_arrays), TILE).groupBy(TILE)
    return tiles.applyInArrow(
        lambda tile: tile_func(tile.sort_by("text_id").combine_chunks()), schema
    )


def _verified(similarity: SimilarityConfig, tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Return row indices, intersection and union sizes of linked pairs with different labels."""
    sizes = tile["size"].to_numpy()
    labels = tile["label"].to_numpy()
    is_candidate = labels[:, None] != labels
    for ordering in range(similarity.orders):
        is_candidate &= (
            _intersection_sizes(pc.list_element(tile["prefixes"], ordering)) > 0
        )
    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    a, b = np.nonzero(is_candidate[np.ix_(candidate_rows, candidate_rows)])
    intersection = _intersection_sizes(tile["shared"].take(candidate_rows))[a, b]
    a, b = candidate_rows[a], candidate_rows[b]
    union = sizes[a] + sizes[b] - intersection
    is_link = (
        intersection * similarity.ratio.denominator
        >= union * similarity.ratio.numerator
    )
    return a[is_link], b[is_link], intersection[is_link], union[is_link]


def _find_tile_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    a, b, intersection, union = _verified(similarity, tile)
    ids = tile["text_id"].to_numpy()
    return pa.table(
        {"a": ids[a], "b": ids[b], "intersection": intersection, "union": union}
    )


def _spanning_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Reduce a tile's links to at most one edge per set, preserving connectivity."""
    a, b, _, _ = _verified(similarity, tile)
    roots = np.arange(len(tile))
    ids = tile["text_id"].to_numpy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = ids[roots] != ids
    return pa.table({"a": ids[roots][is_child], "b": ids[is_child]})


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of `sets` as a strictly upper triangular matrix.

    Rare values are counted pair by pair, and frequent values by matrix multiplication.
    """
    sets, num_sets = sets.combine_chunks(), len(sets)
    values = sets.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    set_ids = pc.list_parent_indices(sets).to_numpy()[order]
    frequencies = np.diff(run_starts(values[order]), append=len(values))
    value_ids, positions = group_positions(frequencies)
    is_frequent = frequencies > max(num_sets // 32, 2)

    overlaps = np.zeros((num_sets, num_sets), np.int64)
    pending = np.flatnonzero(~is_frequent[value_ids] & (positions > 0))
    lag = 1
    while len(pending):
        np.add.at(
            overlaps.ravel(), set_ids[pending - lag] * num_sets + set_ids[pending], 1
        )
        lag += 1
        pending = pending[positions[pending] >= lag]
    incidence = np.zeros((is_frequent.sum(), num_sets), bool)
    incidence[
        group_positions(frequencies[is_frequent])[0], set_ids[is_frequent[value_ids]]
    ] = True
    for start in range(0, len(incidence), COLUMNS_PER_BLOCK):
        block = incidence[start : start + COLUMNS_PER_BLOCK].astype(np.float32)
        overlaps += np.triu(block.T @ block, 1).astype(np.int64)
    return overlaps
