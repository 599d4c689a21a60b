"""Near-duplicate detection for listing descriptions.

Exact duplicates are found by fingerprint. The remaining texts are bucketed with MinHash LSH
(Broder, 1997). A bucket's earliest text is its leader and the rest are followers. Followers are
compared with the leader first, which resolves a large near-duplicate cluster in linear time. Only
unmatched followers are then compared with the rest of their buckets, after prefix filtering and in
bounded tiles that return one row per text.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.evaluation import evaluate_once
from estatelake.functions.similarity import jaccard_matrix
from estatelake.functions.text import tokenize
from estatelake.functions.vectors import from_matrix
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import checkpoint, scratch_table
from estatelake.scaling.sizing import repartition_for_parallelism, task_count
from estatelake.scaling.tiles import TILE, assign_tiles, gather_tiles

SHINGLE_TOKENS = 3
HASHES_PER_BAND = 8
# The probability that a pair exactly at the threshold shares a band; it rises with similarity.
WORST_CASE_RECALL = 0.98
BUCKET_TILE_SIZE = 2_000
# Texts with more shingles than this count as multiple rows when sizing tiles.
TYPICAL_SHINGLE_COUNT = 250


def near_duplicate_descriptions(
    listings: DataFrame, threshold: float = 0.8, tile_size: int = BUCKET_TILE_SIZE
) -> DataFrame:
    """Return `(row_id, earlier_row_id, similarity)` for near duplicates of an earlier `text`.

    `similarity` is the exact Jaccard index of the texts' three-token shingles and is at least
    `threshold`. Exact duplicates are always found; near duplicates with high probability.
    """
    texts = scratch_table(_shingle_texts(listings), "shingles")
    distinct_texts = first_per_key(texts, ["fingerprint"], "row_id")
    followers = checkpoint(_assign_lsh_buckets(distinct_texts, threshold))
    shingles = texts.select("row_id", "shingles")
    leader_matches = checkpoint(_match_bucket_leaders(followers, shingles, threshold))
    follower_matches = _match_bucket_followers(
        followers, leader_matches, shingles, threshold, tile_size
    )
    return (
        _find_exact_duplicates(texts)
        .unionByName(leader_matches)
        .unionByName(follower_matches)
    )


def _shingle_texts(listings: DataFrame) -> DataFrame:
    """Convert each text to sorted, hashed `shingles` and compute their 128-bit `fingerprint`."""
    tokens = ", ".join(f"words[i + {offset}]" for offset in range(SHINGLE_TOKENS))
    hashes = f"transform(sequence(0, size(words) - {SHINGLE_TOKENS}), i -> xxhash64({tokens}))"
    return (
        repartition_for_parallelism(listings)
        .select("row_id", evaluate_once(tokenize("text")).alias("words"))
        .filter(f"size(words) >= {SHINGLE_TOKENS}")
        .selectExpr("row_id", f"sort_array(array_distinct({hashes})) AS shingles")
        .selectExpr(
            "*", "struct(xxhash64(shingles), xxhash64(1, shingles)) AS fingerprint"
        )
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    duplicate_groups = (
        texts.groupBy("fingerprint")
        .agg(F.expr("min(row_id) AS earlier_row_id"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    return (
        salted_join(texts.drop("shingles"), duplicate_groups, ["fingerprint"], "inner")
        .filter("earlier_row_id < row_id")
        .selectExpr("row_id", "earlier_row_id", "1D AS similarity")
    )


def _assign_lsh_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Return one row per follower and LSH `bucket`, with the bucket's earliest row as `leader`."""
    banded = checkpoint(
        texts.select("row_id", _band_buckets("shingles", threshold).alias("bands"))
    )
    entries = banded.selectExpr("row_id", "explode(bands) AS bucket")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.expr("min(row_id) AS leader"), F.expr("count(*) AS bucket_size"))
        .filter("bucket_size > 1")
    )
    return salted_join(entries, shared_buckets, ["bucket"], "inner").filter(
        "leader < row_id"
    )


def _band_buckets(shingles_col: str, threshold: float) -> Column:
    """Hash each band of a text's MinHash signature, deriving the band count from `threshold`."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    # Use narrower bands at lower thresholds to limit the number of bands.
    band_size = max(1, min(HASHES_PER_BAND, int(math.log(0.1, threshold))))
    num_bands = math.ceil(
        math.log(1 - WORST_CASE_RECALL) / math.log1p(-(threshold**band_size))
    )
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, band_size), dtype=np.uint64
        )
        | 1
    )

    def hash_bands(shingles: pa.Array) -> pa.Array:
        hashes = shingles.flatten().to_numpy().view(np.uint64)
        starts = shingles.offsets.to_numpy()[:-1] - shingles.offsets[0].as_py()
        keys = np.zeros((num_bands, len(shingles)), np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key += np.minimum.reduceat(hashes * multiplier, starts) * multiplier
        return from_matrix(keys.T.view(np.int64))

    return F.arrow_udf(hash_bands, "array<bigint>")(shingles_col)


def _match_bucket_leaders(
    followers: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Match each follower to its most similar bucket leader, if that meets `threshold`."""
    pairs = (
        followers.selectExpr("row_id", "leader AS earlier_row_id")
        .repartition(task_count(shingles), "row_id")
        .distinct()
        .join(shingles, "row_id")
    )
    leaders = shingles.selectExpr(
        "row_id AS earlier_row_id", "shingles AS earlier_shingles"
    )
    union_size = "size(shingles) + size(earlier_shingles) - shared"
    return (
        salted_join(pairs, leaders, ["earlier_row_id"], "inner")
        .selectExpr("*", "size(array_intersect(shingles, earlier_shingles)) AS shared")
        .selectExpr(
            "row_id", "earlier_row_id", f"shared / ({union_size}) AS similarity"
        )
        .transform(_select_best_matches, threshold)
    )


def _match_bucket_followers(
    followers: DataFrame,
    matched: DataFrame,
    shingles: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Match followers not already in `matched` against earlier followers in their buckets."""
    sides = assign_tiles(
        *_prefix_filter_candidates(followers, matched, shingles, threshold),
        "bucket",
        probe_id="row_id",
        member_id="row_id",
        size=tile_size,
        weight=f"ceil(size / {TYPICAL_SHINGLE_COUNT})",
    )
    probes, members = (
        side.join(shingles, "row_id").selectExpr(
            TILE, f"struct(row_id, shingles) AS {name}"
        )
        for side, name in zip(sides, ("probe", "member"))
    )

    @F.arrow_udf("array<struct<row_id long, earlier_row_id long, similarity double>>")
    def search_tiles(probe_batch: pa.Array, member_batch: pa.Array) -> pa.Array:
        results = [
            _search_tile(a.values, b.values) for a, b in zip(probe_batch, member_batch)
        ]
        offsets = pa.array(np.cumsum([0, *map(len, results)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(results))

    pairs = gather_tiles(probes, members).select(
        F.inline_outer(search_tiles("probes", "members"))
    )
    return _select_best_matches(pairs, threshold)


def _prefix_filter_candidates(
    followers: DataFrame, matched: DataFrame, shingles: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched followers and their prefix-filtered candidates, keyed by `bucket`.

    With shingles sorted by ascending frequency, two similar texts must share one that is in both
    the shorter text's indexing prefix and the other's longer probing prefix (Xiao et al., 2008).
    Texts with no such shingle are dropped, and a pair is skipped if neither text has one in its
    indexing prefix. Texts that share only a common template therefore need no comparisons.
    """
    candidates = followers.filter("bucket_size > 2").select("row_id", "bucket")
    postings = shingles.join(candidates, "row_id", "left_semi").selectExpr(
        "row_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    postings = scratch_table(postings, "held-shingles")
    min_overlap = 2 * threshold / (1 + threshold)
    shingle_rank = "row_number() OVER (PARTITION BY row_id ORDER BY count, shingle) - 1"
    prefixes = scratch_table(
        salted_join(postings, postings.groupBy("shingle").count(), ["shingle"], "inner")
        .selectExpr("*", f"1 - ({shingle_rank}) / size + 1e-9 AS share_left")
        .filter(f"share_left >= {threshold}D AND count > 1")
        .selectExpr(
            "row_id", "size", "shingle", f"share_left >= {min_overlap}D AS leads"
        ),
        "rare-shingles",
    )
    shingle_flags = prefixes.groupBy("shingle").agg(
        F.expr("count(*) > 1 AND bool_or(leads) AS links")
    )
    overlapping_texts = (
        salted_join(prefixes, shingle_flags.filter("links"), ["shingle"], "left_semi")
        .groupBy("row_id", "size")
        .agg(F.expr("bool_or(leads) AS leads"))
    )
    members = checkpoint(candidates.join(overlapping_texts, "row_id"))
    probes = members.join(matched, "row_id", "left_anti").withColumn(
        "leads", F.expr("explode(if(leads, array(true, false), array(true)))")
    )
    columns = "row_id", "size", "struct(bucket, leads) AS bucket"
    return probes.selectExpr(*columns), members.selectExpr(*columns)


def _search_tile(probes: pa.StructArray, members: pa.StructArray) -> pa.StructArray:
    """Find each probe's most similar earlier member; the similarity is 0 if there is none."""
    probe_ids, member_ids = (
        side.field("row_id").to_numpy() for side in (probes, members)
    )
    probe_shingles = probes.field("shingles")
    member_shingles = members.field("shingles")
    similarity = jaccard_matrix(probe_shingles, member_shingles) * (
        member_ids < probe_ids[:, None]
    )
    return pa.StructArray.from_arrays(
        [probe_ids, member_ids[similarity.argmax(axis=1)], similarity.max(axis=1)],
        ["row_id", "earlier_row_id", "similarity"],
    )


def _select_best_matches(pairs: DataFrame, threshold: float) -> DataFrame:
    best_matches = first_per_key(pairs, ["row_id"], "similarity DESC, earlier_row_id")
    return best_matches.filter(f"similarity >= {threshold}D")
