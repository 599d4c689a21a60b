"""Fuzzy matching of listing addresses against the full registry, without using its search.

Each address is first scored against every building that shares one of its infrequent name words.
The best score is a lower bound for matching on frequent words, whose buildings are split into
blocks. Addresses on a street have few distinct shapes (the text with every digit replaced by 0),
and shapes give an upper bound on text similarity. Shapes are therefore compared first, to prune
blocks that cannot reach an address's lower bound. An address with only frequent words takes its
lower bound from the buildings that share the most q-grams with it. The result is the same as an
all-pairs comparison.
"""

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from estatelake.functions.addresses import address_key, extract_name_words
from estatelake.functions.similarity import (
    find_best_matches,
    ratio_upper_bounds,
    similarity,
)
from estatelake.operators.unions import union_batches
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import top_per_key
from estatelake.scaling.scratch import checkpoint, scratch_table
from estatelake.scaling.small_tables import materialize_if_nonempty
from estatelake.scaling.tiles import assign_tiles, gather_tiles

MATCH_TILE_SIZE = 1_000
QGRAM_LENGTH = 3
# Limits on the buildings indexed per q-gram and the candidates initially scored per address.
MAX_POSTINGS_PER_QGRAM = 8
INITIAL_CANDIDATE_COUNT = 3
ADDRESS_KEYS = ["street", "house"]
SHAPE_KEYS = ["word", "shape", "words"]
TILE_MATCH_TYPE = pa.struct(
    {
        "counted": pa.int64(),
        "home_url": pa.string(),
        "address": pa.string(),
        "score": pa.float64(),
    }
)
BLOCK_BOUND_TYPE = pa.struct({"block": pa.string(), "bound": pa.float64()})
TILE_SCREENING_TYPE = pa.struct(
    {"counted": pa.int64(), "promising": pa.list_(BLOCK_BOUND_TYPE)}
)


def match_registry_offline(
    listings: DataFrame, registry: DataFrame, tile_size: int = MATCH_TILE_SIZE
) -> DataFrame:
    """Find the most similar registry building for each distinct `(street, house)`.

    `candidates` counts the buildings that share a name word with the street; `home_url`,
    `matched_address` and `score` describe the best match. A word is frequent if it occurs in more
    than `tile_size` registry addresses. Both sides are compared in tiles of that size, and each
    tile returns one row per address rather than one per pair.
    """
    addresses = checkpoint(
        listings.selectExpr(
            *(f"coalesce({name}, '') AS {name}" for name in ADDRESS_KEYS)
        )
        .distinct()
        .withColumns({"text": address_key(), "words": extract_name_words("street")})
    )
    buildings = checkpoint(
        registry.selectExpr("home_url", "address AS text")
        .dropna()
        .groupBy("text")
        .agg(
            F.expr("min(home_url) AS home_url"),
            F.expr("count(DISTINCT home_url) AS buildings"),
        )
        .withColumn("words", extract_name_words("text"))
    )
    by_word = (
        df.selectExpr("*", "explode(words) AS word") for df in (addresses, buildings)
    )
    best_match = (
        "min(struct(-score, home_url, address)) FILTER (WHERE score IS NOT NULL)"
    )
    return (
        union_batches(_search(*by_word, tile_size), addresses.select(*ADDRESS_KEYS))
        .groupBy(*ADDRESS_KEYS)
        .agg(
            F.expr("coalesce(sum(counted), 0) AS candidates"),
            F.expr(f"({best_match}).home_url AS home_url"),
            F.expr(f"({best_match}).address AS matched_address"),
            F.expr("max(score) AS score"),
        )
    )


def _search(addresses: DataFrame, buildings: DataFrame, tile_size: int) -> DataFrame:
    """Return partial candidate counts and best matches, possibly several rows per address.

    Both inputs must be exploded to one row per word.
    """
    block_count = F.expr(f"ceil(count(*) / {tile_size}) AS blocks")
    frequent_words = materialize_if_nonempty(
        buildings.groupBy("word").agg(block_count).where("blocks > 1")
    )
    if frequent_words is None:
        return _score_candidates(addresses, buildings, "word", tile_size)

    addresses, buildings = (
        scratch_table(salted_join(df, frequent_words, ["word"]), "words").selectExpr(
            "*", "translate(text, '123456789', '000000000') AS shape"
        )
        for df in (addresses, buildings)
    )
    infrequent_dfs = (df.where("blocks IS NULL") for df in (addresses, buildings))
    matches = scratch_table(
        _score_candidates(*infrequent_dfs, "word", tile_size), "matches"
    )
    frequent_dfs = (df.where("blocks > 1") for df in (addresses, buildings))
    return union_batches(
        matches, _match_frequent_words(*frequent_dfs, matches, tile_size)
    )


def _match_frequent_words(
    addresses: DataFrame,
    buildings: DataFrame,
    initial_matches: DataFrame,
    tile_size: int,
) -> DataFrame:
    """Count all candidates for frequent words and score those that could beat `initial_matches`."""
    lower_bounds = initial_matches.groupBy(*ADDRESS_KEYS).agg(
        F.expr("max(score) AS floor"),
        F.expr("sort_array(collect_set(word)) AS searched"),
    )
    addresses = scratch_table(
        addresses.join(lower_bounds, ADDRESS_KEYS, "left"), "floors"
    )
    fallback_bounds = _score_lower_bounds(addresses.where("floor IS NULL"), buildings)
    addresses = scratch_table(
        addresses.join(fallback_bounds, ADDRESS_KEYS, "left")
        .withColumn("floor", F.expr("coalesce(floor, guess, 0)"))
        .drop("guess"),
        "floors",
    )
    buildings = buildings.withColumn(
        "block", F.expr("concat(word, pmod(xxhash64(shape), blocks))")
    )
    screened = scratch_table(
        _screen_candidate_blocks(addresses, buildings, tile_size), "screened"
    )

    counts = screened.groupBy(*SHAPE_KEYS).agg(F.expr("sum(counted) AS counted"))
    candidate_blocks = screened.selectExpr(*SHAPE_KEYS, "inline(promising)")
    probes = salted_join(addresses, candidate_blocks, SHAPE_KEYS, "inner").where(
        "bound >= floor"
    )
    return union_batches(
        salted_join(addresses, counts, SHAPE_KEYS, "inner").select(
            *ADDRESS_KEYS, "counted"
        ),
        _score_candidates(
            scratch_table(probes, "visits"), buildings, "block", tile_size
        ).drop("counted"),
    )


def _score_lower_bounds(addresses: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute a lower bound (`guess`) on each address's best score from its top q-gram candidates.

    An inverted index holds the shortest building addresses per word and q-gram, and q-grams are
    weighted by inverse frequency. Any candidate's score is a valid lower bound, so poor candidates
    only affect runtime.
    """
    starts = f"sequence(1, length(text) + 2 - {QGRAM_LENGTH})"
    qgrams = f"transform({starts}, start -> substr(text || '$', start, {QGRAM_LENGTH}))"
    qgram = f"explode(array_distinct({qgrams})) AS gram"
    keys = ["word", "gram"]
    candidates = salted_join(
        buildings, addresses.select("word").distinct(), ["word"], "left_semi"
    )
    postings = candidates.selectExpr("word", qgram, "text AS candidate")
    index = top_per_key(
        postings, keys, "length(candidate), candidate", MAX_POSTINGS_PER_QGRAM
    ).join(postings.groupBy(*keys).agg(F.expr("count(*) AS holders")), keys)
    overlaps = (
        salted_join(
            addresses.selectExpr(*ADDRESS_KEYS, "text", "word", qgram),
            index,
            keys,
            "inner",
        )
        .groupBy(*ADDRESS_KEYS, "text", "candidate")
        .agg(F.expr("sum(1 / holders) AS grams"))
    )
    top_candidates = top_per_key(
        overlaps, ADDRESS_KEYS, "grams DESC, candidate", INITIAL_CANDIDATE_COUNT
    )
    scored = top_candidates.withColumn("score", similarity("candidate", "text"))
    return scored.groupBy(*ADDRESS_KEYS).agg(F.expr("max(score) AS guess"))


def _score_candidates(
    addresses: DataFrame, buildings: DataFrame, join_key: str, tile_size: int
) -> DataFrame:
    """Return a `TILE_MATCH_TYPE` result per address and tile of buildings sharing `join_key`."""
    tiles = assign_tiles(
        addresses.select(
            join_key, F.struct(*ADDRESS_KEYS, "text", "word", "words").alias("probe")
        ),
        buildings.select(
            join_key, F.struct("home_url", "text", "words", "buildings").alias("member")
        ),
        join_key,
        probe_id="probe",
        member_id="member",
        size=tile_size,
    )
    return _map_tile_probes(gather_tiles(*tiles), _match_tile, TILE_MATCH_TYPE).drop(
        "text", "words"
    )


def _screen_candidate_blocks(
    addresses: DataFrame, buildings: DataFrame, tile_size: int
) -> DataFrame:
    """Screen each address shape against the building shapes that share its word.

    Returns `SHAPE_KEYS` and the `TILE_SCREENING_TYPE` fields for each probe and tile.
    """
    probes = addresses.groupBy(*SHAPE_KEYS, "searched").agg(
        F.expr("min(floor) AS floor")
    )
    members = buildings.groupBy(*SHAPE_KEYS, "block").agg(
        F.expr("sum(buildings) AS buildings")
    )
    tiles = assign_tiles(
        scratch_table(probes.selectExpr("word", "struct(*) AS probe"), "shapes"),
        scratch_table(members.selectExpr("word", "struct(*) AS member"), "shapes"),
        "word",
        probe_id="probe",
        member_id="member.block",
        size=tile_size,
    )
    screened = _map_tile_probes(gather_tiles(*tiles), _screen_tile, TILE_SCREENING_TYPE)
    return screened.select(*SHAPE_KEYS, "counted", "promising")


def _map_tile_probes(
    tiles: DataFrame, func: Callable, result_type: pa.StructType
) -> DataFrame:
    """Apply `func(probes, members)` to each tile and return each probe's fields with its result."""

    def map_batch(probes: pa.Array, members: pa.Array) -> pa.Array:
        results = [func(a.as_py(), b.as_py()) for a, b in zip(probes, members)]
        return pa.array(results, pa.list_(result_type))

    results_col = F.arrow_udf(map_batch, from_arrow_type(pa.list_(result_type)))(
        "probes", "members"
    )
    return (
        tiles.withColumn("answers", results_col)
        .selectExpr("inline(arrays_zip(probes, answers))")
        .select("probes.*", "answers.*")
    )


def _match_tile(addresses: list[dict], buildings: list[dict]) -> list[tuple]:
    """Return each address's candidate count, best matching building and score in this tile."""
    matches = find_best_matches(
        [row["text"] for row in buildings], [row["text"] for row in addresses]
    )
    return [
        (count, buildings[index]["home_url"], buildings[index]["text"], score)
        for count, (index, score) in zip(_counts(addresses, buildings), matches)
    ]


def _screen_tile(addresses: list[dict], buildings: list[dict]) -> list[tuple]:
    """Return each address shape's candidate count and the blocks that can reach its lower bound."""
    indices_by_word = defaultdict(list)
    for index, building in enumerate(buildings):
        for word in building["words"]:
            indices_by_word[word].append(index)

    def select_blocks(address: dict, bounds: np.ndarray) -> list[tuple]:
        for word in address["searched"] or ():
            bounds[indices_by_word[word]] = -np.inf
        candidate_indices = np.flatnonzero(bounds >= address["floor"])
        sorted_indices = candidate_indices[np.argsort(bounds[candidate_indices])]
        return list(
            {
                buildings[index]["block"]: bounds[index] for index in sorted_indices
            }.items()
        )

    bounds = ratio_upper_bounds(
        [row["shape"] for row in buildings], [row["shape"] for row in addresses]
    )
    return list(
        zip(_counts(addresses, buildings), map(select_blocks, addresses, bounds))
    )


def _counts(addresses: list[dict], buildings: list[dict]) -> list[int]:
    """Count the candidate buildings for each address in this tile.

    To avoid double counting, a pair counts only if the tile's word is its smallest shared word.
    """

    def get_preceding_words(row: dict) -> frozenset[str]:
        return frozenset(word for word in row["words"] if word < addresses[0]["word"])

    building_counts = Counter()
    address_word_sets = list(map(get_preceding_words, addresses))
    for building in buildings:
        building_counts[get_preceding_words(building)] += building["buildings"]
    counts = {
        words: sum(
            count
            for other_words, count in building_counts.items()
            if words.isdisjoint(other_words)
        )
        for words in set(address_word_sets)
    }
    return [counts[words] for words in address_word_sets]
