"""SimHash near-duplicate detection: group texts by the Hamming distance between fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.llm.documents import (
    DOC_ID_SQL,
    DOC_KEY,
    KEY_COLUMNS,
    TEXT_BYTES_SQL,
    TEXT_KEY_SQL,
    join_results,
    split_by_keys,
)
from estatelake.llm.hamming_join import hamming_links
from estatelake.scaling.components import connected_components
from estatelake.scaling.joins import salted_join
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.sizing import repartition_for_parallelism
from estatelake.scaling.small_tables import materialize_if_nonempty

HASH_SEED = 42
SHINGLES_PER_BATCH = 50_000


def simhash(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the `text` column as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(compute_fingerprints, "long")(F.expr(TEXT_BYTES_SQL))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked, including the fingerprint of
    texts with no words. `component_id` is the minimum id in the connected component, or null if
    all its ids are null. Duplicate rows are preserved, other columns are ignored, and empty input
    yields no rows.
    """
    grouped_df = _with_group_representative(docs, shingle_words, max_distance)
    return grouped_df.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`.

    Exactly one row is kept, even if that id is duplicated. Only keys with rows to drop are joined,
    and only texts that may match those keys are shuffled.
    """
    duplicate_keys = scratch_table(
        _with_group_representative(docs, shingle_words, max_distance)
        .groupBy(
            *DOC_KEY,
            F.expr("doc = first.doc AND text_key = first.text_key AS is_first"),
        )
        .count()
        .filter("count > 1 OR NOT is_first"),
        "duplicates",
    )
    candidates_df, unmatched_df = split_by_keys(docs, duplicate_keys)
    unique_df = unmatched_df.union(
        join_results(candidates_df, duplicate_keys, "left_anti")
    )
    if (
        representative_keys := materialize_if_nonempty(
            duplicate_keys.filter("is_first")
        )
    ) is None:
        return unique_df
    exact_duplicates_df = join_results(candidates_df, representative_keys, "left_semi")
    return unique_df.union(
        first_per_key(exact_duplicates_df, [DOC_ID_SQL, TEXT_KEY_SQL], "doc_id")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's representative in `first`.

    Fingerprints are deduplicated before the Hamming join, so duplicates do not add to its cost.
    """
    keyed_df = repartition_for_parallelism(docs.select("doc_id", "text")).selectExpr(
        "*", *KEY_COLUMNS
    )
    hashed_df = scratch_table(
        keyed_df.select(
            "doc_id", *DOC_KEY, simhash(shingle_words).alias("fingerprint")
        ),
        "simhashes",
    )
    fingerprints_df = scratch_table(
        hashed_df.groupBy("fingerprint").agg(
            F.expr("min(struct(doc, text_key, doc_id)) AS first")
        ),
        "fingerprints",
    )
    components_df = connected_components(hamming_links(fingerprints_df, max_distance))
    labelled_df = scratch_table(
        fingerprints_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        ),
        "components",
    )
    representatives_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    groups_df = salted_join(
        labelled_df.drop("first"), representatives_df, ["component"], "inner"
    )
    return salted_join(hashed_df, groups_df.drop("component"), ["fingerprint"], "inner")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), signed=True
    )
