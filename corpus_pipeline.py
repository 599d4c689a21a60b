"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes the session, the previous stage's output and the input table directory. Its
result is materialized in shared storage and read back, so losing an executor recomputes at most
part of one stage. See `estatelake.llm` and each operator for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from estatelake.llm.decontamination import drop_contaminated
from estatelake.llm.mixing import assign_cyclic_weights, mix_documents
from estatelake.llm.queries import SHARDS, SOURCE_WEIGHTS, load_training_labels
from estatelake.llm.sharding import shard_documents
from estatelake.llm.simhash import drop_near_duplicates
from estatelake.llm.tables import scan_corpus
from estatelake.llm.toxicity import drop_toxic, fit_toxicity
from estatelake.scaling.scratch import releasing_shuffles, scratch_path, scratch_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit toxicity models on the labelled documents and drop documents classified as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, load_training_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    return drop_contaminated(docs, scan_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count.

    Weight assignment includes the unfiltered sources, so a fully filtered source shifts no others.
    """
    sources = (
        scan_corpus(spark, sf_dir, "documents")
        .select("source")
        .union(docs.select("source"))
    )
    return mix_documents(docs, assign_cyclic_weights(sources, SOURCE_WEIGHTS))


def assign_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, slot_map: str | None = None
) -> DataFrame:
    """Assign each row a shard and a position within it, balancing shards by size in bytes."""
    return shard_documents(docs, slot_map or scratch_path(spark, "slot-map"), SHARDS)


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, slot_map: str | None = None) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`, preserving its columns.

    Runs that share a `slot_map` directory keep shard assignments unless rebalancing is needed.
    """
    docs = scan_corpus(spark, sf_dir, "documents", keep_other_columns=True)
    options = {assign_shards: {"slot_map": slot_map}}
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = scratch_table(
                stage(spark, docs, sf_dir, **options.get(stage, {})), name
            )
    return docs
