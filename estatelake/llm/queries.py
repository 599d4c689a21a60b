"""Queries that run each corpus operator on a directory of tables and return comparable columns."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.chats import format_chats
from estatelake.llm.decontamination import find_contamination
from estatelake.llm.jaccard_join import find_similar_groups
from estatelake.llm.mixing import assign_cyclic_weights, plan_mix
from estatelake.llm.periodic_runs import collapse_runs
from estatelake.llm.prefix_orders import SimilarityConfig
from estatelake.llm.repeats import remove_repeats
from estatelake.llm.secret_scan import SECRET_RULES, scan_secrets
from estatelake.llm.sharding import shard_documents
from estatelake.llm.simhash import find_near_duplicate_groups
from estatelake.llm.tables import scan_corpus
from estatelake.llm.token_alignment import (
    align_tokens,
    groups_digest,
    link_counts,
    score_links,
)
from estatelake.llm.toxicity import fit_toxicity, score_toxicity
from estatelake.llm.warc import (
    UNLIMITED_RECORD_BYTES,
    read_archives,
    resolve_revisits,
    write_archives,
)
from estatelake.scaling.scratch import scratch_path, scratch_table

SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the 20% held out for evaluation."""
    return scan_corpus(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT}")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 byte-balanced shards, with its position as `slot`."""
    docs = scan_corpus(spark, data_dir, "documents")
    docs = docs.withColumn("text_crc32", F.expr("crc32(coalesce(text, ''))"))
    return shard_documents(docs, scratch_path(spark, "slot-map"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    path = scratch_path(spark, "archives")
    write_archives(scan_corpus(spark, data_dir, "pages"), path)
    index = read_archives(spark, path, UNLIMITED_RECORD_BYTES).drop(
        "payload", "http_head", "headers"
    )
    return resolve_revisits(scratch_table(index, "archive-index")).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings seen in earlier documents."""
    return remove_repeats(scan_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "coalesce(bigint(octet_length(text)), 0) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(scan_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix 1.5x the corpus size, capped at 2 epochs."""
    docs = scan_corpus(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with answer spans, dropping snapshots of longer ones."""
    return format_chats(scan_corpus(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    docs, benchmark = (
        scan_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained without the holdout labels."""
    docs = scan_corpus(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, load_training_labels(spark, data_dir))
    ).selectExpr(
        "doc_id", f"{IS_HOLDOUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans per document, treating sources as owners and documents as repositories.

    `base_sha256` covers the rules that are always reported and uses the full match span, so an
    assignment starts at its keyword. `spans` also includes live secrets found by the other rules.
    """
    base_rule_names = [rule.name for rule in SECRET_RULES if rule.is_certain]
    is_base = f"f.kind IN ({', '.join(map(repr, base_rule_names))})"
    rank = f"array_position(array({', '.join(repr(rule.name) for rule in SECRET_RULES)}), f.kind)"
    span = f"struct(if({is_base}, f.match_start, f.start) AS start, {rank} AS rank, f AS finding)"

    def format_spans(findings: str) -> str:
        sorted_spans = f"sort_array(transform({findings}, f -> {span}))"
        formatted_span = "concat_ws(':', s.finding.kind, s.start, s.finding.end)"
        return f"concat_ws(',', transform({sorted_spans}, s -> {formatted_span}))"

    def count_findings(field: str, value: str) -> str:
        return (
            f"bigint(size(filter(findings, f -> f.{field} = '{value}'))) AS n_{value}"
        )

    base_findings = f"filter(findings, f -> {is_base})"
    return scan_secrets(scan_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(count_findings("kind", name) for name in base_rule_names),
        f"sha2({format_spans(base_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency.

    `tokenizer_dir` contains `TOKENIZER_FILES`; it defaults to the TOKENIZER_DIR environment variable.
    """
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = scan_corpus(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(
        docs, *(os.path.join(base_dir, name) for name in TOKENIZER_FILES)
    )
    aligned = scratch_table(aligned.drop("text"), "alignments", "zstd")
    with_digest = aligned.withColumn("groups_sha256", groups_digest())
    return score_links(with_digest, link_counts(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's longest periodic run, with digests of its runs and collapsed text."""
    longest_run = (
        "array_min(transform(runs, r -> struct(-r.length AS rank, r.start, r.period)))"
    )
    run_lines = (
        r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    )
    normalized_text = r"trim(regexp_replace(collapsed, r'[\t-\r ]{2,}|[\t-\r]', ' '))"
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .selectExpr("*", f"{longest_run} AS longest")
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.start",
            "-longest.rank AS length",
            "longest.period",
            "1000 * -longest.rank DIV longest.period AS exponent_milli",
            f"sha2(concat_ws('', {run_lines}), 256) AS runs_sha256",
            f"sha2({normalized_text}, 256) AS collapsed_sha256",
        )
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its group, using word 3-gram Jaccard similarity >= 0.9."""
    docs = scan_corpus(spark, data_dir, "documents")
    return find_similar_groups(docs, SimilarityConfig(shingle_words=3, threshold=0.9))
