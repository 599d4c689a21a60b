"""Test the predefined queries and the corpus pipeline on the sample tables."""

import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from estatelake.llm import queries, queries_sql
from estatelake.llm.sharding import load_slot_map
from estatelake.llm.tables import CORPUS_SCHEMAS, scan_corpus
from estatelake.scaling.scratch import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
)
from tests.llm.test_simhash import (
    brute_force_fingerprint,
    find_pairs_within_distance,
    find_connected_components,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    group_by_key,
    collect_dicts,
    table_rows,
    collect_sorted_tuples,
)

QUERIES = [
    queries.document_shards,
    queries.archived_pages,
    queries.removed_repeats,
    queries.simhash_groups,
    queries.source_mix,
    queries.formatted_chats,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.tokenizer_agreement,
    queries.jaccard_groups,
]


@pytest.fixture(scope="module")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def run_reference_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["archived_pages", "benchmark_overlap"],
)
def test_queries_match_reference_sql(spark, corpus_dir, query, statement):
    assert_same_rows(
        collect_dicts(query(spark, corpus_dir)),
        run_reference_sql(statement, corpus_dir),
    )


def test_scan_corpus_casts_types_and_allows_extra_columns(spark, tmp_path):
    tables = {
        "documents": (
            "doc_id int, text string, n_hit string",
            [(1, "a b c", "x"), (2, "d", "y")],
        ),
        "labels": ("doc_id bigint, quality bigint, toxic boolean", [(1, 0, True)]),
        "benchmark": ("item_id string, text string", [("quiz/7", "B, c")]),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), tmp_path / f"{name}.parquet")
    data_dir = str(tmp_path)

    docs_df = scan_corpus(spark, data_dir, "documents", keep_other_columns=True)
    assert docs_df.dtypes[0] == ("doc_id", "bigint")
    assert collect_sorted_tuples(docs_df, "source", "n_hit") == [
        (None, "x"),
        (None, "y"),
    ]
    assert collect_sorted_tuples(scan_corpus(spark, data_dir, "labels")) == [(1, 0, 1)]
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, data_dir), "n_hit"
    ) == [(0,), (2,)]


def test_scan_corpus_raises_on_missing_required_column(spark, tmp_path):
    items = make_arrow_table("item_id bigint, question string", [(1, "b c")])
    pq.write_table(items, tmp_path / "benchmark.parquet")
    with pytest.raises(ValueError, match="benchmark has no column text"):
        scan_corpus(spark, str(tmp_path), "benchmark")


@pytest.fixture(scope="module")
def small_dirs(spark, tmp_path_factory):
    """Return corpus directories keyed by table row count (0 or 2), with all non-ID columns null."""
    data_dirs = {}
    for row_count in (0, 2):
        data_dirs[row_count] = str(tmp_path_factory.mktemp("corpus"))
        for name, schema in CORPUS_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, zip(range(row_count))),
                f"{data_dirs[row_count]}/{name}.parquet",
            )
    return data_dirs


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_handle_empty_tables_and_null_columns(spark, small_dirs, query):
    # The two conversations each have a single null turn, so they are duplicates.
    expected = [0, 1 if query is queries.formatted_chats else 2]
    assert [
        len(query(spark, data_dir).collect()) for data_dir in small_dirs.values()
    ] == expected


def test_toxicity_predictions_are_accurate_on_held_out_data(spark, large_data_dir):
    scores_df = queries.toxicity_scores(spark, large_data_dir).filter("held_out")
    labelled_df = scores_df.join(scan_corpus(spark, large_data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_tuples(labelled_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    docs_df = scan_corpus(spark, corpus_dir, "documents")
    results = [table_rows(corpus_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(collect_dicts(docs_df))
    input_ids, non_toxic_ids, deduped_ids, clean_ids, mixed_ids, sharded_ids = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )
    assert all(rows[0].keys() == results[0][0].keys() for rows in results[:-1])

    labels = {row["doc_id"]: row["toxic"] for row in table_rows(corpus_dir, "labels")}
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id in input_ids - non_toxic_ids
    )
    assert dropped_by_label[1] > 0.7 * sum(labels.values()) and dropped_by_label[
        0
    ] <= 0.02 * len(labels)

    fingerprints = {
        row["doc_id"]: brute_force_fingerprint(row["text"]) for row in results[1]
    }
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    )
    assert set(deduped_ids) == set(
        map(
            min,
            group_by_key(
                fingerprints, lambda doc_id: components[fingerprints[doc_id]]
            ).values(),
        )
    )

    overlap = run_reference_sql(queries_sql.BENCHMARK_OVERLAP, corpus_dir)
    assert set(clean_ids) == set(deduped_ids) - {
        row["doc_id"] for row in overlap if row["contaminated"]
    }
    assert (
        set(mixed_ids) <= set(clean_ids)
        and set(mixed_ids.values()) == {1, 2}
        and sharded_ids == mixed_ids
    )


def test_all_stages_handle_edge_cases_and_preserve_extra_columns(spark, corpus_dir):
    docs_df = input_df = documents(spark, EDGE_CASE_DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = scratch_table(stage(spark, docs_df, corpus_dir), name)
        if name == "decontamination":
            clean_ids = [
                doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
            ]
    assert clean_ids == [-3, 9001, 9004, 9005, 9006, 9007, 9007, 9008]
    assert {doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")} == set(
        clean_ids
    ) - {9001}
    assert_other_columns_preserved(docs_df, "size", "shard", "position", "virtual_slot")


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    result_df = corpus_pipeline.run(
        spark, str(tmp_path), slot_map=f"{tmp_path}/slot-map"
    )
    assert len(load_slot_map(spark, f"{tmp_path}/slot-map")) == 4096
    assert result_df.count() == 0 and {"text", "shard", "position"} <= set(
        result_df.columns
    )
