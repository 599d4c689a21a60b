import pytest

from estatelake.llm.documents import KEY_COLUMNS, join_results, split_by_keys
from estatelake.scaling.scratch import scratch_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.mark.parametrize("cell_bits, most_suspects", [(21, 210), (1, 2_100)])
def test_split_by_keys_separates_candidates_from_unmatched_rows(
    spark, monkeypatch, without_broadcast, cell_bits, most_suspects
):
    monkeypatch.setattr("estatelake.llm.hash_filter.MAX_CELL_BITS", cell_bits)
    rows = [*((n, f"text {n % 50}") for n in range(2_000)), *EDGE_CASE_DOCUMENTS]
    docs_df = scratch_table(documents(spark, rows), "documents")
    keys_df = docs_df.filter(
        "doc_id IS NULL OR doc_id % 10 = 1 OR doc_id = 9006"
    ).selectExpr(*KEY_COLUMNS)
    candidates_df, unmatched_df = split_by_keys(docs_df, keys_df)

    assert collect_sorted_tuples(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_tuples(docs_df)
    assert join_results(unmatched_df, keys_df, "left_semi").isEmpty()
    assert (
        candidates_df.count() <= most_suspects
        and "Exchange" not in get_physical_plan(unmatched_df)
    )
    assert split_by_keys(docs_df, keys_df.limit(0))[0].isEmpty()
