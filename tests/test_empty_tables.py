"""Test that every query succeeds and returns no rows when the input tables are empty."""

import pyarrow.parquet as pq
import pytest

from estatelake.plans.catalog import named_queries
from estatelake.sources.schemas import INPUT_TABLES
from tests.support import make_arrow_table


@pytest.fixture(scope="module")
def empty_data_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty-tables")
    for name in INPUT_TABLES:
        pq.write_table(make_arrow_table(name, []), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "query", named_queries().values(), ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_input(spark, empty_data_dir, query):
    assert query(spark, empty_data_dir).collect() == []
