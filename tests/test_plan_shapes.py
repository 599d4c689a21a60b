"""Query plans avoid unnecessary reads, shuffles and evaluation."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatelake.functions.extraction import BATCH_BYTES, BATCH_BYTES_SETTING
from estatelake.operators import cards
from estatelake.plans import history, ingestion, registry
from tests.support import get_physical_plan


def extract_plan_filters(plan):
    return " ".join(re.findall(r"Filter .*", plan))


@pytest.mark.parametrize(
    "query",
    [ingestion.explode_cards, registry.registry_index, registry.house_attributes],
    ids=lambda query: query.__name__,
)
def test_pages_are_parsed_once(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("ArrowEvalPython") == 1


def test_arrow_batch_size_is_bounded_for_large_pages(spark, monkeypatch):
    @F.arrow_udf("array<struct<batch_bytes long>>")
    def measure_batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([[{"batch_bytes": pages.nbytes}]] * len(pages))

    monkeypatch.setattr(cards, "records_of", lambda html, *_: measure_batch_bytes(html))
    spark.conf.unset(BATCH_BYTES_SETTING)
    pages_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) || id AS html"
    )
    batch_sizes = [row.batch_bytes for row in cards.explode_cards(pages_df).collect()]
    assert len(batch_sizes) == 300 and max(batch_sizes) < 1.1 * BATCH_BYTES


def test_new_listings_prunes_history_columns_to_url_and_price(spark, data_dir):
    plan = get_physical_plan(ingestion.new_listings(spark, data_dir))
    assert "ReadSchema: struct<price:double,url:string>" in plan


def test_key_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "PushedFilters: [In(row_id" in get_physical_plan(
        history.select_rows(spark, data_dir)
    )
