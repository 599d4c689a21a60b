"""Tests for appending board cards with the embeddings that buyer searches reuse."""

import numpy as np
import pytest
from estatelake.plans import ingestion
from estatelake.plans.search_sql import TEXT_VECTORS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    collect_dicts,
    table_rows,
)

PARSED_FIELDS = ("url", "price", "title", "text", "adress", "metro_dist", "metro")


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def appended(data_dir):
    seen_versions = {
        (row["url"], row["price"]) for row in table_rows(data_dir, "board_listings")
    }
    cards = table_rows(data_dir, "board_cards")
    rows = []
    for card in sorted(cards, key=lambda card: (card["fetched_at"], card["card_id"])):
        parsed = brute_force.parse_board_card(card["html"])
        row = {name: parsed[name] for name in PARSED_FIELDS}
        if (
            None not in (version := (row["url"], row["price"]))
            and version not in seen_versions
        ):
            seen_versions.add(version)
            rooms = row["title"].split(",")[0]
            rows.append(
                dict(
                    row,
                    row_id=card["card_id"],
                    datetime=card["fetched_at"],
                    rooms=rooms,
                )
            )
    embedding_rows = run_duckdb_sql(TEXT_VECTORS, data_dir, board_listings=rows)
    vectors = {row["row_id"]: row["vector"] for row in embedding_rows}
    return [
        {"vector": vectors[row["row_id"]], "card_id": row.pop("row_id"), **row}
        for row in rows
    ]


def test_appends_earliest_card_for_each_new_version(spark, data_dir, appended):
    assert_same_rows(
        collect_dicts(ingestion.ingest_board_cards(spark, data_dir)), appended
    )
