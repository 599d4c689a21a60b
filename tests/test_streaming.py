"""Tests for card streaming jobs with late data, restarts and batch replays."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from estatelake.plans import streams_sql
from estatelake.sources.batches import BatchTable
from estatelake.sources.keyed import KeyedTable
from estatelake.streaming.cards import (
    HourlyActivity,
    ListingSpells,
    PriceTracker,
    RequestAlerts,
)
from tests.support import (
    assert_same_rows,
    make_card,
    run_duckdb_sql,
    make_df,
    at_hour,
    collect_dicts,
    collect_sorted_tuples,
)

HISTORY = [{"url": "/a/", "price": 5.0}]
REQUESTS = [{"request_id": 1}, {"request_id": 2, "okrug": "Округ", "max_price": 4.0}]
# The last batch arrives days late, updates the first hour, and merges the two sessions of /a/.
MICRO_BATCHES = [
    [
        make_card(card_id=1, url="/a/", price="5"),
        make_card(card_id=2, url="/a/", price="нет"),
    ],
    [
        make_card(card_id=3, url="/a/", price="4", seen_at=at_hour(72)),
        make_card(card_id=4, url="/b/", price="9", seen_at=at_hour(72)),
    ],
    [
        make_card(card_id=5, url="/a/", price="4", seen_at=at_hour(36)),
        make_card(card_id=0, url="/a/", price="3"),
        make_card(card_id=6, url="/b/", price="9", seen_at=at_hour(0.5)),
    ],
]


def request_alerts(spark, path):
    requests_df = make_df(spark, "buyer_requests", REQUESTS)
    return RequestAlerts(
        spark, path, requests_df, make_df(spark, "listing_history", HISTORY)
    )


def append_card_batch(spark, input_dir, cards):
    BatchTable(spark, input_dir).append(make_df(spark, "raw_cards", cards).coalesce(1))


@pytest.mark.parametrize(
    ("new_job", "statement"),
    [
        pytest.param(PriceTracker, streams_sql.TRACKED_PRICES, id="prices"),
        pytest.param(HourlyActivity, streams_sql.HOURLY_ACTIVITY, id="activity"),
        pytest.param(ListingSpells, streams_sql.LISTING_SPELLS, id="spells"),
        pytest.param(request_alerts, streams_sql.REQUEST_ALERTS, id="alerts"),
    ],
)
def test_failure_after_write_preserves_exactly_once_output(
    spark, tmp_path, monkeypatch, new_job, statement
):
    monkeypatch.setattr(KeyedTable, "rewrite_every", 2)
    input_dir = f"{tmp_path}/inbox"
    job_dir = f"{tmp_path}/job"
    failing_job = new_job(spark, job_dir)
    original_store = failing_job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    failing_job.store = store_then_fail
    append_card_batch(spark, input_dir, MICRO_BATCHES[0])
    append_card_batch(spark, input_dir, MICRO_BATCHES[1])
    with pytest.raises(StreamingQueryException):
        failing_job.drain(input_dir, max_files=1)
    append_card_batch(spark, input_dir, MICRO_BATCHES[2])
    for late_file in (tmp_path / "inbox" / "lake_batch=2").iterdir():
        os.utime(late_file, (at_hour(0).timestamp(),) * 2)
    resumed_job = new_job(spark, job_dir)
    resumed_job.drain(input_dir)

    cards = [card for batch in MICRO_BATCHES for card in batch]
    tables = {
        "raw_cards": cards,
        "listing_history": HISTORY,
        "buyer_requests": REQUESTS,
    }
    assert resumed_job.stored_batches() == [0, 1, 2]
    assert_same_rows(
        collect_dicts(resumed_job.read()), run_duckdb_sql(statement, **tables)
    )


def test_running_stream_updates_output_after_each_batch(spark, tmp_path):
    job = PriceTracker(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    query = job.watch(input_dir, poll_seconds=0)
    try:
        for cards, expected in zip(
            MICRO_BATCHES, ([("/a/", 5)], [("/a/", 4), ("/b/", 9)])
        ):
            append_card_batch(spark, input_dir, cards)
            # The first call may return on a poll that began before the batch was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_tuples(job.read(), "url", "last_price") == expected
    finally:
        query.stop()


def test_job_raises_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = ListingSpells(spark, str(tmp_path))
    job.store(job.prepare(make_df(spark, "raw_cards", MICRO_BATCHES[0])), 0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.drain(f"{tmp_path}/inbox")
