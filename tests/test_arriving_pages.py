"""Tests for streaming ingestion of HTML files and fetched pages, including processed-page tracking."""

import pytest
from pyspark.errors import StreamingQueryException

from estatelake.scaling.sizing import core_count, shuffle_partition_count
from estatelake.sources.batches import BATCH_COLUMN
from estatelake.streaming.ingest import (
    LISTING_TASKS_SETTING,
    HtmlFolderStream,
    IngestStream,
)
from tests.support import make_card_html, make_df, at_hour, collect_sorted_tuples
from tests.test_ingest import FIRST_PAGE, SECOND_PAGE, make_ingestion, stop


def drop(inbox, **pages):
    inbox.mkdir(exist_ok=True)
    for name, html in pages.items():
        (inbox / f"{name}_room1.html").write_text(html, encoding="utf-8")


@pytest.mark.parametrize("stopped_at", ["history", "retired"])
def test_html_files_are_ingested_exactly_once_after_failure(
    spark, tmp_path, stopped_at
):
    inbox = tmp_path / "saved pages"
    interrupted = make_ingestion(spark, tmp_path)
    drop(inbox, first=FIRST_PAGE, empty="")
    getattr(interrupted, stopped_at).commit = stop
    with pytest.raises(StreamingQueryException):
        HtmlFolderStream(interrupted).drain(str(inbox))
    assert interrupted.retired.batches() == []

    drop(inbox, second=SECOND_PAGE)
    resumed = make_ingestion(spark, tmp_path)
    HtmlFolderStream(resumed).drain(str(inbox))

    assert collect_sorted_tuples(
        resumed.history.read(), BATCH_COLUMN, "page_key", "card_pos", "url"
    ) == [
        (0, "first_room1.html", 0, "/a/"),
        (0, "first_room1.html", 1, "/a/"),
        (1, "second_room1.html", 1, "/c/"),
    ]
    assert collect_sorted_tuples(resumed.quarantine.read(), "url", "error") == [
        ("/b/", "bad_price")
    ]
    assert collect_sorted_tuples(resumed.retired.read(), BATCH_COLUMN, "page_key") == [
        (0, "first_room1.html"),
        (1, "second_room1.html"),
    ]


def test_ignores_already_processed_hidden_and_non_html_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    for pages in (
        {},
        {"empty": ""},
        {"page": make_card_html("/a/")},
        {"page": make_card_html("/b/")},
    ):
        drop(inbox, **pages)
        for ignored_file in ("notes.txt", ".unfinished_room1.html"):
            (inbox / ignored_file).write_text(make_card_html("/x/"), encoding="utf-8")
        ingestion = make_ingestion(spark, tmp_path)
        HtmlFolderStream(ingestion).drain(str(inbox))
    assert collect_sorted_tuples(ingestion.cards.read(), "url") == [("/a/",)]
    assert collect_sorted_tuples(ingestion.history.read(), "url", "m2") == [("/a/", 54)]


def test_many_small_files_use_bounded_task_count(spark, tmp_path):
    inbox = tmp_path / "inbox"
    ingestion = make_ingestion(spark, tmp_path)
    pages = {
        f"page{n}": make_card_html(f"/{n}/")
        for n in range(64 * shuffle_partition_count(spark))
    }
    drop(inbox, **pages)
    HtmlFolderStream(ingestion).drain(str(inbox))

    assert (
        ingestion.history.read().count()
        == ingestion.retired.read().count()
        == len(pages)
    )
    assert len(ingestion.retired.read().inputFiles()) <= shuffle_partition_count(spark)
    assert int(spark.conf.get(LISTING_TASKS_SETTING)) == core_count(spark)


def test_duplicate_page_is_not_reparsed_after_restart(spark, tmp_path):
    inbox = tmp_path / "inbox"
    input_batches = [
        {"a": [(5, FIRST_PAGE)] * 50, "b [1] 100%": [(3, FIRST_PAGE), (4, None)]},
        {"c": [(1, FIRST_PAGE)]},
        {"d": [(0, FIRST_PAGE), (7, SECOND_PAGE)]},
    ]
    for batch in input_batches:
        for name, fetches in batch.items():
            rows = [(1, "room1", 1, at_hour(hour), html) for hour, html in fetches]
            make_df(spark, "result_pages", rows).coalesce(1).write.parquet(
                str(inbox / name)
            )
        ingestion = make_ingestion(spark, tmp_path)
        ingestion.retired.read = stop
        IngestStream(ingestion, retire_pages=True).drain(str(inbox))

    reopened = make_ingestion(spark, tmp_path)
    parsed_df = reopened.cards.read().select(BATCH_COLUMN, "fetched_at").distinct()
    assert collect_sorted_tuples(
        reopened.retired.read(), BATCH_COLUMN, "fetched_at"
    ) == [(0, at_hour(3)), (2, at_hour(7))]
    assert collect_sorted_tuples(parsed_df) == [(0, at_hour(3)), (2, at_hour(7))]
