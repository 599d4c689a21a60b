"""Tests for the command-line interface."""

import pytest

from estatelake import cli
from estatelake.jobs.pricing import ModelStore
from estatelake.sources.batches import BatchTable, scan_replaced_table
from estatelake.sources.tables import INGESTED_SETTING
from tests import brute_force
from tests.support import (
    make_card,
    make_card_html,
    make_df,
    table_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    yield lambda *args: cli.main([*map(str, args), "--data", data_dir])
    spark.conf.unset(INGESTED_SETTING)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 70 and all(line.endswith(".") for line in lines)


def test_html_files_are_featurized_once_and_included_in_reports_and_models(
    spark, run, data_dir, tmp_path, capsys
):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "page_room2.html").write_text(
        make_card_html(), encoding="utf-8"
    )
    run("land", "--html-folder", tmp_path / "saved", "--path", tmp_path / "pages")
    for _ in range(2):
        run("featurize", "--pages", tmp_path / "pages", "--path", tmp_path / "listings")
    assert capsys.readouterr().out == "Appended 1 listings\nAppended 0 listings\n"

    ingested_args = ("--ingested", tmp_path / "listings")
    run("query", "price_rollup", *ingested_args, "--output", tmp_path / "report")
    run("price-model", "update", *ingested_args, "--path", tmp_path / "model")
    reported_count = (
        spark.read.parquet(f"{tmp_path}/report").filter("depth = 0").first().listings
    )
    train_count = ModelStore(spark, f"{tmp_path}/model").load(1).train_rows
    holdout_count = scan_replaced_table(spark, f"{tmp_path}/model/predictions").count()
    assert (
        reported_count
        == train_count + holdout_count
        == len(brute_force.get_latest_flats(data_dir)) + 1
    )

    run("prepare-lookups", "--path", tmp_path / "lookups")
    path_args = ("--path", tmp_path / "listings", "--lookups", tmp_path / "lookups")
    run("queue-lookups", *path_args)
    run("refresh", *path_args)
    stdout = capsys.readouterr().out
    assert "|search|https://" in stdout and stdout.endswith("Refreshed 0 listings\n")


def test_search_board_returns_top_k_stored_listings_per_request(spark, run, tmp_path):
    run("store-board", "--ready-made", "--cells", "--path", tmp_path)
    run("ingest-board", "--path", tmp_path)
    run(
        "search-board",
        "парк",
        "школа",
        "-k",
        2,
        "--path",
        tmp_path,
        "--output",
        tmp_path / "out",
    )
    results_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_tuples(results_df, "request_id", "place") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_streamed_html_files_can_be_queried_with_features(
    spark, run, data_dir, tmp_path
):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "page_room2.html").write_text(
        make_card_html(), encoding="utf-8"
    )
    path_args = ("--path", tmp_path / "listings")
    run(
        "stream",
        "html",
        "--inbox",
        tmp_path / "saved",
        *path_args,
        "--backfill",
        "--drain",
    )
    statement = (
        "SELECT count(*) AS n, max_by(m2, page_key) AS m2 FROM featurized_history"
    )
    run("sql", statement, *path_args, "--output", tmp_path / "out")
    expected_count = len(table_rows(data_dir, "listing_history")) + 1
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        (expected_count, 54)
    ]


def test_stream_drain_processes_available_input(spark, run, tmp_path):
    BatchTable(spark, tmp_path / "inbox").append(
        make_df(spark, "raw_cards", [make_card(), make_card()])
    )
    run(
        "stream", "spells", "--inbox", tmp_path / "inbox", "--path", tmp_path, "--drain"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/spells"), "sightings"
    ) == [(2,)]


def test_backfill_uses_prepared_lookups(spark, run, data_dir, tmp_path):
    run("prepare-lookups", "--path", tmp_path / "lookups")
    run("backfill", "--lookups", tmp_path / "lookups", "--path", tmp_path / "features")
    features_df = scan_replaced_table(spark, tmp_path / "features")

    assert features_df.count() == len(table_rows(data_dir, "listing_history"))
    assert dict(features_df.dtypes)["advanced_home_info"] == "map<string,string>"


@pytest.mark.parametrize(
    ("command", "pattern"),
    [
        ("export-registry", "*.csv"),
        ("registry-details", "lake_batch=0/*.parquet"),
        ("catalogue", "flats/lake_batch=0/*.parquet"),
    ],
)
def test_table_commands_write_to_output_path(run, tmp_path, command, pattern):
    run(command, "--path", tmp_path)
    assert list(tmp_path.glob(pattern))
