"""Run the listing jobs and queries from the command line."""

import argparse
import ast
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs import features, featurized, ingest, pricing, registry
from estatelake.jobs.board import BoardStore
from estatelake.jobs.catalogue import FlatCatalogue
from estatelake.jobs.current_listings import CurrentListings
from estatelake.jobs.lookups import (
    LookupQueues,
    load_lookups,
    refresh_listings,
    save_lookups,
)
from estatelake.models.word_pieces import Pieces
from estatelake.models.word_vectors import Training
from estatelake.operators.cards import clean_cards
from estatelake.operators.features import Lookups
from estatelake.operators.search import create_requests_table
from estatelake.plans.catalog import named_queries
from estatelake.plans.inputs import load_base_history, load_full_history, lookups
from estatelake.session import build_session
from estatelake.sources.history import History
from estatelake.sources.pages import land_raw_pages, open_page_store, scan_raw_pages
from estatelake.sources.tables import INGESTED_SETTING, scan_table, scan_tables
from estatelake.streaming.cards import (
    HourlyActivity,
    ListingSpells,
    PriceTracker,
    RequestAlerts,
)
from estatelake.streaming.ingest import HtmlFolderStream, IngestStream
from estatelake.streaming.job import POLL_SECONDS, StreamJob

CARD_STREAMS = {
    "prices": PriceTracker,
    "activity": HourlyActivity,
    "spells": ListingSpells,
}
MODEL_JOBS = {
    "update": pricing.update_price_model,
    "retrain": pricing.retrain_price_model,
    "tune": pricing.tune_price_model,
    "backtest": pricing.backtest_price_model,
}
COMMON_OPTIONS = {
    "master": {"help": "the Spark master, unless spark-submit gives it"},
    "data": {"default": ".", "help": "the folder of input tables"},
    "path": {"required": True, "help": "where the job keeps its tables"},
    "lookups": {"help": "saved answers to use, not the raw tables"},
    "ingested": {"help": "an ingestion's path, whose listings then count as history"},
    "backfill": {
        "action": "store_true",
        "help": "store the earlier history's features too, once",
    },
    "output": {"help": "a new folder to write the result to as Parquet"},
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write all of them."""
    function = named_queries()[args.name]
    parameters = inspect.signature(function).parameters
    options = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise SystemExit(f"{args.name} has no parameter {name}")
        options[name] = (
            text if parameters[name].annotation is str else ast.literal_eval(text)
        )
    _write_or_show(function(spark, args.data, **options), args)


def land(spark: SparkSession, args: Namespace) -> None:
    """Add downloaded pages to the page store."""
    if args.html_folder:
        downloads = scan_raw_pages(spark, args.html_folder)
    else:
        downloads = scan_table(spark, args.data, "result_pages")
    land_raw_pages(downloads, args.path, args.segment)


def prepare_lookups(spark: SparkSession, args: Namespace) -> None:
    """Add the geocoder's and the registry's answers to those that --lookups reads."""
    save_lookups(lookups(spark, args.data), args.path)


def queue_lookups(spark: SparkSession, args: Namespace) -> None:
    """Queue the lookups that ingested listings lack, and list all that are still unanswered."""
    queues = LookupQueues(spark, args.lookups)
    saved = load_lookups(spark, args.lookups)
    queues.add_missing(History(spark, args.path))
    _write_or_show(queues.pending(saved), args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Fill in the place and building features whose answers have been saved since ingestion."""
    count = refresh_listings(History(spark, args.path), args.lookups)
    print(f"Refreshed {count} listings")


def featurize(spark: SparkSession, args: Namespace) -> None:
    """Append the new listings of all waiting pages to history."""
    earlier = load_base_history(spark, args.data)
    ingestion = ingest.Ingestion(spark, args.path, _lookups(spark, args), earlier)
    run = (
        featurized.store_featurized_history
        if args.backfill
        else ingest.featurize_new_listings
    )
    print(
        f"Appended {run(open_page_store(spark, args.pages), ingestion).count()} listings"
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a reading SQL statement on the table featurized_history of an ingestion."""
    statement = args.statement
    only_new = args.ingested_only
    _write_or_show(
        featurized.query_featurized_history(spark, args.path, statement, only_new), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Follow a folder of arriving pages or cards."""
    job = _create_stream_job(spark, args)
    if args.drain:
        job.drain(args.inbox, args.max_files)
    else:
        job.watch(args.inbox, args.poll_seconds, args.max_files).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the whole history with all features."""
    history = scan_table(spark, args.data, "listing_history")
    features.backfill_history_features(history, _lookups(spark, args), args.path)


def merge_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Merge the daily snapshots into the table of current listings."""
    table = CurrentListings(spark, args.path)
    if args.with_history:
        table.merge_history(scan_table(spark, args.data, "listing_history"))
    table.merge_daily_snapshots(
        clean_cards(scan_table(spark, args.data, "raw_cards")), args.date
    )


def catalogue(spark: SparkSession, args: Namespace) -> None:
    """Store one record per real flat, and the flat of each advert on either site."""
    stored = FlatCatalogue(spark, args.path)
    stored.build(*scan_tables(spark, args.data, "listing_history", "board_listings"))
    _write_or_show(stored.flats(), args)


def export_registry(spark: SparkSession, args: Namespace) -> None:
    """Append the registry's list of buildings to a CSV export."""
    registry.export_registry_index(
        scan_table(spark, args.data, "registry_pages"), args.path
    )


def registry_details(spark: SparkSession, args: Namespace) -> None:
    """Store the attributes of every listed building."""
    pages = scan_tables(spark, args.data, "registry_pages", "house_pages")
    registry.build_registry_details(*pages, args.path)


def price_model(spark: SparkSession, args: Namespace) -> None:
    """Update, retrain, tune or backtest the price model, or score adverts with the served one."""
    inputs = (
        scan_table(spark, args.data, "listing_history"),
        _lookups(spark, args),
        args.path,
    )
    if args.action == "score":
        listings = clean_cards(scan_table(spark, args.data, "raw_cards"))
        pricing.score_new_listings(listings, *inputs).show(truncate=60)
    else:
        MODEL_JOBS[args.action](*inputs).show(truncate=60)


def store_board(spark: SparkSession, args: Namespace) -> None:
    """Learn word vectors from the board's listings, and store both for searching."""
    ready_made = (
        scan_table(spark, args.data, "word_vectors") if args.ready_made else None
    )
    listings = scan_table(spark, args.data, "board_listings")
    training = Training(passes=args.passes, pieces=Pieces() if args.pieces else None)
    BoardStore(spark, args.path).create(listings, ready_made, training, args.cells)


def ingest_board(spark: SparkSession, args: Namespace) -> None:
    """Add the board's new or repriced cards to its stored listings."""
    BoardStore(spark, args.path).ingest(scan_table(spark, args.data, "board_cards"))


def search_board(spark: SparkSession, args: Namespace) -> None:
    """Answer free-text wishes from the board's stored listings."""
    wishes = create_requests_table(spark, args.wish)
    _write_or_show(
        BoardStore(spark, args.path)
        .search(wishes, args.k)
        .orderBy("request_id", "place"),
        args,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the command that it names."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in named_queries().items():
            print(f"{name:32}{function.__doc__.splitlines()[0]}")
    else:
        spark = build_session(args.master)
        if getattr(args, "ingested", None):
            spark.conf.set(INGESTED_SETTING, args.ingested)
        args.run(spark, args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _lookups(spark: SparkSession, args: Namespace) -> Lookups:
    return (
        load_lookups(spark, args.lookups) if args.lookups else lookups(spark, args.data)
    )


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job in CARD_STREAMS:
        return CARD_STREAMS[args.job](spark, args.path)
    if args.job == "alerts":
        requests = scan_table(spark, args.data, "buyer_requests")
        return RequestAlerts(
            spark, args.path, requests, load_full_history(spark, args.data)
        )
    if args.lookups:
        answers = partial(load_lookups, spark, args.lookups)
    else:
        answers = lookups(spark, args.data).stored()
    ingestion = ingest.Ingestion(
        spark, args.path, answers, load_base_history(spark, args.data)
    )
    if args.backfill:
        ingestion.backfill()
    if args.job == "html":
        return HtmlFolderStream(ingestion)
    return IngestStream(ingestion, args.retire_pages)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="estatelake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(run: Callable, *options: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in ("master", "data", *options):
            command.add_argument(f"--{option}", **COMMON_OPTIONS[option])
        return command

    command = add(query, "ingested", "output")
    command.add_argument("name", choices=named_queries(), metavar="NAME")
    command.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )

    command = add(land, "path")
    command.add_argument("--segment", help="land only this segment")
    command.add_argument(
        "--html-folder", help="read saved HTML files, not the download log"
    )

    command = add(featurize, "path", "lookups", "backfill")
    command.add_argument("--pages", required=True, help="the page store")

    command = add(sql, "path", "output")
    command.add_argument("statement")
    command.add_argument(
        "--ingested-only", action="store_true", help="leave out the earlier rows"
    )

    command = add(stream, "path", "lookups", "ingested", "backfill")
    command.add_argument("job", choices=["ingest", "html", "alerts", *CARD_STREAMS])
    command.add_argument(
        "--inbox", required=True, help="the folder that files arrive in"
    )
    command.add_argument(
        "--drain", action="store_true", help="stop after what has arrived"
    )
    command.add_argument("--poll-seconds", type=int, default=POLL_SECONDS)
    command.add_argument(
        "--max-files", type=int, help="the most files to read in one batch"
    )
    command.add_argument(
        "--retire-pages", action="store_true", help="record pages as done"
    )

    command = add(merge_snapshots, "path", "ingested")
    command.add_argument(
        "--with-history", action="store_true", help="merge the history in first"
    )
    command.add_argument(
        "--date",
        action="append",
        type=date.fromisoformat,
        help="merge only these snapshots",
    )

    command = add(price_model, "path", "lookups", "ingested")
    command.add_argument("action", choices=[*MODEL_JOBS, "score"])

    for command in (add(queue_lookups, "path", "output"), add(refresh, "path")):
        command.add_argument(
            "--lookups", required=True, help="the saved answers and their queues"
        )

    command = add(store_board, "path")
    vectors = command.add_mutually_exclusive_group()
    vectors.add_argument(
        "--ready-made", action="store_true", help="use the table word_vectors"
    )
    vectors.add_argument(
        "--pieces", action="store_true", help="learn pieces, for unseen words"
    )
    command.add_argument(
        "--cells", action="store_true", help="let searches skip most listings"
    )
    command.add_argument("--passes", type=int, default=Training.passes)

    command = add(search_board, "path", "output")
    command.add_argument("wish", nargs="+")
    command.add_argument(
        "-k", type=int, default=10, help="how many listings to find per wish"
    )

    add(catalogue, "path", "ingested", "output")
    add(backfill, "path", "lookups", "ingested")
    for run in (prepare_lookups, ingest_board, export_registry, registry_details):
        add(run, "path")
    return parser
