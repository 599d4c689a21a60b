"""The main ingestion job: parse landed pages and append featurized rows to the listing history.

Each step commits one batch under the run ID and is skipped if that batch already exists.
The next run therefore resumes an interrupted one without repeating its completed steps.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.dates import utc_date
from estatelake.operators.cards import (
    parse_card_fields,
    parse_card_locations,
    validate_cards,
    explode_cards,
)
from estatelake.operators.features import Lookups, featurize_listings
from estatelake.operators.unions import union_batches
from estatelake.operators.versions import VERSION
from estatelake.scaling.concurrency import run_concurrently
from estatelake.scaling.joins import salted_join
from estatelake.scaling.ordered import OrderedGroups
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import cached, checkpoint
from estatelake.sources.batches import BATCH_COLUMN, BatchTable
from estatelake.sources.files import Folder
from estatelake.sources.history import History
from estatelake.sources.key_sets import KeySet, keys_of
from estatelake.sources.schemas import CARD_FIELDS

VALIDATED_CARDS_SCHEMA = (
    f"page_key string, segment string, fetched_at timestamp, card_pos int, {CARD_FIELDS},"
    " error string"
)
RETIRED_PAGES_SCHEMA = "page_key string, segment string, fetched_at timestamp"


class Ingestion:
    """Manages the ingestion tables under `path`, each with one batch per run.

    `cards` holds all parsed cards, `quarantine` the rejected ones, `versions` the new (url, price)
    pairs, `history` the featurized new listings, and `retired` the processed pages that are safe
    to delete from the source. Versions in `base_history` count as already seen; only the first
    run reads it. If `lookups` is a callable, each run calls it to get the latest lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookups: Lookups | Callable[[], Lookups],
        base_history: DataFrame | None = None,
    ):
        self.spark, self.path = spark, path
        self._lookups = lookups if callable(lookups) else lambda: lookups
        self.whole_history = History(spark, path, base_history)
        self.cards = BatchTable(spark, f"{path}/cards", VALIDATED_CARDS_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", VALIDATED_CARDS_SCHEMA
        )
        self.versions = BatchTable(
            spark, f"{path}/versions", "url string, price double"
        )
        self.history = self.whole_history.batches
        self.retired = BatchTable(spark, f"{path}/retired", RETIRED_PAGES_SCHEMA)
        self._known = KeySet(spark, f"{path}/known")

    def begin_run(self, proposed_id: int) -> int:
        """Mark a run as started and return its ID: an unfinished run's, or else `proposed_id`."""
        markers = Folder(self.spark, f"{self.path}/started")
        started_ids = set(map(int, markers.names()))
        if not started_ids.issuperset(self.cards.batches()):
            raise RuntimeError(
                f"{self.path} belongs to a stream, which numbers its runs itself"
            )
        last_completed = max(self.retired.batches(), default=-1)
        run_id = min(
            (n for n in started_ids if n > last_completed), default=proposed_id
        )
        markers.mark(str(run_id))
        return run_id

    def backfill(self) -> None:
        """Materialize the featurized base history for SQL queries, unless it already exists."""
        history = self.whole_history
        if not history.backfill.batches():
            history.store_backfill(featurize_listings(history.earlier, self._lookups()))

    def store_listings(self, run_id: int, pages: DataFrame) -> None:
        """Parse `pages`, quarantine invalid cards, and append the new listings."""
        parsed = validate_cards(explode_cards(pages))
        run_concurrently(
            self.spark, [lambda: self.cards.commit(run_id, parsed), self._update_known]
        )
        cards = self.cards.read_batch(run_id)
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.commit(
                    run_id, cards.filter("error IS NOT NULL")
                ),
                lambda: self._append_new(run_id, cards.filter("error IS NULL")),
            ],
        )

    def retire_consumed_pages(self, run_id: int, pages: DataFrame) -> None:
        """Mark `pages` as processed. Raises if the run's listings are not committed yet."""
        if run_id not in self.history.batches():
            raise RuntimeError(f"Run {run_id} has not appended its listings yet")
        self.retired.commit(run_id, pages.drop("html"))

    def first_appearances(self) -> DataFrame:
        """Return the first row of each ingested version that is not in the base history."""
        first_rows = first_per_key(self.history.read(), VERSION, "row_id")
        return first_rows.join(self.versions.read(), VERSION, "left_semi")

    def run_report(self) -> DataFrame:
        """Return read, rejected and appended counts and the history size per completed run."""
        metric_inputs = [
            self.retired.read().select(
                BATCH_COLUMN, utc_date("fetched_at").alias("fetch_date")
            ),
            self.cards.read().select(BATCH_COLUMN, "card_pos", "error"),
            self.versions.read().selectExpr(BATCH_COLUMN, "true AS is_new"),
            self.history.read().selectExpr(BATCH_COLUMN, "true AS is_appended"),
        ]
        run_metrics = (
            union_batches(*metric_inputs)
            .groupBy(BATCH_COLUMN)
            .agg(
                F.expr("max(fetch_date) AS run_date"),
                F.expr("count(fetch_date) AS pages"),
                F.expr("count(card_pos) AS cards"),
                F.expr("count(error) AS rejected"),
                F.expr("count(is_new) AS new_versions"),
                F.expr("count(is_appended) AS appended"),
            )
            .filter("pages > 0")
        )
        totals = OrderedGroups.of(
            checkpoint(run_metrics), [], [BATCH_COLUMN]
        ).with_running_sum("added", "appended")
        return totals.to_frame().selectExpr(
            f"* EXCEPT ({BATCH_COLUMN}, added)",
            f"{self.whole_history.earlier.count()}L + added AS history_rows",
        )

    def _update_known(self) -> None:
        self._known.start_with(keys_of(self.whole_history.earlier, VERSION))
        self._known.follow("versions", self.versions, VERSION)

    def _append_new(self, run_id: int, valid_cards: DataFrame) -> None:
        if run_id in self.history.batches():
            return
        listings = parse_card_locations(
            parse_card_fields(valid_cards, seen_at="fetched_at")
        )
        self.versions.commit(run_id, self._known.missing(listings, VERSION))

        changed_urls = self.versions.read_batch(run_id).select("url").distinct()
        changed_listings = salted_join(listings, changed_urls, ["url"], "left_semi")
        with cached(
            changed_listings.drop("segment", "fetched_at", "error")
        ) as new_listings:
            featurized = featurize_listings(new_listings, self._lookups())
            self.whole_history.append(run_id, featurized.drop("home_url"))


def featurize_new_listings(
    pages: BatchTable, ingestion: Ingestion, up_to: int | None = None
) -> DataFrame:
    """Ingest the unprocessed page batches in a single run and return the appended rows.

    The run ID is the latest page batch ID it covers, at most `up_to`, and is recorded before any
    data is read. Pages that land later are deferred to the next run, even across a restart.
    """
    last_completed = max(ingestion.retired.batches(), default=-1)
    pending = [
        n
        for n in pages.batches()
        if n > last_completed and (up_to is None or n <= up_to)
    ]
    if not pending:
        return ingestion.history.read([]).drop(BATCH_COLUMN)

    run_id = ingestion.begin_run(pending[-1])
    run_pages = pages.read(
        [n for n in pages.batches() if last_completed < n <= run_id]
    ).drop(BATCH_COLUMN)
    ingestion.store_listings(run_id, run_pages)
    ingestion.retire_consumed_pages(run_id, run_pages)
    return ingestion.history.read_batch(run_id)


def ingest_each_landing(pages: BatchTable, ingestion: Ingestion) -> None:
    """Catch up with one run per page batch, so each run sees the rows appended by earlier runs."""
    for batch_id in pages.batches():
        featurize_new_listings(pages, ingestion, up_to=batch_id)
