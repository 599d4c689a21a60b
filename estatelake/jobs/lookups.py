"""Incremental listing enrichment: queue missing lookups, save the results, and refresh the rows.

Queue consumers are responsible for fetching.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.addresses import (
    ADDRESS_FIELDS,
    address_key,
    full_address,
    search_url,
)
from estatelake.operators.features import GEO_FEATURES, Lookups, address_features
from estatelake.operators.matching import (
    best_address_match,
    distinct_addresses,
    search_id,
)
from estatelake.operators.unions import union_batches
from estatelake.scaling.concurrency import run_concurrently
from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import scratch_table
from estatelake.sources.batches import BATCH_COLUMN, BatchTable
from estatelake.sources.files import Folder
from estatelake.sources.history import ROW_KEY, History
from estatelake.sources.keyed import KeyedTable

# Schema of each lookup table; the first column is the key.
LOOKUP_TABLE_SCHEMAS = {
    "places": (
        "address_key string, postcode array<string>, lat double, long double, dist_to_center double"
    ),
    "candidates": "search_id string, home_url string, matched_address string, pos int",
    "buildings": "home_url string, attributes map<string, string>",
}


def save_lookups(lookups: Lookups, path: str) -> None:
    """Upsert `lookups` into the tables under `path`, replacing results for the same request."""
    spark = lookups.places.sparkSession
    tables = _open_lookup_tables(spark, path).items()
    run_concurrently(
        spark, [partial(table.upsert_next, getattr(lookups, n)) for n, table in tables]
    )


def load_lookups(spark: SparkSession, path: str) -> Lookups:
    """Load all lookup results saved under `path`."""
    tables = _open_lookup_tables(spark, path)
    if not any(table.batches() for table in tables.values()):
        raise FileNotFoundError(f"No lookups have been saved at {path}")
    return Lookups(
        **{name: table.read() for name, table in tables.items()}, saved=tables
    )


@contextmanager
def backlog(
    history: History, path: str, job: str
) -> Iterator[tuple[Lookups, DataFrame]]:
    """Yield the lookups saved under `path` and the incomplete rows that need processing.

    These are the rows that were appended, or whose address has new lookup results, since `job`
    last completed this block. A row that never gets a result is therefore matched only once.
    """
    spark = history.earlier.sparkSession
    path_hash = hashlib.md5(Folder(spark, path).qualified().encode()).hexdigest()
    checkpoint_dir = Folder(spark, f"{history.path}/visits/{job}-{path_hash}")
    tables = [history.batches, *_open_lookup_tables(spark, path).values()]
    latest_offsets = [max(table.batches(), default=-1) for table in tables]
    lookups = load_lookups(spark, path)
    df = history.incomplete()
    if checkpoints := [
        list(map(int, name.split("_"))) for name in checkpoint_dir.names()
    ]:
        last_run_id, *offsets = max(checkpoints)
        new_lookups = Lookups(
            *(table.written_after(n) for table, n in zip(tables[1:], offsets))
        )
        affected = _filter_affected_rows(
            df.filter(f"{BATCH_COLUMN} <= {last_run_id}"), new_lookups, lookups
        )
        df = affected.unionByName(df.filter(f"{BATCH_COLUMN} > {last_run_id}"))
    yield lookups, df
    checkpoint_dir.mark("_".join(map(str, latest_offsets)))


def find_missing_lookups(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the distinct `(queue, request)` pairs needed by `listings` but missing in `lookups`.

    The `geocode` queue holds address keys, `search` registry search URLs, and `page` building
    URLs. A building page can only be requested once its search results are available.
    """
    addresses = distinct_addresses(listings)
    matches = best_address_match(addresses, lookups.candidates, lookups.search_prefix)
    requests = _requests(
        geocode=addresses.select(address_key()),
        search=addresses.select(search_url(lookups.search_prefix)),
        page=matches.filter(f"score >= {lookups.min_score}D").select("home_url"),
    )
    return _filter_unresolved_requests(requests.distinct(), lookups)


class LookupQueues:
    """A deduplicated log of all requests queued for the lookups saved under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._log = BatchTable(spark, f"{path}/queues", "queue string, request string")

    def add_missing(self, history: History) -> None:
        """Enqueue the requests that `find_missing_lookups` returns for the appended rows."""
        with backlog(history, self._path, "queue") as (lookups, df):
            missing = find_missing_lookups(
                scratch_table(df.select(*ADDRESS_FIELDS), "rows"), lookups
            )
            self._log.append_if_any(
                missing.join(self.read(), missing.columns, "left_anti")
            )

    def read(self) -> DataFrame:
        """Return all `(queue, request)` pairs, including resolved ones."""
        return self._log.read().drop(BATCH_COLUMN)

    def pending(self, lookups: Lookups) -> DataFrame:
        """Return the queued requests that have no result in `lookups`."""
        return _filter_unresolved_requests(self.read(), lookups)


def refresh_listings(history: History, path: str) -> int:
    """Fill null features of appended rows from the lookups under `path`; return the update count.

    Existing feature values are never overwritten, and nothing is committed if no rows change.
    """
    features = [*GEO_FEATURES, "advanced_home_info"]
    has_new_features = " OR ".join(
        f"had.{name} IS NULL AND {name} IS NOT NULL" for name in features
    )
    with backlog(history, path, "refresh") as (lookups, df):
        incomplete = df.select(
            *ROW_KEY, *ADDRESS_FIELDS, F.struct(*features).alias("had")
        )
        updates = scratch_table(
            address_features(scratch_table(incomplete, "incomplete"), lookups)
            .filter(has_new_features)
            .selectExpr(
                *ROW_KEY,
                *(f"coalesce(had.{name}, {name}) AS {name}" for name in features),
            ),
            "refreshed",
        )
        if update_count := updates.count():
            history.late_features.upsert_next(updates)
    return update_count


def _filter_affected_rows(
    df: DataFrame, new_lookups: Lookups, lookups: Lookups
) -> DataFrame:
    """Keep rows whose geocode result, search result or any candidate building is in `new_lookups`."""
    addresses = distinct_addresses(df).select(
        full_address().alias("_address"),
        address_key().alias("address_key"),
        search_id(search_url(lookups.search_prefix)).alias("search_id"),
    )
    updated_candidates = lookups.candidates.join(
        new_lookups.buildings, "home_url", "left_semi"
    )
    search_ids = new_lookups.candidates.select("search_id").union(
        updated_candidates.select("search_id")
    )
    affected_addresses = union_batches(
        addresses.join(new_lookups.places, "address_key", "left_semi"),
        addresses.join(search_ids, "search_id", "left_semi"),
    )
    with_join_key = df.withColumn("_address", full_address())
    affected_addresses = scratch_table(
        affected_addresses.select("_address"), "answered"
    )
    return salted_join(
        with_join_key, affected_addresses, ["_address"], "left_semi"
    ).drop("_address")


def _open_lookup_tables(spark: SparkSession, path: str) -> dict[str, KeyedTable]:
    return {
        name: KeyedTable(spark, f"{path}/{name}", schema, schema.split()[:1])
        for name, schema in LOOKUP_TABLE_SCHEMAS.items()
    }


def _requests(**queues: DataFrame) -> DataFrame:
    labeled_dfs = (df.select(F.lit(name), "*") for name, df in queues.items())
    return union_batches(*(df.toDF("queue", "request") for df in labeled_dfs))


def _filter_unresolved_requests(requests: DataFrame, lookups: Lookups) -> DataFrame:
    resolved = _requests(
        geocode=lookups.places.select("address_key"),
        search=lookups.candidates.select("search_id"),
        page=lookups.buildings.select("home_url"),
    )
    join_key = F.when(F.expr("queue = 'search'"), search_id("request")).otherwise(
        F.col("request")
    )
    return (
        requests.withColumn("key", join_key)
        .join(resolved.toDF("queue", "key"), ["queue", "key"], "left_anti")
        .drop("key")
    )
