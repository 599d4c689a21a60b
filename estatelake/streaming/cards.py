"""Streaming tables built from raw cards. Results do not depend on micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.cards import clean_price
from estatelake.functions.dates import utc_hour
from estatelake.operators.cards import validate_cards, clean_cards
from estatelake.operators.features import title_features
from estatelake.operators.search import match_requests
from estatelake.operators.versions import VERSION
from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import cached
from estatelake.sources.batches import BATCH_COLUMN, BatchTable
from estatelake.sources.key_sets import KeySet, keys_of
from estatelake.sources.keyed import KeyedTable
from estatelake.streaming.job import StreamJob

URL = ["url"]
PRICES_SCHEMA = (
    "url string, first_price double, last_price double, lowest_price double,"
    " last_seen timestamp, sightings bigint"
)
HOURLY_KEY = ["hour_start", "segment"]
HOURLY_URLS_SCHEMA = (
    "hour_start timestamp, segment string, url string, cards bigint, price_total double"
)
HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, segment string, cards bigint, rejected bigint, urls bigint,"
    " mean_price double"
)
SESSIONS_SCHEMA = (
    "url string, first_seen timestamp, last_seen timestamp, sightings bigint"
)
ALERT_KEY = ["request_id", *VERSION]
ALERTS_SCHEMA = "request_id bigint, url string, price double, kind string"


class PriceTracker(StreamJob):
    """Tracks each advert's first, latest and lowest price with a streaming aggregation.

    Each micro-batch upserts only the adverts it changed.
    """

    input_table = "raw_cards"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._prices = KeyedTable(spark, f"{path}/prices", PRICES_SCHEMA, URL)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_cards(stream_df)
            .groupBy("url")
            .agg(
                F.expr("min_by(price, struct(seen_at, card_id)) AS first_price"),
                F.expr("max_by(price, struct(seen_at, card_id)) AS last_price"),
                F.expr("min(price) AS lowest_price"),
                F.expr("max(seen_at) AS last_seen"),
                F.expr("count(*) AS sightings"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._prices.upsert(batch_id, batch_df):
            # Spark only commits the aggregation state if the batch is fully consumed.
            batch_df.count()

    def stored_batches(self) -> list[int]:
        return self._prices.batches()

    def read(self) -> DataFrame:
        """Return one row per advert."""
        return self._prices.read()


class HourlyActivity(StreamJob):
    """Aggregates card, reject and distinct advert counts and mean price per hour and segment.

    Partial aggregates are stored per hour and advert. Each micro-batch updates and re-aggregates
    the affected hours, which accounts for late cards and keeps `urls` exact.
    """

    input_table = "raw_cards"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._per_url = KeyedTable(
            spark, f"{path}/hourly_urls", HOURLY_URLS_SCHEMA, HOURLY_KEY
        )
        self._counts = KeyedTable(
            spark, f"{path}/hourly_counts", HOURLY_COUNTS_SCHEMA, HOURLY_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            validate_cards(stream_df)
            .withColumns(
                {"hour_start": utc_hour("seen_at"), "price": clean_price("price")}
            )
            .selectExpr(
                *HOURLY_KEY,
                "if(error IS NULL, url, NULL) AS url",
                "price AS price_total",
            )
            .withColumn("cards", F.lit(1))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_filter = "FILTER (WHERE url IS NOT NULL)"
        with cached(_sum_hourly_counts_by_url(batch_df)) as batch_counts:
            affected_keys = batch_counts.select(*HOURLY_KEY).distinct()
            merged = _sum_hourly_counts_by_url(
                batch_counts.unionByName(self._per_url.read(keys_of=affected_keys))
            )
            self._per_url.upsert(batch_id, merged)
            counts = (
                self._per_url.read(keys_of=affected_keys)
                .groupBy(*HOURLY_KEY)
                .agg(
                    F.expr("sum(cards) AS cards"),
                    F.expr("sum(if(url IS NULL, cards, 0)) AS rejected"),
                    F.expr("count(url) AS urls"),
                    F.expr(
                        f"sum(price_total) {valid_filter} / sum(cards) {valid_filter} AS mean_price"
                    ),
                )
            )
            self._counts.upsert(batch_id, counts)

    def stored_batches(self) -> list[int]:
        return self._per_url.batches()

    def read(self) -> DataFrame:
        """Return one row per hour and segment."""
        return self._counts.read()


class ListingSpells(StreamJob):
    """Groups each advert's sightings into sessions, split on gaps longer than `max_gap_hours`.

    A late card can merge two sessions, so each micro-batch rewrites the sessions of its adverts.
    """

    input_table = "raw_cards"

    def __init__(self, spark: SparkSession, path: str, max_gap_hours: int = 36):
        super().__init__(spark, path)
        self._max_gap_micros = max_gap_hours * 3_600_000_000
        self._spells = KeyedTable(spark, f"{path}/spells", SESSIONS_SCHEMA, URL)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_cards(stream_df).selectExpr(
            "url", "seen_at AS first_seen", "seen_at AS last_seen", "1L AS sightings"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sightings in a time bucket as wide as the maximum gap always share a session.
        # Pre-aggregating reduces even a hot key to one row per bucket before the window function.
        bucket_expr = f"floor(unix_micros(first_seen) / {self._max_gap_micros})"
        with cached(_merge_intervals(batch_df, bucket_expr)) as intervals:
            stored_sessions = self._spells.read(keys_of=intervals)
            self._spells.upsert(
                batch_id,
                _sessionize(intervals.union(stored_sessions), self._max_gap_micros),
            )

    def stored_batches(self) -> list[int]:
        return self._spells.batches()

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self._spells.read()


class RequestAlerts(StreamJob):
    """Emits one alert per saved request and matching listing version that is not in `history`.

    `history` is read once to seed a key set that also tracks the alerts already sent.
    """

    input_table = "raw_cards"

    def __init__(
        self, spark: SparkSession, path: str, requests: DataFrame, history: DataFrame
    ):
        super().__init__(spark, path)
        self._requests, self._history = requests, history
        self._alerts = BatchTable(spark, f"{path}/alerts", ALERTS_SCHEMA)
        self._known = KeySet(spark, f"{path}/known")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return title_features(clean_cards(stream_df)).select(
            *VERSION, "okrug", "rooms", "m2"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version_keys, url_keys = (
            keys_of(self._history, key).select("key") for key in (VERSION, URL)
        )
        self._known.start_with(version_keys.union(url_keys))
        self._known.follow("alerts", self._alerts, ALERT_KEY)
        with cached(batch_df.distinct()) as offers:
            new_offers = salted_join(
                offers, self._known.missing(offers, VERSION), VERSION, "inner"
            )
            new_alerts = self._known.missing(
                match_requests(new_offers, self._requests), ALERT_KEY
            )
            new_urls = self._known.missing(offers, URL).withColumn("kind", F.lit("new"))
            self._alerts.commit(
                batch_id,
                new_alerts.join(new_urls, URL, "left").fillna("repriced", "kind"),
            )

    def stored_batches(self) -> list[int]:
        return self._alerts.batches()

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read().drop(BATCH_COLUMN)


def _sum_hourly_counts_by_url(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOURLY_KEY, "url").agg(
        F.expr("sum(cards) AS cards"), F.expr("sum(price_total) AS price_total")
    )


def _sessionize(spans: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each advert's intervals into sessions where they are at most `max_gap_micros` apart."""
    window_spec = "PARTITION BY url ORDER BY first_seen, last_seen"
    prev_max_end = f"max(last_seen) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = (
        f"unix_micros(first_seen) - unix_micros({prev_max_end}) > {max_gap_micros}"
    )
    return (
        spans.selectExpr("*", f"{is_new_session} AS is_break")
        .selectExpr("*", f"count_if(is_break) OVER ({window_spec}) AS spell")
        .transform(_merge_intervals, "spell")
    )


def _merge_intervals(spans: DataFrame, part: str) -> DataFrame:
    """Aggregate `spans` into one interval per advert and value of the SQL expression `part`."""
    return (
        spans.groupBy("url", F.expr(f"{part} AS part"))
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("sum(sightings) AS sightings"),
        )
        .drop("part")
    )
