"""An advert's versions. The advert is its `url`, and a version is a `(url, price)` pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.scaling.joins import can_prefilter, salted_join
from estatelake.scaling.ordered import OrderedGroups
from estatelake.scaling.picks import first_per_key

VERSION = ["url", "price"]
TIME_ORDER = ("datetime", "row_id")


def current_listings(history: DataFrame) -> DataFrame:
    """Each advert's most recent row."""
    return first_per_key(history, ["url"], "datetime DESC, row_id DESC")


def earliest_listings(history: DataFrame) -> DataFrame:
    """Each advert's row with the earliest time."""
    return first_per_key(history, ["url"], "datetime, row_id")


def first_per_url(history: DataFrame) -> DataFrame:
    """Each advert's first stored row, even where a late row has an earlier time."""
    return first_per_key(history, ["url"], "row_id")


def distinct_versions(history: DataFrame) -> DataFrame:
    """Each version with its number of stored `copies` and its `first_row_id`."""
    return history.groupBy(*VERSION).agg(
        F.expr("count(*) AS copies"), F.expr("min(row_id) AS first_row_id")
    )


def find_new_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The distinct `keys` of `batch`, `url` among them, that `history` lacks."""
    return (
        _flag_existing_keys(batch, history, keys)
        .filter("NOT is_known")
        .drop("is_known")
    )


def new_versions(batch: DataFrame, history: DataFrame) -> DataFrame:
    """The batch's versions that history lacks; `kind` tells 'new' adverts from 'repriced' ones."""
    versions = _flag_existing_keys(batch, history, VERSION)
    kinds = versions.groupBy("url").agg(
        F.expr("if(bool_or(is_known), 'repriced', 'new') AS kind")
    )
    return versions.filter("NOT is_known").drop("is_known").join(kinds, "url")


def new_listings(
    batch: DataFrame, history: DataFrame, one_per_version_by: str | None = None
) -> DataFrame:
    """All batch rows of the adverts that have, in this batch, a price that history lacks.

    Repeated rows stay, and so does a known price next to a new one. With the SQL order
    `one_per_version_by`, only the first row of each new version is kept instead.
    """
    fresh = find_new_keys(batch, history, VERSION)
    if one_per_version_by is not None:
        kept = first_per_key(batch, VERSION, one_per_version_by).join(
            fresh, VERSION, "left_semi"
        )
    else:
        kept = salted_join(batch, fresh.select("url"), ["url"], "left_semi")
    return kept.selectExpr(*batch.columns)


def latest_snapshot(snapshots: DataFrame, date: str = "update_date") -> DataFrame:
    """The rows whose `date` is the greatest of the whole table."""
    return snapshots.filter(F.col(date) == snapshots.select(F.max(date)).scalar())


def snapshot_changes(listings: DataFrame) -> DataFrame:
    """The adverts 'added', 'removed' or 'repriced' from each daily snapshot to the next.

    An advert's price in a snapshot is that of its latest card there.
    """
    # One row per day, which the calendar bounds.
    calendar = (
        listings.agg(F.expr("sort_array(collect_set(update_date)) AS days"))
        .selectExpr("days", "posexplode(days) AS (day_no, update_date)")
        .selectExpr("update_date", "day_no", "get(days, day_no + 1) AS next_date")
    )
    prices = first_per_key(
        listings, ["url", "update_date"], "seen_at DESC, card_id DESC"
    )
    # A price is the new one on its own day and the old one on the next snapshot's day.
    sides = prices.join(F.broadcast(calendar), "update_date").selectExpr(
        "url",
        "stack(2, if(day_no > 0, update_date, NULL), NULL, price, next_date, price, NULL)"
        " AS (update_date, old_price, new_price)",
    )
    kind = (
        "if(old_price IS NULL, 'added', if(new_price IS NULL, 'removed', 'repriced'))"
    )
    return (
        sides.filter("update_date IS NOT NULL")
        .groupBy("update_date", "url")
        .agg(
            F.expr("max(old_price) AS old_price"), F.expr("max(new_price) AS new_price")
        )
        .filter("old_price IS DISTINCT FROM new_price")
        .selectExpr("update_date", "url", f"{kind} AS kind", "old_price", "new_price")
    )


def price_periods(history: DataFrame) -> DataFrame:
    """Each advert's runs of equal price in time order, with their validity and `price_change`."""
    starts = "previous.price IS DISTINCT FROM price"
    rows = (
        OrderedGroups.of(
            history.select("url", "price", *TIME_ORDER), ["url"], TIME_ORDER
        )
        .with_runs("period_no", "price", "datetime")
        .to_frame()
    )
    return rows.groupBy("url", F.expr("int(period_no) AS period_no"), "price").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(datetime) AS valid_from"),
        F.expr("max(next.datetime) FILTER (WHERE next.price != price) AS valid_to"),
        F.expr(f"max(price - previous.price) FILTER (WHERE {starts}) AS price_change"),
    )


def _flag_existing_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The distinct `keys` of the batch's adverts, and maybe others, with whether each `is_known`.

    This is one aggregation, so repeats of a key are merged before the shuffle.
    """
    wanted = batch.selectExpr(*keys)
    known = history.selectExpr(*keys)
    if can_prefilter(wanted, known):
        known = known.join(wanted, "url", "left_semi")
    return (
        wanted.selectExpr("*", "false AS is_known")
        .union(known.selectExpr(*keys, "true"))
        .groupBy(*keys)
        .agg(F.expr("bool_or(is_known) AS is_known"))
    )
