"""Tests for SQL queries over the stored features of historical and ingested listings."""

import datetime
import statistics

import pytest
from pyspark.errors import ParseException
from pyspark.sql.types import StructType

from estatelake.jobs.featurized import (
    query_featurized_history,
    store_featurized_history,
)
from estatelake.jobs.lookups import refresh_listings, save_lookups
from estatelake.plans import history
from estatelake.sources.pages import land_raw_pages
from estatelake.sources.schemas import FEATURIZED_LISTINGS_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_card_html,
    make_df,
    group_by_key,
    at_hour,
    collect_dicts,
    measure_scan_metric,
    table_rows,
    collect_sorted_tuples,
)
from tests.test_ingest import (
    make_lookups,
    deduplicate_downloads,
    expected_ingested_cards,
    make_ingestion,
    version,
)


def mean(values):
    return statistics.fmean(values) if values else None


def test_daily_summary_matches_brute_force(spark, data_dir):
    known_versions = set(map(version, table_rows(data_dir, "listing_history")))
    cards = brute_force.validate_cards(deduplicate_downloads(data_dir))
    stored_rows = brute_force.featurize(
        data_dir, expected_ingested_cards(cards, known_versions)
    )
    stored_rows += brute_force.featurized_history(data_dir)

    def get_group_key(row):
        return (
            datetime.datetime.fromtimestamp(row["datetime"], datetime.UTC).date(),
            row["okrug"],
        )

    def summarize(rows):
        distances = (
            row["dist_to_center"] for row in rows if row["dist_to_center"] is not None
        )
        attributes = (
            entry for row in rows for entry in row["advanced_home_info"] or ()
        )
        return {
            "stored_rows": len(rows),
            "ingested_rows": sum("page_key" in row for row in rows),
            "urls": len({row["url"] for row in rows}),
            "mean_rubm2": mean(
                [row["rubm2"] for row in rows if row["rubm2"] is not None]
            ),
            "mean_dist": mean([distance for distance in distances if distance <= 100]),
            "with_park": sum(bool(row["has_park"]) for row in rows),
            "with_postcode": sum(bool(row["postcode"]) for row in rows),
            "with_year": sum(
                entry.startswith("Год_постройки=") for entry in attributes
            ),
        }

    groups = group_by_key(stored_rows, get_group_key).items()
    expected = [
        {"day": day, "okrug": okrug, **summarize(rows)} for (day, okrug), rows in groups
    ]
    assert_same_rows(
        collect_dicts(history.query_featurized_history(spark, data_dir)), expected
    )


def test_queries_read_only_stored_features_and_prune_day_partitions(spark, tmp_path):
    initial_history = [
        {
            "row_id": n,
            "url": f"/old/{n}/",
            "price": 1.0,
            "datetime": at_hour(24 * n).timestamp(),
        }
        for n in range(3)
    ]
    ingestion = make_ingestion(
        spark, tmp_path, make_df(spark, "listing_history", initial_history)
    )

    def ingest(*days):
        fetches = [
            (n, "room1", 1, at_hour(24 * n + 23), make_card_html(f"/{n}/", "540"))
            for n in days
        ]
        pages = land_raw_pages(
            make_df(spark, "result_pages", fetches), f"{tmp_path}/pages"
        )
        return store_featurized_history(pages, ingestion).count()

    def run_query(columns, condition="true", **options):
        statement = f"SELECT {columns} FROM featurized_history WHERE {condition}"
        return query_featurized_history(spark, ingestion.path, statement, **options)

    with pytest.raises(FileNotFoundError):
        run_query("*")
    assert [ingest(0, 1), ingest(0, 1)] == [2, 0]
    assert run_query("*").columns == [
        *StructType.fromDDL(FEATURIZED_LISTINGS_SCHEMA).names,
        "row_id",
        "day",
    ]
    assert collect_sorted_tuples(
        run_query("count(*), count(card_pos), avg(rubm2)")
    ) == [(5, 2, 10)]
    assert ingest(2) == 1 and [
        run_query("*").count(),
        run_query("*", ingested_only=True).count(),
    ] == [6, 3]

    place = ("Лесная улица, 12 корпус 2", 1, "101000", 55.0, 37.0)
    save_lookups(make_lookups(spark, gazetteer=[place]), f"{tmp_path}/lookups")
    assert refresh_listings(ingestion.whole_history, f"{tmp_path}/lookups") == 3
    single_day_df = run_query("url, lat", "day = '2024-01-02'")
    assert collect_sorted_tuples(single_day_df) == [("/1/", 55), ("/old/1/", None)]
    # Each day has one file each for historical rows, appended rows and late-arriving features.
    assert (
        measure_scan_metric(single_day_df, "numFiles"),
        measure_scan_metric(run_query("url, lat"), "numFiles"),
    ) == (3, 9)
    with pytest.raises(ParseException):
        query_featurized_history(spark, ingestion.path, "DROP VIEW featurized_history")
