"""Compare every query expressible in SQL against DuckDB on the same tables."""

import re

import pytest

from estatelake.plans import (
    features,
    features_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    linking,
    linking_sql,
    market,
    market_sql,
    monitoring,
    monitoring_sql,
    registry,
    registry_sql,
    streams,
    streams_sql,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    get_physical_plan,
    collect_dicts,
)

REFERENCE_SQL_BY_QUERY = {
    ingestion.page_manifest: ingestion_sql.PAGE_MANIFEST,
    ingestion.land_raw_pages: ingestion_sql.LANDED_PAGES,
    ingestion.scan_raw_pages: ingestion_sql.PAGE_FILES,
    ingestion.quarantine_cards: ingestion_sql.REJECTED_CARDS,
    ingestion.clean_cards: ingestion_sql.CLEAN_CARDS,
    ingestion.card_locations: ingestion_sql.CARD_LOCATIONS,
    ingestion.new_versions: ingestion_sql.NEW_VERSIONS,
    ingestion.new_listings: ingestion_sql.NEW_LISTINGS,
    ingestion.new_offers: ingestion_sql.NEW_OFFERS,
    history.query_history_sql: history.BOROUGH_SUMMARY,
    history.upsert_current_listings: history_sql.CURRENT_LISTINGS,
    history.latest_snapshot: history_sql.LATEST_SNAPSHOT,
    history.first_per_url: history_sql.FIRST_PER_URL,
    history.select_rows: history_sql.SELECTED_ROWS,
    history.union_sources: history_sql.BOTH_SOURCES,
    history.distinct_versions: history_sql.DISTINCT_VERSIONS,
    history.price_periods: history_sql.PRICE_PERIODS,
    history.snapshot_changes: history_sql.SNAPSHOT_CHANGES,
    registry.address_keys: registry_sql.ADDRESS_KEYS,
    features.title_features: features_sql.TITLE_FEATURES,
    features.text_features: features_sql.TEXT_FEATURES,
    features.geo_features: features_sql.GEO_FEATURES,
    market.price_rollup: market_sql.PRICE_ROLLUP,
    market.price_by_distance: market_sql.PRICE_BY_DISTANCE,
    market.price_anomalies: market_sql.PRICE_ANOMALIES,
    market.nearby_address_prices: market_sql.NEARBY_ADDRESS_PRICES,
    monitoring.urls_per_second: monitoring_sql.URLS_PER_SECOND,
    monitoring.history_quality: monitoring_sql.HISTORY_QUALITY,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    linking.cross_site_matches: linking_sql.CROSS_SITE_MATCHES,
    linking.relisted_flat_groups: linking_sql.RELISTED_FLAT_GROUPS,
    linking.build_flat_catalogue: linking_sql.FLAT_CATALOGUE,
    streams.stream_price_tracker: streams_sql.TRACKED_PRICES,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_listing_spells: streams_sql.LISTING_SPELLS,
    streams.stream_request_alerts: streams_sql.REQUEST_ALERTS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_duckdb_sql(REFERENCE_SQL_BY_QUERY[query], data_dir)
    result_df = query(spark, data_dir)

    assert expected, "an empty result would prove nothing"
    assert result_df.columns == list(expected[0])
    assert_same_rows(collect_dicts(result_df), expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
