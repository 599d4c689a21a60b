"""DuckDB reference SQL for the final results of the `streams` queries."""

from estatelake.plans.ingestion_sql import NEW_VERSIONS
from estatelake.plans.inputs_sql import (
    ACCEPTED_CARDS,
    CHECKED_CARDS,
    REQUEST_MATCH_CONDITION,
    with_title_features,
)

TRACKED_PRICES = f"""
    SELECT url, first(price ORDER BY seen_at, card_id) AS first_price,
        last(price ORDER BY seen_at, card_id) AS last_price, min(price) AS lowest_price,
        max(seen_at) AS last_seen, count(*) AS sightings
    FROM {ACCEPTED_CARDS} GROUP BY url
"""

HOURLY_ACTIVITY = f"""
    SELECT to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour_start, segment,
        count(*) AS cards, count(error) AS rejected,
        count(DISTINCT url) FILTER (error IS NULL) AS urls,
        avg(try_cast(amount AS DOUBLE)) FILTER (error IS NULL) AS mean_price
    FROM {CHECKED_CARDS} GROUP BY hour_start, segment
"""

LISTING_SPELLS = f"""
    SELECT url, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings
    FROM (
        SELECT *, count(*) FILTER (gap > 36 * 3600e6) OVER (
            PARTITION BY url ORDER BY seen_at
        ) AS spell
        FROM (
            SELECT url, seen_at, epoch_us(seen_at)
                - lag(epoch_us(seen_at)) OVER (PARTITION BY url ORDER BY seen_at) AS gap
            FROM {ACCEPTED_CARDS}
        )
    )
    GROUP BY url, spell
"""

REQUEST_ALERTS = f"""
    SELECT DISTINCT request_id, url, price, kind
    FROM {with_title_features(ACCEPTED_CARDS)} AS l
    JOIN ({NEW_VERSIONS}) USING (url, price)
    JOIN buyer_requests AS r ON {REQUEST_MATCH_CONDITION}
"""
