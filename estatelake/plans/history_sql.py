"""DuckDB reference SQL for the queries in `history`."""

from estatelake.plans.inputs_sql import ACCEPTED_CARDS

CURRENT_LISTINGS = f"""
    SELECT url, price, title, min(datetime) OVER (PARTITION BY url) AS first_seen,
        datetime AS last_seen
    FROM (
        SELECT url, price, title, datetime, 0 AS origin, row_id AS source_id FROM listing_history
        UNION ALL
        SELECT url, price, title, datetime, 1, card_id FROM {ACCEPTED_CARDS}
    )
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY datetime DESC, origin DESC, source_id DESC
    ) = 1
"""

LATEST_SNAPSHOT = """
    SELECT card_id, update_date, seen_at, segment, url, title, price FROM raw_cards
    WHERE update_date = (SELECT max(update_date) FROM raw_cards)
"""

FIRST_PER_URL = """
    SELECT url, row_id, datetime, price, title, city, okrug, street, house FROM listing_history
    WHERE row_id IN (SELECT min(row_id) FROM listing_history GROUP BY url)
"""

SELECTED_ROWS = """
    WITH numbered AS (
        SELECT row_id, url, text, row_number() OVER (ORDER BY row_id) - 1 AS place
        FROM board_listings
    )
    SELECT 'key' AS selection, row_id, url, text FROM numbered WHERE row_id IN (179, 227, 341)
    UNION ALL SELECT 'position', row_id, url, text FROM numbered WHERE place = 3
    UNION ALL SELECT 'head', row_id, url, text FROM numbered WHERE place < 5
"""

BOTH_SOURCES = """
    SELECT 'main' AS source, row_id, to_timestamp(floor(datetime)) AS seen_at, url, price, title,
        metro, street, house, NULL AS adress, NULL AS jk
    FROM listing_history
    UNION ALL
    SELECT 'board', row_id, to_timestamp(floor(epoch_us(datetime) / 1e6)), url,
        if(regexp_full_match(price, '[0-9]+'), try_cast(price AS DOUBLE), NULL), title,
        metro, NULL, NULL, adress, jk
    FROM board_listings
"""

DISTINCT_VERSIONS = """
    SELECT url, price, count(*) AS copies, min(row_id) AS first_row_id
    FROM listing_history GROUP BY url, price
"""

PRICE_PERIODS = """
    WITH runs AS (
        SELECT url, price, count(*) AS n_rows, min(datetime) AS valid_from, min(place) AS place
        FROM (
            SELECT *, row_number() OVER (PARTITION BY url ORDER BY datetime, row_id) AS place,
                row_number() OVER (PARTITION BY url, price ORDER BY datetime, row_id) AS at_price
            FROM listing_history
        ) AS numbered
        GROUP BY url, price, numbered.place - at_price
    )
    SELECT url, (row_number() OVER advert)::INT AS period_no, price, n_rows, valid_from,
        lead(valid_from) OVER advert AS valid_to, price - lag(price) OVER advert AS price_change
    FROM runs WINDOW advert AS (PARTITION BY url ORDER BY place)
"""

SNAPSHOT_CHANGES = f"""
    WITH prices AS (
        SELECT update_date, url, price FROM {ACCEPTED_CARDS}
        QUALIFY row_number() OVER (
            PARTITION BY update_date, url ORDER BY seen_at DESC, card_id DESC
        ) = 1
    ), steps AS (
        SELECT update_date AS today, lag(update_date) OVER (ORDER BY update_date) AS before
        FROM (SELECT DISTINCT update_date FROM prices) QUALIFY before IS NOT NULL
    )
    SELECT today AS update_date, url,
        CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
            ELSE 'repriced' END AS kind,
        old_price, new_price
    FROM (SELECT today, url, price AS old_price FROM steps JOIN prices ON update_date = before)
    FULL JOIN (SELECT today, url, price AS new_price FROM steps JOIN prices ON update_date = today)
        USING (today, url)
    WHERE old_price IS DISTINCT FROM new_price
"""
