"""DuckDB reference SQL for the queries in `linking`."""

from estatelake.plans.history_sql import BOTH_SOURCES
from estatelake.plans.inputs_sql import (
    ADDRESS_KEY,
    CURRENT_ADVERTS,
    address_signature,
    with_title_features,
)

CROSS_SITE_MATCHES = f"""
    SELECT board.row_id, count(*) AS matches,
        last(site.url ORDER BY site.datetime, site.row_id) AS main_url,
        last(site.price ORDER BY site.datetime, site.row_id) AS main_price
    FROM (
        SELECT *, {address_signature("adress")} AS signature
        FROM {with_title_features("(SELECT row_id, title, adress FROM board_listings)")}
    ) AS board JOIN (
        SELECT *, {address_signature(ADDRESS_KEY)} AS signature
        FROM {with_title_features(CURRENT_ADVERTS)}
    ) AS site USING (signature, m2, "floor", max_floor)
    WHERE len(signature) > 0
    GROUP BY board.row_id
"""

RELISTED_FLAT_GROUPS = """
    WITH RECURSIVE photos AS (
        SELECT * FROM (SELECT DISTINCT url, unnest(img_list) AS photo FROM listing_history)
        QUALIFY count(*) OVER (PARTITION BY photo) <= 20
    ), links AS (
        SELECT DISTINCT a.url AS source, b.url AS target
        FROM photos AS a JOIN photos AS b USING (photo)
    ), reachable AS (
        SELECT url, url AS other FROM listing_history
        UNION
        SELECT url, target FROM reachable JOIN links ON other = source
    )
    SELECT url, min(other) AS group_url, count(*) AS group_size FROM reachable GROUP BY url
"""

FLAT_CATALOGUE = rf"""
    WITH RECURSIVE times AS (
        SELECT 'main' AS source, row_id, rank() OVER (ORDER BY datetime, row_id) AS place
        FROM listing_history
        UNION ALL
        SELECT 'board', row_id, rank() OVER (ORDER BY datetime, row_id) FROM board_listings
    ), latest AS (
        SELECT *, source || ':' || url AS node,
            if(source = 'main', {ADDRESS_KEY}, adress) AS address,
            min(seen_at) OVER advert AS first_seen, max(seen_at) OVER advert AS last_seen
        FROM ({BOTH_SOURCES}) JOIN times USING (source, row_id)
        WHERE url IS NOT NULL
        WINDOW advert AS (PARTITION BY source, url)
        QUALIFY place = max(place) OVER advert
    ), adverts AS MATERIALIZED (
        SELECT *, array_to_string({address_signature("address")}, ' ') AS signature
        FROM {with_title_features("latest")}
    ), photo_groups AS MATERIALIZED (
        {RELISTED_FLAT_GROUPS}
    ), ties AS MATERIALIZED (
        SELECT a.node AS one, b.node AS another
        FROM adverts AS a JOIN adverts AS b USING (signature, m2, "floor", max_floor)
        WHERE regexp_matches(signature, '\pL')
        UNION
        SELECT 'main:' || a.url, 'main:' || b.url
        FROM photo_groups AS a JOIN photo_groups AS b USING (group_url)
    ), connected AS (
        SELECT node, node AS reached FROM adverts
        UNION
        SELECT node, another FROM connected JOIN ties ON reached = one
    )
    SELECT flat_id, count(*) FILTER (source = 'main') AS main_adverts,
        count(*) FILTER (source = 'board') AS board_adverts,
        min(first_seen) AS first_seen, max(last_seen) AS last_seen,
        min(price) FILTER (price > 0) AS min_price, max(price) FILTER (price > 0) AS max_price
    FROM adverts
    JOIN (SELECT node, min(reached) AS flat_id FROM connected GROUP BY node) USING (node)
    GROUP BY flat_id
"""
