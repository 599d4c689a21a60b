"""DuckDB reference SQL for the `market` queries."""

from estatelake.plans.features_sql import HAS_PARK
from estatelake.plans.inputs_sql import CURRENT_FLATS, PLACES

PRICE_ROLLUP = f"""
    SELECT (3 - grouping(okrug) - grouping(district) - grouping(rooms))::INT AS depth,
        okrug, district, rooms, count(*) AS listings, median(price) AS median_price,
        median(rubm2) AS median_rubm2, avg(rubm2) AS mean_rubm2
    FROM (
        SELECT coalesce(okrug, '') AS okrug, coalesce(district, '') AS district, rooms, price, rubm2
        FROM {CURRENT_FLATS}
    )
    GROUP BY ROLLUP (okrug, district, rooms) HAVING count(*) > 0
"""

PRICE_BY_DISTANCE = f"""
    SELECT if(dist_to_center IS NULL, -1, least(floor(dist_to_center / 2) * 2, 40))::INT AS ring_km,
        count(*) AS listings, median(rubm2) AS median_rubm2, median(m2) AS median_m2,
        avg(coalesce({HAS_PARK}, false)::INT) AS park_share
    FROM {CURRENT_FLATS} LEFT JOIN {PLACES} USING (address_key)
    GROUP BY ring_km
"""

PRICE_ANOMALIES = f"""
    WITH centred AS (
        SELECT url, district, rubm2, median(rubm2) OVER (PARTITION BY district) AS district_median
        FROM {CURRENT_FLATS} WHERE district IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY district) >= 10
    )
    SELECT *, 0.6745 * (rubm2 - district_median)
        / nullif(median(abs(rubm2 - district_median)) OVER (PARTITION BY district), 0) AS score
    FROM centred QUALIFY abs(score) > 3.5
"""

NEARBY_ADDRESS_PRICES = f"""
    WITH priced AS (
        SELECT address_key, lat, long, median(rubm2) AS rubm2
        FROM {CURRENT_FLATS} JOIN {PLACES} USING (address_key) GROUP BY address_key, lat, long
    ), nearest AS (
        SELECT a.address_key, b.rubm2 AS other_rubm2, round(2 * 6371008800 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ^ 2
        ))) AS millimetres
        FROM priced AS a JOIN priced AS b
            ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND a.address_key != b.address_key
        WHERE millimetres <= 1000000
        QUALIFY row_number() OVER (
            PARTITION BY a.address_key ORDER BY millimetres, b.address_key
        ) <= 5
    )
    SELECT address_key, rubm2, count(other_rubm2)::INT AS neighbours,
        avg(other_rubm2) AS neighbour_rubm2
    FROM priced LEFT JOIN nearest USING (address_key) GROUP BY address_key, rubm2
"""
