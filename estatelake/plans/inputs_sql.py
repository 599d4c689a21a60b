"""Shared subqueries for the DuckDB reference SQL."""

from estatelake.functions.addresses import ADDRESS_STOPWORDS

MONTH = "date_trunc('month', make_timestamp(floor(datetime)::BIGINT * 1000000))::DATE"
ADDRESS_KEY = "concat(street, ', ', house)"
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"

CURRENT_ADVERTS = """(
    SELECT * FROM listing_history
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY datetime DESC, row_id DESC) = 1
)"""

CHECKED_CARDS = r"""(
    SELECT *,
        replace(replace(price, chr(160) || '₽', ''), ' ', '') AS amount,
        CASE
            WHEN title IS NULL THEN 'no_title'
            WHEN price IS NULL THEN 'no_price'
            WHEN publish_delta IS NULL THEN 'no_age'
            WHEN url IS NULL THEN 'no_link'
            WHEN url NOT LIKE '%/%' THEN 'bad_link'
            WHEN text IS NULL THEN 'no_text'
            WHEN img_srcs IS NULL THEN 'no_gallery'
            WHEN list_count(img_srcs) < len(img_srcs) THEN 'bad_image'
            WHEN NOT regexp_full_match(amount, '[0-9]+(\.[0-9]+)?') THEN 'bad_price'
        END AS error
    FROM raw_cards
)"""

ACCEPTED_CARDS = f"""(
    SELECT * REPLACE (try_cast(amount AS DOUBLE) AS price),
        epoch_us(seen_at) / 1e6 AS datetime, geo_labels[2] AS okrug
    FROM {CHECKED_CARDS} WHERE error IS NULL
)"""

# Compute the distance from the city centre to each address's top-ranked geocoding result,
# using 30 iterations of Vincenty's inverse method.
PLACES = r"""(
    WITH RECURSIVE answers AS (
        SELECT *, 1 / 298.257223563::DOUBLE AS f, radians(lon - 37.6208::DOUBLE) AS l,
            atan((1 - f) * tan(radians(55.7539::DOUBLE))) AS u1,
            atan((1 - f) * tan(radians(lat))) AS u2
        FROM gazetteer
        QUALIFY row_number() OVER (
            PARTITION BY address_key ORDER BY hit_rank, address, lat, lon
        ) = 1
    ), steps AS (
        SELECT address_key, 0 AS step, l AS lam, 0::DOUBLE AS km FROM answers
        UNION ALL
        SELECT address_key, step + 1,
            l + (1 - c) * f * sin_a * (s + c * sin(s) * (m + c * cos(s) * (2 * m * m - 1))),
            6378.137 * (1 - f) * (1 + k * k / 4) / (1 - k) * (s - b * sin(s) * (m + b / 4 * (
                cos(s) * (2 * m * m - 1) - b / 6 * m * (4 * sin(s) ^ 2 - 3) * (4 * m * m - 3)
            )))
        FROM (
            SELECT *, 1 - sin_a ^ 2 AS cos2_a,
                cos(s) - 2 * sin(u1) * sin(u2) / cos2_a AS m,
                f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c,
                sqrt(1 + cos2_a * (1 / (1 - f) ^ 2 - 1)) AS root,
                (root - 1) / (root + 1) AS k, k * (1 - 3 * k * k / 8) AS b
            FROM (
                SELECT *, atan2(
                    sqrt((cos(u2) * sin(lam)) ^ 2
                        + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)) ^ 2),
                    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)
                ) AS s, if(s = 0, 0, cos(u1) * cos(u2) * sin(lam) / sin(s)) AS sin_a
                FROM steps JOIN answers USING (address_key) WHERE step < 30
            )
        )
    )
    SELECT address_key, regexp_extract_all(address, '\p{Nd}{5,}') AS postcode,
        lat, lon AS long, km AS dist_to_center
    FROM answers JOIN steps USING (address_key) WHERE step = 30
)"""

REQUEST_MATCH_CONDITION = """
    (r.rooms IS NULL OR r.rooms = l.rooms) AND (r.okrug IS NULL OR r.okrug = l.okrug)
    AND (r.min_m2 IS NULL OR l.m2 >= r.min_m2) AND (r.max_price IS NULL OR l.price <= r.max_price)
"""


def with_title_features(source: str) -> str:
    """Return SQL that adds `rooms`, `m2`, `floor`, `max_floor` and `is_max_floor` to `source`."""
    return rf"""(
        SELECT * EXCLUDE (pieces), pieces[1] AS rooms,
            try_cast(regexp_extract(pieces[2], '(\d+).*м²', 1) AS DOUBLE) AS m2,
            try_cast(regexp_extract(pieces[3], '(\d+)/(\d+).*эт', 1) AS DOUBLE) AS "floor",
            try_cast(regexp_extract(pieces[3], '(\d+)/(\d+).*эт', 2) AS DOUBLE) AS max_floor,
            coalesce("floor" = max_floor, false) AS is_max_floor
        FROM (
            SELECT *, string_split(regexp_replace(lower(title), ',(\d)', '.\1', 'g'), ',') AS pieces
            FROM {source}
        )
    )"""


def priced_flats(source: str) -> str:
    """Return SQL for `source` rows with positive price and area, plus `rubm2` and `address_key`."""
    return f"""(
        SELECT *, price / m2 AS rubm2, {ADDRESS_KEY} AS address_key
        FROM {with_title_features(source)} WHERE price > 0 AND m2 > 0
    )"""


def address_signature(address_expr: str) -> str:
    """Return SQL that extracts name and number tokens from `address_expr`, excluding stopwords."""
    return rf"""list_filter(
        regexp_extract_all(lower({address_expr}), '\pL{{5,}}|[0-9]+'),
        lambda word: word NOT IN {ADDRESS_STOPWORDS}
    )"""


CURRENT_FLATS = priced_flats(CURRENT_ADVERTS)
