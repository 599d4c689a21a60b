"""DuckDB reference SQL for the queries in `features`."""

from estatelake.plans.inputs_sql import ADDRESS_KEY, PLACES, with_title_features

HAS_PARK = r"regexp_matches(lower(text), '(^|[^\pL\p{Nd}_])парк($|[^\pL\p{Nd}_])')"

TITLE_FEATURES = f"""
    SELECT row_id, lower(title) AS title, rooms, m2, "floor", max_floor, is_max_floor,
        price / nullif(m2, 0) AS rubm2
    FROM {with_title_features("listing_history")}
"""

TEXT_FEATURES = rf"""
    SELECT row_id, regexp_matches(text, '\p{{Nd}}{{5,}}') AS is_lot,
        lower(text) LIKE '%жк%' AS is_jk, {HAS_PARK} AS has_park,
        nullif(
            regexp_extract(lower(text), 'санузел ([\pL\p{{Nd}}_]{{2,}})', 1)
            || regexp_extract(lower(text), '([\pL\p{{Nd}}_]{{2,}}) санузел', 1),
            ''
        ) AS wc_type
    FROM listing_history
"""

GEO_FEATURES = f"""
    SELECT row_id, postcode, lat, long, dist_to_center
    FROM listing_history LEFT JOIN {PLACES} ON address_key = {ADDRESS_KEY}
"""
