"""DuckDB reference SQL for the `registry` queries. DuckDB cannot parse HTML or score matches."""

from estatelake.plans.inputs_sql import ADDRESS_KEY

ADDRESS_KEYS = f"""
    SELECT *, address_key NOT IN (SELECT address_key FROM gazetteer) AS needs_geocode,
        search_url NOT IN (SELECT search_url FROM search_hits) AS needs_search
    FROM (
        SELECT *, {ADDRESS_KEY} AS address_key,
            'https://registry.example/search?searchtype=house&address=' || replace(
                url_encode(replace(concat_ws(' ', city, okrug, street, house), ' ', '+')),
                '%2F', '/'
            ) AS search_url
        FROM (
            SELECT DISTINCT coalesce(city, '') AS city, coalesce(okrug, '') AS okrug,
                coalesce(street, '') AS street, coalesce(house, '') AS house
            FROM listing_history
        )
    )
"""
