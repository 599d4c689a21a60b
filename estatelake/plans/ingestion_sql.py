"""DuckDB reference SQL for the queries in `ingestion`."""

from estatelake.plans.inputs_sql import ACCEPTED_CARDS, CHECKED_CARDS

PAGE_MANIFEST = """
    SELECT segment, page_no::INT AS page_no, replace(start_url || coalesce(array_to_string(
        list_transform(params, lambda p: concat(
            p.param, '=', if(coalesce(p.param, '') = page_param, page_no::VARCHAR, p.setting)
        )), '&'), ''), 'room1', segment) AS url
    FROM (SELECT *, unnest(generate_series(1, fetch_pages)) AS page_no FROM crawl_plan)
"""

LANDED_PAGES = """
    SELECT md5(html) || '_' || segment || '.html' AS page_key, segment,
        strlen(html) AS n_bytes, min(fetched_at) AS fetched_at
    FROM result_pages WHERE html IS NOT NULL GROUP BY html, segment
"""

PAGE_FILES = """
    SELECT DISTINCT md5(html) || '_' || segment || '.html' AS page_key, segment,
        length(html) AS n_chars, md5(html) AS content_md5
    FROM result_pages WHERE html != ''
"""

REJECTED_CARDS = (
    f"SELECT card_id, error, url, price FROM {CHECKED_CARDS} WHERE error IS NOT NULL"
)

CLEAN_CARDS = f"""
    SELECT card_id, datetime, title, price,
        replace(replace(publish_delta, chr(10), ''), '  ', ' ') AS publish_delta,
        url, string_split(url, '/')[-2] AS id, text,
        list_filter(img_srcs, lambda src: src LIKE '%.jpg') AS img_list
    FROM {ACCEPTED_CARDS}
"""

CARD_LOCATIONS = """
    SELECT card_id, geo_labels[1] AS city, geo_labels[2] AS okrug, geo_labels[3] AS metro,
        geo_labels[4] AS district, geo_labels[5] AS street,
        replace(coalesce(geo_labels[6], ''), 'К', ' корпус ') AS house,
        if(shown, replace(replace(metro_style, 'color: rgb', ''), ';', ''), '') AS metro_branch,
        if(shown, lines[1], '') AS metro_name, if(shown, lines[2], '') AS metro_dist
    FROM (
        SELECT *, list_filter(string_split(metro_text, chr(10)), lambda line: line != '') AS lines,
            metro_style IS NOT NULL AND len(lines) >= 2 AS shown
        FROM raw_cards
    )
"""

NEW_VERSIONS = f"""
    SELECT url, price, if(url IN (SELECT url FROM listing_history), 'repriced', 'new') AS kind
    FROM (SELECT url, price FROM {ACCEPTED_CARDS} EXCEPT SELECT url, price FROM listing_history)
"""

NEW_LISTINGS = f"""
    SELECT card_id, url, price, title FROM {ACCEPTED_CARDS}
    WHERE url IN (SELECT url FROM ({NEW_VERSIONS}))
"""

NEW_OFFERS = rf"""
    SELECT url, price, card_id, seen_at, okrug, pieces[1] AS rooms,
        try_cast(regexp_extract(pieces[2], '(\d+(\.\d+)?).*м²', 1) AS DOUBLE) AS m2,
        price / nullif(m2, 0) AS rubm2
    FROM (
        SELECT *, string_split(regexp_replace(lower(title), ',(\d)', '.\1', 'g'), ',') AS pieces
        FROM {ACCEPTED_CARDS} JOIN ({NEW_VERSIONS}) USING (url, price)
        QUALIFY row_number() OVER (PARTITION BY url, price ORDER BY seen_at, card_id) = 1
    )
"""
