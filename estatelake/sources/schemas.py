"""Explicit schemas, so that empty inputs still have all their columns."""

CARD_FIELDS = (
    "title string, price string, publish_delta string, url string, text string,"
    " geo_labels array<string>, metro_style string, metro_text string, img_srcs array<string>"
)

LANDED_PAGES_SCHEMA = (
    "page_key string, segment string, fetched_at timestamp, html string"
)

FEATURIZED_LISTINGS_SCHEMA = """
    page_key string, card_pos int, datetime double, price double, publish_delta string,
    url string, id string, text string,
    city string, okrug string, metro string, district string, street string, house string,
    metro_branch string, metro_name string, metro_dist string, img_list array<string>,
    title string, rooms string, m2 double, floor double, max_floor double, is_max_floor boolean,
    postcode array<string>, lat double, long double, dist_to_center double,
    is_lot boolean, is_jk boolean, wc_type string, has_park boolean,
    advanced_home_info map<string, string>, rubm2 double
"""
LOOKUP_FEATURE_FIELDS = (
    "postcode array<string>, lat double, long double, dist_to_center double,"
    " advanced_home_info map<string, string>"
)

INPUT_TABLES = {
    "listing_history": (
        "row_id bigint, datetime double, price double, publish_delta string, url string,"
        " id string, text string, city string, okrug string, metro string, district string,"
        " street string, house string, metro_branch string, metro_name string,"
        " metro_dist string, img_list array<string>, title string"
    ),
    "raw_cards": (
        f"card_id bigint, update_date date, seen_at timestamp, segment string, {CARD_FIELDS}"
    ),
    "result_pages": (
        "fetch_id bigint, segment string, page_no int, fetched_at timestamp, html string"
    ),
    "board_listings": (
        "row_id bigint, datetime timestamp, publish_delta string, id string, url string,"
        " title string, text string, price string, jk string, adress string,"
        " metro_dist string, metro string, metro_branch string, rooms string"
    ),
    "board_cards": "card_id bigint, fetched_at timestamp, html string",
    "gazetteer": "address_key string, hit_rank int, address string, lat double, lon double",
    "search_hits": "search_url string, pos int, address string, home_url string",
    "registry_pages": "fetch_id bigint, page_no int, html string",
    "house_pages": "fetch_id bigint, home_url string, fetched_at timestamp, html string",
    "word_vectors": "word string, vector array<float>",
    "buyer_requests": (
        "request_id bigint, request_text string, rooms string, min_m2 double,"
        " max_price double, okrug string"
    ),
    "crawl_plan": (
        "segment string, start_url string, params array<struct<param: string, setting: string>>,"
        " page_param string, fetch_pages int"
    ),
}
