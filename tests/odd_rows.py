"""Synthetic edge-case rows appended to the sample tables."""

import itertools

from tests.support import make_card, make_card_html, at_hour

FIRST_ID = 9_000_000
JULY_EPOCH_SECONDS = 1_688_169_600.0
TITLES = [
    None,
    "",
    ",,",
    "СТУДИЯ,25 М², 1/1 ЭТАЖ",
    "2-комн. кв., 0 м², 9/3 этаж",
    "2-комн. кв., 12\n54,3 м², 1/2\n3/9 эт., торг",
    "1-комн. кв., 40\r м², 2/2 этаж",
    "1-комн. кв., 40 м², 2/5 этаж",
]
TEXTS = [
    None,
    "",
    " \t\N{NO-BREAK SPACE}",
    "<pad>",
    "ПАРК_отель, парк2, а САНУЗЕЛ  в плитке, большой санузел раздельный 🙂",
    "парк\N{EM SPACE}школа\N{LINE SEPARATOR}квартира ١٢٣٤٥",
    "Квартира ШКОЛА парк",
]
ADDRESSES = [
    (None, None, None, None),
    ("", "", "", ""),
    ("Город", "Округ ~*+/%2F", "Большая Лесная улица", "1"),
    ("Город", None, "Лесная улица", "12 корпус 2"),
    ("Город", "Округ", "Центральная площадь", "1"),
]


def _assign_ids(id_column, rows):
    return [
        {**row, id_column: row_id} for row_id, row in enumerate(rows, start=FIRST_ID)
    ]


def _history():
    combinations = zip(range(40), *map(itertools.cycle, (TITLES, TEXTS, ADDRESSES)))
    for n, title, text, (city, okrug, street, house) in combinations:
        yield {
            "datetime": JULY_EPOCH_SECONDS - 1e-6 * (n % 3 == 0),
            "price": (0.0, 1.0, 9e6, 9e6, 8e6, 9e6)[n % 6],
            "url": "/odd/same/" if n < 20 else f"/odd/{n}/",
            "id": "odd",
            "img_list": (None, [], [None], [f"{n // 4}.jpg", f"{n // 4 + 1}.jpg"])[
                n % 4
            ],
            **dict(
                title=title,
                text=text,
                city=city,
                okrug=okrug,
                street=street,
                house=house,
            ),
        }


def _generate_cards():
    for price in ("12d", "1e5", "5.", "7\n", "-3", "1 000.5\N{NO-BREAK SPACE}₽", "0"):
        yield make_card(price=price)
    for url in ("/", "no-slash", "/flat/12", "/odd/same/"):
        yield make_card(url=url, price="9 000 000")
    yield make_card(
        title="",
        text="",
        img_srcs=[],
        geo_labels=[None, "Округ"],
        publish_delta="a   b\n",
    )
    yield make_card(
        img_srcs=["a.jpg", None], metro_style="color: rgb(1);", metro_text="\nодна\n"
    )
    for hour in (0, 36, 72.001):
        yield make_card(url="/odd/gaps/", seen_at=at_hour(hour))


def _generate_pages():
    valid_html = make_card_html(url="/odd/page/")
    hidden_html = (
        f"<!-- {valid_html} --><script>{valid_html}</script><style>{valid_html}</style>"
    )
    for html in (
        valid_html,
        valid_html,
        valid_html.upper(),
        hidden_html,
        valid_html + valid_html[:-60],
        "< 3 <b",
        "\N{BOM}x\r\n",
    ):
        yield {
            "segment": "room1",
            "page_no": 1,
            "fetched_at": at_hour(191.999),
            "html": html,
        }


def _generate_house_pages():
    table_html = """<table><tr><td>Год постройки<td>19xx<tr><td>Год_постройки<td>1975
        <tr><td>Тип<td><td>a<tr><td>Тип<td><td>b<tr><td>Тип<td><td>a<tr><td>Лифты<tr><td>Лифты
        <tr><td>jkh_url<td>чужой<tr><td><td>x<tr><td colspan=3>Фасад</table>"""
    for hour, html in (
        (0, table_html),
        (1, "<table><tr><th>только шапка</table>"),
        (2, None),
    ):
        yield {"home_url": "odd", "fetched_at": at_hour(hour), "html": html}


EDGE_CASE_ROWS = {
    "listing_history": _assign_ids("row_id", _history()),
    "raw_cards": _assign_ids("card_id", _generate_cards()),
    "result_pages": _assign_ids("fetch_id", _generate_pages()),
    "house_pages": _assign_ids("fetch_id", _generate_house_pages()),
    "board_listings": _assign_ids(
        "row_id",
        (
            {
                "datetime": at_hour(0.0001),
                "text": text,
                "price": "12\n",
                "title": "1-к. квартира, 40 м², 2/5 эт.",
                "adress": "ЛЕСНАЯ ул., 12к2",
            }
            for text in TEXTS * 2
        ),
    ),
    "gazetteer": [
        {"address_key": key, "hit_rank": 1, "address": address, "lat": lat, "lon": lon}
        for key, address, lat, lon in (
            ("Центральная площадь, 1", "1234 123456 123456", 55.7539, 37.6208),
            ("Лесная улица, 12 корпус 2", "б", 0.0, 0.0),
            ("Лесная улица, 12 корпус 2", "а", -40.0, 179.9999),
            ("Большая Лесная улица, 1", "в", -40.0, -179.9999),
        )
    ],
    "registry_pages": [
        {
            "fetch_id": FIRST_ID,
            "page_no": 0,
            "html": """<table><tr><th>x<th colspan=2> Адрес
                <tr><td rowspan=2>1<td><a href="odd">ул. "Большая" Лесная, \\ 1</a>
                <tr><td><a href=" a,&#10;b ">address</a><tr><td>3<td><a href="">Лесная</a>
                <tr><td>4<td><a href="home_url"></a><tr><td>короткая""",
        }
    ],
    "buyer_requests": _assign_ids(
        "request_id", ({"request_text": text} for text in TEXTS)
    ),
    "crawl_plan": [
        {
            "segment": segment,
            "start_url": "https://room1.example/?",
            "params": params,
            "page_param": "p",
            "fetch_pages": num_pages,
        }
        for segment, params, num_pages in (
            ("none", [], 0),
            ("bare", [], 1),
            (
                "nulls",
                [{"param": None, "setting": "a b"}, {"param": "p", "setting": None}],
                2,
            ),
        )
    ],
}
