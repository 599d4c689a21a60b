"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import datetime
import functools
from difflib import SequenceMatcher
from html.parser import HTMLParser

import numpy as np

from estatelake.plans import features_sql, ingestion_sql, registry_sql
from tests.support import run_duckdb_sql, table_rows

ADDRESS_COLUMNS = ("city", "okrug", "street", "house")


class Node:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, tag, name=None, value=None):
        def matches(node):
            actual = node.attributes.get(name)
            return (
                value in (actual or "").split() if name == "class" else actual == value
            )

        return [
            node for node in self.descendants() if node.tag == tag and matches(node)
        ]

    def first(self, *selector):
        return next(iter(self.all(*selector)), NULL_NODE)


class NullNode(Node):
    text = None


NULL_NODE = NullNode()


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node()
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th", "tr") and self.current.tag in ("td", "th"):
            self.current = self.current.parent
        if tag == "tr" == self.current.tag:
            self.current = self.current.parent
        self.current.children.append(Node(tag, attrs, self.current))
        if tag not in ("img", "br", "hr", "meta", "input"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        node = self.current
        while node.parent and node.tag != tag:
            node = node.parent
        self.current = node.parent or self.current

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse_cards(html):
    for position, node in enumerate(
        TreeBuilder(html).root.all("div", "data-testid", "offer-card")
    ):
        gallery = node.first("div", "data-name", "Gallery")
        image_urls = [image.attributes.get("src") for image in gallery.all("img")]
        icon = node.first("div", "data-name", "UndergroundIconWrapper")
        yield {
            "card_pos": position,
            "title": node.first("span", "data-mark", "OfferTitle").text,
            "price": node.first("span", "data-mark", "MainPrice").text,
            "publish_delta": node.first(
                "div", "class", "_93444fe79c--relative--IYgur"
            ).text,
            "url": node.first("div", "data-name", "LinkArea")
            .first("a")
            .attributes.get("href"),
            "text": node.first("div", "data-name", "Description").text,
            "geo_labels": [
                label.text for label in node.all("a", "data-name", "GeoLabel")
            ],
            "metro_style": icon.attributes.get("style"),
            "metro_text": node.first("div", "data-name", "SpecialGeo").text,
            "img_srcs": None if gallery is NULL_NODE else image_urls,
        }


def parse_board_card(html):
    root = TreeBuilder(html).root
    distance = root.first("span", "class", "geo-periodSection-bQIE4").text
    metro = root.first("div", "class", "geo-georeferences-SEtee").text
    style = root.first("i", "class", "geo-icon-Cr9YM").attributes.get("style")
    fields = {
        "publish_delta": root.first("div", "data-marker", "item-date").text,
        "id": next(root.descendants(), NULL_NODE).attributes.get("id"),
        "url": root.first("a").attributes.get("href"),
        "title": root.first("a").attributes.get("title"),
        "text": root.first("meta").attributes.get("content"),
        "price": root.first("meta", "itemprop", "price").attributes.get("content"),
        "jk": root.first("div", "data-marker", "item-development-name").text or "",
        "adress": root.first("div", "data-marker", "item-address").first("span").text,
        "metro_dist": distance,
        "metro": metro and metro.replace(distance or "", ""),
        "metro_branch": style and style.replace("background-color:", ""),
    }
    first_missing = [*fields.values(), None].index(None)
    return {**fields, **dict.fromkeys(list(fields)[first_missing:])}


def parse_table_cells(html):
    for table_pos, table in enumerate(TreeBuilder(html).root.all("table")):
        rows, header = table.all("tr"), table.first("thead").all("tr")
        while not table.all("thead") and rows and not rows[0].all("td"):
            header.append(rows.pop(0))
        labels = _build_cell_grid(header)
        for (row_pos, col_pos), cell in sorted(
            _build_cell_grid([r for r in rows if r not in header]).items()
        ):
            label = labels.get((len(header) - 1, col_pos), {}).get("text")
            yield dict(
                table_pos=table_pos,
                row_pos=row_pos,
                col_pos=col_pos,
                label=label,
                **cell,
            )


def _build_cell_grid(rows):
    grid = {}
    for top, row in enumerate(rows):
        for node in (node for node in row.descendants() if node.tag in ("td", "th")):
            left = next(column for column in range(1000) if (top, column) not in grid)
            text = " ".join(node.text.split())
            href = node.first("a").attributes.get("href")
            for y in range(
                top, min(len(rows), top + int(node.attributes.get("rowspan", 1)))
            ):
                for x in range(left, left + int(node.attributes.get("colspan", 1))):
                    grid.setdefault((y, x), {"text": text or None, "href": href})
    return grid


def similarity_score(candidate, target):
    return SequenceMatcher(None, candidate, target, autojunk=False).ratio()


def address_of(listing):
    return tuple(listing[field] or "" for field in ADDRESS_COLUMNS)


def time_of(listing):
    return listing["datetime"], listing["row_id"]


def get_listing_month(listing):
    timestamp = datetime.datetime.fromtimestamp(listing["datetime"] // 1, datetime.UTC)
    return timestamp.date().replace(day=1)


@functools.cache
def registry_index(data_dir):
    rows = []
    for page in table_rows(data_dir, "registry_pages"):
        cells = [
            c
            for c in parse_table_cells(page["html"])
            if (c["table_pos"], c["label"]) == (0, "Адрес")
        ]
        rows += [
            {
                "fetch_id": page["fetch_id"],
                "row_pos": cell["row_pos"],
                "page_no": page["page_no"],
                "address": cell["text"],
                "home_url": cell["href"],
            }
            for cell in cells
            if cell["col_pos"] == min(other["col_pos"] for other in cells)
        ]
    return rows


@functools.cache
def building_rows(data_dir):
    """Return the first three cell texts per table row of each building's latest page with rows."""
    buildings = {}
    pages = table_rows(data_dir, "house_pages")
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"])):
        rows = {}
        for cell in parse_table_cells(page["html"]):
            rows.setdefault((cell["table_pos"], cell["row_pos"]), {})[
                cell["col_pos"]
            ] = cell["text"]
        if rows:
            buildings[page["home_url"]] = [
                tuple(map(row.get, range(3))) for row in rows.values()
            ]
    return buildings


@functools.cache
def attribute_pairs(data_dir):
    buildings = {}
    for home_url, rows in building_rows(data_dir).items():
        pairs = dict.fromkeys(
            (name, value or unit) for name, unit, value in rows if name
        )
        valid_pairs = [
            (name.replace(" ", "_"), value) for name, value in pairs if name != value
        ]
        buildings[home_url] = [*valid_pairs, ("jkh_url", home_url)]
    return buildings


def attributes(data_dir, home_url):
    return dict(attribute_pairs(data_dir).get(home_url, ()))


def get_house_info_entries(data_dir, home_url):
    pairs = sorted(attributes(data_dir, home_url).items())
    return [
        name if value is None else f"{name}={value}" for name, value in pairs
    ] or None


def best_matches(data_dir, listings):
    """Return the best-matching search hit for each address in `listings`."""
    hits_by_url, matches = {}, {}
    for hit in table_rows(data_dir, "search_hits"):
        if None not in hit.values():
            hits_by_url.setdefault(hit["search_url"], []).append(hit)
    for keys in run_duckdb_sql(
        registry_sql.ADDRESS_KEYS, data_dir, listing_history=listings
    ):
        ranked = sorted(
            (
                -similarity_score(hit["address"], keys["address_key"]),
                hit["pos"],
                hit["home_url"],
                hit["address"],
            )
            for hit in hits_by_url.get(keys["search_url"], [])
        )
        best = (*ranked[0][2:], -ranked[0][0]) if ranked else (None, None, None)
        matches[address_of(keys)] = dict(
            zip(("home_url", "matched_address", "score"), best)
        )
    return matches


def featurize(data_dir, listings):
    """Return `listings` with all features added. Each listing must have a `row_id`."""
    rows = {listing["row_id"]: dict(listing) for listing in listings}
    for sql in (
        features_sql.TITLE_FEATURES,
        features_sql.TEXT_FEATURES,
        features_sql.GEO_FEATURES,
    ):
        for features in run_duckdb_sql(sql, data_dir, listing_history=listings):
            rows[features["row_id"]].update(features)
    matches = best_matches(data_dir, listings)
    for row in rows.values():
        row.update(matches[address_of(row)])
        row["advanced_home_info"] = get_house_info_entries(data_dir, row["home_url"])
    return list(rows.values())


@functools.cache
def featurized_history(data_dir):
    return featurize(data_dir, table_rows(data_dir, "listing_history"))


def get_latest_adverts(data_dir):
    sorted_rows = sorted(featurized_history(data_dir), key=time_of)
    return list({row["url"]: row for row in sorted_rows}.values())


def get_latest_flats(data_dir):
    return [
        row for row in get_latest_adverts(data_dir) if row["price"] > 0 and row["m2"]
    ]


def validate_cards(pages):
    """Parse the cards in `pages`, cleaning valid ones and setting `error` on invalid ones."""
    parsed_cards = [
        {**page, **fields, "seen_at": page["fetched_at"], "error": None}
        for page in pages
        for fields in parse_cards(page["html"])
    ]
    raw_cards = [
        {**fields, "card_id": index, "row_id": index}
        for index, fields in enumerate(parsed_cards)
    ]
    cards = [dict(fields) for fields in raw_cards]
    for sql in (
        ingestion_sql.REJECTED_CARDS,
        ingestion_sql.CLEAN_CARDS,
        ingestion_sql.CARD_LOCATIONS,
    ):
        for fields in run_duckdb_sql(sql, raw_cards=raw_cards):
            cards[fields["card_id"]].update(fields)
    return cards


@functools.cache
def board_tokens(data_dir):
    fields = ("text", "adress", "metro_dist", "metro", "rooms")
    return {
        row["row_id"]: ". ".join(str(row[field]) for field in fields).lower().split()
        for row in table_rows(data_dir, "board_listings")
    }


def compute_unit_embeddings(texts, word_vectors):
    """Return the L2-normalized mean word vector of each token list, omitting zero vectors."""
    sums = {
        key: sum(word_vectors.get(word, 0) for word in words)
        for key, words in texts.items()
    }
    return {
        key: total / np.linalg.norm(total)
        for key, total in sums.items()
        if np.any(total)
    }


def cosine_margin(words, unit_vectors, texts):
    """Return the mean cosine similarity of the top 10% of word pairs minus that of the rest.

    Pairs are ranked by co-occurrence lift in `texts`.
    """
    doc_terms = np.array(
        [[word in text for word in words] for text in map(set, texts)], float
    )
    embeddings = np.array([unit_vectors[word] for word in words])
    pairs = np.triu_indices(len(words), 1)
    lift = (
        doc_terms.T @ doc_terms / np.outer(doc_terms.sum(axis=0), doc_terms.sum(axis=0))
    )[pairs]
    top_decile, others = np.split(
        (embeddings @ embeddings.T)[pairs][np.argsort(-lift)], [len(lift) // 10]
    )
    return top_decile.mean() - others.mean()
