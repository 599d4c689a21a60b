"""Parse the main site's result pages into validated, typed listing records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from estatelake.functions import cards as fields
from estatelake.functions.dates import epoch_seconds
from estatelake.functions.extraction import prepare_for_parsing, records_of
from estatelake.functions.html import Field, TagSelector

# HTML selectors for a listing card and its fields on the main site.
CARD = TagSelector("div", "data-testid", "offer-card")
CARD_LAYOUT = {
    "title": Field((TagSelector("span", "data-mark", "OfferTitle"),)),
    "price": Field((TagSelector("span", "data-mark", "MainPrice"),)),
    "publish_delta": Field(
        (TagSelector("div", "class", "_93444fe79c--relative--IYgur"),)
    ),
    "url": Field(
        (TagSelector("div", "data-name", "LinkArea"), TagSelector("a")), "href"
    ),
    "text": Field((TagSelector("div", "data-name", "Description"),)),
    "geo_labels": Field((TagSelector("a", "data-name", "GeoLabel"),), every=True),
    "metro_style": Field(
        (TagSelector("div", "data-name", "UndergroundIconWrapper"),), "style"
    ),
    "metro_text": Field((TagSelector("div", "data-name", "SpecialGeo"),)),
    "img_srcs": Field(
        (TagSelector("div", "data-name", "Gallery"), TagSelector("img")),
        "src",
        every=True,
    ),
}


def explode_cards(
    pages: DataFrame,
    card_selector: TagSelector = CARD,
    layout: Mapping[str, Field] = CARD_LAYOUT,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Return one row per card with the page columns (except `html`), `card_pos` and the raw fields.

    Missing elements become null and empty elements become ''. With `keep_empty_pages`, a page
    without cards produces one row with a null `card_pos`.
    """
    page_cols = [name for name in pages.columns if name != "html"]
    explode_func = "posexplode_outer" if keep_empty_pages else "posexplode"
    return (
        prepare_for_parsing(pages)
        .withColumn("html", records_of("html", card_selector, layout))
        .selectExpr(*page_cols, f"{explode_func}(html) AS (card_pos, card)")
        .selectExpr(*page_cols, "card_pos", "card.*")
    )


def validate_cards(cards: DataFrame) -> DataFrame:
    """Add an `error` column with each raw card's validation error, or null if it is valid."""
    return cards.withColumn("error", fields.card_error())


def quarantine_cards(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw cards into valid and rejected DataFrames. Rejected rows include their `error`."""
    validated = validate_cards(cards)
    return validated.filter("error IS NULL").drop("error"), validated.filter(
        "error IS NOT NULL"
    )


def parse_card_fields(cards: DataFrame, seen_at: str = "seen_at") -> DataFrame:
    """Parse raw fields into numeric `price`, `publish_delta`, `id`, `img_list` and `datetime`."""
    return cards.withColumns(
        {
            "datetime": epoch_seconds(seen_at),
            "price": fields.clean_price("price"),
            "publish_delta": fields.clean_age("publish_delta"),
            "id": fields.listing_id("url"),
            "img_list": fields.image_urls("img_srcs"),
        }
    ).drop("img_srcs")


def parse_card_locations(cards: DataFrame) -> DataFrame:
    """Replace the raw geo labels and metro fields with six address and three metro columns."""
    location_cols = {
        **fields.split_address("geo_labels"),
        **fields.metro_fields("metro_style", "metro_text"),
    }
    return cards.withColumns(location_cols).drop(
        "geo_labels", "metro_style", "metro_text"
    )


def clean_cards(cards: DataFrame, seen_at: str = "seen_at") -> DataFrame:
    """Drop invalid raw cards and parse the rest into records with the listing history columns."""
    valid_cards = cards.filter(fields.card_error().isNull())
    return parse_card_locations(parse_card_fields(valid_cards, seen_at))
