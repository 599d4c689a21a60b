"""Validate and clean the raw fields of a listing card."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address labels in card display order, and the currency suffix on prices.
ADDRESS_LABELS = ("city", "okrug", "metro", "district", "street", "house")
CURRENCY_SUFFIX = "\N{NO-BREAK SPACE}₽"


def card_error() -> Column:
    """Return the first validation error for a raw card, or null if it is valid."""
    return F.expr(f"""
        CASE
            WHEN title IS NULL THEN 'no_title'
            WHEN price IS NULL THEN 'no_price'
            WHEN publish_delta IS NULL THEN 'no_age'
            WHEN url IS NULL THEN 'no_link'
            WHEN NOT contains(url, '/') THEN 'bad_link'
            WHEN text IS NULL THEN 'no_text'
            WHEN img_srcs IS NULL THEN 'no_gallery'
            WHEN exists(img_srcs, src -> src IS NULL) THEN 'bad_image'
            WHEN NOT {_is_amount_sql("price")} THEN 'bad_price'
        END
    """)


def clean_price(price: str) -> Column:
    """Parse a price label such as `9 400 000 ₽` as a double; return null if malformed."""
    return F.expr(f"if({_is_amount_sql(price)}, double({_amount_sql(price)}), NULL)")


def clean_age(publish_delta: str) -> Column:
    """Remove newlines from a listing's age and replace double spaces with single spaces."""
    return F.expr(rf"replace(replace({publish_delta}, '\n'), '  ', ' ')")


def listing_id(url: str) -> Column:
    """Extract the listing ID from the second-to-last URL segment, e.g. `12` in `/flat/12/`."""
    return F.expr(f"try_element_at(split({url}, '/'), -2)")


def image_urls(sources: str) -> Column:
    """Filter gallery URLs to `.jpg` images, preserving order and duplicates."""
    return F.expr(f"filter({sources}, src -> endswith(src, '.jpg'))")


def normalize_house(house: str) -> Column:
    """Expand the block abbreviation, e.g. `12К2` to `12 корпус 2`, and replace null with ''."""
    return F.expr(f"replace(coalesce({house}, ''), 'К', ' корпус ')")


def split_address(labels: str) -> dict[str, Column]:
    """Map address labels to columns by position. A missing label shifts the later ones."""
    label_exprs = {
        name: f"get({labels}, {index})" for index, name in enumerate(ADDRESS_LABELS)
    }
    columns = {name: F.expr(expr) for name, expr in label_exprs.items()}
    return {**columns, "house": normalize_house(label_exprs["house"])}


def metro_fields(style: str, text: str) -> dict[str, Column]:
    """Extract the metro line colour, station and distance; all are '' if any is missing."""
    lines = rf"array_remove(split({text}, '\n'), '')"
    field_exprs = {
        "metro_branch": f"replace(replace({style}, 'color: rgb'), ';')",
        "metro_name": f"get({lines}, 0)",
        "metro_dist": f"get({lines}, 1)",
    }
    is_complete = f"{style} IS NOT NULL AND size({lines}) >= 2"
    return {
        name: F.expr(f"if({is_complete}, {expr}, '')")
        for name, expr in field_exprs.items()
    }


def _amount_sql(price: str) -> str:
    return f"replace(replace({price}, '{CURRENCY_SUFFIX}'), ' ')"


def _is_amount_sql(price: str) -> str:
    return rf"regexp_like({_amount_sql(price)}, r'\A[0-9]+(\.[0-9]+)?\z')"
