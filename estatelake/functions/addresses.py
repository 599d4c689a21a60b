"""Lookup and matching keys for addresses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields that identify an address, in registry search order, and the search URL prefix.
ADDRESS_FIELDS = ("city", "okrug", "street", "house")
REGISTRY_SEARCH_URL = "https://registry.example/search?searchtype=house&address="
# Fields used in geocoder queries.
KEY_FIELDS = ("street", "house")

# Generic street and building types, which are not part of the name.
ADDRESS_STOPWORDS = (
    "улица",
    "проспект",
    "переулок",
    "бульвар",
    "проезд",
    "шоссе",
    "набережная",
    "корпус",
    "строение",
)
NAME_WORD_PATTERN = (
    rf"(?<!\p{{L}})(?!(?:{'|'.join(ADDRESS_STOPWORDS)})(?!\p{{L}}))\p{{L}}{{5,}}"
)


def full_address() -> Column:
    """Return the building lookup key: a struct of `ADDRESS_FIELDS` with nulls replaced by ''."""
    fields = ", ".join(f"coalesce({field}, '') AS {field}" for field in ADDRESS_FIELDS)
    return F.expr(f"struct({fields})")


def address_key(fields: Sequence[str] = KEY_FIELDS) -> Column:
    """Build the `street, house` key used for geocoding and matching registry addresses."""
    return F.expr(f"array_join(array({', '.join(fields)}), ', ', '')")


def search_url(prefix: str = REGISTRY_SEARCH_URL) -> Column:
    """Build the registry search URL from `ADDRESS_FIELDS`."""
    query = (
        f"replace(array_join(array({', '.join(ADDRESS_FIELDS)}), ' ', ''), ' ', '+')"
    )
    # url_encode uses HTML form encoding; the URL needs '/' and '~' unescaped and '*' escaped.
    encoded = f"replace(replace(replace(url_encode({query}), '%2F', '/'), '%7E', '~'), '*', '%2A')"
    return F.concat(F.lit(prefix), F.expr(encoded))


def postcodes(address: str) -> Column:
    """Extract all sequences of five or more digits, in order."""
    return F.expr(rf"regexp_extract_all({address}, r'\p{{Nd}}{{5,}}', 0)")


def extract_name_words(address: str) -> Column:
    """Extract sorted, distinct, lowercase street name tokens of five or more letters."""
    tokens = f"regexp_extract_all(lower({address}), r'{NAME_WORD_PATTERN}', 0)"
    return F.expr(f"sort_array(array_distinct({tokens}))")


def address_signature(address: str) -> Column:
    """Name words and numbers in order, so `Лесная ул., 12к2` equals `Лесная улица, 12 корпус 2`."""
    return F.expr(
        f"array_join(regexp_extract_all(lower({address}), r'{NAME_WORD_PATTERN}|[0-9]+', 0), ' ')"
    )
