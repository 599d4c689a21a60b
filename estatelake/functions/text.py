"""Feature extraction and tokenization for free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
# Split on Unicode whitespace and the four ASCII separator control characters, as Arrow does.
TOKEN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
# The fields that make up the searchable text of a board listing.
BOARD_TEXT_FIELDS = ("text", "adress", "metro_dist", "metro", "rooms")


def text_flags(lower_text: str) -> dict[str, Column]:
    """Flag mentions of a lot number, residential complex or park in a lowercased description."""
    # Put the literal before the lookbehind so the regex engine can skip ahead to it.
    park_pattern = f"парк(?<!{WORD_CHARACTER}парк)(?!{WORD_CHARACTER})"
    return {
        "is_lot": F.expr(rf"regexp_like({lower_text}, r'\p{{Nd}}{{5}}')"),
        "is_jk": F.expr(f"contains({lower_text}, 'жк')"),
        "has_park": F.expr(
            f"contains({lower_text}, 'парк') AND {lower_text} RLIKE r'{park_pattern}'"
        ),
    }


def bathroom_type(lower_text: str) -> Column:
    """Concatenate the first word after `санузел` and the first before it; null if neither exists."""
    word = f"({WORD_CHARACTER}{{2,}}+)"
    after = f"regexp_extract({lower_text}, r'санузел {word}')"
    before = f"regexp_extract({lower_text}, r'(?<!{WORD_CHARACTER}){word} санузел')"
    combined = f"if(contains({lower_text}, 'санузел'), concat({after}, {before}), NULL)"
    return F.expr(f"nullif({combined}, '')")


def compose_text(
    fields: Sequence[str] = BOARD_TEXT_FIELDS, null_token: str = "None"
) -> Column:
    """Concatenate `fields` with `. ` as the separator, replacing nulls with `null_token`."""
    values = ", ".join(f"string({field})" for field in fields)
    return F.array_join(F.expr(f"array({values})"), ". ", null_token)


def tokenize(text: str) -> Column:
    """Lowercase the text and split it on whitespace, leaving punctuation attached."""
    return F.expr(f"regexp_extract_all(lower({text}), r'{TOKEN_PATTERN}', 0)")


def separate_characters(text: Column | str) -> Column:
    """Insert a space after each character for character-level tokenization."""
    return F.regexp_replace(text, "(?s).", "$0 ")
