"""Parsing for listing titles of the form `2-комн. кв., 61,5 м², 3/9 этаж`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area and floor patterns. Only the first candidate on each line is tried, which keeps matching
# linear. This is safe because a unit that does not follow it cannot follow a later one either.
INTEGER_AREA_PATTERN = r"(?md)^[^0-9\n]*+([0-9]++)[^\n]*м²"
FRACTIONAL_AREA_PATTERN = r"(?md)^[^0-9\n]*+([0-9]++(?:\.[0-9]++)?+)[^\n]*м²"
FLOORS_PATTERN = r"(?md)^(?>[^\n]*?(?<![0-9])([0-9]++)/([0-9]++))[^\n]*эт"


def split_title(title_col: str) -> Column:
    """Split a title on commas, treating a comma directly before a digit as a decimal point."""
    return F.expr(f"split(regexp_replace({title_col}, ',(?=[0-9])', '.'), ',')")


def parse_title_fields(
    parts_col: str, fractional_area: bool = False
) -> dict[str, Column]:
    """Extract `rooms`, `m2`, `floor` and `max_floor` from a split, lowercased title."""
    area_pattern = FRACTIONAL_AREA_PATTERN if fractional_area else INTEGER_AREA_PATTERN

    def extract_number(part_index: int, pattern: str, group: int) -> Column:
        match_expr = (
            f"regexp_extract(get({parts_col}, {part_index}), r'{pattern}', {group})"
        )
        return F.expr(f"try_cast({match_expr} AS double)")

    return {
        "rooms": F.expr(f"get({parts_col}, 0)"),
        "m2": extract_number(1, area_pattern, 1),
        "floor": extract_number(2, FLOORS_PATTERN, 1),
        "max_floor": extract_number(2, FLOORS_PATTERN, 2),
    }
