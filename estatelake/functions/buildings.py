"""Extract typed values from a building's registry attribute map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry keys for commonly used attributes.
YEAR_BUILT = "Год_постройки"
WALLS = "Материал_стен"
COMMON_ATTRIBUTES = {
    "year_built": YEAR_BUILT,
    "floors": "Количество_этажей",
    "walls": WALLS,
    "total_area": "Общая_площадь",
    "lifts": "Лифты",
    "element_type": "Тип",
}


def year_built(attributes: str) -> Column:
    """Return the construction year, or null if the registry value is not exactly four digits."""
    year = f"{attributes}['{YEAR_BUILT}']"
    return F.expr(rf"if(regexp_like({year}, r'\A[0-9]{{4}}\z'), int({year}), NULL)")
