"""Parse building registry pages into a building index and building attributes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.extraction import prepare_for_parsing, extract_tables
from estatelake.functions.names import make_unique_names
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.small_tables import collect_if_small

# The header of the registry's address column, and the attribute that stores the page URL.
ADDRESS_LABEL = "Адрес"
PAGE_ATTRIBUTE = "jkh_url"
BUILDING_ID = "substring_index(home_url, '/', -1) AS building_id"


def explode_html_tables(pages: DataFrame) -> DataFrame:
    """Explode every HTML table into one row per body cell, keeping all page columns but `html`.

    Adds `table_pos`, `row_pos`, `col_pos`, the column's `label`, and the cell's `text` and `href`.
    """
    page_cols = [name for name in pages.columns if name != "html"]
    position_cols = ("table_pos", "row_pos", "col_pos")
    return (
        _with_tables(pages)
        .selectExpr(*page_cols, "posexplode(tables) AS (table_pos, grid)")
        .selectExpr(
            *page_cols,
            "table_pos",
            "grid.header",
            "posexplode(grid.rows) AS (row_pos, cells)",
        )
        .selectExpr("*", "posexplode(cells) AS (col_pos, cell)")
        .filter("cell IS NOT NULL")
        .selectExpr(
            *page_cols, *position_cols, "get(header, col_pos).text AS label", "cell.*"
        )
    )


def registry_index(list_pages: DataFrame, label: str = ADDRESS_LABEL) -> DataFrame:
    """Extract `row_pos`, `address` and `home_url` from column `label` of a page's first table."""
    page_cols = [name for name in list_pages.columns if name != "html"]
    return (
        _with_tables(list_pages)
        .selectExpr(*page_cols, "get(tables, 0) AS grid")
        .withColumn("column_no", F.array_position("grid.header.text", label))
        .selectExpr(
            *page_cols, "column_no", "posexplode(grid.rows) AS (row_pos, cells)"
        )
        .selectExpr(*page_cols, "row_pos", "get(cells, int(column_no) - 1) AS cell")
        .filter("cell IS NOT NULL")
        .selectExpr(
            *page_cols, "row_pos", "cell.text AS address", "cell.href AS home_url"
        )
    )


def house_attributes(house_pages: DataFrame) -> DataFrame:
    """Extract each building's distinct `(attribute, setting)` pairs, with page order in `pos`.

    `setting` is the row's third cell, falling back to the second. Heading rows, whose cells are
    identical, are dropped. Spaces in attribute names become `_`, and the page URL is appended last.
    """
    return (
        _latest_per_building(_with_pairs(_with_rows(house_pages)))
        .selectExpr("home_url", "posexplode(pairs) AS (pos, pair)")
        .selectExpr("home_url", "pos", BUILDING_ID, "pair.*")
    )


def attributes_to_map(house_pages: DataFrame) -> DataFrame:
    """Return `(home_url, attributes)` with the `house_attributes` pairs as a map.

    Duplicate attributes keep their last value.
    """
    reversed_pairs = _with_pairs(_with_rows(house_pages)).withColumn(
        "pairs", F.reverse("pairs")
    )
    return _latest_per_building(_with_map(reversed_pairs)).select(
        "home_url", "attributes"
    )


def house_attributes_first(house_pages: DataFrame) -> DataFrame:
    """Return `(home_url, building_id, attributes)`, keeping each attribute's first raw value.

    Values are read from the third cell only and default to ''. Heading rows are kept.
    """
    pairs_expr = """transform(
        filter(rows, cells -> get(cells, 0) IS NOT NULL),
        cells -> struct(cells[0] AS attribute, coalesce(get(cells, 2), '') AS setting)
    )"""
    pages = _with_map(_with_rows(house_pages).withColumn("pairs", F.expr(pairs_expr)))
    return _latest_per_building(pages).selectExpr("home_url", BUILDING_ID, "attributes")


def attributes_wide(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    map_col: str = "attributes",
    max_columns: int = 10_000,
) -> DataFrame:
    """Flatten `map_col` into columns; `columns` maps output column names to attributes.

    By default, every attribute becomes a column of the same name, with `_` added on a collision.
    Finding more than `max_columns` raises an error, since the query plan must list every column.
    """
    if columns is None:
        names = df.selectExpr(f"explode(map_keys({map_col})) AS name").distinct()
        collected_names = collect_if_small(names, max_columns)
        if collected_names is None:
            raise ValueError(
                f"Over {max_columns} attributes: name the wanted ones or allow more"
            )
        attributes = sorted(collected_names["name"].to_pylist())
        columns = dict(zip(make_unique_names(attributes, df.columns), attributes))
    value_cols = [
        F.col(map_col)[attribute].alias(name) for name, attribute in columns.items()
    ]
    return df.select("*", *value_cols).drop(df[map_col])


def map_entries(map_col: str) -> Column:
    """Format a map as an array of `key=value` strings sorted by key, omitting `=` for nulls."""
    return F.expr(
        f"transform(sort_array(map_entries({map_col})), e -> concat_ws('=', e.key, e.value))"
    )


def _with_tables(pages: DataFrame) -> DataFrame:
    downloaded = pages.filter("html IS NOT NULL")
    return (
        prepare_for_parsing(downloaded)
        .withColumn("tables", extract_tables("html"))
        .drop("html")
    )


def _with_rows(house_pages: DataFrame) -> DataFrame:
    """Add `rows`, the cell texts of each table row, and drop pages with no table rows."""
    nonempty = _with_tables(house_pages).filter("exists(tables, t -> size(t.rows) > 0)")
    return nonempty.selectExpr(
        "*", "transform(flatten(tables.rows), cells -> cells.text) AS rows"
    )


def _with_pairs(pages: DataFrame) -> DataFrame:
    """Add a `pairs` array to each page, as described in `house_attributes`."""
    raw_pairs = """transform(rows, cells -> struct(
        get(cells, 0) AS attribute, coalesce(get(cells, 2), get(cells, 1)) AS setting
    ))"""
    is_valid = "p.attribute IS NOT NULL AND p.attribute IS DISTINCT FROM p.setting"
    cleaned_pairs = f"""transform(
        array_distinct(filter({raw_pairs}, p -> {is_valid})),
        p -> struct(replace(p.attribute, ' ', '_') AS attribute, p.setting AS setting)
    )"""
    url_pair = f"struct('{PAGE_ATTRIBUTE}' AS attribute, home_url AS setting)"
    return pages.selectExpr("*", f"concat({cleaned_pairs}, array({url_pair})) AS pairs")


def _with_map(pages: DataFrame) -> DataFrame:
    """Add an `attributes` map built from `pairs`, keeping the first value of each attribute."""
    return (
        pages.selectExpr("*", "pairs.attribute AS names")
        .selectExpr("*", "sort_array(array_distinct(names)) AS keys")
        .selectExpr(
            "*",
            """map_from_arrays(
                keys, transform(keys, key -> pairs[array_position(names, key) - 1].setting)
            ) AS attributes""",
        )
    )


def _latest_per_building(pages: DataFrame) -> DataFrame:
    return first_per_key(pages, ["home_url"], "fetched_at DESC, fetch_id DESC")
