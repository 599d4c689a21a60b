"""Tests for parsing registry pages into table cells, building lists and attributes."""

from estatelake.functions.buildings import COMMON_ATTRIBUTES
from estatelake.jobs.registry import export_registry_index, read_exported_buildings
from estatelake.operators.registry import (
    attributes_to_map,
    attributes_wide,
    house_attributes_first,
)
from estatelake.plans import registry
from estatelake.sources.tables import scan_table
from tests import brute_force
from tests.support import assert_same_rows, make_df, at_hour, collect_dicts, table_rows

HOUSE_PAGE = """<table>
    <tr><td>Год постройки<td>1975 <tr><td>Площадь<td>м2<td>5400<td>лишняя
    <tr><td colspan=3>Фасад <tr><td>Лифты<td><td> <tr><td><td><td>
    <tr><td>Тип<td><td>a <tr><td>Тип<td><td>b <tr><td>Тип<td><td>a
</table>"""


def test_table_cells(spark, data_dir):
    expected = [
        {"source": source, "fetch_id": page["fetch_id"], **cell}
        for source, table in (("list", "registry_pages"), ("house", "house_pages"))
        for page in table_rows(data_dir, table)
        for cell in brute_force.parse_table_cells(page["html"])
    ]
    assert_same_rows(
        collect_dicts(registry.explode_html_tables(spark, data_dir)), expected
    )


def test_registry_index(spark, data_dir):
    expected = brute_force.registry_index(data_dir)
    assert_same_rows(collect_dicts(registry.registry_index(spark, data_dir)), expected)


def test_export_is_independent_of_append_count(spark, data_dir, tmp_path):
    rows_by_url = {}
    for row in brute_force.registry_index(data_dir):
        rows_by_url.setdefault(row["home_url"], []).append(row)
    expected = [
        {
            "home_url": home_url,
            "first_page": min(row["page_no"] for row in rows),
            "mentions": len(rows),
            "address": min(
                (row["address"] for row in rows if row["address"]), default=None
            ),
        }
        for home_url, rows in rows_by_url.items()
        if home_url
    ]
    export_registry_index(
        scan_table(spark, data_dir, "registry_pages"), str(tmp_path), appends=1
    )

    assert_same_rows(
        collect_dicts(registry.export_registry_index(spark, data_dir)), expected
    )
    assert_same_rows(
        collect_dicts(read_exported_buildings(spark, str(tmp_path))), expected
    )


def test_house_attributes(spark, data_dir):
    expected = [
        dict(
            home_url=url,
            pos=pos,
            building_id=url.split("/")[-1],
            attribute=name,
            setting=value,
        )
        for url, pairs in brute_force.attribute_pairs(data_dir).items()
        for pos, (name, value) in enumerate(pairs)
    ]
    assert_same_rows(
        collect_dicts(registry.house_attributes(spark, data_dir)), expected
    )


def test_attribute_maps(spark, data_dir):
    entries_by_url = {
        url: brute_force.get_house_info_entries(data_dir, url)
        for url in brute_force.building_rows(data_dir)
    }
    expected = [
        {"home_url": url, "n_attributes": len(entries), "entries": entries}
        for url, entries in entries_by_url.items()
    ]
    assert_same_rows(
        collect_dicts(registry.attributes_to_map(spark, data_dir)), expected
    )


def test_registry_details(spark, data_dir):
    indexed_urls = {row["home_url"] for row in brute_force.registry_index(data_dir)}
    expected = [
        dict(
            home_url=url, attribute=name, building_id=url.split("/")[-1], setting=value
        )
        for url, rows in brute_force.building_rows(data_dir).items()
        for name, value in {
            name: value or "" for name, _, value in reversed(rows) if name
        }.items()
        if url in indexed_urls
    ]
    assert_same_rows(
        collect_dicts(registry.build_registry_details(spark, data_dir)), expected
    )


def test_listing_building_table(spark, data_dir):
    newest_first = sorted(
        brute_force.featurized_history(data_dir), key=lambda row: -row["row_id"]
    )
    expected = []
    for row in {row["url"]: row for row in newest_first}.values():
        attributes = brute_force.attributes(data_dir, row["home_url"])
        values = {
            column: attributes.get(name) for column, name in COMMON_ATTRIBUTES.items()
        }
        expected.append(
            {key: row[key] for key in ("url", "row_id", "home_url")} | values
        )
    assert_same_rows(
        collect_dicts(registry.build_listing_building_table(spark, data_dir)), expected
    )


def test_attribute_parsers_apply_different_rules_to_same_page(spark):
    pages_df = make_df(spark, "house_pages", [(1, "/city/7", at_hour(0), HOUSE_PAGE)])

    assert attributes_to_map(pages_df).first().attributes == {
        "Год_постройки": "1975",
        "Площадь": "5400",
        "Лифты": None,
        "Тип": "b",
        "jkh_url": "/city/7",
    }
    assert house_attributes_first(pages_df).first().attributes == {
        "Год постройки": "",
        "Площадь": "5400",
        "Фасад": "Фасад",
        "Лифты": "",
        "Тип": "a",
    }


def test_all_attributes_become_columns_by_default(spark):
    rows = [(1, {"Площадь, кв.м": "5", "Тип": None}), (2, {"Тип": "a"}), (3, None)]
    wide_df = attributes_wide(
        make_df(spark, "id int, attributes map<string, string>", rows)
    )
    assert collect_dicts(wide_df.orderBy("id")) == [
        {"id": 1, "Площадь, кв.м": "5", "Тип": None},
        {"id": 2, "Площадь, кв.м": None, "Тип": "a"},
        {"id": 3, "Площадь, кв.м": None, "Тип": None},
    ]


def test_colliding_attribute_names_get_distinct_columns(spark, tmp_path):
    rows = [("/a/", {"Лифты": "1", "лифты": "2", "URL": "3"})]
    wide_df = attributes_wide(
        make_df(spark, "url string, attributes map<string, string>", rows)
    )
    wide_df.write.parquet(f"{tmp_path}/wide")
    assert collect_dicts(wide_df) == [
        {"url": "/a/", "URL_": "3", "Лифты": "1", "лифты_": "2"}
    ]
