"""Tests for extracting elements and tables from malformed HTML, using synthetic pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from estatelake.functions.html import Field, Page, TagSelector
from estatelake.functions.html_tables import read_tables
from tests.brute_force import TreeBuilder

FRAGMENTS = [
    *(
        "<div>",
        "<div class='a b'>",
        '<DIV CLASS="b">',
        "<div class=ab>",
        "</div>",
        "</div >",
    ),
    *(
        "<span>",
        "</span>",
        "<span/>",
        "<p>",
        "</b>",
        "<br>",
        "<img src=x>",
        "<a href='1>2'>",
    ),
    *("<!-- <div class=b> -->", "<script>'<div class=b>'</script>", "<!DOCTYPE html>"),
    *("текст", " ", "\n", "&amp;", "&nbsp;", "&#178;", "1 < 2", ">"),
]


def extract_cell_texts(html):
    """Return the cell texts of each table's header and body."""
    return [
        [[cell and cell[0] for cell in row] for row in (header, *rows)]
        for header, rows in read_tables(html)
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_extracted_elements_match_stdlib_parser(html):
    expected = [node.text for node in TreeBuilder(html).root.all("div", "class", "b")]
    assert (
        Page(html).read(Field((TagSelector("div", "class", "b"),), every=True))
        == expected
    )


@given(
    st.lists(st.sampled_from([*"<>/='\" !-a&", "table", "<td", "<tr>", "rowspan"])).map(
        "".join
    )
)
def test_malformed_html_does_not_raise(html):
    Page(html).read(Field((TagSelector("*"), TagSelector("a")), "a"))
    read_tables("<table>" + html)


@pytest.mark.parametrize(
    ("html", "href"),
    [
        ('<a href="x" href="y">', "x"),
        ("<a data-href='y' HREF = /x/>", "/x/"),
        ("<a href>", ""),
        ('<a title="href=y">', None),
        ('<a href="?a=1&copy=2&amp;b=&#51;">', "?a=1&copy=2&b=3"),
        ('<a href="cut off', None),
    ],
)
def test_attribute_values(html, href):
    assert Page(html).read(Field((TagSelector("a"),), "href")) == href


def test_oversized_numeric_entity_is_not_decoded():
    entity = f"&#{'1' * 5000};"
    assert Page(f"<p>{entity}").read(Field((TagSelector("p"),))) == entity


def test_distinguishes_missing_and_empty_elements():
    images_field = Field((TagSelector("p"), TagSelector("img")), "src", every=True)
    assert Page("<img src=x>").read(images_field) is None
    assert Page("<p></p><img src=x>").read(images_field) == []
    assert Page("<p><img><img src=x>").read(images_field) == [None, "x"]
    assert Page("<p></p>").read(Field((TagSelector("p"),))) == ""


def test_spanning_cells_are_repeated_and_short_rows_are_not_padded():
    html = (
        "<table><tr><td colspan=2>a<td rowspan=9>b<tr><td>c<tr><td>d<td>e<td>f</table>"
    )
    assert extract_cell_texts(html) == [
        [[], ["a", "a", "b"], ["c", None, "b"], ["d", "e", "b", "f"]]
    ]


@pytest.mark.parametrize("span", ["0", "", "x", "-2"])
def test_invalid_colspan_defaults_to_one(span):
    assert extract_cell_texts(f"<table><tr><td colspan='{span}'>a<td>b") == [
        [[], ["a", "b"]]
    ]


def test_column_names_come_from_last_header_row():
    implicit_header_html = "<table><tr><th>a<tr><th>b<tr><th>c<td>d<tr><th>e</table>"
    explicit_header_html = (
        "<table><thead><tr><td>a<tbody><tr><th>b<tfoot><tr><td>c</table>"
    )
    assert extract_cell_texts(implicit_header_html + explicit_header_html) == [
        [["b"], ["c", "d"], ["e"]],
        [["a"], ["b"], ["c"]],
    ]


def test_nested_table_rows_are_parsed_separately():
    html = "<table><tr><td>a <table><tr><td><a href=x>b</a></table> c<td>d</table>"
    assert read_tables(html) == [
        ([], [[("a b c", "x"), ("d", None)]]),
        ([], [[("b", "x")]]),
    ]


def test_cell_has_normalized_whitespace_and_first_link_href():
    html = "<table><td> a&nbsp;\n<b>b</b> </td>lost<td>&nbsp;<td><a>c</a><a href=x></a></table>"
    assert read_tables(html) == [([], [[("a b", None), (None, None), ("c", None)]])]


def test_header_rowspan_extends_into_body():
    html = (
        "<table><tr><th rowspan=2>N</th><th>Адрес</th></tr><tr><td>x</td></tr></table>"
    )
    assert extract_cell_texts(html) == [[["N", "Адрес"], ["N", "x"]]]
