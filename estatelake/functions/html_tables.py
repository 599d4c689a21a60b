"""Parse HTML tables into grids of cells, inferring omitted end tags."""

from dataclasses import dataclass, field
from itertools import takewhile

from estatelake.functions.html import attribute_value, split_markup

CELL_TAGS = ("td", "th")
ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
# Any of these start or end tags closes the current cell.
STRUCTURE_TAGS = frozenset(
    slash + name
    for slash in ("", "/")
    for name in (*CELL_TAGS, "tr", *ROW_GROUP_TAGS, "table")
)
# Maximum spans allowed by the HTML standard.
MAX_SPAN = {"colspan": 1000, "rowspan": 65534}


@dataclass
class _Cell:
    tag: str
    attributes: str
    first_text: int
    end_text: int | None = None
    link: str | None = None


@dataclass
class _Table:
    head: list[list[_Cell]] | None = None
    body: list[list[_Cell]] = field(default_factory=list)
    in_head: bool = False
    row: list[_Cell] | None = None
    cell: _Cell | None = None

    def start_row(self) -> None:
        self.row = []
        (self.head if self.in_head else self.body).append(self.row)


def read_tables(html: str) -> list[tuple[list, list[list]]]:
    """Return each table's last header row and its body rows as lists of `(text, href)` cells."""
    texts, tags, attributes = split_markup(html)
    grids = []
    for table in _find_tables(tags, attributes):
        if table.head is None:
            # Expand all rows as one grid because a header cell may span into the body.
            grid = _expand_cell_spans(table.body, texts)
            headers = list(
                takewhile(lambda row: {cell.tag for cell in row} == {"th"}, table.body)
            )
            head = grid[: len(headers)]
            body = grid[len(headers) :]
        else:
            head = _expand_cell_spans(table.head, texts)
            body = _expand_cell_spans(table.body, texts)
        grids.append((head[-1] if head else [], body))
    return grids


def _find_tables(tags: list[str | None], attributes: list[str]) -> list[_Table]:
    tables, open_tables = [], []
    for next_text_index, tag in enumerate(tags, start=1):
        if tag == "table":
            tables.append(_Table())
            open_tables.append(tables[-1])
        elif tag == "a":
            for table in open_tables:
                if table.cell and table.cell.link is None:
                    table.cell.link = attributes[next_text_index - 1]
        elif tag in STRUCTURE_TAGS and open_tables:
            table = open_tables[-1]
            if table.cell:
                table.cell.end_text, table.cell = next_text_index, None
            if tag in CELL_TAGS:
                if table.row is None:
                    table.start_row()
                table.cell = _Cell(
                    tag, attributes[next_text_index - 1], next_text_index
                )
                table.row.append(table.cell)
            elif tag in ("/td", "/th"):
                continue
            elif tag == "tr":
                table.start_row()
            elif tag == "/tr":
                table.row = None
            elif tag == "/table":
                open_tables.pop()
            else:
                table.row, table.in_head = None, tag == "thead"
                if table.in_head and table.head is None:
                    table.head = []
    return tables


def _expand_cell_spans(rows: list[list[_Cell]], texts: list[str]) -> list[list]:
    """Copy each cell to every grid position it spans. Gaps before a row-spanning cell are None."""
    grid: list[list] = [[] for _ in rows]
    for index, (row, grid_row) in enumerate(zip(rows, grid)):
        for cell in row:
            text = " ".join("".join(texts[cell.first_text : cell.end_text]).split())
            content = (
                text or None,
                attribute_value(cell.link, "href") if cell.link else None,
            )
            if not cell.attributes and None not in grid_row:
                grid_row.append(content)
                continue
            start = grid_row.index(None) if None in grid_row else len(grid_row)
            end = start + _parse_span(cell, "colspan")
            for target_row in grid[index : index + _parse_span(cell, "rowspan")]:
                target_row.extend([None] * (end - len(target_row)))
                target_row[start:end] = [
                    existing or content for existing in target_row[start:end]
                ]
    return grid


def _parse_span(cell: _Cell, attribute: str) -> int:
    value = attribute_value(cell.attributes, attribute)
    if value is None or not value.strip().isdecimal():
        return 1
    return int(min(max(float(value), 1), MAX_SPAN[attribute]))
