"""Helpers for building test data and comparing results."""

import datetime
import functools
import math
import tracemalloc

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estatelake.sources.schemas import INPUT_TABLES

BASE_TIMESTAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)


def at_hour(hours):
    """Return the timestamp `hours` hours after 2024-01-01 00:00 UTC."""
    return BASE_TIMESTAMP + datetime.timedelta(hours=hours)


def make_card(**overrides):
    """Build a valid synthetic raw card with `overrides` applied."""
    return {
        "card_id": 1,
        "update_date": BASE_TIMESTAMP.date(),
        "seen_at": BASE_TIMESTAMP,
        "segment": "room2",
        "title": "2-комн. кв., 54,3 м², 5/9 этаж",
        "price": "12 500 000\N{NO-BREAK SPACE}₽",
        "publish_delta": "вчера",
        "url": "/flat/123/",
        "text": "рядом парк",
        "geo_labels": [
            "Город",
            "Округ",
            "м. Лесная",
            "р-н Лесной",
            "Лесная улица",
            "12К2",
        ],
        "img_srcs": ["a.jpg"],
        **overrides,
    }


def make_card_html(url="/flat/123/", price="12 500 000"):
    """Build the HTML for a valid synthetic card."""
    labels = "".join(
        f'<a data-name="GeoLabel">{label}</a>' for label in make_card()["geo_labels"]
    )
    return f"""<div data-testid="offer-card">
        <div data-name="Gallery"><img src="a.jpg"><img src="b.png"><img src="c.JPG"></div>
        <div data-name="LinkArea"><a href="{url}">открыть</a></div>
        <span data-mark="OfferTitle"><span>2-комн. кв., 54,3 м², 5/9 этаж</span></span>
        <span data-mark="MainPrice">{price}&nbsp;₽</span>
        <div class="_93444fe79c--relative--IYgur">2  часа назад</div>{labels}
        <div data-name="UndergroundIconWrapper" style="color: rgb(0, 120, 190);"></div>
        <div data-name="SpecialGeo">Лесная&#10;5 минут пешком</div>
        <div data-name="Description">ЖК Заря, рядом парк. Лот 123456. Санузел раздельный</div>
    </div>"""


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples or dicts (which may omit columns).

    `schema` is a DDL string or the name of an input table.
    """
    spark_schema = StructType.fromDDL(INPUT_TABLES.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, records):
    """Build a DataFrame from records. See `make_arrow_table` for the accepted inputs."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def group_by_key(items, key):
    """Group items into a dict of lists by `key(item)`."""
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


@functools.cache
def table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_sql(statement, data_dir=None, **table_overrides):
    """Run DuckDB SQL on the tables in `data_dir`, substituting any records given in `table_overrides`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if name in table_overrides:
                connection.register(name, make_arrow_table(name, table_overrides[name]))
            elif data_dir is not None:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table().to_pylist()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_scan_metric(df, metric="numOutputRows"):
    """Execute a DataFrame and sum a metric (rows read by default) across its Parquet scans."""

    def sum_metric(plan):
        name, children = plan.nodeName(), plan.children()
        if name.startswith("Scan parquet"):
            return plan.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            return sum_metric(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(plan.plan())
        return sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_metric(fresh_df._jdf.queryExecution().executedPlan())


def measure_peak_memory(func):
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order, with a float tolerance of 1e-9."""
    assert len(actual) == len(expected)
    columns = sorted(expected[0]) if expected else []
    float_columns = {
        name for row in expected for name in columns if _contains_floats(row[name])
    }
    columns.sort(key=float_columns.__contains__)

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _sort_key([row[name] for name in columns]))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in columns
            if not _approx_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _contains_floats(value):
    return isinstance(value[0] if isinstance(value, list) and value else value, float)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (True, [_sort_key(element) for element in value])
    return (value is not None, value)


def _approx_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_approx_equal, a, b))
    return a == b
