import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from estatelake.session import build_session
from estatelake.sources.schemas import INPUT_TABLES
from tests.odd_rows import EDGE_CASE_ROWS


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Tests run many short queries, too brief to amortize the cost of the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return a directory of the sample tables with handwritten edge-case rows appended."""
    source_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("tables", "sf0.01")
    )
    target_dir = tmp_path_factory.mktemp("tables")
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="session")
def large_data_dir():
    """Return a directory of tables large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    """Force every join onto the large-table path: shuffle, skew detection and salting."""
    monkeypatch.setattr("estatelake.scaling.joins.SMALL_FACTS_BYTES", -1)
    monkeypatch.setattr("estatelake.scaling.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("estatelake.scaling.joins.MIN_ROWS_PER_SALT", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
