import os
from pathlib import Path

import duckdb
import pytest

from linkrank.plans.settings import HOT_KEY_ROWS, overridden
from linkrank.session import get_session
from linkrank.sources.tables import SCHEMAS, table_path
from tests.brute_force import Graph
from tests.odd_rows import write_crawl_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "linkrank-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample crawls."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def crawl_dir(samples, tmp_path_factory):
    """Copy the smallest sample crawl, add edge-case rows to every table and return its path."""
    output_dir = tmp_path_factory.mktemp("crawl")
    write_crawl_with_edge_cases(samples / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(crawl_dir):
    """Yield an in-process DuckDB connection with the crawl tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(crawl_dir, name)}'"
            )
        yield connection


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with overridden(spark, {HOT_KEY_ROWS: "4"}):
        yield


@pytest.fixture(scope="session")
def crawl_graph(duck):
    """Load the crawl graph into memory to compute brute-force reference results."""
    vertices = [page for (page,) in duck.sql("SELECT id FROM vertices").fetchall()]
    return Graph(duck.sql("SELECT src, dst FROM edges").fetchall(), vertices)


@pytest.fixture(scope="session")
def crawl_sites(duck):
    return dict(duck.sql("FROM vertices WHERE id <> 0 AND site IS NOT NULL").fetchall())


@pytest.fixture(scope="session")
def crawl_ranks(duck):
    return dict(
        duck.sql("FROM saved_ranks WHERE id <> 0 AND isfinite(rank)").fetchall()
    )
