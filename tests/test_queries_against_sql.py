"""Check that each query with a DuckDB reference query returns the same rows as that reference."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from linkrank.cli import named_queries
from linkrank.plans.settings import overridden
from tests.support import assert_same_table

QUERIES = named_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def assert_matches_reference_sql(duck, name, actual):
    expected = duck.sql(REFERENCE_SQL[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)


@pytest.fixture
def check(spark, crawl_dir, duck):
    def run_and_compare(name):
        assert_matches_reference_sql(
            duck, name, QUERIES[name](spark, crawl_dir).toArrow()
        )

    return run_and_compare


@pytest.fixture(scope="module")
def running(request, spark, crawl_dir):
    """Submit the selected queries to a thread pool and yield their futures by name.

    On a dataset this small, each query spends most of its time waiting.
    """

    def run_query(name):
        return QUERIES[name](spark.newSession(), crawl_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if "running" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(running, duck, name):
    assert_matches_reference_sql(duck, name, running[name].result())


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    "name",
    [
        "dense_page_ids",
        "inlink_index",
        "link_lifetimes",
        "rank_positions",
        "rank_step",
        "similar_link_lists",
        "site_rank_flow",
        "stream_link_bursts",
        "stream_short_lived_links",
        "within_site_rank",
    ],
)
def test_hot_keys_do_not_change_the_result(check, name):
    check(name)


@pytest.mark.parametrize(
    "name", ["stream_hourly_changes", "stream_trending_targets", "weekly_rank_series"]
)
def test_time_windows_use_utc_in_any_session_time_zone(spark, check, name):
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        check(name)
