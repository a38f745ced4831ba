"""Partitioning a graph by site reduces shuffle size without changing results."""

import pytest

import linkrank as lr
from linkrank.operators import hubs, variants
from linkrank.operators.pagerank import estimate_ranks, rank_until_converged
from linkrank.plans.settings import HOT_KEY_ROWS, PARTITION_ROWS, overridden
from tests.brute_force import Graph
from tests.support import assert_same_table, collect_by_key, close_to


@pytest.fixture
def compare(spark, web, shuffled):
    """Return a function that compares ranks and final shuffle sizes with and without sites."""

    def compare_partitioning(rank_fn):
        edges, vertices = web
        with overridden(spark, {PARTITION_ROWS: "8000"}):
            baseline_df = rank_fn(edges, vertices.select("id"))
            baseline_bytes = shuffled[-1]
            partitioned_df = rank_fn(edges, vertices)
            partitioned_bytes = shuffled[-1]
        assert_same_table(partitioned_df.toArrow(), baseline_df.toArrow())
        assert partitioned_bytes < baseline_bytes / 3

    return compare_partitioning


def test_ranks_are_correct_with_hot_sources_large_sites_and_duplicate_pages(spark, web):
    edges = web[0].union(spark.range(1, 900).selectExpr("5L", "id"))
    vertices = web[1].union(
        spark.range(1500, 3100).selectExpr("nullif(id, 1500)", "'large'")
    )
    with overridden(spark, {PARTITION_ROWS: "8000", HOT_KEY_ROWS: "500"}):
        ranks = collect_by_key(lr.pagerank(edges, 5, vertices, sentinel=0))
    assert ranks == close_to(Graph(edges.collect(), range(3100)).ranks(5))


def test_rank_until_converged(compare):
    compare(
        lambda edges, pages: rank_until_converged(
            edges, 0.05, vertices=pages, sentinel=0
        )
    )


def test_topic_rank(spark, compare):
    topics = spark.range(1, 3000, 7).selectExpr("id", "string(id % 2) AS topic")
    compare(lambda edges, pages: variants.topic_rank(edges, topics, pages, 5, 0))


def test_estimate_ranks_with_warm_start(web, compare):
    options = {"initial": web[1].selectExpr("id", "1D / 3000 AS rank"), "sentinel": 0}
    compare(
        lambda edges, pages: estimate_ranks(edges, 0.3, vertices=pages, **options).ranks
    )


def test_hubs_and_authorities(compare):
    compare(lambda edges, pages: hubs.hubs_and_authorities(edges, pages, 2, 0))


def test_estimate_ranks(compare):
    compare(
        lambda edges, pages: estimate_ranks(
            edges, 0.3, vertices=pages, sentinel=0
        ).ranks
    )


def test_damping_sweep(compare):
    compare(lambda edges, pages: variants.damping_sweep(edges, [0.5, 0.9], pages, 5, 0))


def test_rank_without_pages(spark, compare):
    compare(
        lambda edges, pages: variants.rank_without_pages(
            edges, spark.range(1, 3000, 9), pages, 5, 0
        )
    )


def test_within_site_rank_shuffles_under_eight_bytes_per_page(web, shuffled):
    ranks = variants.within_site_rank(*web, iterations=2, sentinel=0)
    assert shuffled[-1] < 8 * 3000
    assert list(collect_by_key(ranks.groupBy("site").sum("rank")).values()) == close_to(
        [1.0] * 100
    )


def test_trusted_rank_share(spark, compare):
    trusted_pages = spark.range(1, 3000, 9)
    compare(
        lambda edges, pages: variants.trusted_rank_share(
            edges, trusted_pages, pages, 5, 0
        )
    )


def test_pagerank_with_warm_start(web, compare):
    initial_ranks = web[1].filter("id % 9 > 0").selectExpr("id", "1D / id AS rank")
    compare(
        lambda edges, pages: lr.pagerank(edges, 5, pages, initial_ranks, sentinel=0)
    )
