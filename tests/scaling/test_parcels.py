"""Cross-site rank contributions are shuffled as raw values, without their target IDs."""

import pytest

from linkrank.operators import pagerank, variants
from linkrank.plans.locality import placed_by_site, site_fanout
from linkrank.plans.settings import PARTITION_ROWS, overridden
from tests.support import assert_same_table, collect_by_key

NUM_PAGES = 8000


@pytest.fixture
def scattered(spark):
    """Build a synthetic graph in which every page is its own site and has exactly one in-link."""
    pages = spark.range(1, NUM_PAGES + 1, numPartitions=2)
    edges = pages.selectExpr(
        f"1 + pmod(xxhash64(id, 1), {NUM_PAGES}) AS src", "id AS dst"
    )
    hashed_edges = edges.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
    return hashed_edges, pages.selectExpr("xxhash64(id) AS id", "string(id) AS site")


@pytest.fixture
def check(spark, scattered, shuffled):
    """Return a function that checks final shuffle size and compares ranks to a run without sites."""

    def check_ranking(rank_fn):
        edges, vertices = scattered
        with overridden(spark, {PARTITION_ROWS: "6000"}):
            partitioned_df = rank_fn(edges, vertices)
            partitioned_bytes = shuffled[-1]
        # Two thirds of the edges cross partitions, and their target IDs would take 8 bytes each.
        assert partitioned_bytes < 8 * NUM_PAGES * 2 / 3
        assert_same_table(
            partitioned_df.toArrow(), rank_fn(edges, vertices.select("id")).toArrow()
        )

    return check_ranking


def test_missing_source_values_do_not_misalign_contributions(scattered):
    edges, vertices = scattered
    link_counts = vertices.selectExpr("id", "1 AS _links")
    with (
        placed_by_site(edges, link_counts, vertices, 3) as (links, pages),
        site_fanout(links, 3) as fanout,
    ):
        values = pages.filter("id > 0").selectExpr("*", "id AS value")
        totals = (
            fanout.total(values, {"sent": values.value}).select("id", "sent").dropna()
        )
        assert collect_by_key(totals) == collect_by_key(
            edges.filter("src > 0").select("dst", "src")
        )


def test_rank_until_converged(check):
    check(
        lambda edges, pages: pagerank.rank_until_converged(edges, 0.05, vertices=pages)
    )


def test_topic_rank(scattered, check):
    topics = (
        scattered[1].filter("id % 7 = 0").selectExpr("id", "string(id > 0) AS topic")
    )
    check(lambda edges, pages: variants.topic_rank(edges, topics, pages, 5))


def test_estimate_ranks(check):
    check(
        lambda edges, pages: pagerank.estimate_ranks(
            edges, 0.1, alpha=0.5, vertices=pages
        ).ranks
    )


def test_trusted_rank_share(scattered, check):
    trusted_pages = scattered[1].filter("id % 9 = 0")
    check(
        lambda edges, pages: variants.trusted_rank_share(edges, trusted_pages, pages, 5)
    )
