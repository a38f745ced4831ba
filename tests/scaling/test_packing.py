"""Packing a graph into arrays reduces shuffle size without changing ranks."""

from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from linkrank.operators import pagerank, variants
from linkrank.operators.walks import Walk, run_walks
from linkrank.plans.arrays import PartitionArrays
from linkrank.plans.settings import HOT_KEY_ROWS, PARTITION_ROWS, overridden
from tests.brute_force import Graph
from tests.support import (
    assert_same_table,
    collect_by_key,
    close_to,
    make_edges_df,
    make_df,
)


def generate_random_web_graph(spark, num_pages):
    """Generate a graph of small sites in which each page has eight links to random pages."""
    ids = spark.range(1, num_pages + 1, numPartitions=2)
    targets_expr = (
        f"transform(sequence(1, 8), n -> 1 + pmod(xxhash64(id, n), {num_pages}))"
    )
    edges = ids.selectExpr("id AS src", f"explode({targets_expr}) AS dst")
    return edges, ids.selectExpr("id", "string(id div 10) AS site")


def test_shuffle_per_iteration_grows_at_most_linearly_with_graph_size(
    spark, shuffled, waves_of
):
    def measure_bytes_per_page(num_pages):
        edges, vertices = generate_random_web_graph(spark, num_pages)
        with waves_of(100_000):
            pagerank.rank_until_converged(edges, 0.01, vertices=vertices)
        return shuffled[-1] / num_pages

    assert measure_bytes_per_page(40_000) <= measure_bytes_per_page(10_000)


def test_each_topic_shuffles_under_seven_bytes_per_remote_target(spark, shuffled):
    edges, vertices = generate_random_web_graph(spark, 20_000)
    topics = vertices.selectExpr("id", "string(pmod(hash(id), 3)) AS topic")
    with overridden(spark, {PARTITION_ROWS: "100000"}):
        ranks = variants.topic_rank(edges, topics, vertices, 5)
        iteration_bytes = shuffled[-1]
    # There are two partitions, and nearly every page has an in-link from the other partition.
    assert iteration_bytes < 7 * 3 * 20_000
    assert_same_table(
        ranks.toArrow(), variants.topic_rank(edges, topics, vertices, 5).toArrow()
    )


def test_estimate_ranks_keeps_each_shuffle_under_eight_bytes_per_edge(spark, shuffled):
    edges, vertices = generate_random_web_graph(spark, 20_000)
    with overridden(spark, {PARTITION_ROWS: "100000"}):
        pagerank.estimate_ranks(edges, 0.3, vertices=vertices)
    assert max(shuffled) < 8 * edges.count()


def test_trusted_rank_share_shuffles_each_page_row_only_once(spark, shuffled):
    edges = generate_random_web_graph(spark, 1000)[0]
    vertices = generate_random_web_graph(spark, 50_000)[1]
    with overridden(spark, {PARTITION_ROWS: "7999"}):
        ranks = variants.trusted_rank_share(edges, spark.range(1, 100, 9), vertices, 5)
    assert sum(shuffled) < 30 * 50_000
    assert ranks.groupBy().sum("rank", "trust").first() == pytest.approx((1.0, 1.0))


def test_array_round_trips_with_mixed_chunk_layouts():
    noise = np.random.default_rng(0).random(2**17)
    values = np.concatenate([noise, noise[(noise * 50).astype(int)]])
    empty_arrays = PartitionArrays(
        0, pa.table({name: [] for name in ("name", "sender", "start", "data")})
    )
    chunks = pa.Table.from_pylist(list(empty_arrays.keep("rank", values)))
    assert np.array_equal(PartitionArrays(0, chunks)["rank"], values)


@pytest.mark.parametrize("kind", ["bigint", "int", "string"])
def test_packed_walks_match_row_based_walks(spark, web, kind):
    hub_edges = spark.range(900).selectExpr("5 + id % 2 * 2000", "1 + id % 700 * 4")
    edges = (
        web[0]
        .union(hub_edges)
        .selectExpr(
            f"{kind}(src)",
            f"{kind}(dst)",
            "if(src % 50 = 0, 0, nullif(dst % 4, 3)) AS weight",
        )
    )
    walks = [
        Walk("plain"),
        Walk("less_damped", alpha=0.5),
        Walk("weighted", weight="weight", jump="liked"),
        Walk("resumed", start="earlier"),
    ]
    vertices = web[1].selectExpr(f"{kind}(id)", "site")
    attributes = spark.range(1, 4000, 7).selectExpr(
        f"{kind}(id)", "id % 3 AS liked", "1 / id earlier"
    )
    options = {
        "attributes": attributes,
        "sentinel": 0,
        "until": lambda step: step.iteration == 3,
    }
    with overridden(spark, {PARTITION_ROWS: "8000", HOT_KEY_ROWS: "400"}):
        packed = run_walks(
            edges, 5, walks, vertices=vertices, keep_snapshots=True, **options
        )
    row_based = run_walks(
        edges, 5, walks, vertices=vertices, keep_snapshots=True, **options
    )
    for actual, expected in zip(packed.snapshots, row_based.snapshots, strict=True):
        assert_same_table(actual.toArrow(), expected.toArrow())
    for actual, expected in zip(packed.trace, row_based.trace, strict=True):
        assert astuple(actual)[:2] == astuple(expected)[:2]
        assert astuple(actual)[2:] == close_to(astuple(expected)[2:])


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    "links", [[(1, 0), (2, 0)], [(1, 2)] * 4 + [(1, 1), (2, 1), (2, None)]]
)
def test_handles_partitions_without_pages_or_links(spark, links):
    vertices = make_df(
        spark, "id long, site string", [(1, "a"), (1, "b"), (3, None), (None, "a")]
    )
    with overridden(spark, {PARTITION_ROWS: "1"}):
        ranks = pagerank.pagerank(
            make_edges_df(spark, links), 5, vertices, sentinel=0, partitions=5
        )
    assert collect_by_key(ranks) == close_to(Graph(links, [3]).ranks(5))
    assert ranks.join(ranks, "id").count() == 3
