import random

import pytest

from linkrank.operators import cohesion, components, paths, structure
from linkrank.plans.settings import HOT_KEY_ROWS, overridden
from linkrank.queries import structure as queries
from tests.brute_force import Graph, canonicalize_components, reach
from tests.support import (
    collect_by_key,
    close_to,
    make_edges_df,
    make_ids_df,
    make_ranks_df,
)


def path_links(first, last):
    return [(page, page + 1) for page in range(first, last)]


@pytest.fixture
def count_jobs(spark, request):
    """Yield a function that returns the number of Spark jobs the test has run so far."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield lambda: len(sc.statusTracker().getJobIdsForGroup(request.node.name))
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_weak_components(spark, crawl_dir, crawl_graph):
    assert collect_by_key(
        queries.weak_components(spark, crawl_dir)
    ) == canonicalize_components(crawl_graph.weak_components())


def test_strong_components(spark, crawl_dir, crawl_graph):
    expected = canonicalize_components(crawl_graph.strong_components())
    assert collect_by_key(queries.strong_components(spark, crawl_dir)) == expected


def test_rank_traps(spark, crawl_dir, crawl_graph, crawl_ranks):
    expected = {
        trap: close_to(row) for trap, row in crawl_graph.traps(crawl_ranks).items()
    }
    assert collect_by_key(queries.rank_traps(spark, crawl_dir)) == expected


def test_bow_tie_regions(spark, crawl_dir, crawl_graph):
    assert (
        collect_by_key(queries.bow_tie_regions(spark, crawl_dir))
        == crawl_graph.bow_tie()
    )


def test_dead_end_peeling(spark, crawl_dir, crawl_graph):
    assert (
        collect_by_key(queries.dead_end_peeling(spark, crawl_dir))
        == crawl_graph.dead_end_layers()
    )


def test_hops_from_trusted(spark, crawl_dir, crawl_graph, duck):
    trusted_rows = duck.sql("SELECT id FROM spam_labels WHERE NOT is_spam").fetchall()
    trusted_ids = {page for (page,) in trusted_rows}
    reachable = reach(trusted_ids & set(crawl_graph.pages), crawl_graph.targets)
    expected = dict.fromkeys(crawl_graph.pages, (None, None)) | reachable
    assert collect_by_key(queries.hops_from_trusted(spark, crawl_dir)) == expected


def test_core_numbers(spark, crawl_dir, crawl_graph):
    assert (
        collect_by_key(queries.core_numbers(spark, crawl_dir))
        == crawl_graph.core_numbers()
    )


def test_triangle_counts_for_clique_with_pendant_vertex(spark):
    links = [
        (1, 2),
        (2, 1),
        (1, 3),
        (4, 1),
        (2, 3),
        (2, 4),
        (3, 4),
        (4, 5),
        (5, 5),
        (5, 0),
        (1, 0),
    ]
    actual = collect_by_key(
        cohesion.page_triangles(make_edges_df(spark, links), sentinel=0)
    )
    assert actual == dict.fromkeys([1, 2, 3], (3, 3, 1.0)) | {
        4: (4, 3, 0.5),
        5: (1, 0, 0.0),
    }


def test_link_exchange_groups(spark, crawl_dir, crawl_graph, crawl_sites, crawl_ranks):
    reciprocal_links = [
        (src, dst)
        for src in crawl_sites
        for dst in crawl_graph.targets[src]
        & crawl_graph.sources[src]
        & crawl_sites.keys()
        if src < dst and crawl_sites[src] != crawl_sites[dst]
    ]
    expected = {
        min(group): (
            len(group),
            len({crawl_sites[page] for page in group}),
            sum(src in group for src, _ in reciprocal_links),
            close_to(sum(crawl_ranks.get(page, 0.0) for page in group)),
        )
        for group in Graph(reciprocal_links).weak_components().values()
        if len(group) >= 3
    }
    assert collect_by_key(queries.link_exchange_groups(spark, crawl_dir)) == expected


def test_bow_tie_core_breaks_size_ties_by_lowest_id(spark):
    links = [(8, 9), (9, 8), (3, 4), (4, 3), (4, 8), (1, 3), (1, 2), (5, 0), (3, 0)]
    regions = collect_by_key(
        structure.bow_tie_regions(make_edges_df(spark, links), sentinel=0)
    )
    assert regions == {
        1: "in",
        2: "attached",
        3: "core",
        4: "core",
        5: "apart",
        8: "out",
        9: "out",
    }


def test_graph_without_links(spark):
    edges_df = make_edges_df(spark, [(2, 0)])
    vertices_df = make_ids_df(spark, [1, 2])
    assert collect_by_key(structure.bow_tie_regions(edges_df, vertices_df, 0)) == {
        1: "core",
        2: "apart",
    }
    assert (
        collect_by_key(structure.rank_traps(edges_df, make_ranks_df(spark, {}), 0))
        == {}
    )
    assert collect_by_key(paths.peel_dead_ends(edges_df, vertices_df, 0)) == {
        1: 1,
        2: 1,
    }
    assert collect_by_key(cohesion.core_numbers(edges_df, vertices_df, 0)) == {
        1: 0,
        2: 0,
    }
    assert collect_by_key(cohesion.page_triangles(edges_df, vertices_df, 0)) == {
        1: (0, 0, 0.0),
        2: (0, 0, 0.0),
    }


@pytest.mark.usefixtures("small_keys_are_hot")
def test_random_graph_with_hot_keys(spark):
    rng = random.Random(5)
    links = [(rng.randrange(40), rng.randrange(40)) for _ in range(60)]
    edges_df = make_edges_df(spark, links)
    graph = Graph(links)
    actual = collect_by_key(components.strong_components(edges_df, sentinel=0))
    assert actual == canonicalize_components(graph.strong_components())
    assert (
        collect_by_key(paths.peel_dead_ends(edges_df, sentinel=0))
        == graph.dead_end_layers()
    )


def test_job_count_is_bounded_for_long_chains(spark, count_jobs):
    cycle_links = [*path_links(5001, 6000), (6000, 5001)]
    links = [*path_links(1, 3000), *cycle_links, (7000, 1500)]
    edges_df = make_edges_df(spark, links)
    graph = Graph(links)
    default_hops = dict.fromkeys(graph.pages, (None, None))
    hops_df = paths.shortest_hops(edges_df, make_ids_df(spark, [1]))
    assert collect_by_key(hops_df) == default_hops | reach([1], graph.targets)
    assert collect_by_key(paths.peel_dead_ends(edges_df)) == graph.dead_end_layers()
    assert collect_by_key(paths.find_chains(edges_df)) == {
        page: (1, page, 1499) if page < 1500 else (1500, page - 1499, 1501)
        for page in range(1, 3001)
    }
    assert count_jobs() < 200


ARCHIVE_GRAPHS = {
    "two-way": [
        link for src, dst in path_links(1, 2000) for link in ((src, dst), (dst, src))
    ],
    "skipping": [*path_links(1, 2000), *((page, page + 2) for page in range(1, 1999))],
}


@pytest.fixture
def several_blocks(spark):
    with overridden(spark, {HOT_KEY_ROWS: "3000"}):
        yield


@pytest.mark.usefixtures("several_blocks")
@pytest.mark.parametrize("shape", ARCHIVE_GRAPHS)
def test_job_count_is_bounded_for_paginated_archives(spark, count_jobs, shape):
    edges_df = make_edges_df(spark, ARCHIVE_GRAPHS[shape])
    graph = Graph(ARCHIVE_GRAPHS[shape])
    assert collect_by_key(
        paths.shortest_hops(edges_df, make_ids_df(spark, [1]))
    ) == reach([1], graph.targets)
    assert (hops_job_count := count_jobs()) < 200
    assert collect_by_key(paths.peel_dead_ends(edges_df)) == graph.dead_end_layers()
    assert count_jobs() - hops_job_count < 200


def test_core_numbers_job_count_is_bounded_for_long_chains_and_cycles(
    spark, count_jobs
):
    edges_df = make_edges_df(
        spark, [*path_links(1, 2000), *path_links(2001, 3000), (3000, 2001)]
    )
    expected = {page: 1 if page <= 2000 else 2 for page in range(1, 3001)}
    assert collect_by_key(cohesion.core_numbers(edges_df)) == expected
    assert count_jobs() < 200


def test_updates_propagate_across_many_small_blocks(spark):
    rng = random.Random(8)
    links = [
        *path_links(1, 60),
        *((page, page + rng.randint(2, 3)) for page in range(1, 58, 3)),
    ]
    links += [
        (20, 18),
        *((rng.randint(61, 75), rng.randint(50, 75)) for _ in range(45)),
    ]
    edges_df = make_edges_df(spark, links)
    graph = Graph(links)
    with overridden(spark, {HOT_KEY_ROWS: "60"}):
        hops = collect_by_key(paths.shortest_hops(edges_df, make_ids_df(spark, [1])))
        assert hops == dict.fromkeys(graph.pages, (None, None)) | reach(
            [1], graph.targets
        )
        assert collect_by_key(paths.peel_dead_ends(edges_df)) == graph.dead_end_layers()
        assert collect_by_key(cohesion.core_numbers(edges_df)) == graph.core_numbers()
        assert collect_by_key(
            components.strong_components(edges_df)
        ) == canonicalize_components(graph.strong_components())


def test_strong_components_job_count_is_bounded_for_long_cycles(spark, count_jobs):
    cycle_links = [*path_links(1, 1000), (1000, 1)]
    reciprocal_links = [
        link for src, dst in path_links(2001, 3000) for link in ((src, dst), (dst, src))
    ]
    edges_df = make_edges_df(spark, [*cycle_links, *reciprocal_links, (500, 2500)])
    actual = collect_by_key(components.strong_components(edges_df))
    assert actual == {
        page: (1 if page <= 1000 else 2001, 1000)
        for page, _ in cycle_links + reciprocal_links
    }
    assert count_jobs() < 200


def test_long_path_yields_singleton_components_with_bounded_job_count(
    spark, count_jobs
):
    actual = collect_by_key(
        components.strong_components(make_edges_df(spark, path_links(1, 2000)))
    )
    assert actual == {page: (page, 1) for page in range(1, 2001)}
    assert count_jobs() < 200
