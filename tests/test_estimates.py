import random
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from linkrank.operators import runs, similarity, sketches
from linkrank.queries import files, reports, structure
from tests.brute_force import Graph, kendall_tau, reach
from tests.support import collect_by_key, make_edges_df, make_df, tuples


def test_rank_quantiles_are_within_error_bound(spark, crawl_dir, crawl_ranks):
    ranks = sorted(crawl_ranks.values())
    tolerance = 0.0001 * len(ranks) + 1
    actual = tuples(reports.rank_quantiles(spark, crawl_dir))
    assert [row[:2] for row in actual] == [
        (q, len(ranks)) for q in (0.5, 0.9, 0.99, 0.999)
    ]
    for quantile, num_pages, rank in actual:
        assert ranks.index(rank) <= quantile * num_pages + tolerance
        assert ranks.index(rank) + ranks.count(rank) >= quantile * num_pages - tolerance


def test_quantiles_stay_accurate_when_summaries_are_merged(spark):
    ranks = spark.range(400_000, numPartitions=16).selectExpr(
        "double(id * 7919 % 400000) AS rank"
    )
    for quantile, num_pages, rank in sketches.rank_quantiles(
        ranks, [0.5, 0.999]
    ).collect():
        assert rank == pytest.approx(quantile * num_pages, abs=0.0001 * num_pages)
    assert sketches.rank_quantiles(ranks.limit(0), [0.5]).collect() == []


def test_heavy_targets_returns_only_heavy_hitters(spark):
    dst_expr = (
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 1300 = 1 THEN -2 ELSE id END AS dst"
    )
    edges = spark.range(200_000, numPartitions=7).selectExpr("id AS src", dst_expr)
    assert tuples(sketches.heavy_targets(edges)) == [(-1, 200)]


def test_rank_order_agreement_approximates_kendall_tau(spark, crawl_dir, duck):
    ranks_by_run = defaultdict(dict)
    for run, page, rank in duck.sql(files.READ_RANK_TUPLES_SQL).fetchall():
        ranks_by_run[run][page] = rank
    expected = [
        (
            a,
            b,
            num_common,
            pytest.approx(kendall_tau(ranks_by_run[a], ranks_by_run[b]), abs=0.005),
        )
        for a, b in combinations(sorted(ranks_by_run), 2)
        if (num_common := len(ranks_by_run[a].keys() & ranks_by_run[b].keys())) >= 2
    ]
    assert tuples(files.rank_order_agreement(spark, crawl_dir)) == expected


def test_approx_kendall_tau_handles_many_ties(spark):
    rng = random.Random(1)
    first = {page: 0.5 if page % 3 == 0 else rng.random() for page in range(3000)}
    second = {page: max(0.1, rng.random() - rank) for page, rank in first.items()}
    rows = [
        (run, *item)
        for run, ranks in enumerate([first, second])
        for item in ranks.items()
    ]
    actual = runs.approx_kendall_tau(
        make_df(spark, "run_no int, id long, rank double", rows)
    )
    assert tuples(actual) == [
        (0, 1, 3000, pytest.approx(kendall_tau(first, second), abs=0.005))
    ]


def test_site_linkers_estimate_approximates_exact_counts(
    spark, crawl_dir, crawl_graph, crawl_sites
):
    linkers = defaultdict(list)
    for src, dst in crawl_graph.links:
        if (
            src in crawl_sites
            and dst in crawl_sites
            and crawl_sites[src] != crawl_sites[dst]
        ):
            linkers[crawl_sites[dst]].append(src)
    assert collect_by_key(structure.site_linkers_estimate(spark, crawl_dir)) == {
        site: (
            len(pages),
            pytest.approx(len(set(pages)), rel=0.1, abs=2),
            pytest.approx(len({crawl_sites[page] for page in pages}), rel=0.1, abs=2),
        )
        for site, pages in linkers.items()
    }


def test_large_distinct_linker_counts_are_accurate_and_ignore_duplicates(spark):
    vertices = spark.range(90_001).selectExpr(
        "id", "if(id = 0, 'hub', string(id % 3000)) AS site"
    )
    edges = vertices.select(
        F.col("id").alias("src"), F.lit(0).cast("long").alias("dst")
    )
    num_links, num_pages, num_sites = collect_by_key(
        sketches.approx_site_linkers(edges, vertices)
    )["hub"]
    assert (num_links, num_pages, num_sites) == pytest.approx(
        (90_000, 90_000, 3000), rel=0.05
    )
    with_duplicates = sketches.approx_site_linkers(
        edges.union(edges).repartition(5), vertices
    )
    assert collect_by_key(with_duplicates) == {"hub": (180_000, num_pages, num_sites)}


def test_site_linkers_uses_approx_count_distinct_without_explode(spark):
    vertices = spark.range(1, 6).selectExpr(
        "id", "if(id = 1, 'hub', string(id % 2)) AS site"
    )
    edges = vertices.selectExpr("id AS src", "1L AS dst")
    linkers = sketches.approx_site_linkers(edges, vertices)
    plan = linkers._jdf.queryExecution().optimizedPlan().toString()
    assert "approx_count_distinct" in plan and "explode" not in plan
    assert collect_by_key(linkers) == {"hub": (4, 4, 2)}


def test_supporters_estimate_approximates_exact_counts(spark, crawl_dir, crawl_graph):
    actual = collect_by_key(structure.supporters_estimate(spark, crawl_dir))
    assert sorted(actual) == crawl_graph.pages
    assert all(
        1 <= two_hop <= three_hop <= four_hop
        for two_hop, three_hop, four_hop in actual.values()
    )
    distances = {page: reach([page], crawl_graph.sources).values() for page in actual}
    for column, max_hops in enumerate((2, 3, 4)):
        exact = {
            page: sum(hops <= max_hops for hops, _ in distances[page])
            for page in actual
        }
        is_close = [
            abs(actual[page][column] - exact[page]) <= max(1, exact[page] / 4)
            for page in actual
        ]
        assert fmean(is_close) >= 0.98


def test_related_pages_approximates_personalized_pagerank(
    spark, crawl_dir, crawl_graph, duck
):
    topic_pages = {
        page for (page,) in duck.sql("SELECT id FROM topic_pages").fetchall()
    }
    exact = {
        origin: row
        for origin, row in crawl_graph.personal_ranks().items()
        if origin in topic_pages
    }
    rows = structure.related_pages_estimate(spark, crawl_dir).collect()
    actual = {(origin, page): score for origin, page, score in rows}
    assert len(actual) == len(rows)
    assert min(actual.values()) >= 0.05
    assert (
        fmean(abs(score - exact[origin][page]) <= 0.03 for origin, page, score in rows)
        >= 0.95
    )
    assert all(page != origin and exact[origin][page] > 1e-9 for origin, page in actual)
    high_score_pairs = [
        (origin, page)
        for origin, scores in exact.items()
        for page, score in scores.items()
        if score >= 0.08 and page != origin
    ]
    assert fmean(pair in actual for pair in high_score_pairs) >= 0.95


def test_related_pages_preserves_mass_at_absorbing_vertex(spark):
    links = [*((page, page + 1) for page in range(1, 16)), (16, 16)]
    exact = Graph(links).personal_ranks()[1]
    actual = similarity.related_pages(make_edges_df(spark, links), spark.range(1, 2))
    expected = {
        page: score for page, score in exact.items() if score >= 0.05 and page != 1
    }
    assert {row.id: row.score for row in actual.collect()} == pytest.approx(
        expected, abs=0.001
    )


def test_mirror_groups_require_identical_target_sets(spark):
    adjacency = {
        1: [7, 8, 9],
        2: [9, 8, 7, 7, 0],
        3: [7, 8],
        4: [7],
        5: [7],
        6: [7, 8, 9, 1],
    }
    edges = make_edges_df(
        spark, [(page, dst) for page, targets in adjacency.items() for dst in targets]
    )
    actual = similarity.mirror_groups(edges, min_targets=2, sentinel=0)
    assert tuples(actual) == [(1, 1, 2, 3), (2, 1, 2, 3)]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_link_lists_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(2)
    adjacency = {
        page: set(rng.sample(range(13), rng.randint(3, 12))) for page in range(150)
    }
    edges = make_edges_df(
        spark, [(page, dst) for page, targets in adjacency.items() for dst in targets]
    )
    expected = [
        (a, b, score)
        for a, b in combinations(
            [page for page in adjacency if len(adjacency[page]) >= 5], 2
        )
        if (
            score := len(adjacency[a] & adjacency[b]) / len(adjacency[a] | adjacency[b])
        )
        >= threshold
    ]
    assert tuples(similarity.similar_link_lists(edges, threshold)) == expected


def test_large_mirror_group_emits_each_pair_once(spark):
    edges = spark.range(1200).selectExpr(
        "id AS src", "explode(sequence(1L, 5L)) AS dst"
    )
    pairs = similarity.similar_link_lists(edges).filter(
        "id_a < id_b AND similarity = 1"
    )
    counts = pairs.agg(F.count("*"), F.count_distinct("id_a", "id_b")).first()
    assert counts == (1200 * 1199 // 2,) * 2
