from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import linkrank as lr
from linkrank.operators.variants import weighted_rank
from linkrank.queries import ranking
from tests.brute_force import Graph
from tests.support import (
    make_adjacency_df,
    collect_by_key,
    close_to,
    make_edges_df,
    make_df,
    make_ids_df,
    make_ranks_df,
    tuples,
)

# Covers a duplicate link, partly and fully dangling pages, a self-loop and a page with no in-links.
MIXED_RECORDS = [
    (1, [2, 2, 3], 0.2),
    (2, [3, 0], 0.2),
    (3, [1, 3], 0.2),
    (4, [0], 0.2),
    (5, [4], 0.2),
]
MIXED_RANKS_AFTER_ONE_STEP = {
    1: 0.166,
    2: 0.194333333333,
    3: 0.307666666667,
    4: 0.251,
    5: 0.081,
}
MIXED_RANKS_AFTER_TEN_STEPS = {
    1: 0.22900054683,
    2: 0.19810302409,
    3: 0.378062889658,
    4: 0.126478964109,
    5: 0.068354575314,
}


def collect_ranks(df):
    return collect_by_key(df.select("id", "rank"))


def test_hundred_chains_after_three_iterations(spark, tmp_path):
    # Expected ranks at positions 1, 2, 3 and 4 to 100 of a chain.
    expected_by_position = [
        1.5863427662500005e-5,
        2.934206891250001e-5,
        4.0793693912500005e-5,
        1.0220619391249999e-4,
    ]
    ranks = lr.pagerank(lr.chain_edges(spark, 100), 3, sentinel=0)
    lr.write_rank_tuples(lr.with_sentinel(ranks), str(tmp_path / "ranks"))
    expected = {0: 0.0} | {
        page: expected_by_position[min((page - 1) % 100, 3)]
        for page in range(1, 10_001)
    }
    assert collect_by_key(
        lr.read_rank_tuples(spark, str(tmp_path / "ranks"))
    ) == close_to(expected)


def test_mass_trace_of_three_chains(spark):
    dangling_masses = [
        1 / 3,
        0.42777777777777776,
        0.5348148148148149,
        0.45141512345679013,
        0.4728968621399177,
    ]
    trace = tuples(lr.mass_trace(lr.chain_edges(spark, 3), 5, sentinel=0))
    assert trace == [
        close_to((step, mass, 1.0))
        for step, mass in enumerate(dangling_masses, start=1)
    ]


@pytest.mark.parametrize("dead_end", [[0], []])
def test_dangling_page_accepts_sentinel_or_empty_links(spark, dead_end):
    records = make_adjacency_df(
        spark, [*MIXED_RECORDS[:3], (4, dead_end, 0.2), MIXED_RECORDS[4]]
    )
    ranked = lr.pagerank_adjacency(records, 10, sentinel=0)
    assert collect_ranks(ranked) == pytest.approx(
        MIXED_RANKS_AFTER_TEN_STEPS, abs=1e-12
    )
    assert collect_by_key(ranked.drop("rank")) == collect_by_key(records.drop("rank"))


def test_resumed_run_matches_uninterrupted_run(spark):
    intermediate = lr.pagerank_adjacency(
        make_adjacency_df(spark, MIXED_RECORDS), 4, sentinel=0
    )
    resumed = lr.pagerank_adjacency(intermediate, 6, sentinel=0, partitions=5)
    assert collect_ranks(resumed) == pytest.approx(
        MIXED_RANKS_AFTER_TEN_STEPS, abs=1e-12
    )


def test_composed_step_operators_match_one_iteration(spark):
    records = make_adjacency_df(spark, MIXED_RECORDS)
    edges = lr.adjacency_to_edges(records)
    initial = lr.uniform_ranks(records)
    mass = lr.dangling_mass(edges, initial, sentinel=0)
    linked, dangling = lr.split_dangling(lr.scatter_shares(records), 0)
    assert tuples(dangling) == [(2, 0, 0.1), (4, 0, 0.2)]

    damped = lr.apply_damping(lr.attach_links(records, lr.sum_inflow(linked)), 5)
    assert lr.total_rank(damped).first().total == close_to(1 - 0.85 * 0.3)
    expected = pytest.approx(MIXED_RANKS_AFTER_ONE_STEP, abs=1e-12)
    assert collect_ranks(lr.redistribute_dangling(damped, mass, 5)) == expected
    assert collect_ranks(lr.pagerank_step(edges, initial, sentinel=0)) == expected

    all_ids = lr.with_sentinel(initial).select("id")
    inflow = lr.fill_unlinked(lr.sum_inflow(lr.edge_shares(edges, initial)), all_ids)
    updated = collect_ranks(lr.update_ranks(inflow, 0.3, 5, sentinel=0))
    assert updated.pop(0) == 0.0
    assert updated == expected


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    links=st.lists(
        st.tuples(st.integers(-2, 5), st.none() | st.integers(-2, 5)), max_size=20
    ),
    sentinel=st.sampled_from([None, 0, 3]),
    alpha=st.sampled_from([0.85, 0.0, 0.3, 1.0]),
    partitions=st.sampled_from([1, 3]),
)
def test_random_graphs_match_brute_force(spark, links, sentinel, alpha, partitions):
    options = {"sentinel": sentinel, "alpha": alpha, "partitions": partitions}
    ranks = collect_by_key(
        lr.pagerank(
            make_edges_df(spark, links), 2, make_ids_df(spark, [0, 9]), **options
        )
    )
    assert ranks == pytest.approx(
        Graph(links, [0, 9], sentinel).ranks(2, alpha=alpha), abs=1e-14
    )
    assert sum(ranks.values()) == close_to(1.0)


def test_pagerank_step_preserves_chain_fixed_point(spark):
    k, alpha = 3, 0.85
    scale = 1 / (k * (k - alpha * (1 - alpha**k) / (1 - alpha)))
    fixed_point = {
        page: scale * (1 - alpha ** ((page - 1) % k + 1)) for page in range(1, 10)
    }
    updated = lr.pagerank_step(
        lr.chain_edges(spark, k), make_ranks_df(spark, fixed_point), sentinel=0
    )
    assert collect_by_key(updated) == close_to(fixed_point)


def test_zero_iterations_return_initial_ranks(spark):
    edges = make_edges_df(spark, [(1, 2)])
    initial = make_ranks_df(spark, {1: 3.0, 7: 0.5})
    assert collect_by_key(lr.pagerank(edges, 0, initial=initial)) == {
        1: 3.0,
        2: 0.0,
        7: 0.5,
    }
    assert collect_by_key(lr.pagerank(edges, 0)) == {1: 0.5, 2: 0.5}
    assert lr.rank_history(edges, 0).count() == 0


def test_num_pages_overrides_computed_page_count(spark):
    ranks = lr.pagerank(make_edges_df(spark, [(1, 1)]), 1, num_pages=4)
    assert collect_by_key(ranks) == close_to({1: 0.25})


def test_supports_string_ids(spark):
    links = [("a", "b"), ("b", "none"), ("07", "7")]
    ranks = lr.pagerank(
        make_df(spark, "src string, dst string", links), 2, sentinel="none"
    )
    assert collect_by_key(ranks) == close_to(Graph(links, sentinel="none").ranks(2))


def test_single_page_and_empty_graphs(spark):
    assert collect_by_key(
        lr.pagerank(lr.chain_edges(spark, 1), 2, sentinel=0)
    ) == close_to({1: 1.0})
    assert lr.pagerank(make_edges_df(spark, []), 2).collect() == []


def test_chain_ids_may_exceed_32_bits(spark):
    k = 100_000
    assert tuples(lr.chain_edges(spark, k).limit(2)) == [(1, 2), (2, 3)]
    assert lr.chain_edges(spark, k).tail(1) == [(k * k, 0)]


@pytest.mark.parametrize(
    "options",
    [
        {"iterations": -1},
        {"alpha": 1.5},
        {"alpha": -0.1},
        {"alpha": nan},
        {"num_pages": 0},
    ],
)
def test_rejects_invalid_arguments(spark, options):
    with pytest.raises(ValueError):
        lr.pagerank(lr.chain_edges(spark, 2), **{"iterations": 1, **options})


def test_rejects_duplicate_records(spark):
    with pytest.raises(ValueError, match="page 5 has more than one"):
        lr.pagerank_adjacency(
            make_adjacency_df(spark, [*MIXED_RECORDS, MIXED_RECORDS[4]]), 1
        )


def test_convergence_stops_at_first_delta_below_tolerance(
    spark, crawl_dir, crawl_graph
):
    ranks, l1_delta, iterations = crawl_graph.ranks(0), 1.0, 0
    while l1_delta >= 1e-4:
        previous, ranks, iterations = ranks, crawl_graph.step(ranks), iterations + 1
        l1_delta = sum(abs(ranks[page] - previous[page]) for page in ranks)
    result = ranking.rank_until_converged(spark, crawl_dir)
    assert collect_ranks(result) == close_to(ranks)
    assert tuples(result.select("iterations").distinct()) == [(iterations,)]


def test_logs_non_convergence(spark, caplog):
    result = lr.rank_until_converged(
        lr.chain_edges(spark, 3), max_iterations=2, sentinel=0
    )
    assert result.first().iterations == 2
    assert "not converged after 2 iterations" in caplog.text


def test_estimate_is_within_error_bound(spark, crawl_dir, crawl_graph):
    expected = crawl_graph.ranks(100)
    estimate = collect_by_key(ranking.rank_estimate(spark, crawl_dir))
    assert sum(estimate.values()) == pytest.approx(1.0)
    assert sum(abs(estimate[page] - rank) for page, rank in expected.items()) <= 0.1


def test_estimate_converges_for_link_farm_hub(spark):
    farm_links = [
        link for booster in range(2, 302) for link in ((1, booster), (booster, 1))
    ]
    links = farm_links + [(page, page) for page in range(1000, 40_000)]
    run = lr.estimate_ranks(make_edges_df(spark, links), error=0.1, prominent_error=0.2)
    expected = (1 + 0.85 * 300) / (1 + 0.85) / run.pages
    assert run.ranks.filter("id = 1").first().rank == pytest.approx(expected, rel=0.2)


@pytest.mark.parametrize("rows", [[(1, 0.5), (1, 0.5)], [(1, nan)], [(1, -inf)]])
def test_rejects_duplicate_or_non_finite_initial_ranks(spark, rows):
    initial = make_df(spark, "id long, rank double", [*rows, (2, None)])
    with pytest.raises(
        ValueError, match="page 1 must start from a single, finite rank"
    ):
        lr.pagerank_step(make_edges_df(spark, [(1, 2)]), initial)


def test_equal_extreme_weights_match_unweighted_ranks(spark):
    links = [(1, 2, 1e308), (1, 3, 1e308), (2, 1, 5e-324), (2, 3, 5e-324), (3, 1, 1.0)]
    ranks = weighted_rank(
        make_df(spark, "src long, dst long, weight double", links), iterations=3
    )
    assert collect_by_key(ranks) == close_to(
        Graph([link[:2] for link in links]).ranks(3)
    )
