"""Test queries against hand-computed results on a synthetic five-page crawl.

For iterative queries, the links, weights and initial ranks are derived by hand and passed to
``reference_pagerank``.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkrank.cli import named_queries
from linkrank.sources.tables import SCHEMAS, table_path
from tests.support import make_arrow_table, assert_same_table

FIRST_WEEK, SECOND_WEEK = (datetime(2025, 3, day, tzinfo=UTC) for day in (4, 11))
HOUR_BEFORE_FIRST_WEEK = FIRST_WEEK - timedelta(hours=1)

TABLES = {
    "vertices": [(1, "a"), (2, "a"), (3, "b"), (5, None)],
    "edges": [
        *[(1, 2, 1.0), (1, 2, None), (1, 3, 6.0), (1, 0, 0.0)],
        *[(2, 1, 1.0), (2, 4, 3.0), (3, 3, -1.0), (4, None, 1.0), (0, 1, 1.0)],
    ],
    "saved_ranks": [(0, 0.0), (1, 0.5), (2, 0.25), (3, 0.125), (4, nan), (9, 0.125)],
    "adjacency": [(1, [2, 2, None, 3, 0], 0.5), (2, None, 0.25), (0, [1], 1.0)],
    "adjacency_lines": [
        (1, "f", "2,[7,0],0.5 oops"),
        (2, "f", None),
        (3, "g", "6,[2],0.5 6,[],0.25"),
    ],
    "csv_lines": [
        (1, "nodes", "3"),
        (2, "edges", " 1,2"),
        (3, "edges", "0,3"),
        (4, "notes", "4"),
    ],
    "rank_lines": [
        *[(1, 1, "p", "(1,0.5)"), (2, 1, "p", "(2,0.5)"), (3, 1, "q", "(0,0.0)")],
        *[
            (4, 2, "p", "(1,0.5)"),
            (5, 2, "p", "(1,0.25)"),
            (6, 2, "p", "(3,1)"),
            (7, 2, "p", "("),
        ],
    ],
    "edge_changes": [
        (1, 1, 2, "remove", FIRST_WEEK, FIRST_WEEK),
        (2, 5, 1, "add", SECOND_WEEK, SECOND_WEEK),
        (3, 5, 2, "ADD", SECOND_WEEK, SECOND_WEEK),
        (4, 1, 2, "add", HOUR_BEFORE_FIRST_WEEK, SECOND_WEEK),
    ],
    "topic_pages": [
        (3, "loop"),
        (5, "alone"),
        (2, "web"),
        (2, "web"),
        (9, "gone"),
        (1, None),
    ],
    "spam_labels": [(2, False, False), (3, True, True), (4, None, False)],
    "part": [(0,), (7,)],
    "lineitem": [
        (1, 0, 1),
        (1, 8, 2),
        (1, 8, 2),
        (1, 9, 2),
        (1, 7, 3),
        (2, 9, 1),
        (2, None, 2),
    ],
}

PAGES = [1, 2, 3, 4, 5]
LINKS = {1: {2: 2, 3: 1, None: 1}, 2: {1: 1, 4: 1}, 3: {3: 1}}
LINKS_AFTER_ONE_WEEK = LINKS | {1: {3: 1, None: 1}}
LINKS_AFTER_TWO_WEEKS = LINKS_AFTER_ONE_WEEK | {5: {1: 1}}
SAVED_RANKS = {1: 0.5, 2: 0.25, 3: 0.125}
ADJACENCY_LISTS = {1: "2,2,3,0", 2: "", 3: ""}


def reference_pagerank(links, pages=PAGES, jump=None, start=None, steps=10, alpha=0.85):
    jump = {page: (page in (jump or pages)) / len(jump or pages) for page in pages}
    ranks = {page: (start or jump).get(page, 0.0) for page in pages}
    for _ in range(steps):
        inflow = {
            page: sum(
                ranks[src] * weights.get(page, 0) / sum(weights.values())
                for src, weights in links.items()
            )
            for page in pages
        }
        teleport_mass = 1 - alpha + alpha * (sum(ranks.values()) - sum(inflow.values()))
        ranks = {
            page: teleport_mass * jump[page] + alpha * inflow[page] for page in pages
        }
    return ranks


def join_by_key(*columns):
    return [(key, *(column.get(key) for column in columns)) for key in columns[0]]


def under(label, ranks):
    return [(label, page, rank) for page, rank in ranks.items()]


FRESH_RANKS = reference_pagerank(LINKS)
RANKS_AFTER_ONE_STEP = {1: 0.1575, 2: 0.26375, 3: 0.26375, 4: 0.1575, 5: 0.05125}
CHAIN_RANKS = reference_pagerank({1: {2: 1}, 3: {4: 1}}, [1, 2, 3, 4])
RECORD_RANKS = reference_pagerank({1: LINKS[1]}, [1, 2, 3], start={1: 0.5, 2: 0.25})
FILE_RANKS = reference_pagerank({2: {7: 1, None: 1}}, [2, 7], start={2: 0.5})
RANK_CHANGES = {
    page: (
        page,
        SAVED_RANKS[page],
        FRESH_RANKS[page],
        FRESH_RANKS[page] / SAVED_RANKS[page],
    )
    for page in SAVED_RANKS
}
SHARES = [(1, 2, 0.125), (1, 2, 0.125), (1, 3, 0.125), (1, 0, 0.125)]
EDGE_SHARES = [*SHARES, (2, 1, 0.125), (2, 4, 0.125), (3, 3, 0.125)]
INFLOW = {1: 0.125, 2: 0.25, 3: 0.25, 4: 0.125, 5: 0.0}
RANK_HISTORY = [reference_pagerank(LINKS, steps=steps) for steps in range(10)]
DANGLING_MASSES = [ranks[1] / 4 + ranks[4] + ranks[5] for ranks in RANK_HISTORY]

EXPECTED = {
    "chain_edges": [(1, 2), (2, 0), (3, 4), (4, 0)],
    "chain_adjacency": [(1, "2", 0.25), (2, "0", 0.25), (3, "4", 0.25), (4, "0", 0.25)],
    "chain_rank_summary_job": [(2, 4, 10, 1.0, CHAIN_RANKS[1], CHAIN_RANKS[2])],
    "chain_rank_job": join_by_key(CHAIN_RANKS | {0: 0.0}),
    "chain_file_rank_job": join_by_key({1: 2, 2: 0, 3: 4, 4: 0}, CHAIN_RANKS),
    "read_adjacency": [(1, 1, 2, "7,0", 0.5), (3, 1, 6, "2", 0.5), (3, 2, 6, "", 0.25)],
    "adjacency_file_audit": [
        ("f", 2, 1, 1, 1, 0, 1, 0.5),
        ("g", 1, 0, 2, 0, 1, 0, 0.75),
    ],
    "adjacency_file_rank_job": join_by_key({2: "7,0", 7: ""}, FILE_RANKS),
    "text_id_rank_job": [("2", FILE_RANKS[2]), ("7", FILE_RANKS[7])],
    "csv_graph_rank_job": join_by_key(reference_pagerank({1: {2: 1}}, [1, 2, 3])),
    "edges_to_adjacency": join_by_key(
        {1: "0,2,2,3", 2: "1,4", 3: "3", 4: "0", 5: "0"}, dict.fromkeys(PAGES, 0.2)
    ),
    "read_rank_tuples": [(1, 1, 0.5), (1, 2, 0.5), (2, 1, 0.25), (2, 3, 1.0)],
    "rank_file_audit": [(1, 2, 3, 0, True, 2, 0, 1.0), (2, 1, 4, 1, False, 2, 1, 1.25)],
    "compare_rank_runs": [(2, 1, 1, 1, 1, 1, 0.25, 0.25)],
    "order_by_page": [(1, "2,2,3,0", 0.5), (2, "", 0.25)],
    "uniform_ranks": join_by_key(dict.fromkeys(PAGES, 0.2) | {0: 0.0}),
    "with_sentinel": join_by_key(SAVED_RANKS | {9: 0.125, 0: 0.0}),
    "total_rank": [(1.0,)],
    "adjacency_to_edges": [share[:2] for share in SHARES],
    "scatter_shares": SHARES,
    "split_dangling_shares": [
        (*share, share[1] == 0) for share in [*SHARES, (2, 0, 0.25)]
    ],
    "edge_shares": EDGE_SHARES,
    "split_dangling": [(*share, share[1] == 0) for share in EDGE_SHARES],
    "apply_damping": [
        (page, inflow, 0.03 + 0.85 * inflow) for page, inflow in INFLOW.items()
    ],
    "fill_unlinked": [(1, 0.0), (2, 0.25)],
    "update_ranks": [(1, 0.15625), (2, 0.36875), (3, 0.2625)],
    "sum_inflow": [(0, 0.125), (1, 0.125), (2, 0.25), (3, 0.25), (4, 0.125)],
    "page_inflow": join_by_key(INFLOW),
    "dangling_mass": [(0.125, 0.0, 0.125, 0.875)],
    "attach_links": join_by_key(ADJACENCY_LISTS, {1: 0.0, 2: 0.25, 3: 0.125}),
    "damped_adjacency": [
        (1, "2,2,3,0", 0.0, 0.05),
        (2, "", 0.25, 0.2625),
        (3, "", 0.125, 0.15625),
    ],
    "redistribute_dangling": join_by_key(
        ADJACENCY_LISTS, {1: 0.60625, 2: 0.35625, 3: 0.10625}
    ),
    "pagerank": join_by_key(FRESH_RANKS),
    "edge_list_rank_job": join_by_key(FRESH_RANKS),
    "pagerank_step": join_by_key(RANKS_AFTER_ONE_STEP),
    "rank_step": join_by_key(RANKS_AFTER_ONE_STEP | {0: 0.0}),
    "warm_start_rank": join_by_key(
        reference_pagerank(LINKS, start=SAVED_RANKS, steps=5)
    ),
    "pagerank_adjacency": join_by_key(ADJACENCY_LISTS, RECORD_RANKS),
    "adjacency_rank_resume": join_by_key(ADJACENCY_LISTS, RECORD_RANKS),
    "run_summary": [(5, 10, 1.0, FRESH_RANKS[5], FRESH_RANKS[3])],
    "rank_staleness": [(5, 0.70375, 0.70375 / 1.85, 0.70375 / 0.15)],
    "mass_trace": [(step + 1, mass, 1.0) for step, mass in enumerate(DANGLING_MASSES)],
    "rank_history": [
        (step, phase, page, rank - dangling_share)
        for step in range(1, 6)
        for phase, dangling_share in [
            ("damped", 0.17 * DANGLING_MASSES[step - 1]),
            ("final", 0),
        ]
        for page, rank in RANK_HISTORY[step].items()
    ],
    "damping_sweep": [
        row
        for alpha in (0.5, 0.85, 0.95)
        for row in under(alpha, reference_pagerank(LINKS, alpha=alpha))
    ],
    "weighted_rank": join_by_key(
        reference_pagerank({1: {2: 2, 3: 6}, 2: {1: 1, 4: 3}})
    ),
    "topic_rank": [
        *[("loop", 3, 1.0), ("alone", 5, 1.0)],
        *under("web", reference_pagerank(LINKS, [1, 2, 3, 4], jump=[2])),
    ],
    "trusted_rank_share": [
        (page, FRESH_RANKS[page], trust_rank, trust_rank / FRESH_RANKS[page])
        for page, trust_rank in reference_pagerank(LINKS, jump=[2]).items()
    ],
    "rank_without_spam": join_by_key(
        FRESH_RANKS, reference_pagerank({1: {2: 2, None: 1}, 2: LINKS[2]}, [1, 2, 4, 5])
    ),
    "reverse_rank": join_by_key(
        reference_pagerank({1: {2: 1}, 2: {1: 2}, 3: {1: 1, 3: 1}, 4: {2: 1}})
    ),
    "site_graph_rank": join_by_key(reference_pagerank({"a": {"b": 1}}, ["a", "b"])),
    "within_site_rank": join_by_key(
        {1: "a", 2: "a", 3: "b"},
        reference_pagerank({1: {2: 2, None: 1}, 2: {1: 1}}, [1, 2]) | {3: 1.0},
    ),
    "part_graph_rank": join_by_key(reference_pagerank({0: {8: 2, 9: 1}}, [0, 7, 8, 9])),
    "hubs_and_authorities": join_by_key(
        {1: 0.5, 2: 0.5, 3: 0.0, 4: 0.0, 5: 0.0}, dict.fromkeys(PAGES, 0.25) | {5: 0.0}
    ),
    "top_ranked_pages": [
        *[
            (1, 3, "b", 2, FRESH_RANKS[3]),
            (2, 1, "a", 1, FRESH_RANKS[1]),
            (3, 2, "a", 2, FRESH_RANKS[2]),
        ],
        *[(4, 4, None, 1, FRESH_RANKS[4]), (5, 5, None, 0, FRESH_RANKS[5])],
    ],
    "top_pages_per_site": [("a", 1, 1, 0.5), ("a", 2, 2, 0.25), ("b", 1, 3, 0.125)],
    "rank_positions": [
        *[(1, 0.5, 1, 1.0, 0.5), (2, 0.25, 2, 0.75, 0.75)],
        *[(3, 0.125, 3, 0.5, 1.0), (9, 0.125, 3, 0.5, 1.0)],
    ],
    "rank_histogram": [(-1, 1, 0.5, 0.5), (-2, 1, 0.25, 0.25), (-3, 2, 0.25, 0.25)],
    "site_rank_totals": [
        ("a", 2, 0.75, 0.75, 1),
        ("b", 1, 0.125, 0.125, 3),
        ("(unknown)", 1, 0.125, 0.125, 9),
    ],
    "site_rank_flow": [
        *[("a", "a", 3, 0.375), ("a", "b", 1, 0.125)],
        *[("a", "(unknown)", 1, 0.125), ("b", "b", 1, 0.125)],
    ],
    "top_contributors": [
        *[(1, 1, 2, 0.125, 1.0), (2, 1, 1, 0.25, 1.0), (4, 1, 2, 0.125, 1.0)],
        *[(3, 1, 1, 0.125, 0.5), (3, 2, 3, 0.125, 0.5)],
    ],
    "rank_movers": [
        *[("up", 4 - page, *RANK_CHANGES[page]) for page in RANK_CHANGES],
        *[("down", page, *RANK_CHANGES[page]) for page in RANK_CHANGES],
    ],
    "graph_audit": [(2, 7, 1, 1, 1, 5, 1, 2, 1, 1, 1)],
    "dense_page_ids": [
        (1, 1, "0,2,2,3"),
        (2, 2, "1,4"),
        (3, 3, "3"),
        (4, 4, ""),
        (5, 5, ""),
    ],
    "inlink_index": [(1, 1, 1, "2"), (2, 1, 1, "1"), (3, 1, 2, "1,3"), (4, 1, 1, "2")],
    "page_degrees": [
        *[(1, 4, 2, 1, 1, 1, 0.25), (2, 2, 2, 2, 1, 1, 0.0), (3, 1, 1, 2, 2, 0, 0.0)],
        *[(4, 0, 0, 1, 1, 0, 1.0), (5, 0, 0, 0, 0, 0, 1.0)],
    ],
    "degree_distribution": [
        *[("in", 0, 1, 1.0), ("in", 1, 2, 0.8), ("in", 2, 2, 0.4)],
        *[
            ("out", 0, 2, 1.0),
            ("out", 1, 1, 0.6),
            ("out", 2, 1, 0.4),
            ("out", 3, 1, 0.2),
        ],
    ],
    "heavy_targets": [(1, 1), (2, 2), (3, 2), (4, 1)],
    "core_numbers": [(1, 1), (2, 1), (3, 1), (4, 1), (5, 0)],
    "merge_edge_changes": [
        *[(*edge, None) for edge in [(1, 3), (1, 0), (2, 1), (2, 4), (3, 3)]],
        (5, 1, SECOND_WEEK),
    ],
    "rerank_after_changes": join_by_key(
        reference_pagerank(LINKS_AFTER_TWO_WEEKS, start=SAVED_RANKS)
    ),
    "upsert_saved_ranks": join_by_key(
        dict.fromkeys([1, 2, 3, 4], "update") | {5: "insert", 9: "delete"},
        SAVED_RANKS | {9: 0.125},
        FRESH_RANKS,
    ),
    "upsert_adjacency": [
        (1, "2,2,3,0", 0.5, "keep"),
        (2, "7,0", 0.5, "update"),
        (6, "", 0.25, "insert"),
    ],
    "link_lifetimes": [
        *[(*edge, 1, None, None) for edge in [(1, 3), (1, 0), (2, 1), (2, 4), (3, 3)]],
        *[(1, 2, 1, None, FIRST_WEEK), (5, 1, 1, SECOND_WEEK, None)],
    ],
    "weekly_rank_series": [
        *under(date(2025, 3, 3), reference_pagerank(LINKS_AFTER_ONE_WEEK)),
        *under(date(2025, 3, 10), reference_pagerank(LINKS_AFTER_TWO_WEEKS)),
    ],
    "stream_edge_state": [
        (1, 2, False, 1, FIRST_WEEK, 2),
        (5, 1, True, 2, SECOND_WEEK, 1),
    ],
    "stream_hourly_changes": [
        (HOUR_BEFORE_FIRST_WEEK, 1, 0, 1, 1),
        (FIRST_WEEK, 0, 1, 1, 0),
        (SECOND_WEEK, 1, 0, 1, 0),
    ],
    "stream_trending_targets": [
        (FIRST_WEEK - timedelta(hours=24), 1, 2, 1),
        *[(SECOND_WEEK - timedelta(hours=hours), 1, 1, 1) for hours in (0, 6, 12, 18)],
    ],
    "stream_short_lived_links": [(4, 1, 2, HOUR_BEFORE_FIRST_WEEK, 1, FIRST_WEEK)],
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Submit the selected queries to a thread pool and yield their futures by name.

    On a dataset this small, each query spends most of its time waiting.
    """
    data_dir = str(tmp_path_factory.mktemp("five-pages"))
    queries = named_queries()
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), table_path(data_dir, name)
        )

    def run_query(name):
        return queries[name](spark.newSession(), data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if "answers" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(answers, name):
    actual = answers[name].result()
    expected = pa.table(
        list(zip(*EXPECTED[name], strict=True)), names=actual.column_names
    )
    assert_same_table(actual, expected)
