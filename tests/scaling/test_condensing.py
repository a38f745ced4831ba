"""Edges within the largest strongly connected component are dropped before any join."""

from itertools import permutations

import pytest

from linkrank.operators import structure
from tests.support import make_edges_df, make_ranks_df, tuples

CORE_PAGES = range(1, 21)
PERIPHERAL_LINKS = [
    (31, 30),
    (30, 1),
    (2, 40),
    (2, 40),
    (3, 40),
    (40, 41),
    (41, 40),
    (30, 50),
    (51, 41),
]
DEAD_END_LINKS = [(4, 0), (60, 60), (61, 0)]


@pytest.fixture
def edges(spark):
    return make_edges_df(
        spark, [*permutations(CORE_PAGES, 2), *PERIPHERAL_LINKS, *DEAD_END_LINKS]
    )


def test_largest_component_can_be_a_rank_trap(spark):
    edges = make_edges_df(
        spark, [*permutations(CORE_PAGES, 2), (30, 1), (30, 2), (30, 2)]
    )
    assert tuples(structure.rank_traps(edges, make_ranks_df(spark, {}))) == [
        (1, 20, 3, 0.0)
    ]
