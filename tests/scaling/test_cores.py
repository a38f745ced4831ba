import random

import pytest

from linkrank.operators import cohesion, cores
from linkrank.plans.settings import HOT_KEY_ROWS, PARTITION_ROWS, overridden
from tests.brute_force import Graph
from tests.support import collect_by_key, make_edges_df


@pytest.fixture
def regrouped(monkeypatch):
    """Return a list that records one entry per call to `connected_blocks`."""
    calls, original = [], cores.connected_blocks
    monkeypatch.setattr(
        cores, "connected_blocks", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_dense_graph_with_hubs_converges_without_connected_blocks(spark, regrouped):
    rng = random.Random(6)
    links = [(rng.randrange(400), int(400 * rng.random() ** 3)) for _ in range(1500)]
    links += [(1000, page) for page in range(1001, 1100)]
    with overridden(spark, {HOT_KEY_ROWS: "25", PARTITION_ROWS: "800"}):
        actual = collect_by_key(
            cohesion.core_numbers(make_edges_df(spark, links), sentinel=0)
        )
    assert actual == Graph(links).core_numbers()
    assert not regrouped


def test_slow_propagation_on_path_graph_repartitions_into_connected_blocks(
    spark, regrouped, monkeypatch
):
    monkeypatch.setattr(cores, "_STEPS_WORTH_REGROUPING", 3)
    edges = make_edges_df(spark, [(page, page + 1) for page in range(1, 600)])
    with overridden(spark, {HOT_KEY_ROWS: "1000"}):
        assert collect_by_key(cohesion.core_numbers(edges)) == dict.fromkeys(
            range(1, 601), 1
        )
    assert len(regrouped) == 1
