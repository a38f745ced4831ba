from linkrank.operators import variants
from tests.brute_force import Graph
from tests.support import collect_by_key, close_to, make_edges_df, make_ids_df


def test_joins_edges_with_removed_pages_only_once(spark, monkeypatch):
    links = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 0), (3, 4), (4, 1), (4, 0), (5, 3)]
    plans, original_run_walks = [], variants.run_walks

    def run_walks_spy(edges, *args, **kwargs):
        plans.append(edges._jdf.queryExecution().optimizedPlan().toString())
        return original_run_walks(edges, *args, **kwargs)

    monkeypatch.setattr(variants, "run_walks", run_walks_spy)
    removed_pages = make_ids_df(spark, [3, 3, None])
    ranks = variants.rank_without_pages(
        make_edges_df(spark, links), removed_pages, iterations=3, sentinel=0
    )
    assert "Join" not in plans[0]
    ranks_after = collect_by_key(ranks.select("id", "rank_after"))
    assert ranks_after.pop(3) is None
    assert ranks_after == close_to(
        Graph([link for link in links if 3 not in link], [5]).ranks(3)
    )
