from linkrank.operators import variants
from linkrank.plans.fanout import Fanout
from tests.support import collect_by_key, close_to, make_edges_df


def test_sweep_propagates_one_contribution_column_for_all_damping_factors(
    spark, monkeypatch
):
    edges = make_edges_df(
        spark, [(1, 2), (1, 2), (1, 3), (2, 3), (2, 0), (3, 1), (3, 3), (5, 4)]
    )
    column_counts = set()
    original_total = Fanout.total

    def total_spy(fanout, values, terms):
        column_counts.add(len(terms))
        return original_total(fanout, values, terms)

    monkeypatch.setattr(Fanout, "total", total_spy)
    sweep_df = variants.damping_sweep(edges, [0.5, 1.0, 0.0], iterations=3, sentinel=0)
    assert column_counts == {1}
    for damping in (0.0, 0.5, 1.0):
        expected = variants.damping_sweep(edges, [damping], iterations=3, sentinel=0)
        actual = sweep_df.filter(sweep_df.damping == damping)
        assert collect_by_key(actual.drop("damping")) == close_to(
            collect_by_key(expected.drop("damping"))
        )
