from linkrank.operators import similarity
from linkrank.plans.lineage import store
from tests.support import tuples


def test_link_hashes_are_not_aggregated_in_scan_stage(spark, monkeypatch):
    plans = []

    def store_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(similarity, "store", store_spy)
    edges = spark.range(20).selectExpr("id % 2 AS src", "id % 5 AS dst")
    assert tuples(similarity.mirror_groups(edges)) == [(0, 0, 2, 5), (1, 0, 2, 5)]
    assert "Aggregate" not in plans[0].rpartition("Exchange")[2]
