from linkrank.learning import features, regression
from linkrank.plans.lineage import store


def test_feature_shuffle_partitions_scale_with_edge_count(
    spark, web, waves_of, monkeypatch
):
    partition_counts = []

    def store_spy(df):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return store(df)

    monkeypatch.setattr(features, "store", store_spy)
    monkeypatch.setattr(regression, "store", store_spy)
    with waves_of(30_000):
        model = regression.predict_ranks(
            *web, web[1].selectExpr("id", "1D / id AS rank")
        )
    assert set(partition_counts) == {2 * spark.sparkContext.defaultParallelism}
    assert model.rows.filter("predicted_rank > 0").count() == 3000
