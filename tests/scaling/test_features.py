from linkrank.learning.features import page_features
from linkrank.operators.degrees import pair_link_counts
from linkrank.plans.lineage import store
from tests.support import assert_same_table, collect_by_key


def test_page_features_exclude_hostname_strings(web):
    edges, vertices = web
    pairs = store(pair_link_counts(edges, 0))
    short_host_features = page_features(pairs, vertices, 0)
    long_host_features = page_features(
        pairs, vertices.selectExpr("id", "sha2(site, 512) AS site"), 0
    )
    assert "string" not in dict(long_host_features.dtypes).values()
    assert_same_table(long_host_features.toArrow(), short_host_features.toArrow())


def test_marks_propagate_to_neighbours_without_extra_edge_shuffle(spark, web, shuffled):
    pairs = store(pair_link_counts(web[0], 0))
    page_features(pairs, web[1], 0)
    baseline_bytes = shuffled[-1]
    features_df = page_features(
        pairs, web[1], 0, spark.range(20, 21).selectExpr("id", "3 AS mark")
    )
    assert shuffled[-1] < 1.1 * baseline_bytes
    links = {tuple(row) for row in web[0].filter("dst NOT IN (0, src)").collect()}
    source_marks, target_marks = (
        collect_by_key(
            features_df.select("id", f"{side}_marks", f"{side}_marked").dropna()
        )
        for side in ("source", "target")
    )
    assert source_marks == {dst: (3, 1) for src, dst in links if src == 20}
    assert target_marks == {src: (3, 1) for src, dst in links if dst == 20}
