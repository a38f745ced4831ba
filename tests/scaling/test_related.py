from linkrank.operators.similarity import related_pages
from linkrank.plans.settings import HOT_KEY_ROWS, overridden
from tests.support import assert_same_table, collect_by_key, close_to, make_edges_df


def test_visits_are_aggregated_within_partitions(spark, web, shuffled):
    edges = web[0].union(make_edges_df(spark, [(-1, -2), (-2, -2)]))
    # Only the few pages that could reach this high score threshold need to be shuffled.
    related_df = related_pages(edges, spark.range(-1, 1000), 0.2, tail=0.6, sentinel=0)
    assert collect_by_key(related_df) == {-1: (-2, close_to(0.85))}
    assert shuffled[-1] < shuffled[-2] / 4


def test_hot_keys_and_long_adjacency_lists_do_not_change_scores(spark, web):
    pages = spark.range(1, 900)
    edges = (
        web[0]
        .union(pages.selectExpr("5L", "id"))
        .union(pages.selectExpr("id", "id % 2 + 5"))
    )
    expected = related_pages(edges, pages, 0.02, tail=0.6, sentinel=0)
    with overridden(spark, {HOT_KEY_ROWS: "300"}):
        actual = related_pages(edges, pages, 0.02, tail=0.6, sentinel=0)
    assert_same_table(actual.toArrow(), expected.toArrow())
