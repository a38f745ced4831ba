from datetime import UTC, datetime

from linkrank.jobs import refresh
from linkrank.plans.settings import disable_adaptive_execution
from linkrank.sources.tables import SCHEMAS
from tests.support import make_df, tuples


def test_merge_colocates_edges_of_each_source_in_one_file(spark, web, tmp_path):
    timestamp = datetime(2025, 3, 4, tzinfo=UTC)
    rows = [
        (1, 20, 0, "remove", timestamp, timestamp),
        (2, 1, 4000, "add", timestamp, timestamp),
    ]
    changes_df = make_df(spark, SCHEMAS["edge_changes"], rows * 2)
    with disable_adaptive_execution(spark):
        merged_df = refresh.merge_edge_changes(
            web[0], changes_df, str(tmp_path / "links")
        ).table()
    expected = {tuple(row) for row in web[0].dropna().collect()} - {(20, 0)} | {
        (1, 4000)
    }
    assert tuples(merged_df.filter("live").select("src", "dst")) == sorted(expected)
    assert merged_df.selectExpr("src", "input_file_name()").distinct().count() < 3010
