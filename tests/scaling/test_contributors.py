from pyspark.sql import functions as F

from linkrank.operators import reports
from linkrank.plans.settings import PARTITION_ROWS, overridden
from linkrank.plans.skew import top_per_group
from tests.support import collect_by_key


def test_contributions_sorted_per_task_stay_within_partition_row_limit(
    spark, web, monkeypatch
):
    partition_sizes = []

    def top_per_group_spy(df, *args):
        partition_sizes.extend(
            collect_by_key(df.groupBy(F.spark_partition_id()).count()).values()
        )
        return top_per_group(df, *args)

    monkeypatch.setattr(reports, "top_per_group", top_per_group_spy)
    with overridden(spark, {PARTITION_ROWS: "2000"}):
        reports.top_contributors(
            web[0], web[1].selectExpr("id", "1D / id AS rank"), sentinel=0
        )
    assert sum(partition_sizes) == web[0].filter("dst != 0").distinct().count()
    assert max(partition_sizes) <= 2000
