from itertools import groupby

from linkrank.streaming import graph
from linkrank.streaming.feed import Feed


def test_link_state_table_is_clustered_by_source(spark, web, tmp_path):
    table = graph._init_link_state_table(
        Feed(spark, str(tmp_path / "log"), str(tmp_path / "job")), web[0]
    )
    links = [(row.src, row.dst) for row in table.read().collect()]
    assert sorted(links) == sorted({tuple(row) for row in web[0].dropna().collect()})
    assert len(list(groupby(src for src, _ in links))) < 3010
