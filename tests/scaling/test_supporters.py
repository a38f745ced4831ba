import time

import pytest

from linkrank.operators import sketches
from linkrank.plans import lineage
from tests.support import collect_by_key


@pytest.mark.parametrize("save", [lineage.checkpoint, lineage.store])
def test_materialization_cleans_up_shuffle_files(spark, shuffle_files, save):
    materialized = save(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files()
    assert materialized.rows.count() == 1000


def test_sketches_are_merged_in_batches(spark, shuffled, waves_of):
    ring_edges = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS src", "(id + 1) % 20000 AS dst"
    )
    expected = dict.fromkeys(range(20_000), (2, 3, 4))
    assert (
        collect_by_key(sketches.approx_supporter_counts(ring_edges, max_hops=3))
        == expected
    )
    # Compare only the last hop, because the previous one also partitions the edges.
    unbatched_bytes = max(shuffled[-2:])
    shuffled.clear()
    with waves_of(14_000):
        assert (
            collect_by_key(sketches.approx_supporter_counts(ring_edges, max_hops=3))
            == expected
        )
    assert max(shuffled[-4:]) < 0.7 * unbatched_bytes
