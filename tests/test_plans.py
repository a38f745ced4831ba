"""Tests for scalability: query plans, skew handling, partitioning and checkpointing."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import linkrank as lr
from linkrank.jobs import edge_lists
from linkrank.operators import walks
from linkrank.plans import lineage
from linkrank.plans.fanout import fanout
from linkrank.plans.settings import (
    HOT_KEY_ROWS,
    PARTITION_ROWS,
    overridden,
    choose_num_partitions,
)
from linkrank.plans.skew import (
    RunningAggregate,
    find_hot_keys,
    skew_join,
    tiled_join,
    top_per_group,
    with_running_aggregates,
)
from linkrank.queries import steps
from tests.brute_force import Graph
from tests.support import collect_by_key, close_to, tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    sizes = collect_by_key(df.groupBy(F.spark_partition_id()).count()).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Yield skewed edges (a third come from page 7) with automatic broadcast joins disabled."""
    settings = {
        HOT_KEY_ROWS: "1000",
        PARTITION_ROWS: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        links = spark.range(9000, numPartitions=8)
        yield links.selectExpr("if(id % 3 = 0, 7, id) AS src", "id AS dst")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_balances_hot_key_and_matches_regular_join(spark, skewed, how):
    lookup = spark.range(6000).selectExpr("int(id) AS src", "-id AS value")
    joined = skew_join(skewed, lookup, "src", how)
    assert tuples(joined) == tuples(skewed.join(lookup, "src", how))
    assert largest_partition_share(joined) < 0.2


def test_fanout_balances_hot_source_key(spark, skewed):
    with fanout(skewed, 8) as links:
        messages = links.send(spark.range(9000).withColumn("value", -F.col("id")))
        assert messages.filter("value = -src").count() == 9000
        assert largest_partition_share(messages) < 0.2


def test_tiled_join_balances_key_skewed_on_both_sides(spark, skewed):
    right = spark.range(100).selectExpr("if(id < 40, 7, id) AS src", "id AS other")
    joined = tiled_join(skewed, right, "src")
    assert tuples(joined) == tuples(skewed.join(right, "src"))
    assert largest_partition_share(joined.filter("dst + other >= 0")) < 0.2


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    assert find_hot_keys(skewed, ["dst"]) is None
    assert find_hot_keys(skewed, ["src"]).only(skewed).select(
        "src"
    ).distinct().collect() == [(7,)]


@pytest.mark.usefixtures("skewed")
def test_skew_join_splits_thousands_of_hot_keys(spark):
    links = spark.range(100_000, numPartitions=8).selectExpr(
        "id % 5000 AS src", "id AS dst"
    )
    with overridden(spark, {HOT_KEY_ROWS: "10"}):
        joined = skew_join(links, spark.range(5000).toDF("src"), "src")
    with_partition_id = joined.select(
        "src", "dst", F.spark_partition_id().alias("task")
    )
    key_stats = with_partition_id.groupBy("src").agg(
        F.count("dst"), F.count_distinct("task")
    )
    assert all(
        num_rows == 20 and num_tasks >= 3
        for num_rows, num_tasks in collect_by_key(key_stats).values()
    )
    assert key_stats.count() == 5000


@pytest.mark.usefixtures("small_keys_are_hot")
def test_hot_keys_add_no_scans(spark, crawl_dir):
    assert (
        get_executed_plan(steps.edge_shares(spark, crawl_dir)).count(
            "ReadSchema: struct<src"
        )
        == 2
    )


@pytest.mark.parametrize("group", [["src"], []])
def test_running_aggregates_balance_skewed_group(skewed, group):
    dst = F.col("dst")
    aggregates = {
        "total": RunningAggregate.sum(dst),
        "least": RunningAggregate.min(dst),
    }
    result = with_running_aggregates(skewed, group, [dst.desc()], **aggregates)
    assert largest_partition_share(result.filter("total >= 0")) < 0.3
    rows = sorted(result.collect(), key=lambda row: -row.dst)
    assert len(rows) == 9000
    rows = [row for row in rows if row.src == 7 or not group]
    preceding_values = [row.dst for row in rows[:-1]]
    assert [row.total for row in rows] == list(accumulate(preceding_values, initial=0))
    assert [row.least for row in rows] == [None, *preceding_values]


def test_group_limits_apply_before_the_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, ["src"], ["dst"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_each_iteration_shuffles_once_with_constant_plan_size(spark, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df, **metrics):
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            plans.append(get_executed_plan(df))
        return lineage.checkpoint(df, **metrics)

    monkeypatch.setattr(walks, "checkpoint", record_plan_and_checkpoint)
    lr.pagerank(lr.chain_edges(spark, 5), 4, sentinel=0)
    iteration_plans = plans[-3:]
    assert [plan.count("ENSURE_REQUIREMENTS") for plan in iteration_plans] == [1, 1, 1]
    assert len({plan.count("\n") for plan in iteration_plans}) == 1
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Broadcast", "Sort")
    )


def test_explicit_partition_count_applies_to_every_shuffle(spark, monkeypatch):
    partition_counts = set()

    def checkpoint_and_record_partitions(df, **metrics):
        checkpointed = lineage.checkpoint(df, **metrics)
        partition_counts.add(checkpointed.rows.rdd.getNumPartitions())
        return checkpointed

    monkeypatch.setattr(walks, "checkpoint", checkpoint_and_record_partitions)
    lr.pagerank(lr.chain_edges(spark, 5), 2, sentinel=0, partitions=3)
    assert partition_counts == {3}


def test_run_cleans_up_caches_config_overrides_and_stale_checkpoints(spark):
    def snapshot_session_state():
        shared_dir = Path(lineage.get_shared_dir(spark))
        num_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs().size()
        return set(shared_dir.rglob("rdd-*")), num_cached_rdds, spark.conf.getAll

    checkpoints_before, *state_before = snapshot_session_state()
    ranks = lr.pagerank(lr.chain_edges(spark, 5), 6, sentinel=0)
    checkpoints_after, *state_after = snapshot_session_state()
    assert state_after == state_before
    assert len(checkpoints_after - checkpoints_before) == 1
    assert ranks.count() == 25


def test_jobs_clean_up_shared_dir(spark, tmp_path):
    shared_dir = Path(lineage.get_shared_dir(spark))
    paths_before = set(shared_dir.glob("*/*"))
    edge_lists.renumber_pages(lr.chain_edges(spark, 3), str(tmp_path / "dense"))
    edge_lists.rank_edge_list(
        lr.chain_edges(spark, 3), str(tmp_path / "ranks"), iterations=2
    )
    assert set(shared_dir.glob("*/*")) <= paths_before


def test_run_recovers_from_lost_caches_and_shuffle_outputs(spark, monkeypatch):
    def drop_executor_data_and_checkpoint(df, **metrics):
        jsc = spark.sparkContext._jsc
        block_manager = jsc.env().blockManager()
        map_output_tracker = jsc.env().mapOutputTracker()
        map_output_tracker.removeOutputsOnExecutor(block_manager.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            block_manager.master().removeRdd(rdd_id, True)
        return lineage.checkpoint(df, **metrics)

    monkeypatch.setattr(walks, "checkpoint", drop_executor_data_and_checkpoint)
    edges = lr.chain_edges(spark, 4)
    assert collect_by_key(lr.pagerank(edges, 4, sentinel=0)) == close_to(
        Graph(edges.collect()).ranks(4)
    )


def test_checkpoint_bounds_size_estimate_in_iterative_self_join(spark):
    state = spark.range(4, numPartitions=1)
    for _ in range(12):
        state = lineage.checkpoint(state.join(state.toDF("id"), "id")).rows
        assert (
            state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= 10**400
        )
    assert state.count() == 4


def test_scans_use_column_pruning_and_predicate_pushdown(spark, crawl_dir):
    plan = get_executed_plan(steps.edge_shares(spark, crawl_dir))
    assert "weight" not in plan
    assert "PushedFilters: [IsNotNull(src), Not(EqualTo(src,0))" in plan


def test_partition_count_scales_with_row_count(spark):
    assert choose_num_partitions(spark, 0) == 2
    assert (
        50_000
        <= choose_num_partitions(spark, 10**11)
        < 50_000 + spark.sparkContext.defaultParallelism
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        lineage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
