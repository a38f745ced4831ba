"""Jobs that keep stored links and ranks up to date as the graph changes."""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.time import week_start
from linkrank.model import ITERATIONS, SENTINEL, check_iterations
from linkrank.operators import changes
from linkrank.operators.graph import union_all, usable_ranks
from linkrank.operators.pagerank import pagerank
from linkrank.operators.reports import diff_ranks
from linkrank.operators.steps import rank_sum
from linkrank.operators.variants import WALKS_PER_RUN
from linkrank.plans.lineage import scratch_scope, store
from linkrank.sources.tables import create_literal_df
from linkrank.sources.versions import OutputFolder, Version

log = logging.getLogger(__name__)


@scratch_scope()
def merge_edge_changes(edges: DataFrame, change_log: DataFrame, table: str) -> Version:
    """Merge a change log into a stored link table, initializing it from ``edges`` if needed.

    Merges are idempotent and order-independent. Rows where ``live`` is true are the active links.
    """
    sink = OutputFolder(edges.sparkSession, table)
    current = sink.latest()
    sink.quarantine.publish(changes.rejected_changes(change_log))
    incoming_states = changes.link_states(changes.valid_changes(change_log))
    if current:
        states = changes.merge_states(current.table(), incoming_states)
    else:
        states = changes.changed_states(edges, incoming_states)
    return sink.publish(states, live_links=F.count_if("live"))


@scratch_scope()
def rerank_after_changes(
    edges: DataFrame,
    vertices: DataFrame,
    change_log: DataFrame,
    ranks: DataFrame,
    output: str,
    iterations: int = ITERATIONS,
) -> Version:
    """Apply link changes and warm-start PageRank from ``ranks``; publish "links", then "ranks"."""
    check_iterations(iterations)
    links = changes.live_links(
        merge_edge_changes(edges, change_log, f"{output}/links").table()
    )
    new_ranks = pagerank(
        links, iterations, vertices, usable_ranks(ranks), sentinel=SENTINEL
    )
    return OutputFolder(edges.sparkSession, f"{output}/ranks").publish(
        new_ranks, total_rank=rank_sum()
    )


def upsert_ranks(
    ranks: DataFrame, table: str, initial: DataFrame | None = None
) -> Version:
    """Merge new ranks into a stored rank table, leaving the sentinel row unchanged.

    If the table does not exist, it is initialized from ``initial``. Returns the inserts, updates
    and deletes, which are published to the ``actions`` subdirectory.
    """
    spark = ranks.sparkSession
    sink = OutputFolder(spark, table)
    current = sink.latest() or sink.publish(
        ranks.limit(0) if initial is None else initial
    )
    existing = current.table()
    counts = {
        name: F.count_if(F.col("action") == name)
        for name in ("insert", "update", "delete")
    }
    rank_diff = diff_ranks(existing, usable_ranks(ranks, SENTINEL), SENTINEL)
    actions = OutputFolder(spark, f"{table}/actions").publish(rank_diff, **counts)
    upserts = (
        actions.table().filter(F.col("action") != "delete").select("id", "new_rank")
    )
    sink.publish(existing.filter(F.col("id") == SENTINEL).union(upserts))
    return actions


@scratch_scope()
def record_link_history(
    edges: DataFrame, change_log: DataFrame, output: str
) -> Version:
    """Publish the validity intervals of each link."""
    history = changes.link_lifetimes(edges, changes.valid_changes(change_log))
    return OutputFolder(edges.sparkSession, output).publish(history)


@scratch_scope()
def backfill_weekly_ranks(
    edges: DataFrame,
    vertices: DataFrame,
    change_log: DataFrame,
    output: str,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Backfill end-of-week ranks for every week with changes, skipping weeks already published.

    Each week is published to its own directory. Returns ``(week_start, id, rank)`` for all weeks.
    """
    check_iterations(iterations)
    spark = edges.sparkSession
    valid_changes = store(changes.valid_changes(change_log))
    # Safe to collect: one row per calendar week, regardless of the change log's size.
    week_starts = valid_changes.rows.select(week_start("changed_at")).distinct()
    weeks = sorted(week for (week,) in week_starts.collect())
    sinks = {week: OutputFolder(spark, f"{output}/week_start={week}") for week in weeks}
    pending_weeks = [week for week in weeks if sinks[week].latest() is None]
    log.info("%d of %d weeks are still to be ranked", len(pending_weeks), len(weeks))
    for batch in batched(pending_weeks, WALKS_PER_RUN):
        weekly_ranks = changes.ranks_by_week(
            edges, vertices, valid_changes.rows, batch, iterations
        )
        for week, ranks in weekly_ranks.items():
            sinks[week].publish(ranks, total_rank=rank_sum())
    snapshots = [
        sinks[week]
        .current()
        .table()
        .select(F.lit(week).alias("week_start"), "id", "rank")
        for week in weeks
    ]
    return union_all(
        snapshots or [create_literal_df(spark, "week_start date, id long, rank double")]
    )
