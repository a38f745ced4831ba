"""Streaming jobs that incrementally update the graph and ranks. Each returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import or_zero
from linkrank.jobs.adjacency_files import malformed_records
from linkrank.model import SENTINEL
from linkrank.operators import changes
from linkrank.operators.adjacency import latest_records
from linkrank.operators.graph import page_links, usable_ranks
from linkrank.operators.pagerank import estimate_ranks
from linkrank.operators.steps import rank_per_link, rank_sum
from linkrank.plans.lineage import store
from linkrank.plans.skew import skew_join
from linkrank.sources.adjacency_text import parse_adjacency
from linkrank.streaming.deliveries import process_deduplicated_changes
from linkrank.streaming.feed import Feed
from linkrank.streaming.tables import KeyedTable


def ingest_adjacency(ctx: Feed) -> DataFrame:
    """Ingest adjacency lines, maintaining each page's latest valid record and record count."""
    table = ctx.table("adjacency", ["id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.filter("valid").drop("record")
        latest = latest_records(records)
        if table.exists():
            latest = latest_records(latest.unionByName(table.read_matching(records)))
        table.upsert(latest, batch_id)

    parsed = parse_adjacency(ctx.rows("adjacency_lines"))
    malformed_text = F.when(~F.col("valid"), F.col("record"))
    ctx.run(
        parsed.withColumn("record", malformed_text), upsert_batch, malformed_records
    )
    return table.read()


def _apply_link_changes(links: KeyedTable, events: DataFrame) -> DataFrame:
    """Apply change events and return the updated states of the affected links."""
    rows = events.drop("logged_at").withColumn("changes", F.lit(1))
    if links.exists():
        pairs = events.select(*changes.PAIR).distinct()
        rows = rows.unionByName(
            links.read_matching(events).join(pairs, changes.PAIR, "left_semi")
        )
    return changes.link_states(rows, F.sum("changes"))


def track_link_states(ctx: Feed) -> DataFrame:
    """Maintain the current state of every changed link."""
    links = ctx.table("links", changes.PAIR, ["src"])
    process_deduplicated_changes(
        ctx, lambda df, batch_id: links.upsert(_apply_link_changes(links, df), batch_id)
    )
    return links.read()


def _init_link_state_table(ctx: Feed, edges: DataFrame) -> KeyedTable:
    """Return the link state table, scoped by source. Only a new job reads ``edges``, once."""
    links = ctx.table("links", changes.PAIR, ["src"])
    if not links.exists():
        states = changes.initial_states(edges, by_source=True)
        links.start_from(states.withColumn("changes", F.lit(0).cast("long")))
    return links


def _link_contributions(
    states: DataFrame, ranks: DataFrame, sign: int = 1
) -> DataFrame:
    """Compute each active link's contribution to its target's totals. ``sign=-1`` retracts it."""
    active = store(changes.live_links(states).select(*changes.PAIR))
    shares = rank_per_link(active.rows, ranks).withColumnRenamed("id", "src")
    share = or_zero("share")
    return skew_join(
        page_links(active.rows, SENTINEL), shares, "src", "left", active.count
    ).select(
        F.col("dst").alias("id"),
        F.lit(sign).alias("in_links"),
        F.when(share != 0, sign).otherwise(0).alias("carrying"),
        (sign * share).alias("inflow"),
    )


def _aggregate_inflow(contributions: DataFrame) -> DataFrame:
    # Count links with nonzero contributions so that inflow is exactly 0 once the last is removed.
    totals = contributions.groupBy("id").agg(
        F.sum("in_links").alias("in_links"),
        F.sum("carrying").alias("carrying"),
        F.when(F.sum("carrying") > 0, F.sum("inflow")).otherwise(0.0).alias("inflow"),
    )
    return totals.filter(F.col("in_links") > 0)


def track_inflow(ctx: Feed, edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Incrementally maintain each page's in-degree and rank inflow between PageRank runs.

    Only the first batch aggregates the full graph. Later batches retract the old contributions of
    changed sources and add their new ones. Start a new job if ``edges`` or ``ranks`` change.
    """
    links = _init_link_state_table(ctx, edges)
    inflow = ctx.table("inflow", ["id"])
    saved_ranks = ctx.table("saved_ranks", ["id"])
    saved_ranks.start_from(usable_ranks(ranks))

    def apply_inflow_deltas(updated_links: DataFrame, batch_id: int) -> None:
        before = store(links.read_matching(updated_links.select("src"))).rows
        after = changes.merge_states(before, updated_links)
        src_ranks = saved_ranks.read_matching(
            updated_links.select(F.col("src").alias("id"))
        )
        deltas = store(
            _link_contributions(after, src_ranks).union(
                _link_contributions(before, src_ranks, sign=-1)
            )
        ).rows
        affected_ids = deltas.select("id")
        totals = _aggregate_inflow(
            deltas.unionByName(inflow.read_matching(affected_ids))
        )
        inflow.upsert(totals, batch_id, replacing=affected_ids)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_links = store(_apply_link_changes(links, batch_df)).rows
        if not inflow.exists():
            states = changes.merge_states(links.read(), updated_links)
            inflow.upsert(
                _aggregate_inflow(_link_contributions(states, saved_ranks.read())),
                batch_id,
            )
        elif not inflow.includes(batch_id):
            apply_inflow_deltas(updated_links, batch_id)
        # Commit the links last so that a replayed batch still reads their previous state.
        links.upsert(updated_links, batch_id)

    process_deduplicated_changes(ctx, process_batch)
    return inflow.read().drop("carrying")


def refresh_ranks(
    ctx: Feed, edges: DataFrame, vertices: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Publish approximate PageRank scores after every batch of link changes.

    Each batch warm-starts from the last published ranks and iterates until the L1 distance to the
    converged ranks is provably below ``tolerance``. A small batch needs only one or two iterations.
    """
    links, output = _init_link_state_table(ctx, edges), ctx.output("ranks")
    latest_version = output.latest()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest_version
        if latest_version and latest_version.report["batch"] >= batch_id:
            return
        links.upsert(_apply_link_changes(links, batch_df), batch_id)
        # PageRank scans the links several times; materialize them to avoid repeated merge-on-read.
        active = store(changes.live_links(links.read()).select(*changes.PAIR))
        initial = latest_version.table() if latest_version else None
        run = estimate_ranks(
            active.rows,
            tolerance,
            vertices=vertices,
            initial=initial,
            sentinel=SENTINEL,
        )
        active.release()
        metadata = {"batch": batch_id, "iterations": len(run.trace)}
        latest_version = output.publish(
            run.ranks, facts=metadata, total_rank=rank_sum()
        )

    process_deduplicated_changes(ctx, process_batch)
    return output.current().table()
