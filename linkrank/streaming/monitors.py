"""Streaming jobs that monitor link changes. Each returns its final table.

Late data can change results written much earlier. Each job therefore maintains a detail table and
uses it to recompute only the hours, windows, pages or pairs affected by a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.time import gap_exceeds, period_start
from linkrank.model import SENTINEL
from linkrank.operators import changes
from linkrank.operators.graph import is_page
from linkrank.plans.skew import skew_join, top_per_group
from linkrank.streaming.deliveries import process_deduplicated_changes
from linkrank.streaming.feed import Feed, Transform

_HOUR = timedelta(hours=1)


def _maintain_incremental_result(
    ctx: Feed,
    *,
    detail: Transform,
    detail_keys: Sequence[str],
    result: Transform,
    result_keys: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Incrementally maintain ``result`` over the ``detail`` rows of all batches.

    ``result`` must process each ``scope`` group independently.
    """
    detail_table = ctx.table("detail", ["batch", *detail_keys], scope)
    result_table = ctx.table("result", result_keys, scope)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = detail(batch_df).withColumn("batch", F.lit(batch_id).cast("long"))
        detail_table.upsert(rows, batch_id)
        affected = (
            detail_table.read_matching(rows)
            if result_table.exists()
            else detail_table.read()
        )
        result_table.upsert(result(affected), batch_id, replacing=rows)

    process_deduplicated_changes(ctx, process_batch)
    return result_table.read()


def hourly_changes(ctx: Feed, late_threshold: timedelta = _HOUR) -> DataFrame:
    """Count additions, removals, distinct sources and late arrivals per UTC hour."""

    def aggregate_by_source(events: DataFrame) -> DataFrame:
        is_late = gap_exceeds("logged_at", "changed_at", late_threshold)
        return events.groupBy(
            period_start("changed_at", _HOUR).alias("hour_start"), "src"
        ).agg(
            F.count_if("live").alias("adds"),
            F.count_if(~F.col("live")).alias("removes"),
            F.count_if(is_late).alias("late_changes"),
        )

    def aggregate_by_hour(source_counts: DataFrame) -> DataFrame:
        return source_counts.groupBy("hour_start").agg(
            F.sum("adds").alias("adds"),
            F.sum("removes").alias("removes"),
            F.count_distinct("src").alias("sources"),
            F.sum("late_changes").alias("late_changes"),
        )

    return _maintain_incremental_result(
        ctx,
        detail=aggregate_by_source,
        detail_keys=["hour_start", "src"],
        result=aggregate_by_hour,
        result_keys=["hour_start"],
        scope=["hour_start"],
    )


def trending_targets(
    ctx: Feed, duration: str = "24 hours", slide: str = "6 hours", limit: int = 10
) -> DataFrame:
    """Return the top pages by net gain in inbound links for each sliding window."""

    def compute_net_gains(events: DataFrame) -> DataFrame:
        window = F.window("changed_at", duration, slide)
        net_gain = F.sum(F.when(F.col("live"), 1).otherwise(-1)).alias("gain")
        targets = (
            events.filter(is_page("dst", SENTINEL)).groupBy(window, "dst").agg(net_gain)
        )
        return targets.select("window.start", "dst", "gain").toDF(
            "window_start", "id", "gain"
        )

    def get_top_targets(targets: DataFrame) -> DataFrame:
        totals = targets.groupBy("window_start", "id").agg(F.sum("gain").alias("gain"))
        positive_gains = totals.filter(F.col("gain") > 0)
        top_targets = top_per_group(
            positive_gains, ["window_start"], [F.desc("gain"), "id"], limit
        )
        return top_targets.select("window_start", "position", "id", "gain")

    return _maintain_incremental_result(
        ctx,
        detail=compute_net_gains,
        detail_keys=["window_start", "id"],
        result=get_top_targets,
        result_keys=["window_start", "position"],
        scope=["window_start"],
    )


def link_bursts(
    ctx: Feed,
    vertices: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    min_adds: int = 10,
) -> DataFrame:
    """Detect bursts of link additions per source page. A late addition may merge two bursts."""
    bursts = _maintain_incremental_result(
        ctx,
        detail=lambda events: events.filter("live").drop("live", "logged_at"),
        detail_keys=["change_id"],
        result=lambda additions: changes.link_bursts(additions, gap, min_adds),
        result_keys=["src", "started_at"],
        scope=["src"],
    )
    enriched = skew_join(
        bursts, vertices.select(F.col("id").alias("src"), "site"), "src", "left"
    )
    return enriched.select("src", "site", "started_at", "ended_at", "adds", "targets")


def short_lived_links(ctx: Feed, within: timedelta = timedelta(hours=24)) -> DataFrame:
    """Match link additions to removals within the given interval, regardless of arrival order."""
    return _maintain_incremental_result(
        ctx,
        detail=lambda events: events.drop("logged_at"),
        detail_keys=["change_id"],
        result=lambda history: changes.short_lived_links(history, within),
        result_keys=["add_id"],
        scope=changes.PAIR,
    )
