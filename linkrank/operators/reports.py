"""Reports on a rank vector: top pages, rank distribution and sources of rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import (
    binary_exponent,
    finite_or_null,
    or_zero,
    rounded_sort_key,
)
from linkrank.operators.graph import (
    PageId,
    is_page,
    page_links,
    page_sites,
    usable_links,
)
from linkrank.operators.steps import rank_per_link
from linkrank.plans.lineage import checkpoint, store
from linkrank.plans.settings import (
    disable_adaptive_execution,
    choose_num_partitions,
    override_shuffle_partitions,
)
from linkrank.plans.skew import (
    RunningAggregate,
    skew_join,
    join_link_endpoints,
    global_top_n,
    top_per_group,
    with_running_aggregates,
)

UNKNOWN_SITE = "(unknown)"


def _site(name: str) -> Column:
    return F.coalesce(name, F.lit(UNKNOWN_SITE)).alias(name)


def _totals_by(pages: DataFrame, key: Column, *extra_aggs: Column) -> DataFrame:
    totals = pages.groupBy(key).agg(
        F.count("*").alias("pages"), F.sum("rank").alias("total_rank"), *extra_aggs
    )
    stored = store(totals, overall=F.sum("total_rank"))
    return stored.rows.withColumn(
        "rank_share", F.col("total_rank") / stored.measures["overall"]
    )


def top_pages(
    ranks: DataFrame,
    edges: DataFrame,
    vertices: DataFrame,
    limit: int = 100,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(position, id, site, in_links, rank)`` for the top pages.

    Near ties go to the lower id.
    """
    top_n = store(
        global_top_n(ranks, [-rounded_sort_key("rank"), F.col("id")], limit)
    ).rows
    targets = usable_links(edges, sentinel).select(F.col("dst").alias("id"))
    top_targets = targets.join(top_n, "id", "left_semi")
    in_degrees = top_targets.groupBy("id").agg(F.count("*").alias("in_links"))
    sites = vertices.join(top_n, "id", "left_semi")
    enriched = top_n.join(sites, "id", "left").join(in_degrees, "id", "left")
    return enriched.select("position", "id", "site", "in_links", "rank").fillna(
        0, "in_links"
    )


def top_pages_per_site(
    ranks: DataFrame, vertices: DataFrame, limit: int = 3
) -> DataFrame:
    """Return ``(site, position, id, rank)`` for each site's top pages; ties go to the lower id."""
    pages = ranks.join(page_sites(vertices), "id")
    top_n = top_per_group(pages, ["site"], [F.desc("rank"), "id"], limit)
    return top_n.select("site", "position", "id", "rank")


def rank_positions(ranks: DataFrame) -> DataFrame:
    """Add each page's ``position``, ``percentile`` and ``cumulative_share``; ties get equal values.

    ``percentile`` is the fraction of pages with an equal or lower rank. ``cumulative_share`` is the
    fraction of total rank held by pages with an equal or higher rank.
    """
    page_count = F.col("pages")
    total_rank = F.col("held")
    pages_above = F.col("above")
    rank_groups = store(
        ranks.groupBy("rank").agg(
            F.count("*").alias("pages"), F.sum("rank").alias("held")
        ),
        pages=F.sum(page_count),
        held=F.sum(total_rank),
        most_tied=F.max(page_count),
    )
    metrics = rank_groups.measures
    positions = with_running_aggregates(
        rank_groups.rows,
        [],
        [F.desc("rank")],
        above=RunningAggregate.sum(page_count),
        held_above=RunningAggregate.sum(total_rank),
    ).select(
        "rank",
        (pages_above + 1).alias("position"),
        ((metrics["pages"] - pages_above) / metrics["pages"]).alias("percentile"),
        ((F.col("held_above") + total_rank) / metrics["held"]).alias(
            "cumulative_share"
        ),
    )
    return skew_join(ranks, positions, "rank", at_most=metrics["most_tied"]).select(
        "id", *positions.columns
    )


def rank_histogram(ranks: DataFrame) -> DataFrame:
    """Aggregate pages and rank by ``bucket``; bucket b holds positive ranks in ``[2**b, 2**(b + 1))``."""
    return _totals_by(ranks, binary_exponent(F.col("rank")).alias("bucket"))


def site_totals(ranks: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(site, pages, total_rank, rank_share, best_page)``; unknown sites share one row."""
    best_page = F.min(F.struct(-F.col("rank"), "id"))["id"].alias("best_page")
    totals = _totals_by(ranks.join(vertices, "id", "left"), _site("site"), best_page)
    return totals.select("site", "pages", "total_rank", "rank_share", "best_page")


def site_flow(
    edges: DataFrame,
    ranks: DataFrame,
    vertices: DataFrame,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(src_site, dst_site, links, flow)``: the link count and rank flow per site pair."""
    per_link = rank_per_link(usable_links(edges, sentinel), ranks)
    pages = store(per_link.join(page_sites(vertices), "id", "full")).rows
    return (
        join_link_endpoints(page_links(edges, sentinel), pages, "left")
        .groupBy(_site("src_site"), _site("dst_site"))
        .agg(F.count("*").alias("links"), or_zero(F.sum("src_share")).alias("flow"))
    )


def top_contributors(
    edges: DataFrame, ranks: DataFrame, limit: int = 3, sentinel: PageId | None = None
) -> DataFrame:
    """Return the sources that contribute the most rank to each page, with their share of its inflow."""
    per_link = rank_per_link(usable_links(edges, sentinel), ranks).withColumnRenamed(
        "id", "src"
    )
    shares = per_link.filter(F.col("share") > 0).hint("shuffle_hash")
    link_shares = skew_join(page_links(edges, sentinel), shares, "src")
    pairs = link_shares.groupBy(F.col("dst").alias("id"), "src")
    sort_keys = [rounded_sort_key("contribution").desc(), "src"]
    inflow_share = (F.col("contribution") / F.col("inflow")).alias("inflow_share")
    spark = edges.sparkSession
    # Each task hashes and sorts all of its pairs, so keep the row count per partition bounded.
    with override_shuffle_partitions(
        spark, choose_num_partitions(spark, edges.count())
    ), disable_adaptive_execution(spark):
        contributions = checkpoint(pairs.agg(F.sum("share").alias("contribution")))
        inflow = contributions.rows.groupBy("id").agg(
            F.sum("contribution").alias("inflow")
        )
        top_n = top_per_group(contributions.rows, ["id"], sort_keys, limit).join(
            inflow, "id"
        )
        result = store(
            top_n.select("id", "position", "src", "contribution", inflow_share)
        )
    contributions.release()
    return result.rows


def rank_movers(old: DataFrame, new: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``up`` and ``down`` movers by new-to-old rank ratio; old ranks must be positive."""
    joined = old.withColumnRenamed("rank", "old_rank").join(
        new.withColumnRenamed("rank", "new_rank"), "id"
    )
    ratios = joined.withColumn("ratio", F.col("new_rank") / F.col("old_rank"))

    def get_top_movers(direction: str, sort_key: Column) -> DataFrame:
        top_n = global_top_n(ratios, [sort_key, F.col("id")], limit)
        return top_n.select(F.lit(direction).alias("direction"), "*")

    return get_top_movers("up", -rounded_sort_key("ratio")).union(
        get_top_movers("down", rounded_sort_key("ratio"))
    )


def diff_ranks(
    old: DataFrame, new: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(id, action, old_rank, new_rank)``: the inserts, updates and deletes from old to new."""
    existing = old.filter(is_page("id", sentinel)).select(
        "id", finite_or_null("rank").alias("old_rank"), F.lit(True).alias("stored")
    )
    joined = existing.join(new.withColumnRenamed("rank", "new_rank"), "id", "full")
    action = (
        F.when(F.col("new_rank").isNull(), "delete")
        .when(F.col("stored"), "update")
        .otherwise("insert")
    )
    return joined.select("id", action.alias("action"), "old_rank", "new_rank")
