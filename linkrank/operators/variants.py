"""PageRank variants that change the links, their weights or the teleport distribution."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.numbers import is_finite, or_zero, ratio
from linkrank.model import DAMPING, ITERATIONS, check_iterations
from linkrank.operators.graph import (
    PageId,
    is_page,
    page_ids,
    page_links,
    page_sites,
    reversed_links,
    union_all,
    usable_links,
)
from linkrank.operators.walks import Walk, run_walks
from linkrank.plans.lineage import checkpoint, store
from linkrank.plans.locality import HOME, placed_by_site, site_fanout
from linkrank.plans.settings import choose_num_partitions, override_shuffle_partitions
from linkrank.plans.skew import skew_join, join_link_endpoints

WALKS_PER_RUN = 16
# For weights within this factor of 1, their sums and ranks divided by them safely fit in a double.
_SAFE_WEIGHT = 1e100


def unpivot_ranks(ranks: DataFrame, label: str, walks: dict[str, Column]) -> DataFrame:
    """Unpivot per-walk columns to ``(label, id, rank)``; ``walks`` maps column names to labels."""
    entries = [
        F.struct(value.alias(label), F.col(name).alias("rank"))
        for name, value in walks.items()
    ]
    return ranks.select("id", F.inline(F.array(*entries))).select(label, "id", "rank")


def damping_sweep(
    edges: DataFrame,
    dampings: Sequence[float],
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(damping, id, rank)`` for each damping factor, sharing the shuffles of one run."""
    if not dampings:
        raise ValueError("give at least one damping factor")
    walks = [
        Walk(f"rank_{index}", float(alpha)) for index, alpha in enumerate(dampings)
    ]
    ranks = run_walks(
        edges, iterations, walks, vertices=vertices, sentinel=sentinel
    ).ranks
    return unpivot_ranks(
        ranks, "damping", {walk.name: F.lit(walk.alpha) for walk in walks}
    )


def weighted_rank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Compute weighted PageRank, splitting each page's rank in proportion to link ``weight``.

    Null weights default to 1. Negative or non-finite weights count as 0, and a page whose links
    all have weight 0 is dangling. Only relative weights matter, regardless of magnitude.
    """
    raw = F.coalesce("weight", F.lit(1.0))
    weighted = edges.withColumn(
        "weight", F.when(is_finite(raw) & (raw > 0), raw).otherwise(0)
    )
    scales = (
        weighted.groupBy("src").agg(F.max("weight").alias("scale")).filter("scale > 0")
    )
    outliers = store(
        scales.filter(~F.col("scale").between(1 / _SAFE_WEIGHT, _SAFE_WEIGHT))
    )
    if outliers.count:
        scaled = F.col("weight") / F.coalesce("scale", F.lit(1.0))
        weighted = skew_join(weighted, outliers.rows, "src", "left").withColumn(
            "weight", scaled
        )
    walks = [Walk(weight="weight")]
    return run_walks(
        weighted, iterations, walks, vertices=vertices, sentinel=sentinel
    ).ranks


def topic_rank(
    edges: DataFrame,
    topic_pages: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Compute topic-sensitive PageRank, teleporting only to each topic's own pages.

    Returns ``(topic, id, rank)`` for positive ranks only. Topics are processed in batches of
    ``WALKS_PER_RUN``. A topic with no pages in the graph produces no rows.
    """
    members = topic_pages.filter(F.col("topic").isNotNull())
    results = [members.select("topic", "id", F.lit(0.0).alias("rank")).limit(0)]
    topic_names = (
        row.topic for row in members.select("topic").distinct().toLocalIterator()
    )
    for batch in batched(topic_names, WALKS_PER_RUN):
        topics = {f"rank_{index}": F.lit(topic) for index, topic in enumerate(batch)}
        membership_flags = [
            F.max(F.when(F.col("topic") == topic, 1.0)).alias(f"in_{name}")
            for name, topic in topics.items()
        ]
        run = run_walks(
            edges,
            iterations,
            [Walk(name, jump=f"in_{name}") for name in topics],
            vertices=vertices,
            attributes=members.groupBy("id").agg(*membership_flags),
            sentinel=sentinel,
        )
        results.append(
            unpivot_ranks(run.ranks, "topic", topics).filter(F.col("rank") > 0)
        )
    return union_all(results)


def trusted_rank_share(
    edges: DataFrame,
    trusted_pages: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Compare TrustRank with PageRank, returning ``(id, rank, trust, trust_ratio)``.

    ``trust`` is the rank when teleporting only to trusted pages. A high rank with a low ratio
    comes from links that trusted pages do not lead to.
    """
    run = run_walks(
        edges,
        iterations,
        [Walk("rank"), Walk("trust", jump="trusted")],
        vertices=vertices,
        attributes=trusted_pages.select("id", F.lit(1.0).alias("trusted")).distinct(),
        sentinel=sentinel,
    )
    return run.ranks.withColumn("trust_ratio", F.col("trust") / F.col("rank"))


def rank_without_pages(
    edges: DataFrame,
    removed: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(id, rank_before, rank_after)`` for the removal of the given pages and their links.

    Both graphs are ranked in one run. In the second, a removed page has zero in-link weight and
    zero teleport probability, so it has no rank to propagate and its ``rank_after`` is null.
    """
    removal_flags = (
        removed.filter(is_page("id", sentinel))
        .select("id", F.lit(True).alias("gone"))
        .distinct()
    )
    links = usable_links(edges, sentinel)
    is_retained = F.col("gone").isNull().cast("int")
    with override_shuffle_partitions(
        edges.sparkSession, choose_num_partitions(edges.sparkSession, edges.count())
    ):
        removed_targets = removal_flags.toDF("dst", "gone").hint("shuffle_hash")
        flagged_links = skew_join(
            links.select("src", "dst"), removed_targets, "dst", "left"
        )
        weighted_links = store(
            flagged_links.select("src", "dst", is_retained.alias("link_stays"))
        )
    pages = page_ids(edges, vertices, sentinel).join(removal_flags, "id", "left")
    run = run_walks(
        weighted_links.rows,
        iterations,
        [
            Walk("rank_before"),
            Walk("rank_after", weight="link_stays", jump="page_stays"),
        ],
        vertices=vertices,
        attributes=pages.select("id", is_retained.alias("page_stays")),
        sentinel=sentinel,
    )
    weighted_links.release()
    return run.ranks.withColumn("rank_after", F.nullifzero("rank_after"))


def reverse_rank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Compute PageRank on the reversed graph, so pages that can reach many others rank highly."""
    pages = usable_links(edges, sentinel).select(F.col("src").alias("id"))
    if vertices is not None:
        pages = pages.union(vertices.select("id"))
    reversed_edges = reversed_links(page_links(edges, sentinel))
    return run_walks(
        reversed_edges, iterations, vertices=pages, sentinel=sentinel
    ).ranks


def site_graph_rank(
    edges: DataFrame,
    vertices: DataFrame,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(site, rank)`` for the site-level graph, weighted by cross-site link counts."""
    sites = page_sites(vertices, sentinel)
    site_links = (
        join_link_endpoints(page_links(edges, sentinel), sites)
        .filter(F.col("src_site") != F.col("dst_site"))
        .groupBy(F.col("src_site").alias("src"), F.col("dst_site").alias("dst"))
        .agg(F.count("*").alias("links"))
    )
    site_ids = sites.select(F.col("site").alias("id"))
    run = run_walks(
        store(site_links).rows, iterations, [Walk(weight="links")], vertices=site_ids
    )
    return run.ranks.withColumnRenamed("id", "site")


def within_site_rank(
    edges: DataFrame,
    vertices: DataFrame,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(id, site, rank)``, ranking each site as a separate graph whose ranks sum to 1.

    All sites share one run and are partitioned by site, so rank propagates without a shuffle. Only
    large sites are split across partitions, which exchange their shares and dangling mass.
    """
    check_iterations(iterations)
    spark = edges.sparkSession
    members = page_sites(vertices, sentinel)
    links = usable_links(edges, sentinel).select("src", "dst")
    to_sentinel = ~is_page("dst", sentinel)
    with override_shuffle_partitions(
        spark, choose_num_partitions(spark, edges.count() + vertices.count())
    ):
        by_site = members.groupBy("site")
        site_stats = store(
            by_site.agg(F.min("id").alias("first"), F.count("*").alias("size"))
        )
        site_pages = store(skew_join(members, site_stats.rows, "site"))
        site_links = join_link_endpoints(
            links, site_pages.rows.select("id", "first"), "left"
        )
        is_internal = (to_sentinel & F.col("src_first").isNotNull()) | F.expr(
            "src_first = dst_first"
        )
        internal = store(site_links.filter(is_internal).select("src", "dst"))
    by_src = internal.rows.groupBy(F.col("src").alias("id"))
    counts = by_src.agg(
        F.count("*").alias("out"), F.count_if(to_sentinel).alias("lost")
    )
    stat_cols = {
        "_links": F.zeroifnull("out"),
        "lost": ratio("lost", "out", otherwise=1.0),
    }
    page_stats = (
        site_pages.rows.drop("site").join(counts, "id", "left").withColumns(stat_cols)
    )

    num_partitions = choose_num_partitions(spark, internal.count + site_pages.count)
    page_key = [HOME, "id"]
    shard_key = [HOME, "first"]
    share = F.try_divide("rank", "out")
    site_mass = F.sum("mass").over(Window.partitionBy("first"))
    rank = (1 - DAMPING + DAMPING * F.col("mass")) / F.col("size") + DAMPING * or_zero(
        "inflow"
    )
    with (
        placed_by_site(
            internal.rows.filter(~to_sentinel), page_stats, members, num_partitions
        ) as (partitioned_links, pages),
        site_fanout(partitioned_links, num_partitions) as link_fanout,
    ):
        state = checkpoint(pages.withColumn("rank", 1 / F.col("size")))
        for _ in range(iterations):
            ranks = state.rows.repartition(num_partitions, HOME)
            shares = ranks.select(*page_key, share.alias("share"))
            inflow = link_fanout.total(shares, {"inflow": F.col("share")}).hint(
                "shuffle_hash"
            )
            mass = ranks.groupBy(shard_key).agg(
                F.sum(F.col("rank") * F.col("lost")).alias("mass")
            )
            mass = mass.withColumn("mass", site_mass).repartition(num_partitions, HOME)
            joined = pages.join(inflow, page_key, "left").join(
                mass.hint("shuffle_hash"), shard_key
            )
            previous, state = state, checkpoint(
                joined.select(*pages.columns, rank.alias("rank"))
            )
            previous.release()
    internal.release()
    return site_pages.rows.join(state.rows.select("id", "rank"), "id").select(
        "id", "site", "rank"
    )


def rank_through_groups(
    senders: DataFrame,
    receivers: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute PageRank on the graph where every sender links to every receiver in the same group.

    Both inputs are ``(group, id)`` rows, and duplicates are counted. Rank is relayed through each
    group to avoid a cross join, so its cost is the sum of its sender and receiver counts rather
    than their product.
    """

    def add_indicator(members: DataFrame, column: str) -> DataFrame:
        return members.select("group", "id", F.lit(1).alias(column)).dropna()

    rows = union_all(
        [add_indicator(senders, "sends"), add_indicator(receivers, "receives")]
    )
    members = store(
        rows.groupBy("group", "id").agg(
            F.count("sends").alias("sends"), F.count("receives").alias("receives")
        )
    )
    groups = (
        members.rows.groupBy("group")
        .agg(F.sum("sends").alias("senders"), F.sum("receives").alias("receivers"))
        .filter((F.col("senders") > 0) & (F.col("receivers") > 0))
    )
    joined = store(skew_join(members.rows, groups, "group", at_most=members.count)).rows
    sends = F.col("sends")
    receives = F.col("receives")
    num_receivers = F.col("receivers")
    to_groups = joined.filter(sends > 0).select(
        "id", "group", sends.cast("double") * num_receivers
    )
    from_groups = joined.filter(receives > 0).select(
        "group", "id", receives / num_receivers
    )
    return run_walks(
        to_groups.toDF("src", "dst", "weight"),
        iterations,
        [Walk(weight="weight")],
        vertices=vertices,
        relay=from_groups.toDF("src", "dst", "weight"),
    ).ranks
