"""Composable steps of a single PageRank iteration.

With N pages and damping ``alpha``, an iteration sets each page's rank to
``(1 - alpha) / N + alpha * (inflow + D / N)``. ``inflow`` is the sum of its in-link contributions,
and ``D`` is the dangling mass: the rank sent to the sentinel or held by pages without out-links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import or_zero, ratio
from linkrank.model import DAMPING, SENTINEL, check_damping
from linkrank.operators.graph import PageId, is_page, usable_links
from linkrank.plans.lineage import store
from linkrank.plans.skew import skew_join

Mass = float | Column | DataFrame


def _per_page(mass: Mass, n: int) -> Column:
    total = mass.select("mass").scalar() if isinstance(mass, DataFrame) else F.lit(mass)
    return F.try_divide(total, F.lit(n))


def uniform_ranks(vertices: DataFrame, n: int | None = None) -> DataFrame:
    """Initialize every page's rank to ``1 / n``; ``n`` defaults to the number of pages."""
    pages = vertices.select("id")
    if n is None:
        stored = store(pages)
        pages, n = stored.rows, stored.count
    return pages.withColumn("rank", _per_page(1.0, n))


def with_sentinel(ranks: DataFrame, sentinel: PageId = SENTINEL) -> DataFrame:
    """Return the ranks with exactly one sentinel row, whose rank is 0."""
    row = ranks.sparkSession.range(1, numPartitions=1).select(
        F.lit(sentinel), F.lit(0.0)
    )
    return ranks.filter(is_page("id", sentinel)).select("id", "rank").union(row)


def scatter_shares(adjacency: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Split each adjacency record's rank evenly across its out-links.

    If ``sentinel`` is set, records without out-links send their entire rank to it.
    """
    links = F.col("links")
    if sentinel is not None:
        links = F.when(F.size(links) > 0, links).otherwise(F.array(F.lit(sentinel)))
    sources = adjacency.select(
        F.col("id").alias("src"),
        links.alias("links"),
        F.try_divide("rank", F.size(links)).alias("share"),
    )
    return sources.select("src", F.explode("links").alias("dst"), "share")


def rank_per_link(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(id, share)``: each ranked source's rank divided by its out-degree."""
    sources = edges.groupBy(F.col("src").alias("id")).count().join(ranks, "id")
    return sources.select("id", (F.col("rank") / F.col("count")).alias("share"))


def edge_shares(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join each link to its share of the source's rank, dropping links from unranked sources."""
    shares = rank_per_link(edges, ranks).withColumnRenamed("id", "src")
    return skew_join(edges.select("src", "dst"), shares, "src")


def split_dangling(
    shares: DataFrame, sentinel: PageId | None
) -> tuple[DataFrame, DataFrame]:
    """Split the shares into those sent to pages and those sent to the sentinel."""
    dst_is_page = is_page("dst", sentinel)
    return shares.filter(dst_is_page), shares.filter(~dst_is_page)


def sum_inflow(shares: DataFrame) -> DataFrame:
    """Sum the shares per target. Hot keys are partially aggregated in each task first."""
    return shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow"))


def fill_unlinked(inflow: DataFrame, vertices: DataFrame) -> DataFrame:
    """Left join ``inflow`` onto ``vertices``, defaulting to 0 for pages without in-links."""
    joined = vertices.join(inflow.hint("shuffle_hash"), "id", "left")
    return joined.withColumn("inflow", or_zero("inflow"))


def attach_links(adjacency: DataFrame, inflow: DataFrame) -> DataFrame:
    """Return ``(id, links, inflow)`` for every page in ``adjacency`` or ``inflow``."""
    joined = adjacency.select("id", "links").join(inflow, "id", "full")
    return joined.select(
        "id",
        F.coalesce("links", F.array()).alias("links"),
        or_zero("inflow").alias("inflow"),
    )


def apply_damping(inflow: DataFrame, n: int, alpha: float = DAMPING) -> DataFrame:
    """Add ``rank = (1 - alpha) / n + alpha * inflow``, which excludes the dangling mass."""
    check_damping(alpha)
    return inflow.withColumn(
        "rank", _per_page(1.0 - alpha, n) + alpha * F.col("inflow")
    )


def redistribute_dangling(
    ranks: DataFrame, mass: Mass, n: int, alpha: float = DAMPING
) -> DataFrame:
    """Add ``alpha * mass / n`` to every rank.

    ``mass`` is a number, a constant column or the result of :func:`dangling_mass`.
    """
    check_damping(alpha)
    return ranks.withColumn("rank", F.col("rank") + alpha * _per_page(mass, n))


def update_ranks(
    inflow: DataFrame,
    mass: Mass,
    n: int,
    alpha: float = DAMPING,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Replace ``inflow`` with the updated ``rank``, resetting any sentinel row to 0."""
    ranks = redistribute_dangling(apply_damping(inflow, n, alpha), mass, n, alpha)
    rank = F.when(is_page("id", sentinel), F.col("rank")).otherwise(0.0)
    return ranks.withColumn("rank", rank).drop("inflow")


def dangling_mass(
    edges: DataFrame, ranks: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Return one row with the dangling ``mass``, its two parts and the ``total`` rank.

    ``sentinel_mass`` is the rank sent to the sentinel; ``linkless_mass`` is the rank of pages
    without out-links.
    """
    by_src = usable_links(edges, sentinel).groupBy(F.col("src").alias("id"))
    ratios = by_src.agg(
        (F.count_if(~is_page("dst", sentinel)) / F.count("*")).alias("fraction")
    )
    pages = ranks.filter(is_page("id", sentinel)).join(ratios, "id", "left")
    rank = F.col("rank")
    sentinel_fraction = F.col("fraction")
    totals = pages.agg(
        or_zero(F.sum(rank * sentinel_fraction)).alias("sentinel_mass"),
        or_zero(F.sum(F.when(sentinel_fraction.isNull(), rank))).alias("linkless_mass"),
        rank_sum().alias("total"),
    )
    return totals.select(
        (F.col("sentinel_mass") + F.col("linkless_mass")).alias("mass"), "*"
    )


def rank_sum() -> Column:
    """Return an aggregate expression that sums ``rank``, yielding 0 for empty input."""
    return or_zero(F.sum("rank"))


def record_dangling_sum(sentinel: PageId | None) -> Column:
    """Return an aggregate expression for the dangling mass of adjacency records."""
    degree = F.size("links")
    num_page_links = (
        degree if sentinel is None else F.size(F.array_remove("links", sentinel))
    )
    return or_zero(
        F.sum(F.col("rank") * ratio(degree - num_page_links, degree, otherwise=1.0))
    )


def total_rank(ranks: DataFrame) -> DataFrame:
    """Return one row with the ``total`` rank, which is 1 after a run from uniform initial ranks."""
    return ranks.agg(rank_sum().alias("total"))
