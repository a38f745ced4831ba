"""Helpers for filtering and normalizing links, pages and ranks in raw crawl data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import finite_or_null, is_finite, or_zero

PageId = int | str


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def is_page(col_name: str, sentinel: PageId | None) -> Column:
    """Return whether the column holds a page id, i.e. neither null nor the sentinel."""
    is_not_null = F.col(col_name).isNotNull()
    return (
        is_not_null if sentinel is None else is_not_null & (F.col(col_name) != sentinel)
    )


def is_link(sentinel: PageId | None) -> Column:
    """Return whether an edge goes from a page to a non-null target, which may be the sentinel."""
    return is_page("src", sentinel) & F.col("dst").isNotNull()


def usable_links(edges: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Filter edges to valid links, keeping duplicates, self-links and links to the sentinel."""
    return edges.filter(is_link(sentinel))


def page_links(edges: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return ``(src, dst)`` for page-to-page links, keeping duplicates and self-links."""
    return edges.filter(is_page("src", sentinel) & is_page("dst", sentinel)).select(
        "src", "dst"
    )


def self_or_sentinel_links(
    edges: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(src, dst)`` for self-links and links to the sentinel."""
    is_self_or_sentinel = (F.col("src") == F.col("dst")) | ~is_page("dst", sentinel)
    return (
        usable_links(edges, sentinel).filter(is_self_or_sentinel).select("src", "dst")
    )


def simple_links(edges: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return deduplicated page-to-page links, excluding self-links."""
    return page_links(edges, sentinel).filter(F.col("src") != F.col("dst")).distinct()


def reversed_links(links: DataFrame) -> DataFrame:
    """Return the links with ``src`` and ``dst`` swapped."""
    return links.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def both_directions(links: DataFrame) -> DataFrame:
    """Return each link and its reverse as ``(src, dst, forward)``, in a single scan."""
    src, dst = F.col("src"), F.col("dst")
    forward_arc = F.struct(src, dst, F.lit(True).alias("forward"))
    reverse_arc = F.struct(
        dst.alias("src"), src.alias("dst"), F.lit(False).alias("forward")
    )
    return links.select(F.inline(F.array(forward_arc, reverse_arc)))


def neighbour_pairs(edges: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return distinct linked page pairs with ``src < dst``; ``mutual`` flags reciprocal links."""
    links = page_links(edges, sentinel).filter(F.col("src") != F.col("dst"))
    ordered = links.select(
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        (F.col("src") < F.col("dst")).alias("rising"),
    )
    return ordered.groupBy("src", "dst").agg(
        (F.min("rising") != F.max("rising")).alias("mutual")
    )


def page_ids(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Return the distinct ``id`` of every page that appears in ``vertices`` or as a link endpoint."""
    ids = usable_links(edges, sentinel).select(
        F.explode(F.array("src", "dst")).alias("id")
    )
    if vertices is not None:
        ids = ids.union(vertices.select("id"))
    return ids.filter(is_page("id", sentinel)).distinct()


def page_sites(vertices: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return ``(id, site)`` for pages with a non-null site."""
    return vertices.filter(is_page("id", sentinel) & F.col("site").isNotNull()).select(
        "id", "site"
    )


def usable_ranks(ranks: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return ``(id, rank)`` for pages with a finite rank."""
    return ranks.filter(is_page("id", sentinel) & is_finite("rank")).select(
        "id", "rank"
    )


def positive_ranks(ranks: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return ``(id, rank)`` for pages with a finite, positive rank."""
    return usable_ranks(ranks, sentinel).filter(F.col("rank") > 0)


def usable_records(adjacency: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return cleaned adjacency records for valid pages.

    Null links are dropped, null link arrays become empty, and null or non-finite ranks become 0.
    """
    return adjacency.filter(is_page("id", sentinel)).select(
        "id",
        F.coalesce(F.array_compact("links"), F.array()).alias("links"),
        or_zero(finite_or_null("rank")).alias("rank"),
    )
