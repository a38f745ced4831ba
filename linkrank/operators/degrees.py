"""Per-page in-degree and out-degree metrics, and degree distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.numbers import ratio
from linkrank.operators.graph import (
    PageId,
    both_directions,
    is_page,
    union_all,
    usable_links,
)


def pair_link_counts(edges: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return ``(src, dst, sent, received)``, counting page ``src``'s links to and from ``dst``.

    Both directions of a pair are aggregated in one shuffle, so mutual links need no self-join.
    """
    src, dst = F.col("src"), F.col("dst")
    pairs = (
        usable_links(edges, sentinel)
        .groupBy(F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high"))
        .agg(F.count_if(src <= dst).alias("up"), F.count_if(src >= dst).alias("down"))
    )
    forward_cols = [F.lit(True), "low", "high", "up", "down"]
    reverse_cols = [F.col("low") != F.col("high"), "high", "low", "down", "up"]
    stacked = F.stack(F.lit(2), *forward_cols, *reverse_cols).alias(
        "new", "src", "dst", "sent", "received"
    )
    return (
        pairs.select(stacked)
        .filter(F.col("new") & is_page("src", sentinel))
        .drop("new")
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))


def page_degrees(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Return one row of link counts per page; see :func:`degrees_from_pair_counts`."""
    return degrees_from_pair_counts(
        pair_link_counts(edges, sentinel), vertices, sentinel
    )


def degrees_from_pair_counts(
    pairs: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Aggregate the output of :func:`pair_link_counts` by page.

    ``out_links``, ``in_links``, ``self_links`` and ``sentinel_links`` include duplicates.
    ``targets``, ``sources`` and ``mutual_pages`` count distinct pages. ``dangling_fraction`` is the
    fraction of the page's rank that is not passed to any page.
    """
    if vertices is not None:
        vertex_ids = vertices.filter(is_page("id", sentinel)).select(
            F.col("id").alias("src")
        )
        pairs = union_all([pairs, vertex_ids])
    sent, received = F.col("sent"), F.col("received")
    dst_is_page = is_page("dst", sentinel)
    is_self_link = F.col("src") == F.col("dst")
    counts = pairs.groupBy(F.col("src").alias("id")).agg(
        _sum_or_zero(sent).alias("out_links"),
        F.count_if((sent > 0) & dst_is_page).alias("targets"),
        _sum_or_zero(received).alias("in_links"),
        F.count_if(received > 0).alias("sources"),
        F.count_if((sent > 0) & (received > 0) & ~is_self_link).alias("mutual_pages"),
        _sum_or_zero(F.when(is_self_link, sent)).alias("self_links"),
        _sum_or_zero(F.when(~dst_is_page, sent)).alias("sentinel_links"),
    )
    return counts.withColumn(
        "dangling_fraction", ratio("sentinel_links", "out_links", 1.0)
    )


def degree_distribution(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(direction, degree, pages, tail_share)`` for page-to-page links, ``in`` and ``out``.

    ``tail_share`` is the fraction of all pages that have at least that degree.
    """
    arcs = both_directions(usable_links(edges, sentinel))
    if vertices is not None:
        arcs = union_all([arcs, vertices.select(F.col("id").alias("src"))])
    out_degree = F.count_if(F.col("forward") & is_page("dst", sentinel))
    degrees = F.create_map(
        F.lit("in"), F.count_if(~F.col("forward")), F.lit("out"), out_degree
    )
    histogram = (
        arcs.filter(is_page("src", sentinel))
        .groupBy("src")
        .agg(degrees.alias("degrees"))
        .select(F.explode("degrees").alias("direction", "degree"))
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("pages"))
    )
    # E links yield at most about sqrt(2 E) distinct degrees, so these window partitions are small.
    window = Window.partitionBy("direction")
    tail_count = F.sum("pages").over(window.orderBy(F.desc("degree")))
    return histogram.withColumn("tail_share", tail_count / F.sum("pages").over(window))
