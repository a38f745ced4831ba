"""Sketch-based approximations for graph metrics that are too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import PageId, page_ids, page_links, page_sites, union_all
from linkrank.plans.fanout import fanout
from linkrank.plans.lineage import checkpoint, store
from linkrank.plans.settings import choose_num_partitions, slices
from linkrank.plans.skew import join_link_endpoints

# Spark meets this bound with 4,096 HyperLogLog registers, giving a standard error of about 1.6%.
_LINKER_ERROR = 0.02
_SUPPORTER_REGISTER_BITS = 8


def rank_quantiles(
    ranks: DataFrame, quantiles: Sequence[float], error: float = 1e-4
) -> DataFrame:
    """Return approximate rank quantiles as ``(quantile, pages, rank)``.

    ``error`` bounds the error in each result's sorted position, as a fraction of the page count.
    """
    percentiles = F.lit([float(quantile) for quantile in quantiles])
    # Request extra accuracy because merging partial summaries adds some error.
    approx_ranks = F.percentile_approx("rank", percentiles, int(4 / error))
    summary = ranks.agg(F.count("*").alias("pages"), approx_ranks.alias("found"))
    entries = F.explode(F.map_from_arrays(percentiles, "found")).alias(
        "quantile", "rank"
    )
    return summary.select("pages", entries).select("quantile", "pages", "rank")


def heavy_targets(
    edges: DataFrame, min_share: float = 0.001, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(id, in_links)`` for pages receiving at least ``min_share`` of page-to-page links.

    A Misra-Gries pass finds at most ``2 / min_share`` heavy-hitter candidates, with no false
    negatives. A second pass counts only those, so the other targets are never shuffled.
    """
    targets = page_links(edges, sentinel).select(F.col("dst").alias("id"))
    frequent_items = targets.freqItems(["id"], min_share / 2)
    candidates = frequent_items.select(F.explode("id_freqItems").alias("candidate"))
    joined = targets.join(
        F.broadcast(candidates), F.col("id") == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias("id")).agg(
        F.count("*").alias("in_links")
    )
    counts = store(counts, links=F.zeroifnull(F.sum("in_links")))
    return counts.rows.dropna().filter(
        F.col("in_links") >= min_share * counts.measures["links"]
    )


def approx_site_linkers(
    edges: DataFrame, vertices: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(site, links, linking_pages, linking_sites)`` for in-links from other known sites.

    ``links`` is exact. The two distinct counts have a standard error of about 1.6% and are
    unaffected by duplicates or row order.
    """
    site_links = join_link_endpoints(page_links(edges, sentinel), page_sites(vertices))
    cross_site_links = site_links.filter(F.col("src_site") != F.col("dst_site"))
    return cross_site_links.groupBy(F.col("dst_site").alias("site")).agg(
        F.count("*").alias("links"),
        F.approx_count_distinct("src", _LINKER_ERROR).alias("linking_pages"),
        F.approx_count_distinct("src_site", _LINKER_ERROR).alias("linking_sites"),
    )


def approx_supporter_counts(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    max_hops: int = 4,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Estimate how many pages can reach each page within 1 to ``max_hops`` hops.

    Returns ``(id, within_1, ...)``. Each count includes the page itself.

    Every page holds a HyperLogLog sketch of its supporters and merges those of its sources once
    per hop (Boldi, Rosa and Vigna's HyperANF). The standard error is about 6.5%. Sketches are far
    larger than links, so on large graphs they are merged for one batch of targets at a time.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    self_loops = page_ids(edges, vertices, sentinel).select("id", "id")
    links = store(page_links(edges, sentinel).union(self_loops))
    target = F.col("dst").alias("id")
    spark, counts_by_hop = edges.sparkSession, []
    with fanout(
        links.rows, choose_num_partitions(spark, links.count), links.count
    ) as link_fanout:
        messages, sketches = links.rows, []
        sketch_agg = F.hll_sketch_agg("src", _SUPPORTER_REGISTER_BITS)
        for hops in range(1, max_hops + 1):
            previous_sketches, sketches, name = sketches, [], f"within_{hops}"
            for in_batch in slices(spark, links.count, "dst"):
                merged = (
                    messages.filter(in_batch)
                    .groupBy(target)
                    .agg(sketch_agg.alias("sketch"))
                )
                merged = merged.withColumn(name, F.hll_sketch_estimate("sketch"))
                sketches.append(
                    checkpoint(merged if hops < max_hops else merged.drop("sketch"))
                )
            for stored in previous_sketches:
                stored.release()
            state = union_all(stored.rows for stored in sketches)
            counts_by_hop.append(checkpoint(state.select("id", name)).rows)
            messages, sketch_agg = link_fanout.send(state), F.hll_union_agg("sketch")
    for stored in (links, *sketches):
        stored.release()
    result = counts_by_hop[0]
    for hops, counts in enumerate(counts_by_hop[1:], 2):
        name = f"within_{hops}"
        result = result.join(counts, "id").withColumn(
            name, F.greatest(name, f"within_{hops - 1}")
        )
    return result
