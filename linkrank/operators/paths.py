"""Graph traversals of unbounded depth: chains, shortest paths and dead ends.

At one hop per Spark job, a path through a thousand archive pages would take a thousand jobs.
Searches therefore advance hop by hop only while the frontier is large. The remaining subgraph is
deep and narrow, and is processed in connected blocks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.blocks import Messages, PageState, Targets, propagate_in_blocks
from linkrank.operators.graph import (
    PageId,
    is_page,
    page_ids,
    page_links,
    reversed_links,
    union_all,
    usable_links,
)
from linkrank.operators.trees import find_parents, find_roots
from linkrank.plans.fanout import Fanout, fanout
from linkrank.plans.lineage import MaterializedTable, checkpoint, store
from linkrank.plans.settings import choose_num_partitions
from linkrank.plans.skew import skew_join, join_link_endpoints

_MIN_GROWTH_RATE = 1 / 12


def find_chains(edges: DataFrame, sentinel: PageId | None = None) -> DataFrame:
    """Return ``(id, head_id, position, chain_length)`` for each page in a chain.

    In a chain, each page links only to the next page, which has no other in-links. Cycles are not
    chains.
    """
    links = usable_links(edges, sentinel)
    sole_targets = (
        find_parents(reversed_links(links)).select("parent", "id").toDF("id", "parent")
    )
    chain_links = find_parents(links).join(sole_targets, ["id", "parent"], "left_semi")
    descendants = find_roots(chain_links.filter(is_page("id", sentinel)))
    chains = descendants.groupBy("root").agg((F.count("*") + 1).alias("chain_length"))
    heads = chains.withColumns({"id": F.col("root"), "depth": F.lit(0)})
    members = skew_join(descendants, chains, "root").unionByName(heads)
    return members.select(
        "id",
        F.col("root").alias("head_id"),
        (F.col("depth") + 1).alias("position"),
        "chain_length",
    )


def should_expand_frontier(sizes: list[int]) -> bool:
    """Return whether the frontier is large relative to the visited set, or is shrinking quickly."""
    return sizes[-1] > _MIN_GROWTH_RATE * sum(sizes) or 0 < 2 * sizes[-1] <= sizes[-2]


def search(
    links: MaterializedTable, origins: DataFrame, *group_cols: str
) -> list[MaterializedTable]:
    """Run a breadth-first search and return one ``(id, hops, nearest)`` frontier per distance.

    The search stops when another hop no longer justifies a Spark job. The last frontier is empty if
    the search is complete. ``group_cols`` are columns of both inputs that identify independent
    searches.
    """
    num_partitions = choose_num_partitions(origins.sparkSession, links.count)
    keys = [*group_cols, "id"]
    distance_aggs = [
        (F.min("hops") + 1).alias("hops"),
        F.min("nearest").alias("nearest"),
    ]
    with fanout(
        links.rows, num_partitions, links.count, [*group_cols, "src"]
    ) as out_links:
        initial = (
            origins.select(*keys)
            .distinct()
            .selectExpr("*", "0L AS hops", "id AS nearest")
        )
        frontiers = [checkpoint(initial)]
        while should_expand_frontier([frontier.count for frontier in frontiers]):
            candidates = (
                out_links.send(frontiers[-1].rows)
                .withColumnRenamed("dst", "id")
                .groupBy(*keys)
            )
            visited = union_all(
                frontier.rows.select(*keys) for frontier in frontiers
            ).hint("shuffle_hash")
            frontiers.append(
                checkpoint(
                    candidates.agg(*distance_aggs).join(visited, keys, "left_anti")
                )
            )
    return frontiers


def _relax_distances(known: PageState, inbox: Messages, targets: Targets) -> None:
    queue = [(hops, nearest, page) for page, hops, nearest in inbox]
    heapq.heapify(queue)
    while queue:
        hops, nearest, page = heapq.heappop(queue)
        if page not in known or (hops, nearest) < known[page]:
            known[page] = hops, nearest
            for target in targets[page]:
                heapq.heappush(queue, (hops + 1, nearest, target))


def _min_distances(messages: DataFrame, *keys: str) -> DataFrame:
    route = F.struct((F.col("hops") + 1).alias("hops"), "nearest")
    return (
        messages.groupBy(*keys)
        .agg(F.min(route).alias("route"))
        .select(*keys, "route.*")
    )


def shortest_hops(
    edges: DataFrame,
    origins: DataFrame,
    vertices: DataFrame | None = None,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(id, hops, nearest)``: each page's distance from its nearest origin, and that origin.

    Ties go to the lowest origin id. Both values are null for unreachable pages.
    """

    def build_messages(state: DataFrame, cross_block_links: Fanout) -> DataFrame:
        return _min_distances(
            cross_block_links.send(state.filter("changed")), "bundle", "dst"
        )

    links = store(page_links(edges, sentinel))
    frontiers = search(
        links, origins.select(F.col("id").cast(edges.schema["src"].dataType))
    )
    visited = union_all(frontier.rows for frontier in frontiers)
    if frontiers[-1].count:
        joined = join_link_endpoints(links.rows, visited, "left", links.count).filter(
            F.isnull("dst_hops")
        )
        pending = store(
            joined.selectExpr(
                "src", "dst", "src_hops AS hops", "src_nearest AS nearest"
            )
        )
        candidates = _min_distances(
            pending.rows.dropna().withColumnRenamed("dst", "id"), "id"
        )
        remaining = (
            pending.rows.filter(F.isnull("hops")).select("src", "dst").distinct()
        )
        visited = visited.union(
            propagate_in_blocks(remaining, candidates, _relax_distances, build_messages)
        )
        pending.release()
    links.release()
    pages = page_ids(edges, vertices, sentinel)
    return pages.join(visited, "id", "left").withColumn(
        "hops", F.col("hops").cast("int")
    )


def _peel_block(known: PageState, inbox: Messages, sources: Targets) -> None:
    """Update each page's ``(layer, remaining out-degree)`` and propagate removals within a block.

    Each message carries a lower bound on the layer and an out-degree delta.
    """
    while inbox:
        page, layer, degree_delta = inbox.pop()
        prev_layer, out_degree = known.get(page, (0, 0))
        known[page] = max(layer, prev_layer), out_degree + degree_delta
        if out_degree + degree_delta == 0:
            inbox.extend(
                (source, max(layer, prev_layer) + 1, -1) for source in sources[page]
            )


def peel_dead_ends(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Iteratively remove dead ends and return each page's removal round as ``(id, layer)``.

    Layer 1 holds the pages that link to no page. Other pages are removed one layer after their last
    target. ``layer`` is null for pages that can reach a cycle, as they are never removed. Most of a
    web graph is a few hops from a self-link or a reciprocal link, and is filtered out up front.
    """

    def build_messages(state: DataFrame, cross_block_links: Fanout) -> DataFrame:
        removals = cross_block_links.send(
            state.filter("changed AND links = 0")
        ).groupBy("bundle", "dst")
        return removals.agg(F.max("layer") + 1, -F.count("*"))

    backlinks = store(reversed_links(page_links(edges, sentinel)))
    pairs = backlinks.rows.groupBy(
        F.least("src", "dst").alias("id"), F.greatest("src", "dst")
    )
    is_reciprocal = F.bool_or(F.expr("src <= dst")) & F.bool_or(F.expr("src >= dst"))
    cycle_pages = pairs.agg(is_reciprocal.alias("cycle")).filter("cycle")
    retained = union_all(
        frontier.rows.select("id") for frontier in search(backlinks, cycle_pages)
    )

    flagged = retained.withColumn("stays", F.lit(True))
    joined = join_link_endpoints(backlinks.rows, flagged, "left", backlinks.count)
    candidate_links = store(joined.filter(F.isnull("dst_stays")).distinct()).rows
    backlinks.release()
    out_degrees = candidate_links.groupBy(F.col("dst").alias("id")).count()
    pages = store(page_ids(edges, vertices, sentinel)).rows
    initial = pages.join(retained, "id", "left_anti").join(out_degrees, "id", "left")
    initial = initial.selectExpr("id", "1L AS layer", "zeroifnull(count) AS links")
    remaining = candidate_links.filter(F.isnull("src_stays")).select("src", "dst")
    removed = propagate_in_blocks(
        remaining, initial, _peel_block, build_messages
    ).filter("links = 0")
    return pages.join(removed.select("id", F.col("layer").cast("int")), "id", "left")
