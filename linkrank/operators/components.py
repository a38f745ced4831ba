"""Weakly and strongly connected components, computed by graph contraction.

Both algorithms merge pages known to share a component, rewrite the links between the merged groups,
and repeat on the contracted graph until no links remain. Pages get a new random priority at each
level, so id order does not matter, and paths and cycles shrink by a constant factor per level
rather than by a constant number of pages.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import hash_long
from linkrank.operators.blocks import Messages, PageState, Targets, propagate_in_blocks
from linkrank.operators.contraction import (
    best_neighbours,
    compose_levels,
    links_between,
)
from linkrank.operators.graph import (
    PageId,
    both_directions,
    page_ids,
    page_links,
    self_or_sentinel_links,
    union_all,
)
from linkrank.operators.paths import should_expand_frontier
from linkrank.plans.fanout import Fanout, fanout
from linkrank.plans.lineage import MaterializedTable, checkpoint, store
from linkrank.plans.settings import (
    overridden,
    choose_num_partitions,
    override_shuffle_partitions,
)
from linkrank.plans.skew import skew_join, join_link_endpoints

MergeStep = Callable[
    [MaterializedTable, int], tuple[MaterializedTable, MaterializedTable]
]

_CHECK_INTERVAL = 8
_BEST_PRIORITY = -(2**63)
_ALONG, _AGAINST, _BOTH_WAYS = 1, 2, 3
_LARGE_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500000"}


def _pivot_labels(state: MaterializedTable) -> DataFrame:
    forward, label = F.col("forward"), F.col("label")
    return state.rows.groupBy("id").agg(
        F.max(F.when(forward, label)).alias("upstream"),
        F.max(F.when(~forward, label)).alias("downstream"),
    )


def _propagate_labels(
    links: MaterializedTable,
    pivot: PageId | None,
    seed: int = 0,
    should_stop: Callable[[DataFrame, int], bool] | None = None,
) -> tuple[DataFrame, bool]:
    """Label each page with its highest-priority ancestor and descendant.

    ``pivot`` has the highest priority, and the other pages are ordered randomly. At each step a
    page receives labels from its neighbours and from the page its label points to (pointer
    jumping), which speeds up long paths. Every few steps, ``should_stop`` is called with the labels
    and the check number and may stop early. The labels are then still valid ancestors and
    descendants, but not necessarily those with the highest priority.

    Returns ``(id, upstream, downstream)`` and whether the labels converged.
    """
    keys = ["forward", "id"]
    forward, label = F.col("forward"), F.col("label")
    priority = F.when(label == F.lit(pivot), _BEST_PRIORITY).otherwise(
        hash_long(label, seed)
    )
    best_label = F.min_by(label, priority)
    label_aggs = [
        best_label.alias("label"),
        (best_label != F.max("earlier")).alias("moved"),
    ]
    num_changed = F.count_if("moved")

    arcs = both_directions(links.rows)
    num_partitions = choose_num_partitions(arcs.sparkSession, 2 * links.count)
    with fanout(arcs, num_partitions, links.count, ["forward", "src"]) as neighbours:
        # Initially, each page sends its id to its neighbours and, in both directions, to itself.
        seed_cols = [
            forward,
            "dst",
            "src",
            forward,
            "src",
            "src",
            ~forward,
            "src",
            "src",
        ]
        candidates = arcs.select(F.stack(F.lit(3), *seed_cols).alias(*keys, "label"))
        candidates = candidates.withColumn("earlier", F.col("id"))
        state = checkpoint(
            candidates.groupBy(*keys).agg(*label_aggs), moving=num_changed
        )
        for step in itertools.count(1):
            if not state.measures["moving"]:
                break
            check_number, steps_since_check = divmod(step, _CHECK_INTERVAL)
            if (
                should_stop
                and not steps_since_check
                and should_stop(_pivot_labels(state), check_number)
            ):
                break
            labels = state.rows.drop("moved")
            updates = state.rows.filter("moved").drop("moved")
            neighbour_labels = (
                neighbours.send(updates)
                .select("forward", "dst", "label")
                .toDF(*keys, "label")
            )
            leader_labels = skew_join(
                labels.withColumnRenamed("label", "leader"),
                labels.withColumnRenamed("id", "leader").hint("shuffle_hash"),
                ["forward", "leader"],
                at_most=state.count // 2,
            )
            candidates = union_all(
                [labels.withColumn("earlier", label), neighbour_labels, leader_labels]
            )
            prev_state, state = state, checkpoint(
                candidates.groupBy(*keys).agg(*label_aggs), moving=num_changed
            )
            prev_state.release()
    return _pivot_labels(state), not state.measures["moving"]


def _merge_neighbours(
    links: MaterializedTable, level: int
) -> tuple[MaterializedTable, MaterializedTable]:
    groups = checkpoint(best_neighbours(links.rows, level))
    return groups, links_between(links, groups)


def _pivot_candidates(links: MaterializedTable) -> DataFrame:
    """Return ``(id, traffic)`` where ``traffic``, the minimum of in- and out-degree, is positive."""
    forward = F.col("forward")
    min_degree = F.least(F.count_if(forward), F.count_if(~forward)).alias("traffic")
    pages = (
        both_directions(links.rows).groupBy(F.col("src").alias("id")).agg(min_degree)
    )
    return pages.filter(F.col("traffic") > 0)


def _select_pivot(links: MaterializedTable) -> PageId | None:
    """Return the page most likely to be in the largest strongly connected component (SCC)."""
    return _pivot_candidates(links).agg(F.max_by("id", "traffic")).first()[0]


def _trim(links: MaterializedTable) -> MaterializedTable:
    """Drop the links of pages with zero in-degree or zero out-degree."""
    trimmed = join_link_endpoints(
        links.rows, _pivot_candidates(links), "left_semi", links.count
    )
    trimmed = checkpoint(trimmed.select("src", "dst"))
    links.release()
    return trimmed


def _direction_bit() -> Column:
    return F.when(F.col("forward"), _ALONG).otherwise(_AGAINST)


def _to_adjacency_lists(arcs: DataFrame) -> DataFrame:
    """Group each batch into ``(src, forward, dsts)`` adjacency lists, which scan much faster."""

    def aggregate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(["src", "forward"], use_threads=False)
            adjacency = groups.aggregate([("dst", "list")]).select(
                ["src", "forward", "dst_list"]
            )
            yield from adjacency.rename_columns(["src", "forward", "dsts"]).to_batches()

    id_type = arcs.schema["src"].dataType.simpleString()
    return arcs.mapInArrow(
        aggregate_batches, f"src {id_type}, forward boolean, dsts array<{id_type}>"
    )


def _find_mutually_reachable(pivot: DataFrame, arcs: Fanout) -> MaterializedTable:
    """Return ``(id)`` of pages found by both a forward and a backward bounded BFS from ``pivot``.

    Each search direction is one bit of the ``ways`` bitmask, so both share one row per page.
    """
    frontiers = [checkpoint(pivot.select("id", F.lit(_BOTH_WAYS).alias("ways")))]
    new_directions = F.expr("bit_or(offered) & ~zeroifnull(bit_or(ways))").alias("ways")
    while should_expand_frontier([frontier.count for frontier in frontiers]):
        messages = arcs.send(frontiers[-1].rows).filter(
            F.col("ways").bitwiseAND(_direction_bit()) > 0
        )
        candidates = messages.select(F.explode("dsts").alias("id"), "forward").groupBy(
            "id"
        )
        candidates = candidates.agg(F.bit_or(_direction_bit()).alias("offered"))
        discovered = union_all([candidates, *(frontier.rows for frontier in frontiers)])
        frontiers.append(
            checkpoint(discovered.groupBy("id").agg(new_directions).filter("ways > 0"))
        )
    visited = (
        union_all(frontier.rows for frontier in frontiers)
        .groupBy("id")
        .agg(F.sum("ways").alias("ways"))
    )
    mutually_reachable = checkpoint(
        visited.filter(F.col("ways") == _BOTH_WAYS).select("id")
    )
    for frontier in frontiers:
        frontier.release()
    return mutually_reachable


def _merge_around_pivot(
    links: DataFrame, max_links: int
) -> tuple[MaterializedTable, MaterializedTable, MaterializedTable]:
    """Merge pages mutually reachable with a high-degree pivot, likely part of the largest SCC.

    Returns the ``id`` of all linked pages, ``(id, group)`` of the merged pages, and the remaining
    links as ``(src, dst, links)``. Links within the group, which make up most of a web graph, are
    dropped without being shuffled again.
    """
    spark = links.sparkSession
    src = F.col("src")
    dst = F.col("dst")
    num_partitions = choose_num_partitions(spark, max_links)
    forward = F.col("forward")
    degrees = [
        F.sum(F.when(direction, F.size("dsts")).otherwise(0))
        for direction in (forward, ~forward)
    ]
    with (
        overridden(spark, _LARGE_BATCH_CONF),
        fanout(
            both_directions(links),
            num_partitions,
            2 * max_links,
            pack=_to_adjacency_lists,
        ) as arcs,
    ):
        min_degrees = arcs.all_links.groupBy(src.alias("id")).agg(
            F.least(*degrees).alias("traffic")
        )
        pages = checkpoint(min_degrees, busiest=F.max_by("id", "traffic"))
        pivot = F.lit(pages.measures["busiest"]).cast(min_degrees.schema["id"].dataType)
        pivot_group = _find_mutually_reachable(
            pages.rows.filter(F.col("id") == pivot), arcs
        )
        # A link is emitted once for each of its endpoints outside the group.
        external_arcs = arcs.send(pivot_group.rows, "left_anti").withColumn(
            "dst", F.explode("dsts")
        )
        external_links = external_arcs.select(
            F.when(forward, src).otherwise(dst).alias("src"),
            F.when(forward, dst).otherwise(src).alias("dst"),
            forward,
        )
        src_count = F.count_if(forward)
        dst_count = F.count_if(~forward)
        pairs = external_links.groupBy(src, dst).agg(
            F.when(src_count > 0, src).otherwise(pivot).alias("src_group"),
            F.when(dst_count > 0, dst).otherwise(pivot).alias("dst_group"),
            F.greatest(src_count, dst_count).alias("links"),
        )
        merged = pairs.groupBy("src_group", "dst_group").sum("links")
        remaining_links = checkpoint(merged.toDF("src", "dst", "links"))
    return (
        pages,
        replace(pivot_group, rows=pivot_group.rows.withColumn("group", pivot)),
        remaining_links,
    )


def _find_local_sccs(known: PageState, inbox: Messages, targets: Targets) -> None:
    """Assign each page the root of its SCC within the block, using the path-based SCC algorithm."""
    positions, path, root_positions = {}, [], []
    dfs_stack = [(None, (page for page, _ in inbox))]
    while dfs_stack:
        page, successors = dfs_stack[-1]
        if (target := next(successors, None)) is None:
            dfs_stack.pop()
            if dfs_stack and root_positions[-1] == positions[page]:
                known.update(dict.fromkeys(path[root_positions[-1] :], (page,)))
                del path[root_positions.pop() :]
        elif target not in positions:
            positions[target] = len(path)
            root_positions.append(len(path))
            path.append(target)
            dfs_stack.append((target, iter(targets[target])))
        elif target not in known:
            while root_positions[-1] > positions[target]:
                root_positions.pop()


def _merge_within_blocks(
    links: MaterializedTable, level: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Merge the SCCs within each block. Blocks with no cross-block links need no further work."""
    pages = page_ids(links.rows).withColumn("group", F.col("id"))
    groups = checkpoint(propagate_in_blocks(links.rows, pages, _find_local_sccs))
    return groups, links_between(links, groups, F.col("src_open"))


def _should_merge(labels: DataFrame, look: int) -> bool:
    """Return whether enough pages can be merged to justify restarting label propagation.

    ``look`` is the 1-based check number. The threshold starts at a quarter of the pages and drops
    by a factor of four with each subsequent check.
    """
    mergeable = F.count_if(F.expr("upstream = downstream AND upstream != id"))
    num_mergeable, num_pages = labels.agg(mergeable, F.count("*")).first()
    return num_mergeable * 4**look >= num_pages


def _merge_by_labels(
    links: MaterializedTable, level: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Group each page under a mutually reachable representative found by label propagation."""
    labels, converged = _propagate_labels(
        links, _select_pivot(links), level, _should_merge
    )
    upstream = F.col("upstream")
    group = F.when(upstream == F.col("downstream"), upstream).otherwise(F.col("id"))
    groups = store(labels.withColumn("group", group))
    # After convergence, pages in an SCC share both labels, so no other link can be on a cycle.
    labels_match = F.expr(
        "src_upstream = dst_upstream AND src_downstream = dst_downstream"
    )
    return groups, _trim(
        links_between(links, groups, labels_match if converged else None)
    )


def _contract(
    links: DataFrame, merge_steps: Iterable[MergeStep]
) -> list[MaterializedTable]:
    """Contract the graph until no links remain and return the group assignments of each level.

    Each merge step maps the links of its level to ``(id, group)`` rows and the links of the next
    level.
    """
    spark = links.sparkSession
    remaining = store(links.filter(F.col("src") != F.col("dst")))
    levels: list[MaterializedTable] = []
    for merge_step in merge_steps:
        if not remaining.count:
            break
        with override_shuffle_partitions(
            spark, choose_num_partitions(spark, remaining.count)
        ):
            groups, remaining = merge_step(remaining, len(levels))
        levels.append(groups)
    return levels


def assign_component_ids(groups: DataFrame) -> DataFrame:
    """Return ``(id, component_id, component_size)``, identifying each group by its smallest id."""
    members = store(groups)
    components = members.rows.groupBy("group").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(members.rows, components, "group", at_most=members.count).drop(
        "group"
    )


def weak_components(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Return the weakly connected components as ``(id, component_id, component_size)``.

    ``component_id`` is the smallest id in the component. No path passes through the sentinel.
    """
    levels = _contract(page_links(edges, sentinel), itertools.repeat(_merge_neighbours))
    return assign_component_ids(
        compose_levels(levels, page_ids(edges, vertices, sentinel))
    )


def condense(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> tuple[DataFrame, MaterializedTable]:
    """Return the :func:`strong_components` and all links between them as ``(src, dst, links)``.

    The ``links`` count includes duplicates. An endpoint may be replaced by another page in its
    component, and many intra-component links are omitted, so there are far fewer rows than edges.
    """
    spark = edges.sparkSession
    links = page_links(edges, sentinel).filter("src != dst")
    linked_pages, pivot_group, remaining_links = _merge_around_pivot(
        links, edges.count()
    )
    with override_shuffle_partitions(
        spark,
        choose_num_partitions(spark, linked_pages.count + 2 * remaining_links.count),
    ):
        trimmed = _trim(replace(remaining_links, folder=None))
        endpoints = trimmed.rows.select(F.explode(F.array("src", "dst")).alias("id"))
        group = F.coalesce(F.max("group"), F.col("id")).alias("group")
        levels = [
            checkpoint(
                union_all([pivot_group.rows, endpoints]).groupBy("id").agg(group)
            )
        ]
        levels += _contract(
            trimmed.rows, itertools.cycle([_merge_within_blocks, _merge_by_labels])
        )
        known_pages = (
            linked_pages.rows
            if vertices is None
            else union_all([linked_pages.rows, vertices[["id"]]])
        )
        pages = page_ids(self_or_sentinel_links(edges, sentinel), known_pages, sentinel)
        components = assign_component_ids(compose_levels(levels, pages))
    for table in (linked_pages, pivot_group, trimmed):
        table.release()
    return components, remaining_links


def strong_components(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Return the strongly connected components as ``(id, component_id, component_size)``.

    ``component_id`` is the smallest id in the component. A page on no cycle is its own component.
    One forward-backward search contracts most of the largest component. Small components are then
    found within blocks, and label propagation finds those that span multiple blocks.
    """
    components, links = condense(edges, vertices, sentinel)
    links.release()
    return components
