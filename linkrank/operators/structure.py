"""Structural analysis of the link graph: bow-tie regions, rank traps and link exchanges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import condense, weak_components
from linkrank.operators.graph import (
    PageId,
    both_directions,
    is_page,
    neighbour_pairs,
    page_sites,
    self_or_sentinel_links,
    union_all,
)
from linkrank.operators.paths import shortest_hops
from linkrank.operators.steps import rank_sum
from linkrank.plans.lineage import store
from linkrank.plans.skew import skew_join, join_link_endpoints
from linkrank.sources.tables import create_literal_df


def _map_links_to_components(links: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each link endpoint with its component ID, or null if it has no component."""
    df = join_link_endpoints(links, components.select("id", "component_id"), "left")
    return df.select("src_component_id", "dst_component_id", "links").toDF(
        "src", "dst", "links"
    )


def rank_traps(
    edges: DataFrame, ranks: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(trap_id, pages, entering_links, held_rank)`` for each rank trap (spider trap).

    A trap is a strongly connected component with at least one internal link and no outgoing links,
    not even to the sentinel.
    """
    membership, outer_links = condense(edges, sentinel=sentinel)
    components = store(membership)
    internal = F.col("src").eqNullSafe(F.col("dst"))
    is_src = F.col("end") == 0
    # Condensation may drop a component's internal links, so represent them with one self-loop.
    cyclic_components = components.rows.filter(
        "id = component_id AND component_size > 1"
    )
    extra = self_or_sentinel_links(edges, sentinel).union(
        cyclic_components.select("id", "id")
    )
    links = _map_links_to_components(
        union_all([outer_links.rows, extra]), components.rows
    )
    traps = (
        links.select(
            "*", F.posexplode(F.array("src", "dst")).alias("end", "component_id")
        )
        .groupBy("component_id")
        .agg(
            F.bool_and(F.when(is_src, internal)).alias("closed"),
            F.sum(F.when(~is_src & ~internal, F.col("links")).otherwise(0)).alias(
                "entering_links"
            ),
        )
        .filter("closed")
    )
    trap_pages = skew_join(
        components.rows, store(traps).rows, "component_id", at_most=components.count
    )
    outer_links.release()
    return (
        trap_pages.join(ranks, "id", "left")
        .groupBy(F.col("component_id").alias("trap_id"), "entering_links")
        .agg(F.count("*").alias("pages"), rank_sum().alias("held_rank"))
        .select("trap_id", "pages", "entering_links", "held_rank")
    )


def bow_tie_regions(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Classify pages into bow-tie regions, returning ``(id, region)``.

    The ``core`` is the largest strongly connected component. ``in`` pages can reach it and ``out``
    pages are reachable from it. The remaining pages are ``attached`` if weakly connected to it and
    ``apart`` otherwise. Once the core is found, all work runs on the condensed graph, where the
    core is a single vertex.
    """
    largest_component = F.min(F.struct(-F.col("component_size"), "component_id"))[
        "component_id"
    ]
    membership, outer_links = condense(edges, vertices, sentinel)
    components = store(membership, core=largest_component)
    core_id = components.measures["core"]
    component_links = _map_links_to_components(outer_links.rows, components.rows).drop(
        "links"
    )
    component_links = store(
        component_links.filter(F.col("src") != F.col("dst")).distinct()
    )
    outer_links.release()
    arcs = both_directions(component_links.rows).filter(F.col("dst") != F.lit(core_id))
    direction = F.when(F.col("forward"), "out").otherwise("in")
    from_core = F.col("src") == F.lit(core_id)

    # Most components are adjacent to the core, so classify those directly and search for the rest.
    neighbours = arcs.filter(from_core).select(
        F.col("dst").alias("id"), direction.alias("side")
    )
    joined = join_link_endpoints(
        arcs.filter(~from_core), neighbours, "left", component_links.count
    )
    remaining_arcs = store(joined.filter(F.isnull("dst_side"))).rows

    # Prefix IDs by region so one search covers forward, backward and undirected graph copies.
    def prefix_id(column: str) -> Column:
        return F.concat("region", F.lit(" "), column)

    copies = remaining_arcs.withColumn(
        "region", F.explode(F.array(direction, F.lit("attached")))
    )
    seeds = copies.filter("src_side IS NOT NULL AND region IN (src_side, 'attached')")
    reached = shortest_hops(
        copies.select(prefix_id("src").alias("src"), prefix_id("dst").alias("dst")),
        seeds.select(prefix_id("src").alias("id")),
    ).filter(F.col("hops") > 0)
    region, id_str = (F.split("id", " ", 2)[index] for index in (0, 1))
    component = id_str.cast(components.rows.schema["component_id"].dataType).alias(
        "component_id"
    )
    distant = reached.groupBy(component).agg(
        F.max_by(region, region != "attached").alias("region")
    )
    component_regions = distant.union(neighbours)
    pages = skew_join(
        components.rows, component_regions, "component_id", "left", components.count
    )
    default_region = F.when(F.col("component_id") == F.lit(core_id), "core").otherwise(
        "apart"
    )
    return pages.select("id", F.coalesce("region", default_region).alias("region"))


def link_exchange_groups(
    edges: DataFrame,
    vertices: DataFrame,
    ranks: DataFrame,
    min_pages: int = 3,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(group_id, pages, sites, exchanges, held_rank)`` for each link exchange group.

    An exchange is a reciprocal link between pages on two different known sites. A group is a
    connected component of exchanges, identified by its smallest page ID.
    """
    mutual = store(neighbour_pairs(edges, sentinel).filter("mutual"))
    pairs = join_link_endpoints(mutual.rows, page_sites(vertices), at_most=mutual.count)
    exchanges = store(
        pairs.filter(F.col("src_site") != F.col("dst_site")).select("src", "dst")
    ).rows
    return (
        weak_components(exchanges)
        .filter(F.col("component_size") >= min_pages)
        .join(page_sites(vertices), "id")
        .join(exchanges.groupBy(F.col("src").alias("id")).count(), "id", "left")
        .join(ranks, "id", "left")
        .groupBy(F.col("component_id").alias("group_id"))
        .agg(
            F.count("*").alias("pages"),
            F.count_distinct("site").alias("sites"),
            F.sum("count").alias("exchanges"),
            rank_sum().alias("held_rank"),
        )
    )
