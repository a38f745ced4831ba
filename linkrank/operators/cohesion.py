"""Triangle counts, clustering and core numbers. Ignores direction, duplicates and self-links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import ratio
from linkrank.operators.cores import compute_core_numbers
from linkrank.operators.graph import PageId, both_directions, neighbour_pairs, page_ids
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import skew_join, join_link_endpoints


def _pairs_and_degrees(
    edges: DataFrame, sentinel: PageId | None
) -> tuple[MaterializedTable, MaterializedTable]:
    pairs = store(neighbour_pairs(edges, sentinel).drop("mutual"))
    endpoints = pairs.rows.select(F.explode(F.array("src", "dst")).alias("id"))
    degrees = endpoints.groupBy("id").agg(F.count("*").alias("neighbours"))
    return pairs, store(degrees, most=F.zeroifnull(F.max("neighbours")))


def page_triangles(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(id, neighbours, triangles, clustering)`` for every page.

    ``clustering`` is the local clustering coefficient: the fraction of a page's neighbour pairs
    that are linked. Adjacency lists hold only higher-degree neighbours, which bounds their length
    by the square root of twice the link count, even for hubs. Each triangle is found exactly once,
    by intersecting two of these lists.
    """
    pairs, degrees = _pairs_and_degrees(edges, sentinel)
    max_degree = degrees.measures["most"]
    # Pages are ordered by degree, then by id.
    sort_keys = [
        F.struct(
            F.col(f"{endpoint}_neighbours").alias("degree"), F.col(endpoint).alias("id")
        )
        for endpoint in ("src", "dst")
    ]
    higher_neighbours = F.sort_array(F.collect_list(F.greatest(*sort_keys)))[
        "id"
    ].alias("above")
    pair_degrees = join_link_endpoints(pairs.rows, degrees.rows, at_most=max_degree)
    adjacency = store(
        pair_degrees.groupBy(F.least(*sort_keys)["id"].alias("id")).agg(
            higher_neighbours
        )
    ).rows
    pairs.release()

    middle_vertices = F.posexplode(F.slice("above", 1, F.size("above") - 1)).alias(
        "place", "middle"
    )
    later_neighbours = F.slice("above", F.col("place") + 2, F.size("above")).alias(
        "later"
    )
    wedges = adjacency.select("*", middle_vertices).select(
        "id", "middle", later_neighbours
    )
    candidates = skew_join(
        wedges, adjacency.toDF("middle", "above"), "middle", at_most=max_degree
    )
    triangles = candidates.withColumn(
        "top", F.explode(F.array_intersect("later", "above"))
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("id", "middle", "top")).alias("id")
    )

    degree = F.col("neighbours")
    triangle_count = F.col("triangles")
    return (
        page_ids(edges, vertices, sentinel)
        .join(degrees.rows, "id", "left")
        .join(
            triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles")),
            "id",
            "left",
        )
        .fillna(0, ["neighbours", "triangles"])
        .withColumn("clustering", ratio(2.0 * triangle_count, degree * (degree - 1.0)))
    )


def core_numbers(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(id, core_number)``, the largest k for which each page belongs to the k-core.

    The k-core is the maximal subgraph in which every page has at least k neighbours. Each page
    starts with its degree as an upper bound, which is tightened from its neighbours' bounds until
    convergence. The result is exact.
    """
    pairs, degrees = _pairs_and_degrees(edges, sentinel)
    bounds = compute_core_numbers(pairs, degrees.rows)
    pairs.release()
    degrees.release()
    pages = page_ids(edges, vertices, sentinel).join(bounds, "id", "left")
    return pages.select("id", F.zeroifnull("bound").cast("int").alias("core_number"))
