"""Graph structure queries: data quality, degrees, components, paths and page similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import join_with_commas
from linkrank.jobs import edge_lists
from linkrank.model import SENTINEL
from linkrank.operators import (
    audits,
    cohesion,
    components,
    degrees,
    paths,
    similarity,
    sketches,
    structure,
)
from linkrank.operators.adjacency import link_lists
from linkrank.plans.lineage import new_temp_path
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl

_PAIRS = f"{sql.GRAPH}, pairs AS (SELECT DISTINCT src, dst FROM links WHERE dst <> 0)"


def graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge and vertex data quality metrics relevant to PageRank."""
    crawl = Crawl(spark, data_dir)
    return audits.graph_audit(crawl.edges, crawl.vertices, SENTINEL)


GRAPH_AUDIT_SQL = f"""WITH {_PAIRS},
kinds AS (
    SELECT id NOT IN (SELECT id FROM vertices) AS unlisted,
           id NOT IN (SELECT src FROM pairs) AS dead_end,
           id IN (SELECT src FROM links WHERE dst = 0) AS dangles,
           id NOT IN (SELECT dst FROM links) AS unlinked
    FROM page_ids)
SELECT * FROM (
    SELECT (SELECT count(*) FROM edges) - count(*) AS ignored_rows, count(*) AS links,
           count(*) - count(DISTINCT (src, dst)) AS repeated_links,
           count(*) FILTER (src = dst) AS self_links, count(*) FILTER (dst = 0) AS sentinel_links
    FROM links), (
    SELECT count(*) AS pages, count(*) FILTER (unlisted) AS unlisted_pages,
           count(*) FILTER (dead_end) AS dead_end_pages,
           count(*) FILTER (dangles AND NOT dead_end) AS partly_dangling_pages,
           count(*) FILTER (unlinked) AS unlinked_pages,
           count(*) FILTER (dead_end AND unlinked) AS isolated_pages
    FROM kinds)"""


def dense_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense page IDs from 1 to N and return each page's links remapped to those IDs."""
    crawl = Crawl(spark, data_dir)
    output_path = new_temp_path(spark, "dense-graph")
    id_mapping, links = edge_lists.renumber_pages(
        crawl.edges, output_path, crawl.vertices
    )
    out_links = link_lists(links.table()).select("id", join_with_commas("links"))
    joined = id_mapping.table().join(
        out_links.toDF("dense_id", "dense_links"), "dense_id", "left"
    )
    return joined.select("id", "dense_id", "dense_links").fillna("")


DENSE_PAGE_IDS_SQL = f"""WITH {sql.GRAPH},
numbers AS (SELECT id, row_number() OVER (ORDER BY id) AS number FROM page_ids UNION SELECT 0, 0)
SELECT a.id, a.number AS dense_id,
       coalesce(string_agg(b.number, ',' ORDER BY b.number), '') AS dense_links
FROM numbers AS a LEFT JOIN links ON src = a.id LEFT JOIN numbers AS b ON b.id = dst
WHERE a.id <> 0 GROUP BY ALL"""


def inlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of each page's in-links, in blocks of up to 1,000 sources."""
    index = edge_lists.index_inlinks(
        Crawl(spark, data_dir).edges, new_temp_path(spark, "inlinks")
    )
    sources = join_with_commas("sources").alias("sources")
    return index.table().select(
        "id", "block_no", F.size("sources").alias("source_count"), sources
    )


INLINK_INDEX_SQL = f"""WITH {_PAIRS}
SELECT dst AS id, ceil(place / 1000)::INT AS block_no, count(*)::INT AS source_count,
       string_agg(src, ',' ORDER BY src) AS sources
FROM (SELECT *, row_number() OVER (PARTITION BY dst ORDER BY src) AS place FROM pairs)
GROUP BY ALL"""


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree, out-degree and dangling fraction."""
    crawl = Crawl(spark, data_dir)
    counts = degrees.page_degrees(crawl.edges, crawl.vertices, SENTINEL)
    return counts.drop("self_links", "sentinel_links")


PAGE_DEGREES_SQL = f"""WITH {_PAIRS}
SELECT id,
    (SELECT count(*) FROM links WHERE src = id) AS out_links,
    (SELECT count(*) FROM pairs WHERE src = id) AS targets,
    (SELECT count(*) FROM links WHERE dst = id) AS in_links,
    (SELECT count(*) FROM pairs WHERE dst = id) AS sources,
    (SELECT count(*) FROM (FROM pairs INTERSECT SELECT dst, src FROM pairs WHERE src <> dst)
     WHERE src = id) AS mutual_pages,
    coalesce((SELECT avg((dst = 0)::INT) FROM links WHERE src = id), 1) AS dangling_fraction
FROM page_ids"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions to show how skewed the graph is."""
    crawl = Crawl(spark, data_dir)
    return degrees.degree_distribution(crawl.edges, crawl.vertices, SENTINEL)


DEGREE_DISTRIBUTION_SQL = f"""WITH {sql.GRAPH},
degrees AS (
    SELECT 'in' AS direction, (SELECT count(*) FROM links WHERE dst = id) AS degree FROM page_ids
    UNION ALL SELECT 'out', (SELECT count(*) FROM links WHERE src = id AND dst <> 0) FROM page_ids)
SELECT direction, degree, count(*) AS pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM page_ids) AS tail_share
FROM degrees GROUP BY direction, degree"""


def heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: pages that receive at least 0.1% of all links."""
    return sketches.heavy_targets(Crawl(spark, data_dir).edges, sentinel=SENTINEL)


HEAVY_TARGETS_SQL = f"""WITH {sql.GRAPH}
SELECT dst AS id, count(*) AS in_links FROM links WHERE dst <> 0 GROUP BY dst
QUALIFY count(*) >= 0.001 * sum(count(*)) OVER ()"""


def site_linkers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external pages and sites that link to each site."""
    crawl = Crawl(spark, data_dir)
    return sketches.approx_site_linkers(crawl.edges, crawl.vertices, SENTINEL)


def supporters_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within two, three and four hops."""
    crawl = Crawl(spark, data_dir)
    return sketches.approx_supporter_counts(
        crawl.edges, crawl.vertices, sentinel=SENTINEL
    ).drop("within_1")


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    crawl = Crawl(spark, data_dir)
    return components.weak_components(crawl.edges, crawl.vertices, SENTINEL)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the graph."""
    crawl = Crawl(spark, data_dir)
    return components.strong_components(crawl.edges, crawl.vertices, SENTINEL)


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank sinks (groups of pages with no links leaving the group) and their total rank."""
    crawl = Crawl(spark, data_dir)
    return structure.rank_traps(crawl.edges, crawl.saved_ranks, SENTINEL)


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page into a bow-tie region relative to the core of the graph."""
    crawl = Crawl(spark, data_dir)
    return structure.bow_tie_regions(crawl.edges, crawl.vertices, SENTINEL)


def link_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of pages that boost each other's rank through reciprocal cross-site links."""
    crawl = Crawl(spark, data_dir)
    return structure.link_exchange_groups(
        crawl.edges, crawl.vertices, crawl.saved_ranks, sentinel=SENTINEL
    )


def dead_end_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively prune dead ends and return each page's removal round, or null if it remains."""
    crawl = Crawl(spark, data_dir)
    layers = paths.peel_dead_ends(crawl.edges, crawl.vertices, SENTINEL)
    return layers.withColumnRenamed("layer", "removed_in_round")


def hops_from_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the nearest trusted (non-spam) page."""
    crawl = Crawl(spark, data_dir)
    hops = paths.shortest_hops(
        crawl.edges, crawl.labelled(spam=False), crawl.vertices, SENTINEL
    )
    return hops.withColumnRenamed("nearest", "nearest_trusted")


def find_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains in which each page links only to the next, and return each page's position."""
    return paths.find_chains(Crawl(spark, data_dir).edges, SENTINEL)


FIND_CHAINS_SQL = f"""WITH RECURSIVE {sql.GRAPH},
chained AS (
    SELECT src, dst FROM (SELECT DISTINCT src, dst FROM links)
    QUALIFY count(*) OVER (PARTITION BY src) = 1 AND count(*) OVER (PARTITION BY dst) = 1
        AND dst NOT IN (0, src)),
walked AS (
    SELECT src AS id, src AS head_id, 1::BIGINT AS position
    FROM chained WHERE src NOT IN (SELECT dst FROM chained)
    UNION ALL SELECT dst, head_id, position + 1 FROM walked JOIN chained ON src = id)
SELECT *, count(*) OVER (PARTITION BY head_id) AS chain_length FROM walked"""


def similar_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate page pairs by the Jaccard similarity of their targets.

    These mirror pages contribute rank to the same targets twice.
    """
    return similarity.similar_link_lists(
        Crawl(spark, data_dir).edges, sentinel=SENTINEL
    )


SIMILAR_LINK_LISTS_SQL = f"""WITH {_PAIRS},
sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM pairs QUALIFY size >= 5)
SELECT a.src AS id_a, b.src AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size HAVING similarity >= 0.8"""


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages with identical target sets, returning one row per page rather than per pair."""
    return similarity.mirror_groups(Crawl(spark, data_dir).edges, sentinel=SENTINEL)


MIRROR_GROUPS_SQL = f"""WITH {_PAIRS}
SELECT id, min(id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       len(listed) AS targets
FROM (SELECT src AS id, list(dst ORDER BY dst) AS listed FROM pairs GROUP BY src)
WHERE len(listed) >= 5 WINDOW alike AS (PARTITION BY listed) QUALIFY group_size > 1"""


def related_pages_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most relevant pages for each seed page in the topic directory."""
    crawl = Crawl(spark, data_dir)
    return similarity.related_pages(
        crawl.edges, crawl.table("topic_pages"), sentinel=SENTINEL
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number in the k-core decomposition of the graph."""
    crawl = Crawl(spark, data_dir)
    return cohesion.core_numbers(crawl.edges, crawl.vertices, SENTINEL)


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-page triangle counts and clustering coefficients, which can reveal link farms."""
    crawl = Crawl(spark, data_dir)
    return cohesion.page_triangles(crawl.edges, crawl.vertices, SENTINEL)


PAGE_TRIANGLES_SQL = f"""WITH {sql.GRAPH},
sides AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high
    FROM links WHERE dst NOT IN (0, src)),
corners AS (
    SELECT unnest([a.low, b.low, b.high]) AS id
    FROM sides AS a JOIN sides AS b ON a.high = b.low
    SEMI JOIN sides AS c ON c.low = a.low AND c.high = b.high),
ends AS (SELECT unnest([low, high]) AS id FROM sides)
SELECT *, coalesce(2 * triangles / nullif(neighbours * (neighbours - 1), 0), 0) AS clustering
FROM (
    SELECT id, (SELECT count(*) FROM ends WHERE id = p.id) AS neighbours,
           (SELECT count(*) FROM corners WHERE id = p.id) AS triangles
    FROM page_ids AS p)"""
