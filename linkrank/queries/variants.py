"""PageRank variant queries and rankings of graphs derived from the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.model import SENTINEL
from linkrank.operators import hubs, variants
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl

_DAMPINGS = (0.5, 0.85, 0.95)
_WALKS = sql.walks("FROM walk_nodes", "FROM walk_arcs")
_SITES = "sites AS (SELECT id, site FROM vertices WHERE id <> 0 AND site IS NOT NULL)"


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with low, standard and high damping factors to show its sensitivity."""
    crawl = Crawl(spark, data_dir)
    return variants.damping_sweep(
        crawl.edges, _DAMPINGS, crawl.vertices, sentinel=SENTINEL
    )


DAMPING_SWEEP_SQL = f"""WITH {sql.GRAPH},
dampings AS (SELECT unnest([0.5, 0.85, 0.95])::DOUBLE AS damping),
walk_nodes AS (SELECT damping, id, damping, 1, NULL FROM page_ids, dampings),
walk_arcs AS (SELECT damping, src, dst, 1 FROM links, dampings),
{_WALKS}
SELECT walk AS damping, id, rank FROM ranked"""


def weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank, distributing rank in proportion to edge weight."""
    crawl = Crawl(spark, data_dir)
    return variants.weighted_rank(crawl.edges, crawl.vertices, sentinel=SENTINEL)


WEIGHTED_RANK_SQL = f"""WITH {sql.GRAPH},
walk_nodes AS (SELECT 0, id, 0.85, 1, NULL FROM page_ids),
walk_arcs AS (SELECT 0, src, dst, coalesce(weight, 1) AS given FROM links WHERE isfinite(given)),
{_WALKS}
SELECT id, rank FROM ranked"""


def topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, teleporting only to the pages listed for each topic."""
    crawl = Crawl(spark, data_dir)
    topics = crawl.table("topic_pages")
    return variants.topic_rank(crawl.edges, topics, crawl.vertices, sentinel=SENTINEL)


TOPIC_RANK_SQL = f"""WITH {sql.GRAPH},
members AS (
    SELECT DISTINCT topic, id, 1 AS listed FROM topic_pages JOIN page_ids USING (id)
    WHERE topic IS NOT NULL),
topics AS (SELECT DISTINCT topic FROM members),
walk_nodes AS (
    SELECT topic, id, 0.85, coalesce(listed, 0), NULL
    FROM (FROM page_ids, topics) LEFT JOIN members USING (topic, id)),
walk_arcs AS (SELECT topic, src, dst, 1 FROM links, topics),
{_WALKS}
SELECT walk AS topic, id, rank FROM ranked WHERE rank > 0"""


def trusted_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's PageRank with its TrustRank, seeded from known non-spam pages."""
    crawl = Crawl(spark, data_dir)
    trusted = crawl.labelled(spam=False)
    return variants.trusted_rank_share(
        crawl.edges, trusted, crawl.vertices, sentinel=SENTINEL
    )


TRUSTED_RANK_SHARE_SQL = f"""WITH {sql.GRAPH},
walk_nodes AS (
    SELECT 'rank', id, 0.85, 1, NULL FROM page_ids
    UNION ALL
    SELECT 'trust', id, 0.85, if(NOT is_spam, 1, 0), NULL
    FROM page_ids LEFT JOIN spam_labels USING (id)),
walk_arcs AS (SELECT unnest(['rank', 'trust']), src, dst, 1 FROM links),
{_WALKS}
SELECT id, a.rank, b.rank AS trust, b.rank / a.rank AS trust_ratio
FROM ranked AS a JOIN ranked AS b USING (id) WHERE a.walk = 'rank' AND b.walk = 'trust'"""


def rank_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's rank before and after removing known spam pages."""
    crawl = Crawl(spark, data_dir)
    spam = crawl.labelled(spam=True)
    return variants.rank_without_pages(
        crawl.edges, spam, crawl.vertices, sentinel=SENTINEL
    )


RANK_WITHOUT_SPAM_SQL = f"""WITH {sql.GRAPH},
spam AS (SELECT id FROM spam_labels WHERE is_spam AND id <> 0),
walk_nodes AS (
    SELECT 'before', id, 0.85, 1, NULL FROM page_ids
    UNION ALL SELECT 'after', id, 0.85, 1, NULL FROM page_ids ANTI JOIN spam USING (id)),
walk_arcs AS (
    SELECT 'before', src, dst, 1 FROM links
    UNION ALL
    SELECT 'after', src, dst, 1 FROM links WHERE src NOT IN (FROM spam) AND dst NOT IN (FROM spam)),
{_WALKS}
SELECT id, max(rank) FILTER (walk = 'before') AS rank_before,
       max(rank) FILTER (walk = 'after') AS rank_after
FROM ranked GROUP BY id"""


def reverse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the reversed graph to find good seed pages for a crawl."""
    crawl = Crawl(spark, data_dir)
    return variants.reverse_rank(crawl.edges, crawl.vertices, sentinel=SENTINEL)


REVERSE_RANK_SQL = f"""WITH {sql.GRAPH},
walk_nodes AS (SELECT 0, id, 0.85, 1, NULL FROM page_ids),
walk_arcs AS (SELECT 0, dst, src, 1 FROM links WHERE dst <> 0),
{_WALKS}
SELECT id, rank FROM ranked"""


def site_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-level PageRank from cross-site links."""
    crawl = Crawl(spark, data_dir)
    return variants.site_graph_rank(crawl.edges, crawl.vertices, sentinel=SENTINEL)


SITE_GRAPH_RANK_SQL = f"""WITH {_SITES},
walk_nodes AS (SELECT DISTINCT 0, site, 0.85, 1, NULL FROM sites),
walk_arcs AS (
    SELECT 0, a.site, b.site, 1
    FROM edges JOIN sites AS a ON a.id = src JOIN sites AS b ON b.id = dst WHERE a.site <> b.site),
{_WALKS}
SELECT id AS site, rank FROM ranked"""


def within_site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank within each site, using only its internal links."""
    crawl = Crawl(spark, data_dir)
    return variants.within_site_rank(crawl.edges, crawl.vertices, sentinel=SENTINEL)


WITHIN_SITE_RANK_SQL = f"""WITH {_SITES},
walk_nodes AS (SELECT site, id, 0.85, 1, NULL FROM sites),
walk_arcs AS (
    SELECT a.site, src, dst, 1
    FROM edges JOIN sites AS a ON a.id = src LEFT JOIN sites AS b ON b.id = dst
    WHERE a.site = b.site OR dst = 0),
{_WALKS}
SELECT id, walk AS site, rank FROM ranked"""


def part_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for parts, with edges from each order's first line item to its second."""
    tables = Crawl(spark, data_dir)

    def get_line_parts(line_number: int) -> DataFrame:
        line_items = tables.table("lineitem").filter(
            F.col("l_linenumber") == line_number
        )
        return line_items.select("l_orderkey", "l_partkey").toDF("group", "id")

    parts = tables.table("part").toDF("id")
    return variants.rank_through_groups(get_line_parts(1), get_line_parts(2), parts)


PART_GRAPH_RANK_SQL = f"""
WITH links AS (
    SELECT a.l_partkey AS src, b.l_partkey AS dst
    FROM lineitem AS a JOIN lineitem AS b USING (l_orderkey)
    WHERE a.l_linenumber = 1 AND b.l_linenumber = 2 AND src IS NOT NULL AND dst IS NOT NULL),
page_ids AS (
    SELECT p_partkey AS id FROM part UNION SELECT src FROM links UNION SELECT dst FROM links),
{sql.ranking()}
SELECT id, rank FROM ranked"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores for each page."""
    crawl = Crawl(spark, data_dir)
    return hubs.hubs_and_authorities(crawl.edges, crawl.vertices, sentinel=SENTINEL)


_HUB_STEPS = ",".join(
    f"""
authority_{step} AS MATERIALIZED (
    SELECT dst AS id, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM pairs JOIN hub_{step - 1} ON id = src GROUP BY dst),
hub_{step} AS MATERIALIZED (
    SELECT src AS id, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM pairs JOIN authority_{step} ON id = dst GROUP BY src)"""
    for step in range(1, 11)
)

HUBS_AND_AUTHORITIES_SQL = f"""WITH {sql.GRAPH},
pairs AS (SELECT DISTINCT src, dst FROM links WHERE dst <> 0 AND dst <> src),
hub_0 AS (SELECT id, 1 AS hub FROM page_ids), {_HUB_STEPS}
SELECT id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM page_ids LEFT JOIN hub_10 USING (id) LEFT JOIN authority_10 USING (id)"""
