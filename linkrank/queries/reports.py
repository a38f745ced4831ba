"""Reports on recomputed and published ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.model import SENTINEL
from linkrank.operators import reports, sketches
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl

_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank and return the top 100 pages with their site and in-link count."""
    crawl = Crawl(spark, data_dir)
    return reports.top_pages(
        crawl.fresh_ranks(), crawl.edges, crawl.vertices, sentinel=SENTINEL
    )


TOP_RANKED_PAGES_SQL = f"""WITH {sql.GRAPH}, {sql.ranking()}
SELECT row_number() OVER (ORDER BY {sql.rounded("rank")} DESC, id)::INT AS position, id, site,
       (SELECT count(*) FROM links WHERE dst = ranked.id) AS in_links, rank
FROM ranked LEFT JOIN vertices USING (id) QUALIFY position <= 100"""


def top_pages_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages per site by published rank."""
    crawl = Crawl(spark, data_dir)
    return reports.top_pages_per_site(crawl.saved_ranks, crawl.vertices)


TOP_PAGES_PER_SITE_SQL = f"""WITH {sql.SAVED_RANKS}
SELECT site, row_number() OVER (PARTITION BY site ORDER BY rank DESC, id)::INT AS position, id, rank
FROM saved JOIN vertices USING (id) WHERE site IS NOT NULL QUALIFY position <= 3"""


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position, percentile and cumulative share by published rank."""
    return reports.rank_positions(Crawl(spark, data_dir).positive_ranks)


RANK_POSITIONS_SQL = f"""WITH {sql.SAVED_RANKS}
SELECT id, rank, rank() OVER (ORDER BY rank DESC) AS position,
       cume_dist() OVER (ORDER BY rank) AS percentile,
       sum(rank) OVER (ORDER BY rank DESC) / sum(rank) OVER () AS cumulative_share
FROM saved WHERE rank > 0"""


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page counts and published ranks into log2 rank buckets."""
    return reports.rank_histogram(Crawl(spark, data_dir).positive_ranks)


RANK_HISTOGRAM_SQL = f"""WITH {sql.SAVED_RANKS}
SELECT bucket::INT AS bucket, count(*) AS pages, sum(rank) AS total_rank,
       sum(rank) / sum(sum(rank)) OVER () AS rank_share
FROM saved JOIN range(-1074, 1024) AS powers(bucket)
    ON pow(2, bucket) <= rank AND rank < 2 * pow(2, bucket)
GROUP BY powers.bucket"""


def rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 0.5, 0.9, 0.99 and 0.999 quantiles of the published ranks."""
    return sketches.rank_quantiles(Crawl(spark, data_dir).saved_ranks, _QUANTILES)


def site_rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the published ranks by site."""
    crawl = Crawl(spark, data_dir)
    return reports.site_totals(crawl.positive_ranks, crawl.vertices)


SITE_RANK_TOTALS_SQL = f"""WITH {sql.SAVED_RANKS}
SELECT coalesce(site, '(unknown)') AS site, count(*) AS pages, sum(rank) AS total_rank,
       sum(rank) / sum(sum(rank)) OVER () AS rank_share,
       first(id ORDER BY rank DESC, id) AS best_page
FROM saved LEFT JOIN vertices USING (id) WHERE rank > 0 GROUP BY 1"""


def site_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published rank flow by source and target site, including intra-site flow."""
    crawl = Crawl(spark, data_dir)
    return reports.site_flow(crawl.edges, crawl.saved_ranks, crawl.vertices, SENTINEL)


SITE_RANK_FLOW_SQL = f"""WITH {sql.SHARES}
SELECT coalesce(a.site, '(unknown)') AS src_site, coalesce(b.site, '(unknown)') AS dst_site,
       count(*) AS links, coalesce(sum(share), 0) AS flow
FROM shares LEFT JOIN vertices AS a ON a.id = src LEFT JOIN vertices AS b ON b.id = dst
WHERE dst <> 0 GROUP BY ALL"""


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top three source pages by published rank contribution."""
    crawl = Crawl(spark, data_dir)
    return reports.top_contributors(crawl.edges, crawl.saved_ranks, sentinel=SENTINEL)


TOP_CONTRIBUTORS_SQL = f"""WITH {sql.SHARES}
SELECT dst AS id,
       row_number() OVER (
           PARTITION BY dst ORDER BY {sql.rounded("contribution")} DESC, src)::INT AS position,
       src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS inflow_share
FROM (SELECT src, dst, sum(share) AS contribution FROM shares WHERE dst <> 0 GROUP BY ALL)
WHERE contribution > 0 QUALIFY position <= 3"""


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute PageRank and list the largest gains and losses relative to the published ranks."""
    crawl = Crawl(spark, data_dir)
    return reports.rank_movers(crawl.positive_ranks, crawl.fresh_ranks())


RANK_MOVERS_SQL = f"""WITH {sql.GRAPH}, {sql.SAVED_RANKS}, {sql.ranking()},
moves AS (
    SELECT id, saved.rank AS old_rank, ranked.rank AS new_rank, new_rank / old_rank AS ratio
    FROM ranked JOIN saved USING (id) WHERE saved.rank > 0)
SELECT direction,
       row_number() OVER (
           PARTITION BY direction ORDER BY sign * {sql.rounded("ratio")}, id)::INT AS position,
       moves.*
FROM moves, (VALUES ('up', -1), ('down', 1)) AS lists(direction, sign) QUALIFY position <= 100"""
