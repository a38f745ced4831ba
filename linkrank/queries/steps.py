"""Individual steps of a PageRank iteration, applied to stored ranks so each can be inspected."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.adjacency_files import publish_contributions
from linkrank.model import SENTINEL
from linkrank.operators import adjacency, steps
from linkrank.operators.graph import page_ids
from linkrank.plans.lineage import MaterializedTable, new_temp_path, store
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl, with_links_as_text

log = logging.getLogger(__name__)

_RECORD_STEP = f"""{sql.STORED_RECORDS}, {sql.RECORD_GRAPH},
received AS (SELECT dst AS id, sum(share) AS inflow FROM links WHERE dst <> 0 GROUP BY dst),
step AS (
    SELECT id, targets, coalesce(rank, 0) AS stored, coalesce(inflow, 0) AS inflow,
           count(*) OVER () AS n, sum(coalesce(rank, 0) - coalesce(inflow, 0)) OVER () AS dangling
    FROM page_ids LEFT JOIN records USING (id) LEFT JOIN received USING (id))"""


def _compute_record_inflow(records: DataFrame) -> DataFrame:
    linked, _ = steps.split_dangling(steps.scatter_shares(records), SENTINEL)
    return steps.sum_inflow(linked)


def _store_records_with_dangling_mass(
    spark: SparkSession, data_dir: str
) -> MaterializedTable:
    pages = adjacency.with_missing_targets(Crawl(spark, data_dir).records, SENTINEL)
    return store(pages, mass=steps.record_dangling_sum(SENTINEL))


def _marked(linked: DataFrame, dangling: DataFrame) -> DataFrame:
    return linked.withColumn("dangling", F.lit(False)).union(
        dangling.select("*", F.lit(True))
    )


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial rank vector: 1/N for every page and 0 for the sentinel."""
    return steps.with_sentinel(steps.uniform_ranks(Crawl(spark, data_dir).pages))


UNIFORM_RANKS_SQL = f"""WITH {sql.GRAPH}
SELECT id, 1 / count(*) OVER () AS rank FROM page_ids UNION ALL SELECT 0, 0"""


def with_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid published ranks with exactly one row for the sentinel."""
    return steps.with_sentinel(Crawl(spark, data_dir).saved_ranks)


WITH_SENTINEL_SQL = (
    f"WITH {sql.SAVED_RANKS} SELECT id, rank FROM saved UNION ALL SELECT 0, 0"
)


def total_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the published ranks to show how far the total has drifted from 1."""
    return steps.total_rank(Crawl(spark, data_dir).saved_ranks)


TOTAL_RANK_SQL = (
    f"WITH {sql.SAVED_RANKS} SELECT coalesce(sum(rank), 0) AS total FROM saved"
)


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the adjacency records into an edge list."""
    return adjacency.adjacency_to_edges(Crawl(spark, data_dir).records)


ADJACENCY_TO_EDGES_SQL = f"WITH {_RECORD_STEP} SELECT src, dst FROM links"


def scatter_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank contribution of each link in the adjacency records."""
    return steps.scatter_shares(Crawl(spark, data_dir).records)


SCATTER_SHARES_SQL = f"WITH {_RECORD_STEP} SELECT src, dst, share FROM links"


def split_dangling_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the adjacency records' linked and dangling contributions and return their union."""
    records = Crawl(spark, data_dir).table("adjacency")
    output_path = new_temp_path(spark, "shares")
    linked, dangling = publish_contributions(records, output_path)
    return _marked(linked.table(), dangling.table())


SPLIT_DANGLING_SHARES_SQL = f"""WITH {_RECORD_STEP}
SELECT src, dst, share, dst = 0 AS dangling FROM links
UNION ALL SELECT id, 0, rank, true FROM records WHERE len(targets) = 0"""


def edge_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's rank contribution from the published ranks."""
    crawl = Crawl(spark, data_dir)
    return steps.edge_shares(crawl.links, crawl.saved_ranks)


EDGE_SHARES_SQL = f"WITH {sql.SHARES} SELECT * FROM shares WHERE share IS NOT NULL"


def split_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge contributions, flagging those sent to the sentinel as dangling."""
    return _marked(*steps.split_dangling(edge_shares(spark, data_dir), SENTINEL))


SPLIT_DANGLING_SQL = f"""WITH {sql.SHARES}
SELECT *, dst = 0 AS dangling FROM shares WHERE share IS NOT NULL"""


def sum_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the published rank contributions by edge target, including the sentinel."""
    return steps.sum_inflow(edge_shares(spark, data_dir))


SUM_INFLOW_SQL = f"""WITH {sql.SHARES}
SELECT dst AS id, sum(share) AS inflow FROM shares WHERE share IS NOT NULL GROUP BY dst"""


def page_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's inflow from the published ranks, or 0 if it has no in-links."""
    return steps.fill_unlinked(
        sum_inflow(spark, data_dir), Crawl(spark, data_dir).pages
    )


PAGE_INFLOW_SQL = f"""WITH {sql.SHARES}
SELECT id, coalesce(sum(share), 0) AS inflow
FROM page_ids LEFT JOIN shares ON dst = id GROUP BY id"""


def apply_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply damping to each page's published rank inflow, before dangling mass redistribution."""
    inflow = store(page_inflow(spark, data_dir))
    return steps.apply_damping(inflow.rows, inflow.count)


APPLY_DAMPING_SQL = f"""
SELECT *, 0.15::DOUBLE / count(*) OVER () + 0.85 * inflow AS rank FROM ({PAGE_INFLOW_SQL})"""


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dangling mass and the total of the published ranks."""
    crawl = Crawl(spark, data_dir)
    ranks = crawl.saved_ranks.join(crawl.pages, "id", "left_semi")
    return steps.dangling_mass(crawl.edges, ranks, SENTINEL).select(
        "sentinel_mass",
        "linkless_mass",
        F.col("mass").alias("dangling_mass"),
        F.col("total").alias("total_rank"),
    )


DANGLING_MASS_SQL = f"""WITH {sql.SHARES}
SELECT (SELECT coalesce(sum(share), 0) FROM shares WHERE dst = 0) AS sentinel_mass, linkless_mass,
       total_rank - (SELECT coalesce(sum(share), 0) FROM shares WHERE dst <> 0) AS dangling_mass,
       total_rank
FROM (
    SELECT coalesce(sum(rank) FILTER (id NOT IN (SELECT src FROM links)), 0) AS linkless_mass,
           coalesce(sum(rank), 0) AS total_rank
    FROM saved JOIN page_ids USING (id))"""


def fill_unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflow of each page with an adjacency record, or 0 if it has no in-links."""
    records = Crawl(spark, data_dir).records
    return steps.fill_unlinked(_compute_record_inflow(records), records.select("id"))


FILL_UNLINKED_SQL = (
    f"WITH {_RECORD_STEP} SELECT id, inflow FROM step WHERE targets IS NOT NULL"
)


def attach_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-links and inflow of every page in the adjacency records."""
    records = Crawl(spark, data_dir).records
    return with_links_as_text(
        steps.attach_links(records, _compute_record_inflow(records))
    )


ATTACH_LINKS_SQL = (
    f"WITH {_RECORD_STEP} SELECT id, {sql.JOINED_TARGETS}, inflow FROM step"
)


def damped_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase one of an iteration on adjacency records: sum contributions and apply damping."""
    records = Crawl(spark, data_dir).records
    page_count = page_ids(
        adjacency.adjacency_to_edges(records), records, SENTINEL
    ).count()
    return steps.apply_damping(attach_links(spark, data_dir), page_count)


DAMPED_ADJACENCY_SQL = f"""WITH {_RECORD_STEP}
SELECT id, {sql.JOINED_TARGETS}, inflow, 0.15::DOUBLE / n + 0.85 * inflow AS rank FROM step"""


def redistribute_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase two of an iteration on adjacency records: redistribute the dangling mass."""
    pages = _store_records_with_dangling_mass(spark, data_dir)
    redistributed = steps.redistribute_dangling(
        pages.rows, pages.measures["mass"], pages.count
    )
    log.info(
        "total rank after redistribution: %s",
        steps.total_rank(redistributed).first().total,
    )
    return with_links_as_text(redistributed)


REDISTRIBUTE_DANGLING_SQL = f"""WITH {_RECORD_STEP}
SELECT id, {sql.JOINED_TARGETS}, stored + 0.85 * dangling / n AS rank FROM step"""


def update_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both phases of one iteration on the adjacency records and return the updated ranks."""
    pages = _store_records_with_dangling_mass(spark, data_dir)
    inflow = steps.fill_unlinked(
        _compute_record_inflow(pages.rows), pages.rows.select("id")
    )
    return steps.update_ranks(inflow, pages.measures["mass"], pages.count)


UPDATE_RANKS_SQL = f"""WITH {_RECORD_STEP}
SELECT id, 0.15::DOUBLE / n + 0.85 * (inflow + dangling / n) AS rank FROM step"""
