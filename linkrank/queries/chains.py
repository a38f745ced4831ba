"""Queries on the synthetic chain graph, sized to match the crawl so that timings are comparable."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs import chains as jobs
from linkrank.model import ITERATIONS
from linkrank.plans.lineage import new_temp_path
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl, with_links_as_text
from linkrank.sources import chains
from linkrank.sources.adjacency_text import parse_adjacency, read_adjacency
from linkrank.sources.lines import read_lines
from linkrank.sources.rank_text import read_rank_tuples


def _chain_count(spark: SparkSession, data_dir: str) -> int:
    return math.isqrt(Crawl(spark, data_dir).vertices.count())


def chain_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain graph as an edge list."""
    return chains.chain_edges(spark, _chain_count(spark, data_dir))


CHAIN_EDGES_SQL = f"WITH {sql.CHAINS} SELECT src, dst FROM links"


def chain_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain graph as adjacency records with uniform ranks."""
    return with_links_as_text(
        chains.chain_adjacency(spark, _chain_count(spark, data_dir))
    )


CHAIN_ADJACENCY_SQL = f"""WITH {sql.CHAINS}
SELECT src AS id, dst::VARCHAR AS links, 1 / count(*) OVER () AS rank FROM links"""


def chain_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the chain graph, write the ranks as text and read them back."""
    k = _chain_count(spark, data_dir)
    output = jobs.rank_chains(spark, k, ITERATIONS, new_temp_path(spark, "chain-ranks"))
    return read_rank_tuples(spark, output.path)


CHAIN_RANK_JOB_SQL = f"""WITH {sql.CHAINS}, {sql.ranking()}
SELECT id, rank FROM ranked UNION ALL SELECT 0, 0"""


def chain_rank_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the chain graph, write the ranks as text and return a one-row run summary."""
    k = _chain_count(spark, data_dir)
    return jobs.summarise_chain_run(
        spark, k, ITERATIONS, new_temp_path(spark, "chain-ranks")
    ).table()


CHAIN_RANK_SUMMARY_JOB_SQL = f"""WITH {sql.CHAINS}, {sql.ranking()}
SELECT (FROM side) AS k, count(*) AS pages, 10 AS iterations, sum(rank) AS total_rank,
       min(rank) AS min_rank, max(rank) AS max_rank
FROM ranked"""


def chain_adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chain graph as adjacency text and read it back, including each raw line."""
    k = _chain_count(spark, data_dir)
    output = jobs.export_chains(spark, new_temp_path(spark, "chain-graph"), k)
    return parse_adjacency(read_lines(spark, output.path)).select(
        "id", F.col("links")[0].alias("link"), "rank", F.col("record").alias("line")
    )


def chain_file_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chain graph as adjacency text, rank those files and read the final records."""
    k = _chain_count(spark, data_dir)
    output = jobs.rank_chain_files(spark, k, new_temp_path(spark, "chain-files"))
    return read_adjacency(spark, output.path).select(
        "id", F.col("links")[0].alias("link"), "rank"
    )


CHAIN_FILE_RANK_JOB_SQL = f"""WITH {sql.CHAINS}, {sql.ranking()}
SELECT id, dst AS link, rank FROM ranked JOIN links ON src = id"""
