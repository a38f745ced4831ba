"""PageRank queries with uniform or warm-start initialization, plus per-iteration diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import adjacency_files, edge_lists
from linkrank.model import ITERATIONS, SENTINEL
from linkrank.operators import pagerank as ranking
from linkrank.operators.steps import with_sentinel
from linkrank.plans.lineage import new_temp_path
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl, with_links_as_text
from linkrank.sources.adjacency_text import read_adjacency
from linkrank.sources.rank_text import read_rank_tuples

_SHORT_RUN_ITERATIONS = 5
_ITERATIONS_BEFORE_RESUME = 4


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's rank with ten PageRank iterations from uniform initial ranks."""
    return Crawl(spark, data_dir).fresh_ranks()


PAGERANK_SQL = f"WITH {sql.GRAPH}, {sql.ranking()} SELECT id, rank FROM ranked"


def edge_list_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the edge list, write the ranks as text and read them back."""
    crawl = Crawl(spark, data_dir)
    output_path = new_temp_path(spark, "ranks")
    written = edge_lists.rank_edge_list(
        crawl.edges, output_path, crawl.vertices, sentinel=SENTINEL
    )
    return read_rank_tuples(spark, written.path)


EDGE_LIST_RANK_JOB_SQL = PAGERANK_SQL


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank and return a single row of summary statistics."""
    return ranking.run_summary(Crawl(spark, data_dir).fresh_ranks(), ITERATIONS).drop(
        "k"
    )


RUN_SUMMARY_SQL = f"""
SELECT count(*) AS pages, 10 AS iterations, coalesce(sum(rank), 0) AS total_rank,
       min(rank) AS min_rank, max(rank) AS max_rank
FROM ({PAGERANK_SQL})"""


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration on the current graph, starting from the published ranks."""
    crawl = Crawl(spark, data_dir)
    return ranking.pagerank_step(
        crawl.edges, crawl.saved_ranks, vertices=crawl.vertices, sentinel=SENTINEL
    )


PAGERANK_STEP_SQL = f"""WITH {sql.GRAPH}, {sql.SAVED_RANKS}, {sql.ranking(1, "saved")}
SELECT id, rank FROM ranked"""


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the published ranks and include the sentinel row in the result."""
    return with_sentinel(pagerank_step(spark, data_dir))


RANK_STEP_SQL = f"{PAGERANK_STEP_SQL} UNION ALL SELECT 0, 0"


def rank_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L1 error bounds for the published ranks on the current graph, without a full run."""
    crawl = Crawl(spark, data_dir)
    return ranking.rank_staleness(
        crawl.edges, crawl.saved_ranks, vertices=crawl.vertices, sentinel=SENTINEL
    )


RANK_STALENESS_SQL = f"""WITH {sql.GRAPH}, {sql.SAVED_RANKS}, {sql.ranking(1, "saved")}
SELECT count(*) AS pages, sum(abs(rank - earlier)) AS change,
       change / 1.85 AS error_at_least, change / 0.15 AS error_at_most
FROM ranked"""


def warm_start_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations, warm-starting from the published ranks of an older graph."""
    crawl = Crawl(spark, data_dir)
    return ranking.pagerank(
        crawl.edges,
        _SHORT_RUN_ITERATIONS,
        crawl.vertices,
        crawl.saved_ranks,
        sentinel=SENTINEL,
    )


WARM_START_RANK_SQL = f"""WITH {sql.GRAPH}, {sql.SAVED_RANKS}, {sql.ranking(5, "saved")}
SELECT id, rank FROM ranked"""


def pagerank_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency records after ten iterations, starting from their stored ranks."""
    records = Crawl(spark, data_dir).records
    return with_links_as_text(
        ranking.pagerank_adjacency(records, ITERATIONS, sentinel=SENTINEL)
    )


PAGERANK_ADJACENCY_SQL = f"""
WITH {sql.STORED_RECORDS}, {sql.RECORD_GRAPH}, {sql.ranking(start="records")}
SELECT id, {sql.JOINED_TARGETS}, ranked.rank FROM ranked LEFT JOIN records USING (id)"""


def adjacency_rank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start PageRank on the adjacency records, then resume it using only the checkpoint files."""
    run_dir = new_temp_path(spark, "resumed-ranks")
    checkpoint_dir = f"{run_dir}/iterations"
    adjacency_files.start_run(Crawl(spark, data_dir).table("adjacency"), checkpoint_dir)
    adjacency_files.resume_run(spark, checkpoint_dir, _ITERATIONS_BEFORE_RESUME)
    written = adjacency_files.finish_run(spark, checkpoint_dir, f"{run_dir}/final")
    return with_links_as_text(read_adjacency(spark, written.path))


ADJACENCY_RANK_RESUME_SQL = PAGERANK_ADJACENCY_SQL


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks before and after dangling mass redistribution for five iterations."""
    crawl = Crawl(spark, data_dir)
    history_dir = new_temp_path(spark, "history")
    return ranking.rank_history(
        crawl.edges,
        _SHORT_RUN_ITERATIONS,
        history_dir,
        vertices=crawl.vertices,
        sentinel=SENTINEL,
    )


RANK_HISTORY_SQL = f"""WITH {sql.GRAPH}, {sql.ranking(5)}
SELECT iteration, unnest(['damped', 'final']) AS phase, id, unnest([damped, rank]) AS rank
FROM {sql.all_steps(5)}"""


def mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dangling mass before and the total rank after each of ten iterations."""
    crawl = Crawl(spark, data_dir)
    return ranking.mass_trace(
        crawl.edges, ITERATIONS, vertices=crawl.vertices, sentinel=SENTINEL
    )


MASS_TRACE_SQL = f"""WITH {sql.GRAPH}, {sql.ranking()}
SELECT iteration, max(dangling) AS dangling_mass, sum(rank) AS total_rank
FROM {sql.all_steps(10)} GROUP BY iteration"""


def rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until the L1 change between iterations is below 0.0001."""
    crawl = Crawl(spark, data_dir)
    return ranking.rank_until_converged(
        crawl.edges, vertices=crawl.vertices, sentinel=SENTINEL
    )


def rank_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate converged ranks in few iterations, within 0.1 (L1) and 20% for prominent pages."""
    crawl = Crawl(spark, data_dir)
    return ranking.estimate_ranks(
        crawl.edges,
        error=0.1,
        prominent_error=0.2,
        vertices=crawl.vertices,
        sentinel=SENTINEL,
    ).ranks
