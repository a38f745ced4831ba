"""Jobs on the synthetic chain graph, which has known ranks and a single size parameter."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.adjacency_files import rank_adjacency_files
from linkrank.model import DAMPING, ITERATIONS, SENTINEL, check_iterations
from linkrank.operators.pagerank import pagerank, run_summary
from linkrank.operators.steps import rank_sum, with_sentinel
from linkrank.plans.lineage import scratch_scope
from linkrank.sources.adjacency_text import write_adjacency
from linkrank.sources.chains import chain_adjacency, chain_edges
from linkrank.sources.rank_text import read_rank_tuples, write_rank_tuples
from linkrank.sources.versions import OutputFolder, Version


@scratch_scope()
def rank_chains(
    spark: SparkSession,
    k: int,
    iterations: int,
    output: str,
    alpha: float = DAMPING,
    partitions: int | None = None,
) -> Version:
    """Rank k chains of k pages and publish (id,rank) text, including the sentinel row."""
    edges = chain_edges(spark, k, partitions)
    ranks = pagerank(
        edges, iterations, alpha=alpha, sentinel=SENTINEL, partitions=partitions
    )
    return OutputFolder(spark, output).publish(
        with_sentinel(ranks),
        write_rank_tuples,
        facts={"k": k, "pages": k * k, "iterations": iterations},
        total_rank=rank_sum(),
    )


def summarise_chain_run(
    spark: SparkSession,
    k: int,
    iterations: int,
    output: str,
    partitions: int | None = None,
) -> Version:
    """Publish the chain graph's ranks, then read them back and publish a one-row summary."""
    version = rank_chains(spark, k, iterations, output, partitions=partitions)
    summary = run_summary(
        read_rank_tuples(spark, version.path), iterations, k, SENTINEL
    )
    metrics = {name: F.first(name) for name in summary.columns}
    return OutputFolder(spark, f"{output}/summary").publish(summary, **metrics)


def export_chains(spark: SparkSession, output: str, k: int) -> Version:
    """Publish the chain graph as adjacency text under <output>/chains_k_<k>."""
    sink = OutputFolder(spark, f"{output}/chains_k_{k}")
    return sink.publish(chain_adjacency(spark, k), write_adjacency)


def rank_chain_files(
    spark: SparkSession, k: int, output: str, iterations: int = ITERATIONS
) -> Version:
    """Export the chain graph, rank the exported files and publish under <output>/final."""
    check_iterations(iterations)
    graph = export_chains(spark, output, k)
    return rank_adjacency_files(
        spark,
        graph.path,
        f"{output}/iterations",
        f"{output}/final",
        iterations,
        num_pages=k * k,
    )
