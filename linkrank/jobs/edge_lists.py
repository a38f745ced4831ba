"""Jobs that take an edge list as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.model import (
    DAMPING,
    ITERATIONS,
    SENTINEL,
    check_damping,
    check_iterations,
)
from linkrank.operators.adjacency import (
    assign_dense_ids,
    edges_to_adjacency,
    inlink_index,
    renumber_links,
)
from linkrank.operators.graph import PageId, is_link, page_ids, union_all
from linkrank.operators.pagerank import pagerank, rank_graph
from linkrank.operators.steps import rank_sum
from linkrank.plans.lineage import scratch_scope, store
from linkrank.sources.adjacency_text import write_adjacency
from linkrank.sources.csv_graph import EDGE_SCHEMA, NODE_SCHEMA, read_id_csv
from linkrank.sources.lines import LineReader, read_lines
from linkrank.sources.rank_text import write_rank_tuples
from linkrank.sources.versions import OutputFolder, Version


@scratch_scope()
def rank_edge_list(
    edges: DataFrame,
    output: str,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    alpha: float = DAMPING,
    sentinel: PageId | None = None,
) -> Version:
    """Run PageRank on an edge list from uniform initial ranks and publish (id,rank) text.

    The report includes ``pages``, ``ignored_rows`` (rows that are not links) and ``total_rank``.
    """
    run = rank_graph(edges, iterations, vertices, alpha=alpha, sentinel=sentinel)
    metadata = {
        "pages": run.pages,
        "ignored_rows": edges.filter(~is_link(sentinel)).count(),
    }
    sink = OutputFolder(edges.sparkSession, output)
    return sink.publish(
        run.ranks, write_rank_tuples, facts=metadata, total_rank=rank_sum()
    )


@scratch_scope()
def rank_csv_graph(
    spark: SparkSession,
    node_files: str,
    edge_files: str,
    output: str,
    iterations: int = ITERATIONS,
    alpha: float = DAMPING,
    read: LineReader = read_lines,
) -> Version:
    """Run PageRank on node and edge CSV files and publish the ranks as a table.

    Invalid lines are quarantined with the file name and line id provided by ``read``.
    """
    check_iterations(iterations)
    check_damping(alpha)
    sink = OutputFolder(spark, output)
    bad_line = F.when(~F.col("valid"), F.col("line"))
    nodes = store(
        read_id_csv(spark, node_files, NODE_SCHEMA, read).withColumn("line", bad_line)
    )
    edges = store(
        read_id_csv(spark, edge_files, EDGE_SCHEMA, read).withColumn("line", bad_line)
    )
    rejected = union_all([nodes.rows, edges.rows]).filter(~F.col("valid"))
    sink.quarantine.publish(rejected.select("file_name", "line_id", "line"))
    links = edges.rows.filter("valid")
    vertices = nodes.rows.filter("valid")
    ranks = pagerank(links, iterations, vertices, alpha=alpha, sentinel=SENTINEL)
    return sink.publish(ranks, total_rank=rank_sum())


@scratch_scope()
def export_adjacency(
    edges: DataFrame, output: str, vertices: DataFrame | None = None
) -> Version:
    """Publish an edge list as adjacency text with uniform ranks, for file-based PageRank."""
    records = edges_to_adjacency(edges, vertices, SENTINEL)
    return OutputFolder(edges.sparkSession, output).publish(records, write_adjacency)


@scratch_scope()
def renumber_pages(
    edges: DataFrame, output: str, vertices: DataFrame | None = None
) -> tuple[Version, Version]:
    """Assign dense page ids 1 to N and publish "mapping" and "edges" tables under ``output``."""
    spark = edges.sparkSession
    dense_ids = assign_dense_ids(store(page_ids(edges, vertices, SENTINEL)).rows)
    mapping = OutputFolder(spark, f"{output}/mapping").publish(dense_ids)
    links = renumber_links(edges, mapping.table(), SENTINEL)
    return mapping, OutputFolder(spark, f"{output}/edges").publish(links)


@scratch_scope()
def index_inlinks(edges: DataFrame, output: str) -> Version:
    """Publish an inverted index of each page's inbound links."""
    return OutputFolder(edges.sparkSession, output).publish(
        inlink_index(edges, SENTINEL)
    )
