"""Shared query inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import join_with_commas
from linkrank.model import ITERATIONS, SENTINEL
from linkrank.operators import graph
from linkrank.operators.pagerank import pagerank
from linkrank.plans.lineage import new_temp_path
from linkrank.sources.tables import load_crawl_table, table_path
from linkrank.streaming.feed import Feed


@dataclass(frozen=True)
class Crawl:
    """The tables in a crawl directory, and common views derived from them."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Load a raw table by name."""
        return load_crawl_table(self.spark, self.data_dir, name)

    def feed(self, name: str) -> Feed:
        """Create the context for a new streaming job that reads the given table."""
        return Feed(
            self.spark,
            table_path(self.data_dir, name),
            new_temp_path(self.spark, "stream"),
        )

    @property
    def vertices(self) -> DataFrame:
        """The listed pages and their sites."""
        return self.table("vertices")

    @property
    def edges(self) -> DataFrame:
        """The raw edges, including those that are not valid links."""
        return self.table("edges")

    @property
    def links(self) -> DataFrame:
        """The edges that are valid links."""
        return graph.usable_links(self.edges, SENTINEL)

    @property
    def pages(self) -> DataFrame:
        """All pages that appear in the vertex table or as a link endpoint."""
        return graph.page_ids(self.edges, self.vertices, SENTINEL)

    @property
    def records(self) -> DataFrame:
        """The cleaned adjacency records."""
        return graph.usable_records(self.table("adjacency"), SENTINEL)

    @property
    def saved_ranks(self) -> DataFrame:
        """The published ranks that are finite numbers."""
        return graph.usable_ranks(self.table("saved_ranks"), SENTINEL)

    @property
    def positive_ranks(self) -> DataFrame:
        """The published ranks that are finite and positive."""
        return graph.positive_ranks(self.table("saved_ranks"), SENTINEL)

    def labelled(self, spam: bool) -> DataFrame:
        """Return the ids of pages whose ``is_spam`` label equals ``spam``."""
        return self.table("spam_labels").filter(F.col("is_spam") == spam).select("id")

    def fresh_ranks(self) -> DataFrame:
        """Run PageRank from uniform initial ranks, with the default damping and iterations."""
        return pagerank(self.edges, ITERATIONS, self.vertices, sentinel=SENTINEL)


def with_links_as_text(records: DataFrame) -> DataFrame:
    """Convert the ``links`` array to a comma-separated string."""
    return records.withColumn("links", join_with_commas("links"))
