"""Synthetic benchmark graph: k disjoint chains of k pages each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.model import SENTINEL, check_chain_count
from linkrank.plans.settings import choose_num_partitions


def chain_edges(
    spark: SparkSession, k: int, partitions: int | None = None
) -> DataFrame:
    """Generate ``(src, dst)`` edges for pages 1 to ``k * k``.

    Each page links to the next, except the last page in each chain, which links to the sentinel.
    """
    check_chain_count(k)
    pages = spark.range(
        1, k * k + 1, numPartitions=partitions or choose_num_partitions(spark, k * k)
    )
    page_id = F.col("id")
    target_id = F.when(page_id % k == 0, SENTINEL).otherwise(page_id + 1)
    return pages.select(page_id.alias("src"), target_id.alias("dst"))


def chain_adjacency(
    spark: SparkSession, k: int, partitions: int | None = None
) -> DataFrame:
    """Generate the chain graph as ``(id, links, rank)`` records with uniform ranks."""
    return chain_edges(spark, k, partitions).select(
        F.col("src").alias("id"),
        F.array("dst").alias("links"),
        F.lit(1 / (k * k)).alias("rank"),
    )
