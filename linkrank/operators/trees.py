"""Traversal of single-parent chains using pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.plans.lineage import checkpoint, store
from linkrank.plans.settings import choose_num_partitions, override_shuffle_partitions
from linkrank.plans.skew import skew_join


def find_parents(links: DataFrame) -> DataFrame:
    """Return ``(id, in_links, parent)`` per target; ``parent`` is its sole source, or else null."""
    only_source = F.when(F.min("src") == F.max("src"), F.min("src"))
    by_target = links.groupBy(F.col("dst").alias("id"))
    return by_target.agg(F.count("*").alias("in_links"), only_source.alias("parent"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to each page's root, returning ``(id, root, depth)``.

    Pages whose parent chain leads into a cycle have no root and are omitted. Each iteration
    doubles the distance covered.
    """
    spark = parents.sparkSession
    done = F.col("done")
    finished_count = F.count_if(done)
    next_state_cols = [
        F.coalesce("next_root", "root"),
        F.col("depth") + F.zeroifnull("next_depth"),
        F.coalesce("next_done", F.lit(True)),
    ]
    children = parents.dropna(subset="parent")
    initial_state = children.select("id", "parent", F.lit(1).cast("long"), F.lit(False))
    state = store(
        initial_state.toDF("id", "root", "depth", "done"), finished=finished_count
    )
    with override_shuffle_partitions(spark, choose_num_partitions(spark, state.count)):
        while state.measures["finished"] < state.count:
            ancestors = state.rows.toDF("root", "next_root", "next_depth", "next_done")
            joined = skew_join(
                state.rows.filter(~done), ancestors, "root", "left", state.count
            )
            next_state = state.rows.filter(done).union(
                joined.select("id", *next_state_cols)
            )
            previous, state = state, checkpoint(next_state, finished=finished_count)
            previous.release()
            if state.measures == previous.measures:
                break
    return store(state.rows.filter(done).drop("done")).rows
