"""Merge partial near-duplicate clusters from separate tasks into connected components.

A task emits a cluster as ``(node, label)`` rows, where the label is one of its nodes, so the row
count scales with the number of nodes rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import splitmix64
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import skew_join


def union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, keeping every element pointed at its set's minimum."""
    while len(left):
        left, right = parents[left], parents[right]
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def _merge_batches(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Label the connected components of each edge batch, picking roots by a level-seeded hash."""
    for edges in batches:
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        priorities = splitmix64(splitmix64(endpoints.view(np.uint64)) + level)
        _, first_indices, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parents = np.arange(len(first_indices))
        union_sets(parents, *inverse.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[parents]})


def _resolve_roots(members: DataFrame, level: int = 0) -> MaterializedTable:
    """Return ``(node, label)`` with a single label for all nodes of overlapping clusters.

    A node with several labels adds edges between them, forming a smaller graph for the next
    recursion level. Even a long chain shrinks by a constant factor per level.
    """
    labels = F.col("labels")
    label_sets = store(
        members.groupBy("node").agg(F.collect_set("label").alias("labels")),
        torn=F.count_if(F.size(labels) > 1),
    )
    min_labels = label_sets.rows.select("node", F.array_min(labels).alias("label"))
    if not label_sets.measures["torn"]:
        return MaterializedTable(min_labels, label_sets.count, {}, label_sets.folder)
    edges = label_sets.rows.select(
        F.array_min(labels).alias("one"), F.explode(labels).alias("other")
    )
    merge = partial(_merge_batches, level=level)
    merged = edges.filter("one != other").mapInArrow(merge, "node long, label long")
    label_roots = _resolve_roots(merged, level + 1)
    joined = skew_join(
        min_labels,
        label_roots.rows.toDF("label", "root"),
        "label",
        "left",
        label_sets.count,
    )
    roots = store(joined.select("node", F.coalesce("root", "label").alias("label")))
    label_sets.release()
    label_roots.release()
    return roots


def with_components(
    rows: MaterializedTable, members: DataFrame, **min_cols: str
) -> DataFrame:
    """Add to each row the minimum of the given columns over its connected component.

    Rows map to graph nodes through ``node``, which must be non-null but need not be unique.
    ``members`` holds the partial clusters. Each keyword maps an output column to its source column.
    """
    roots = _resolve_roots(members)
    joined = skew_join(rows.rows, roots.rows, "node", "left", rows.count)
    labelled = store(joined.withColumn("label", F.coalesce("label", "node")))
    roots.release()
    min_exprs = [F.min(source).alias(name) for name, source in min_cols.items()]
    components = store(labelled.rows.groupBy("label").agg(*min_exprs))
    return skew_join(
        labelled.rows, components.rows, "label", at_most=labelled.count
    ).drop("label")
