"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import sanitize_text
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import skew_join


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> MaterializedTable:
    """Return a stratified sample of up to ``max_rows`` as ``(doc_id, label, population, text)``.

    Rows are selected from the ``(doc_id, label)`` pairs in ``labels`` by a hash of their id.
    Classes are balanced as far as their sizes allow, and ``population`` is the label's total row
    count. Null ids and labels are dropped, and duplicate ids within a label yield a single text.
    Only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = store(
        valid_labels.groupBy("label").agg(F.count("*").alias("population"))
    )
    approx_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("population")
    # Each label has about one row per integer rank, so high ranks can be dropped before sorting.
    candidates = skew_join(valid_labels, label_counts.rows, "label").filter(
        approx_rank <= 2 * max_rows
    )
    sampled_labels = (
        candidates.orderBy(approx_rank, "doc_id", "label").limit(max_rows).distinct()
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduped = texts.groupBy("doc_id", "label", "population").agg(
        F.max(sanitize_text()).alias("text")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = store(deduped.repartition(num_partitions, "doc_id"))
    label_counts.release()
    return sample
