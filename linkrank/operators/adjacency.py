"""Conversions between edge lists and adjacency records, and record deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import or_zero
from linkrank.operators.graph import (
    PageId,
    is_page,
    page_ids,
    page_links,
    reversed_links,
    usable_links,
)
from linkrank.operators.steps import uniform_ranks
from linkrank.plans.skew import (
    RunningAggregate,
    find_hot_keys,
    join_link_endpoints,
    with_running_aggregates,
    with_tiebreak,
)

BLOCK_SIZE = 1000


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency records into ``(src, dst)`` edges, keeping duplicates."""
    return adjacency.select(F.col("id").alias("src"), F.explode("links").alias("dst"))


def with_missing_targets(
    adjacency: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Add a record with no links and zero rank for each link target that has no record."""
    targets = adjacency.select(F.explode("links").alias("id")).filter(
        is_page("id", sentinel)
    )
    return adjacency.join(targets.distinct(), "id", "full").select(
        "id",
        F.coalesce("links", F.array()).alias("links"),
        or_zero("rank").alias("rank"),
    )


def _sorted_targets() -> Column:
    return F.sort_array(F.collect_list("dst")).alias("links")


def link_blocks(links: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Split each source's sorted targets into size-bounded blocks, as ``(id, block_no, links)``."""
    df = with_tiebreak(links.select("src", "dst"))
    numbered = with_running_aggregates(
        df, ["src"], ["dst", "tiebreak"], earlier=RunningAggregate.count()
    )
    block_no = (F.floor(F.col("earlier") / block_size) + 1).cast("int")
    blocks = numbered.groupBy(F.col("src").alias("id"), block_no.alias("block_no"))
    return blocks.agg(_sorted_targets())


def link_lists(links: DataFrame) -> DataFrame:
    """Collect each source's targets into one sorted array, as ``(id, links)``.

    Targets of hot keys are sorted in blocks across many tasks and only concatenated in one.
    Each array must still fit in a single row; :func:`link_blocks` has no such limit.
    """
    source = F.col("src").alias("id")
    hot_keys = find_hot_keys(links, ["src"])
    if hot_keys is None:
        return links.groupBy(source).agg(_sorted_targets())
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block_no", "links")))["links"]
    hot_key_lists = (
        link_blocks(hot_keys.only(links)).groupBy("id").agg(F.flatten(sorted_blocks))
    )
    return (
        hot_keys.without(links)
        .groupBy(source)
        .agg(_sorted_targets())
        .union(hot_key_lists)
    )


def edges_to_adjacency(
    edges: DataFrame, vertices: DataFrame | None = None, sentinel: PageId | None = None
) -> DataFrame:
    """Build one record per page with rank 1/N. Dead ends link to the sentinel, if given."""
    ranks = uniform_ranks(page_ids(edges, vertices, sentinel))
    dead_end_links = F.array() if sentinel is None else F.array(F.lit(sentinel))
    joined = ranks.join(link_lists(usable_links(edges, sentinel)), "id", "left")
    return joined.select(
        "id", F.coalesce("links", dead_end_links).alias("links"), "rank"
    )


def inlink_index(
    edges: DataFrame, sentinel: PageId | None = None, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each page's distinct in-link sources in blocks, as ``(id, block_no, sources)``."""
    inverted = reversed_links(page_links(edges, sentinel)).distinct()
    return link_blocks(inverted, block_size).withColumnRenamed("links", "sources")


def assign_dense_ids(pages: DataFrame) -> DataFrame:
    """Number pages consecutively from 1 in id order, as ``(id, dense_id)``."""
    numbered = with_running_aggregates(
        pages.select("id"), [], ["id"], earlier=RunningAggregate.count()
    )
    return numbered.select("id", (F.col("earlier") + 1).alias("dense_id"))


def renumber_links(
    edges: DataFrame, mapping: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Replace link endpoints with their dense ids from ``mapping``. The sentinel becomes 0."""
    links = usable_links(edges, sentinel).select("src", "dst")
    return join_link_endpoints(links, mapping, "left").select(
        F.col("src_dense_id").alias("src"), F.zeroifnull("dst_dense_id").alias("dst")
    )


def reconcile_records(records: DataFrame) -> DataFrame:
    """Deduplicate by id, flagging ids whose records differ as ``conflicting``."""
    values = F.struct("links", "rank")
    min_max = records.groupBy("id").agg(
        F.min(values).alias("low"), F.max(values).alias("high")
    )
    return min_max.select(
        "id", "low.*", (F.col("low") != F.col("high")).alias("conflicting")
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return each id's latest record by ``line_id`` and ``position``, with a ``records`` count.

    An existing ``records`` column is summed, so results can be merged again.
    """
    count = F.sum("records") if "records" in records.columns else F.count("*")
    last_record = F.max(F.struct("line_id", "position", "links", "rank"))
    latest = records.groupBy("id").agg(
        last_record.alias("last"), count.alias("records")
    )
    return latest.select("id", "last.*", "records")


def upsert_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``; ``action`` is ``insert``, ``update`` or ``keep``."""
    values = F.struct("links", "rank")
    old, new = F.col("old"), F.col("new")
    joined = existing.select("id", values.alias("old")).join(
        updates.select("id", values.alias("new")), "id", "full"
    )
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "keep").otherwise("update")
    )
    merged = joined.select(
        "id", F.coalesce(new, old).alias("record"), action.alias("action")
    )
    return merged.select("id", "record.*", "action")
