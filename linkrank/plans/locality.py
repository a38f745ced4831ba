"""Partition pages by site to avoid shuffling values sent along intra-site links.

Many links in a web graph stay within their site, and pages of the same site share external targets.
Each page is therefore assigned a partition key (``HOME``) based on its site, and each link is
co-located with its source. Only one partial sum per partition and remote target is shuffled. The
sums for a partition are sent as a message block containing only values, sorted by target, and the
target ids are sent just once. Sites affect only partitioning: the results are the same with
different sites or none.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.fanout import cached
from linkrank.plans.lineage import checkpoint, store
from linkrank.plans.settings import (
    HOT_KEY_ROWS,
    PARTITION_ROWS,
    allow_colocated_joins,
    get_setting,
    override_shuffle_partitions,
)
from linkrank.plans.skew import skew_join

HOME, SITE = "_home", "_site"

_SPLITS_PER_PARTITION = 8
_CANDIDATE_KEYS_PER_PARTITION = 20


def has_sites(vertices: DataFrame | None) -> bool:
    """Return whether ``vertices`` is provided and has a ``site`` column."""
    return vertices is not None and "site" in vertices.columns


def hash_sites(vertices: DataFrame) -> DataFrame:
    """Select ``id`` and the hash of the site as ``SITE``, preserving nulls."""
    return vertices.select(
        "id", F.when(F.col("site").isNotNull(), F.hash("site")).alias(SITE)
    )


def should_partition_by_site(vertices: DataFrame | None, links: int) -> bool:
    """Return whether sites are available and the links need more than one partition."""
    return has_sites(vertices) and links > get_setting(
        vertices.sparkSession, PARTITION_ROWS
    )


def _find_partition_keys(spark: SparkSession, partitions: int) -> Column:
    """Return an array of keys that each hash to a different partition."""
    candidates = spark.range(
        _CANDIDATE_KEYS_PER_PARTITION * partitions, numPartitions=1
    )
    keys = candidates.groupBy(F.pmod(F.hash("id"), F.lit(partitions))).agg(F.min("id"))
    return F.expr(
        "array(" + ", ".join(f"{key}L" for _, key in sorted(keys.collect())) + ")"
    )


def _assign_partition_key(partition_keys: Column, *cols: Column | str) -> Column:
    return partition_keys[F.pmod(F.xxhash64(*cols), F.size(partition_keys)).cast("int")]


@contextmanager
def housed_by_site(pages: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Add a ``HOME`` partition key based on ``SITE`` and ``_links``, without repartitioning.

    ``pages`` is scanned several times, so it should be materialized first.
    """
    spark = pages.sparkSession
    hot_threshold = get_setting(pages.sparkSession, HOT_KEY_ROWS)
    with override_shuffle_partitions(spark, partitions):
        partition_keys = _find_partition_keys(spark, partitions)
        load = F.sum(F.least("_links", F.lit(hot_threshold)) + 1)
        # Regardless of the data, only a few sites per partition can exceed the split size.
        num_splits = F.ceil(
            load / pages.agg(load).first()[0] * partitions * _SPLITS_PER_PARTITION
        )
        large_sites = store(
            pages.groupBy(SITE).agg(num_splits.alias("_pieces")).filter("_pieces > 1")
        )
    site_key = _assign_partition_key(
        partition_keys, SITE, F.pmod(F.xxhash64("id"), "_pieces")
    )
    page_key = F.when(
        F.isnull(SITE), _assign_partition_key(partition_keys, "id")
    ).otherwise(site_key)
    keyed_pages = pages.join(F.broadcast(large_sites.rows), SITE, "left").withColumn(
        HOME, page_key
    )
    try:
        yield keyed_pages.drop(SITE, "_pieces")
    finally:
        large_sites.release()


@contextmanager
def placed_by_site(
    links: DataFrame, pages: DataFrame, vertices: DataFrame, partitions: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cache the links and the pages, each partitioned by a new ``HOME`` column.

    ``pages`` has one row per link endpoint, with its out-degree in ``_links``. The links also get
    ``src_home`` and ``dst_home`` columns. To limit skew, large sites are split and the links of a
    hot source are distributed across all partitions.
    """
    spark = links.sparkSession
    hot_threshold = get_setting(links.sparkSession, HOT_KEY_ROWS)
    with ExitStack() as stack:
        enter = stack.enter_context
        enter(override_shuffle_partitions(spark, partitions))
        enter(allow_colocated_joins(spark))
        sites_by_page = hash_sites(vertices).dropna(subset=SITE).groupBy("id")
        sites = sites_by_page.agg(F.min(SITE).alias(SITE)).hint("shuffle_hash")
        pages_with_sites = checkpoint(
            pages.join(sites, "id", "left"), most=F.max("_links")
        )
        with housed_by_site(pages_with_sites.rows, partitions) as keyed_pages:
            # Write a table: Spark misses a cache built on a checkpoint when a plan reads it twice.
            page_table = store(keyed_pages)
        stack.callback(page_table.release)
        pages_with_sites.release()
        keyed_pages, partition_keys = page_table.rows, _find_partition_keys(
            spark, partitions
        )
        pages = enter(cached(keyed_pages.drop("_links"), partitions, HOME))

        sources = keyed_pages.select("id", HOME, F.col("_links") >= hot_threshold).toDF(
            "src", "src_home", "_hot"
        )
        keyed_links = skew_join(
            links,
            sources.hint("shuffle_hash"),
            "src",
            at_most=pages_with_sites.measures["most"],
        )
        link_key = F.when(
            F.col("_hot"), _assign_partition_key(partition_keys, "src", "dst")
        ).otherwise(F.col("src_home"))
        # Sort by source to improve compression.
        keyed_links = (
            keyed_links.withColumn(HOME, link_key)
            .drop("_hot")
            .sortWithinPartitions("src")
        )
        with cached(keyed_links, partitions, HOME) as partitioned_links:
            join_keys = [HOME, "dst"]
            local_targets = (
                pages.select(HOME, "id").toDF(*join_keys).hint("shuffle_hash")
            )
            partition_lookup = (
                keyed_pages.select("id", HOME)
                .toDF("dst", "dst_home")
                .hint("shuffle_hash")
            )
            remote_targets = (
                partitioned_links.select(join_keys)
                .distinct()
                .join(local_targets, join_keys, "left_anti")
            )
            remote_targets = remote_targets.join(partition_lookup, "dst").repartition(
                partitions, HOME
            )
            routed_links = partitioned_links.join(
                remote_targets.hint("shuffle_hash"), join_keys, "left"
            )
            routed_links = routed_links.withColumn(
                "dst_home", F.coalesce("dst_home", HOME)
            )
            routed_links = enter(cached(routed_links, partitions, HOME))
            routed_links.count()
        yield routed_links, pages


def _build_message_blocks(remote_targets: DataFrame, *names: str) -> DataFrame:
    """Collect each named column into an array sorted by target.

    Returns one row per pair of sending and receiving partitions, keyed by the receiver.
    """
    entries = F.sort_array(F.collect_list(F.struct(*dict.fromkeys(["dst", *names]))))
    blocks = remote_targets.groupBy("dst_home", HOME).agg(entries.alias("_entries"))
    array_cols = [F.col("_entries")[name] for name in names]
    return blocks.select("dst_home", HOME, *array_cols).toDF(HOME, "_sender", *names)


@dataclass(frozen=True)
class SiteFanout:
    """Site-partitioned links and their routing tables.

    ``addresses`` holds the target ids of each message block. ``branches`` lists any partitions
    other than its own in which a source has links.
    """

    partitions: int
    links: DataFrame
    addresses: DataFrame
    branches: DataFrame | None

    def total(self, values: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Join links to their source's values and sum ``exprs`` by target ``HOME`` and ``id``."""

        def sum_by(rows: DataFrame, *keys: str) -> DataFrame:
            return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in exprs])

        values = values.withColumnRenamed("id", "src")
        join_keys = [HOME, "src"]
        if self.branches is not None:
            values = values.repartition(self.partitions, HOME)
            replicas = self.branches.join(values.hint("shuffle_hash"), join_keys)
            replicas = replicas.withColumn(HOME, F.col("_branch")).drop("_branch")
            values = values.unionByName(replicas.repartition(self.partitions, HOME))
        # A left join keeps message blocks aligned with their targets when a source has no values.
        messages = self.links.join(
            values.hint("shuffle_hash"), join_keys, "left"
        ).withColumns(dict(exprs))
        is_local = F.col("dst_home") == F.col(HOME)
        local_messages = messages.filter(is_local).select(HOME, "dst", *exprs)
        blocks = _build_message_blocks(
            sum_by(messages.filter(~is_local), HOME, "dst", "dst_home"), *exprs
        )
        blocks = blocks.repartition(self.partitions, HOME)
        blocks_with_targets = blocks.join(
            self.addresses.hint("shuffle_hash"), [HOME, "_sender"]
        )
        remote_messages = blocks_with_targets.select(
            HOME, F.inline(F.arrays_zip("dst", *exprs))
        )
        return sum_by(
            local_messages.union(remote_messages), HOME, "dst"
        ).withColumnRenamed("dst", "id")


@contextmanager
def site_fanout(
    links: DataFrame, partitions: int, backwards: bool = False
) -> Iterator[SiteFanout]:
    """Cache routing tables for the links from :func:`placed_by_site`, optionally reversed."""
    if backwards:
        swapped = {
            "src": "dst",
            "dst": "src",
            "src_home": "dst_home",
            "dst_home": "src_home",
        }
        links = links.toDF(*[swapped.get(name, name) for name in links.columns])
    remote_sources = (
        links.filter(F.col("src_home") != F.col(HOME))
        .select("src_home", "src", HOME)
        .distinct()
    )
    remote_targets = (
        links.filter(F.col("dst_home") != F.col(HOME))
        .select(HOME, "dst", "dst_home")
        .distinct()
    )
    with (
        cached(
            remote_sources.toDF(HOME, "src", "_branch"), partitions, HOME
        ) as replica_routes,
        cached(
            _build_message_blocks(remote_targets, "dst"), partitions, HOME
        ) as block_targets,
    ):
        yield SiteFanout(
            partitions,
            links,
            block_targets,
            replica_routes if replica_routes.count() else None,
        )
