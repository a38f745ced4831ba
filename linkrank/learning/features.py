"""Structural graph features per page, independent of how page ids and sites are named."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.degrees import pair_link_counts, degrees_from_pair_counts
from linkrank.operators.graph import PageId, is_page, page_sites
from linkrank.plans.fanout import Fanout, fanout
from linkrank.plans.lineage import MaterializedTable, checkpoint, store
from linkrank.plans.settings import choose_num_partitions, override_shuffle_partitions
from linkrank.plans.skew import skew_join

PAGE_FEATURES = [
    "log_in_links",
    "log_sources",
    "log_out_links",
    "unlinked",
    "mutual_share",
    "dangling_fraction",
    "log_site_size",
    "log_inflow",
    "source_log_in_links",
    "source_log_out_links",
    "internal_source_share",
    "internal_target_share",
]


def same_site() -> Column:
    """Return 1.0 if ``src_site`` and ``dst_site`` are non-null and equal, else 0.0."""
    return F.when(F.col("src_site") == F.col("dst_site"), 1.0).otherwise(0.0)


@contextmanager
def saved_contacts(
    edges: DataFrame, sentinel: PageId | None
) -> Iterator[MaterializedTable]:
    """Materialize the link counts per page pair and release them on exit.

    Within the context, shuffle partitions are sized to avoid spilling.
    """
    spark = edges.sparkSession
    with override_shuffle_partitions(
        spark, choose_num_partitions(spark, 2 * edges.count())
    ):
        pairs = store(pair_link_counts(edges, sentinel))
        try:
            yield pairs
        finally:
            pairs.release()


def _neighbour_features(
    page_fanout: Fanout, pairs: MaterializedTable, pages: DataFrame, dst_is_page: Column
) -> DataFrame:
    """Aggregate features per page from its neighbours' sites and its in-neighbours' degrees."""

    def when_source(value: Column) -> Column:
        return F.when(F.col("sent") > 0, value)

    # Shuffle raw counts rather than their logarithms. The last join co-locates each page's rows.
    messages = page_fanout.send(
        pages.select("id", "site", "in_links", "out_links")
    ).filter(dst_is_page)
    messages = messages.select(
        "dst",
        F.col("site").alias("src_site"),
        (F.col("received") > 0).alias("from_target"),
        "sent",
        *[
            when_source(F.col(name)).otherwise(0).alias(name)
            for name in ("in_links", "out_links")
        ],
    )
    dst_sites = pages.select("id", "site").toDF("dst", "dst_site").hint("shuffle_hash")
    return (
        skew_join(messages, dst_sites, "dst", at_most=pairs.count, like=pairs.rows)
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.log1p(F.sum(F.try_divide("sent", "out_links"))).alias("log_inflow"),
            F.avg(when_source(F.log1p("in_links"))).alias("source_log_in_links"),
            F.avg(when_source(F.log1p("out_links"))).alias("source_log_out_links"),
            F.avg(when_source(same_site())).alias("internal_source_share"),
            F.avg(F.when(F.col("from_target"), same_site())).alias(
                "internal_target_share"
            ),
        )
    )


def _neighbour_flag_counts(page_fanout: Fanout, flags: DataFrame) -> DataFrame:
    messages = page_fanout.send(flags).filter(F.col("src") != F.col("dst"))
    agg_exprs = []
    for side, count_col in (("source", "sent"), ("target", "received")):
        flag = F.when(F.col(count_col) > 0, F.col("mark"))
        agg_exprs += [
            F.sum(flag).alias(f"{side}_marks"),
            F.count(flag).alias(f"{side}_marked"),
        ]
    return messages.groupBy(F.col("dst").alias("id")).agg(*agg_exprs)


def page_features(
    pairs: MaterializedTable,
    vertices: DataFrame,
    sentinel: PageId | None = None,
    flags: DataFrame | None = None,
) -> DataFrame:
    """Compute ``id``, ``site`` and ``PAGE_FEATURES`` for every page from the per-pair link counts.

    A site is identified by its minimum page id, which is much cheaper to shuffle than its hostname.
    If ``flags`` is given as ``(id, mark)``, the extra columns ``source_marks`` and ``source_marked``
    hold the sum and count of the flags of a page's in-neighbours, excluding the page itself.
    ``target_marks`` and ``target_marked`` do the same for its out-neighbours.
    """
    sites = page_sites(vertices)
    site_stats = sites.groupBy("site").agg(
        F.count("*").alias("site_size"), F.min("id").alias("first")
    )
    sites_with_size = skew_join(sites, site_stats, "site").select(
        "id", F.col("first").alias("site"), "site_size"
    )
    feature_exprs = {
        "log_in_links": F.log1p("in_links"),
        "log_sources": F.log1p("sources"),
        "log_out_links": F.log1p("out_links"),
        "unlinked": (F.col("in_links") == 0).cast("double"),
        "mutual_share": F.try_divide("mutual_pages", "sources"),
        "log_site_size": F.log("site_size"),
    }
    num_partitions = choose_num_partitions(vertices.sparkSession, pairs.count)
    with fanout(pairs.rows, num_partitions, pairs.count) as page_fanout:
        degrees = degrees_from_pair_counts(page_fanout.all_links, vertices, sentinel)
        pages = checkpoint(
            degrees.join(sites_with_size, "id", "left").withColumns(feature_exprs)
        )
        neighbour_features = _neighbour_features(
            page_fanout, pairs, pages.rows, is_page("dst", sentinel)
        )
        features = pages.rows.join(neighbour_features, "id", "left").fillna(
            0.0, PAGE_FEATURES
        )
        features = features.select("id", "site", *PAGE_FEATURES)
        if flags is not None:
            features = features.join(
                _neighbour_flag_counts(page_fanout, flags), "id", "left"
            )
        checkpointed = checkpoint(features)
    pages.release()
    return checkpointed.rows
