"""Block-centric message propagation that avoids running one Spark job per hop.

The graph is partitioned into connected blocks of bounded size. Each task propagates updates through
a whole block locally, and only cross-block links require a shuffle. The number of jobs therefore
depends on how many blocks a path crosses rather than on its length. A page with too many links for
a block forms its own block, so its links are never collected in a single task.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linkrank.operators.contraction import (
    best_neighbours,
    compose_levels,
    links_between,
)
from linkrank.operators.graph import PageId
from linkrank.plans.fanout import Fanout, cached, fanout
from linkrank.plans.lineage import MaterializedTable, checkpoint, store
from linkrank.plans.settings import (
    HOT_KEY_ROWS,
    choose_num_partitions,
    get_setting,
    override_shuffle_partitions,
)
from linkrank.plans.skew import skew_join, join_link_endpoints

PageState = dict[PageId, tuple]
Messages = list[tuple]
Targets = defaultdict[PageId, list[PageId]]


def connected_blocks(
    links: MaterializedTable, pages: DataFrame, limit: int
) -> DataFrame:
    """Iteratively merge neighbours into groups of up to about ``limit`` link endpoints.

    Returns ``(id, group)``. Merging stops once all groups that could still grow fit into one.
    """
    spark, size = pages.sparkSession, F.col("size")
    endpoints = links.rows.select(F.explode(F.array("src", "dst")).alias("id"))
    sizes = endpoints.groupBy("id").agg(F.count("*").alias("size"))
    remaining = replace(links, folder=None)
    levels = []
    while remaining.count:
        with override_shuffle_partitions(
            spark, choose_num_partitions(spark, remaining.count)
        ):
            best = best_neighbours(remaining.rows, len(levels)).join(
                sizes.hint("merge"), "id"
            )
            candidates = checkpoint(best, size=F.sum(size), first=F.min("id"))
            if candidates.measures["size"] <= limit:
                single_group = candidates.rows.withColumn(
                    "group", F.lit(candidates.measures["first"])
                )
                return compose_levels(
                    [*levels, replace(candidates, rows=single_group)], pages
                )
            group_sizes = candidates.rows.groupBy("group").agg(
                F.sum(size).alias("size")
            )
            within_limit = group_sizes.where(size <= limit).hint("merge")
            merged = skew_join(
                candidates.rows.drop("size"),
                within_limit,
                "group",
                "left_semi",
                candidates.count,
            )
            levels.append(checkpoint(merged))
            remaining, sizes = links_between(remaining, levels[-1]), within_limit.toDF(
                "id", "size"
            )
    return compose_levels(levels, pages)


def _make_block_udf(
    update_block: Callable[[PageState, Messages, Targets], None], schema: pa.Schema
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    # Pickle the function by value so executors do not need the library installed.
    cloudpickle.register_pickle_by_value(sys.modules[update_block.__module__])

    def process_bucket(rows, links):
        state, inbox, targets = {}, [], defaultdict(list)
        for src, dst in zip(
            links["src"].to_pylist(), links["dst"].to_pylist(), strict=True
        ):
            targets[src].append(dst)
        for _, page, *values, is_message in zip(
            *rows.to_pydict().values(), strict=True
        ):
            if is_message:
                inbox.append((page, *values))
            else:
                state[page] = tuple(values)
        prev_state = dict(state)
        bucket_id = (rows or links)["bundle"][0].as_py()
        update_block(state, inbox, targets)
        output = [
            (bucket_id, page, *current, current != prev_state.get(page))
            for page, current in state.items()
        ]
        return (
            pa.table(list(zip(*output, strict=True)), schema)
            if output
            else schema.empty_table()
        )

    return process_bucket


def propagate_in_blocks(
    links: DataFrame,
    initial_messages: DataFrame,
    update_block: Callable[[PageState, Messages, Targets], None],
    send_messages: Callable[[DataFrame, Fanout], DataFrame] | None = None,
) -> DataFrame:
    """Propagate messages along ``links`` until convergence and return each page's final values.

    Args:
        initial_messages: A few seed messages per page, as ``id`` followed by the value columns.
        update_block: Updates page state in place from incoming messages, propagating changes along
            intra-block links until the block converges.
        send_messages: Builds ``(bundle, id, *values)`` messages from the page values, which have a
            ``changed`` flag, and the cross-block links, which include their target's block
            (``dst_group``) and hash bucket (``bundle``). If omitted, each block is updated once,
            and an extra ``open`` column indicates whether it has cross-block links.
    """
    spark = links.sparkSession
    limit = get_setting(links.sparkSession, HOT_KEY_ROWS)
    stored_links = store(links)
    seeds = store(initial_messages)
    endpoints = stored_links.rows.select(F.explode(F.array("src", "dst")))
    pages = seeds.rows.select("id").union(endpoints).distinct()
    blocks = connected_blocks(stored_links, pages, limit)
    num_partitions = choose_num_partitions(spark, stored_links.count + seeds.count)
    num_buckets = max(
        4 * num_partitions, math.ceil((stored_links.count + seeds.count) / limit)
    )
    bucket_id = F.pmod(F.xxhash64("group"), F.lit(num_buckets))
    with override_shuffle_partitions(spark, num_partitions):
        blocks = checkpoint(blocks.withColumn("bundle", bucket_id)).rows
    bucketed_links = join_link_endpoints(
        stored_links.rows, blocks, at_most=stored_links.count
    ).selectExpr(
        "src",
        "dst",
        "dst_group",
        "dst_bundle AS bundle",
        "src_group != dst_group AS crossing",
    )
    bucketed_links = store(bucketed_links, crossing=F.count_if("crossing"))
    stored_links.release()

    messages = (
        blocks.drop("group")
        .join(seeds.rows, "id")
        .select("bundle", *initial_messages.columns)
    )
    rows = messages.withColumn("changed", F.lit(True))
    schema, state = rows.schema.toNullable(), None
    block_udf = _make_block_udf(update_block, to_arrow_schema(schema))
    with (
        fanout(
            bucketed_links.rows.where("crossing"),
            num_partitions,
            bucketed_links.measures["crossing"],
        ) as cross_links,
        cached(
            bucketed_links.rows.where("NOT crossing"), num_partitions, "bundle"
        ) as local_links,
    ):
        while True:
            cogrouped = rows.groupBy("bundle").cogroup(local_links.groupBy("bundle"))
            updated = cogrouped.applyInArrow(block_udf, schema)
            prev_state, state = state, checkpoint(
                updated, changes=F.count_if("changed")
            )
            if prev_state:
                prev_state.release()
            if not (
                send_messages
                and state.measures["changes"]
                and bucketed_links.measures["crossing"]
            ):
                break
            messages = send_messages(state.rows.drop("bundle"), cross_links).withColumn(
                "changed", F.lit(True)
            )
            rows = state.rows.withColumn("changed", F.lit(False)).union(messages)
    seeds.release()
    values = state.rows.select(*initial_messages.columns)
    if send_messages:
        bucketed_links.release()
        return values
    boundary_ids = bucketed_links.rows.where("crossing").select(
        F.explode(F.array("src", "dst")).alias("id")
    )
    open_blocks = blocks.join(boundary_ids.distinct(), "id").select(
        "group", F.lit(True).alias("open")
    )
    flags = skew_join(
        blocks, open_blocks.distinct(), "group", "left", state.count
    ).select("id", "open")
    return values.join(flags, "id").fillna(False, ["open"])
