"""K-core decomposition by tightening upper bounds (Montresor, De Pellegrini and Miorandi).

A page's bound is the largest k for which it has k neighbours whose bound is at least k. Pages are
hashed into buckets of bounded size (the ``bundle`` column), and each page keeps a histogram of its
neighbours' bounds. Each step processes only the links of pages whose bound just decreased, and
shuffles only those updates.

Pages are addressed by a global position (the ``place`` column), ``bundle * span + index``. Bucket
state and update messages (flagged by the ``news`` column) are serialized as packed arrays.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.blocks import connected_blocks
from linkrank.operators.graph import both_directions
from linkrank.plans.lineage import MaterializedTable, checkpoint, store
from linkrank.plans.settings import (
    HOT_KEY_ROWS,
    disable_adaptive_execution,
    choose_num_partitions,
    get_setting,
    override_shuffle_partitions,
)
from linkrank.plans.skew import join_link_endpoints

_PACKED = "bundle int, news boolean, data binary"
# Finding connected blocks costs about as much as this many steps.
_STEPS_WORTH_REGROUPING = 250
_NO_LINKS = np.zeros((3, 0), np.int64)


def _pack(*arrays: np.ndarray) -> bytes:
    buffer = np.concatenate([[len(arrays), *map(len, arrays)], *arrays], dtype=np.int64)
    return buffer.nbytes.to_bytes(8) + pa.compress(buffer, "zstd", asbytes=True)


def _unpack(data: bytes) -> list[np.ndarray]:
    buffer = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.int64
    )
    return np.split(buffer[buffer[0] + 1 :], np.cumsum(buffer[1 : buffer[0]]))


def _to_packed_table(rows: list[tuple[int, bool, bytes]]) -> pa.Table:
    schema = pa.schema({"bundle": pa.int32(), "news": pa.bool_(), "data": pa.binary()})
    return pa.table(list(zip(*rows, strict=True)), schema)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _pack_links(arcs):
    src = arcs["src"].to_numpy()
    sources, lengths = np.unique(src, return_counts=True)
    data = _pack(sources, lengths, arcs["dst"].to_numpy()[np.argsort(src)])
    return _to_packed_table([(arcs["bundle"][0].as_py(), False, data)])


@dataclass(frozen=True)
class _BucketLayout:
    """Layout of ``bundles`` buckets with ``span`` positions each; all bounds are below ``ceiling``.

    The links of a page with more than ``hub`` neighbours are stored in those neighbours' buckets.
    """

    bundles: int
    span: int
    ceiling: int
    hub: int

    def start(self, pages):
        """Build a bucket's initial state, before any messages are sent or received."""
        pages = pages.sort_by("index")
        degrees = pages["neighbours"].to_numpy()
        bounds = pages["bound"].to_numpy()
        sent_bounds = np.full(len(bounds), self.ceiling)
        histograms = np.zeros(bounds.sum(), np.int64)
        data = _pack(degrees, bounds, bounds, sent_bounds, histograms)
        return _to_packed_table([(pages["bundle"][0].as_py(), False, data)])

    def step(self, rows, links):
        """Apply a bucket's messages, converge locally, and emit its state and outgoing messages."""
        bucket_id = rows["bundle"][0].as_py()
        packed = list(
            zip(rows["news"].to_pylist(), rows["data"].to_pylist(), strict=True)
        )
        state = _unpack(next(data for is_message, data in packed if not is_message))
        degrees, histogram_sizes, bounds, sent_bounds, histograms = map(np.copy, state)
        sources, lengths, targets = (
            _unpack(links["data"][0].as_py()) if links else _NO_LINKS
        )
        histogram_offsets = np.cumsum(histogram_sizes) - histogram_sizes
        link_offsets = np.append(0, np.cumsum(lengths))
        base = bucket_id * self.span

        def expand_to_neighbours(positions, old, new):
            starts = link_offsets[np.searchsorted(sources, positions)]
            sizes = link_offsets[np.searchsorted(sources, positions, "right")] - starts
            return (
                targets[_concat_ranges(starts, sizes)],
                np.repeat(old, sizes),
                np.repeat(new, sizes),
            )

        def update_histograms(pages, values, counts):
            below_bound = values < bounds[pages]
            np.add.at(
                histograms,
                histogram_offsets[pages[below_bound]] + values[below_bound],
                counts[below_bound],
            )
            return pages[below_bound]

        def propagate_locally(*updates):
            neighbours, old, new = expand_to_neighbours(*updates)
            is_local = (neighbours >= base) & (neighbours < base + self.span)
            pages = neighbours[is_local] - base
            ones = np.ones(is_local.sum(), np.int64)
            update_histograms(pages, old[is_local], -ones)
            return update_histograms(pages, new[is_local], ones)

        unsent = np.flatnonzero(bounds < sent_bounds)
        affected = [
            propagate_locally(base + unsent, sent_bounds[unsent], bounds[unsent])
        ]
        for key_deltas, counts, *hub_updates in (
            _unpack(data) for is_message, data in packed if is_message
        ):
            positions, values = np.divmod(np.cumsum(key_deltas), self.ceiling)
            affected.append(update_histograms(positions - base, values, counts))
            if len(hub_updates[0]):
                affected.append(propagate_locally(*hub_updates))
        pages = np.flatnonzero(np.bincount(np.concatenate(affected)))
        while len(pages):
            old = bounds[pages]
            new = _h_index_bounds(
                degrees[pages],
                old,
                histograms[_concat_ranges(histogram_offsets[pages], old)],
            )
            bounds[pages], decreased = new, new < old
            pages = np.unique(
                propagate_locally(
                    base + pages[decreased], old[decreased], new[decreased]
                )
            )

        changed = np.flatnonzero(bounds < sent_bounds)
        updates = base + changed, sent_bounds[changed], bounds[changed]
        hub_updates = [column[degrees[changed] > self.hub] for column in updates]
        state_row = (
            bucket_id,
            False,
            _pack(degrees, histogram_sizes, bounds, bounds, histograms),
        )
        return _to_packed_table(
            [
                state_row,
                *self._news(bucket_id, *expand_to_neighbours(*updates), hub_updates),
            ]
        )

    def _news(self, sender, neighbours, old, new, hub_updates):
        """Yield messages for the other buckets with their histogram changes and new hub bounds."""
        keys = neighbours * self.ceiling
        added_keys, increments = np.unique(keys + new, return_counts=True)
        removed_keys, decrements = np.unique(
            (keys + old)[old < self.ceiling], return_counts=True
        )
        for bucket_id in range(self.bundles):
            key_range = np.array([bucket_id, bucket_id + 1]) * self.span * self.ceiling
            added, removed = (
                slice(*np.searchsorted(sorted_keys, key_range))
                for sorted_keys in (added_keys, removed_keys)
            )
            key_deltas = np.diff(
                np.concatenate([added_keys[added], removed_keys[removed]]), prepend=0
            )
            if bucket_id != sender and (len(key_deltas) or len(hub_updates[0])):
                yield bucket_id, True, _pack(
                    key_deltas,
                    np.concatenate([increments[added], -decrements[removed]]),
                    *hub_updates,
                )

    def bounds(self, batches):
        """Unpack bucket states into ``(place, bound)`` record batches."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            bounds = _unpack(row["data"])[2]
            positions = row["bundle"] * self.span + np.arange(len(bounds))
            yield pa.record_batch({"place": positions, "bound": bounds})


def _h_index_bounds(
    degrees: np.ndarray, bounds: np.ndarray, histograms: np.ndarray
) -> np.ndarray:
    """Compute each page's new bound from its histogram of neighbour bounds below the current one."""
    starts = np.cumsum(bounds) - bounds
    # A bound of k holds if k plus the number of neighbours with bounds below k is at most the degree.
    required = np.cumsum(histograms + 1)
    allowed = np.repeat(degrees + required[starts] - histograms[starts] - 1, bounds)
    return np.add.reduceat(required <= allowed, starts, dtype=np.int64)


def _refine_bounds(
    pairs: MaterializedTable, pages: DataFrame, steps: float
) -> tuple[MaterializedTable, bool]:
    """Tighten each ``bound``, bucketing by ``group``. Return the pages and whether they converged."""
    spark = pages.sparkSession
    hub_threshold = get_setting(pages.sparkSession, HOT_KEY_ROWS)
    num_buckets = (
        1
        if 2 * pairs.count <= hub_threshold
        else choose_num_partitions(spark, 2 * pairs.count)
    )

    def partition_by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(num_buckets, "bundle")

    bucketed = pages.withColumn(
        "bundle", F.pmod(F.xxhash64("group"), F.lit(num_buckets)).cast("int")
    )
    index = F.row_number().over(Window.partitionBy("bundle").orderBy("id")) - 1
    layout_aggs = {"span": F.max("index") + 1, "ceiling": F.max("bound") + 1}
    indexed = store(
        partition_by_bucket(bucketed.drop("group")).withColumn("index", index),
        **layout_aggs,
    )
    layout = _BucketLayout(num_buckets, hub=hub_threshold, **indexed.measures)
    position = F.col("bundle").cast("long") * layout.span + F.col("index")
    # Flag hubs by inverting the bits of their position.
    encoded_position = F.when(
        F.col("neighbours") > hub_threshold, F.bitwise_not(position)
    ).otherwise(position)
    positions = indexed.rows.select("id", encoded_position.alias("place")).hint(
        "shuffle_hash"
    )
    endpoints = join_link_endpoints(pairs.rows, positions, at_most=indexed.count)
    src, dst = (
        F.greatest(endpoint, F.bitwise_not(endpoint)) for endpoint in ("src", "dst")
    )
    owner_bucket = (F.when(F.col("src") < 0, dst).otherwise(src) / layout.span).cast(
        "int"
    )
    arcs = both_directions(
        endpoints.select("src_place", "dst_place").toDF("src", "dst")
    )
    arcs = arcs.select(owner_bucket, src, dst).toDF("bundle", "src", "dst")
    packed_links = store(
        partition_by_bucket(arcs).groupBy("bundle").applyInArrow(_pack_links, _PACKED)
    )

    grouped_pages = partition_by_bucket(indexed.rows).groupBy("bundle")
    state = checkpoint(
        grouped_pages.applyInArrow(lambda rows: layout.start(rows), _PACKED)
    )
    with disable_adaptive_execution(spark):
        links = partition_by_bucket(packed_links.rows).persist()
    try:
        converged = False
        while steps and not converged:
            cogrouped = (
                partition_by_bucket(state.rows)
                .groupBy("bundle")
                .cogroup(links.groupBy("bundle"))
            )
            updated = cogrouped.applyInArrow(
                lambda rows, bucket_links: layout.step(rows, bucket_links), _PACKED
            )
            prev_state, state = state, checkpoint(updated, news=F.count_if("news"))
            prev_state.release()
            steps, converged = steps - 1, not state.measures["news"]
    finally:
        links.unpersist()
    bounds = state.rows.filter("NOT news").mapInArrow(
        layout.bounds, "place long, bound long"
    )
    page_lookup = indexed.rows.select("id", "neighbours", position.alias("place"))
    refined = store(
        page_lookup.join(bounds.hint("shuffle_hash"), "place").drop("place")
    )
    for table in (indexed, packed_links, state):
        table.release()
    return refined, converged


def compute_core_numbers(pairs: MaterializedTable, degrees: DataFrame) -> DataFrame:
    """Return core numbers as ``(id, bound)``, given neighbour pairs and ``neighbours`` counts.

    Pages are first bucketed by a hash of their id. Slow convergence means updates are propagating
    along long paths, so pages are then rebucketed by connected block, which lets an update cross a
    whole block in one step.
    """
    spark = degrees.sparkSession
    max_bound = F.lit(math.isqrt(2 * pairs.count))
    pages = degrees.withColumns(
        {"bound": F.least("neighbours", max_bound), "group": F.col("id")}
    )
    if not pairs.count:
        return pages.select("id", "bound").limit(0)
    # Pickle this module by value so executors do not need the library installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    with override_shuffle_partitions(
        spark, choose_num_partitions(spark, 2 * pairs.count)
    ):
        refined, converged = _refine_bounds(pairs, pages, _STEPS_WORTH_REGROUPING)
        if not converged:
            first_pass = refined
            blocks = connected_blocks(
                pairs, first_pass.rows, get_setting(spark, HOT_KEY_ROWS)
            )
            refined, _ = _refine_bounds(pairs, blocks, math.inf)
            first_pass.release()
    return refined.rows.select("id", "bound")
