"""Array-packed graph for iterative algorithms that send a value along every link.

Pages are addressed by their index within a partition, so a link takes 8 bytes of task memory and
needs no hash table. A packed partition can thus be several times larger than a row-based one, and
fewer partitions mean more shares are pre-aggregated before the shuffle. Links from a hot source are
partitioned by target instead, and the source's share is sent to those partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from linkrank.plans.arrays import (
    PartitionArrays,
    Row,
    arrays_to_rows,
    map_and_shuffle_arrays,
    map_partition_arrays,
    filter_arrays_by_name,
    shuffle_compressed,
)
from linkrank.plans.lineage import MaterializedTable, checkpoint
from linkrank.plans.locality import HOME, housed_by_site
from linkrank.plans.settings import (
    HOT_KEY_ROWS,
    MAX_PARTITIONS,
    choose_num_partitions,
    get_setting,
    override_shuffle_partitions,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A link stored as a row takes at least four times the memory of a packed one.
_PACKED_ITEMS_PER_ROW = 4


def is_packable(pages: DataFrame) -> bool:
    """Return whether the id type has the same comparison semantics in Arrow and Spark."""
    id_type = pages.schema["id"].dataType
    return isinstance(id_type, IntegralType) or id_type == StringType()


def choose_num_packed_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the fewest partitions that fit the packed graph without reducing parallelism."""
    parallelism = min(
        choose_num_partitions(spark, num_rows), spark.sparkContext.defaultParallelism
    )
    return max(
        parallelism, choose_num_partitions(spark, num_rows // _PACKED_ITEMS_PER_ROW)
    )


def _find_indices(ids: pa.ChunkedArray, *arrays: pa.ChunkedArray) -> pa.ChunkedArray:
    """Return the first index of each id in the concatenated arrays, or null if it is absent."""
    return pc.index_in(
        ids, pa.concat_arrays([array.combine_chunks() for array in arrays])
    )


def _emit_link_arrays(
    own: PartitionArrays, link_type: str, links: pa.Table
) -> Iterator[Row]:
    """Emit the ``src``, ``dst`` and weight arrays of one link type to the current partition."""
    for name, values in zip(links.column_names, links.columns, strict=True):
        if name not in ("src", "dst"):
            values = values.cast(pa.float64(), safe=False).fill_null(0.0)
        yield from own.keep(f"_{link_type}_{name}", values)


def _make_share_aggregator(
    own: PartitionArrays, link_type: str, min_length: int
) -> Callable[[np.ndarray, str | None], np.ndarray]:
    """Return a function that sums weighted shares by target for one link type."""
    src, dst = (
        own[f"_{link_type}_{endpoint}"].astype(np.intp) for endpoint in ("src", "dst")
    )

    def sum_by_target(shares: np.ndarray, weight_col: str | None) -> np.ndarray:
        contributions = shares[src]
        if (weight_key := f"_{link_type}_{weight_col or '_repeats'}") in own:
            contributions *= own[weight_key]
        return np.bincount(dst, contributions, min_length)

    return sum_by_target


def _to_adjacency_lists(links: DataFrame) -> DataFrame:
    """Group each batch of links into one row per source, so fewer rows are joined and shuffled."""
    value_cols = links.columns[1:]

    def group_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by("src", use_threads=False)
            adjacency = groups.aggregate([(name, "list") for name in value_cols])
            yield from adjacency.rename_columns(["src", *value_cols]).to_batches()

    nullable_arrays = [F.array(name, F.lit(None)).alias(name) for name in value_cols]
    return links.mapInArrow(
        group_by_source, links.select("src", *nullable_arrays).schema
    )


def _pack_partition(own: PartitionArrays) -> Iterator[Row]:
    """Pack a partition's pages, local links (``near``) and cross-partition links (``far``)."""
    pages = own.table("_pages").sort_by("id")
    for name in pages.column_names:
        yield from own.keep(name, pages[name])
    if "_lists" not in own:
        return
    adjacency = own.table("_lists")
    src_indices = _find_indices(adjacency["src"], pages["id"]).to_numpy()
    columns = {
        "src": np.repeat(src_indices, pc.list_value_length(adjacency["dst"]).to_numpy())
    }
    for name in adjacency.drop_columns("src").column_names:
        columns[name] = pc.list_flatten(adjacency[name])
    links = pa.table(columns | {"dst": _find_indices(columns["dst"], pages["id"])})
    is_remote = links["dst"].is_null()
    yield from _emit_link_arrays(own, "near", links.filter(pc.invert(is_remote)))
    remote_ids = columns["dst"].filter(is_remote).combine_chunks().dictionary_encode()
    remote_links = (
        links.drop_columns("dst")
        .filter(is_remote)
        .append_column("dst", remote_ids.indices)
    )
    yield from _emit_link_arrays(own, "far", remote_links)
    yield from own.keep("_exits", remote_ids.dictionary)


def _build_routing_table(own: PartitionArrays) -> Iterator[Row]:
    """Record which shares and partial sums this partition sends to each other partition."""
    if "_routes" not in own:
        return
    routes = own.table("_routes").sort_by(
        [("receiver", "ascending"), ("id", "ascending")]
    )
    receivers, offsets = np.unique(routes["receiver"].to_numpy(), return_index=True)
    id_arrays = [own.column(name) for name in ("id", "_exits") if name in own]
    yield from own.keep("_picks", _find_indices(routes["id"], *id_arrays))
    yield from own.keep("_receivers", receivers)
    yield from own.keep("_starts", offsets)
    yield from own.keep("_addresses", routes["id"])


def _emit_message_blocks(
    own: PartitionArrays, name: str, values: np.ndarray | pa.ChunkedArray
) -> Iterator[Row]:
    offsets = [*own["_starts"].tolist(), len(values)]
    for i, partition_id in enumerate(own["_receivers"].tolist()):
        yield from own.send(partition_id, name, values[offsets[i] : offsets[i + 1]])


def _send_target_ids(own: PartitionArrays) -> Iterator[Row]:
    return _emit_message_blocks(own, "_addresses", own.column("_addresses"))


def _build_receive_index(own: PartitionArrays) -> Iterator[Row]:
    """Map incoming values to local page indices, and pack the links from hot sources."""
    ids, *incoming_ids = [
        own.column(name) for name in ("id", "_addresses") if name in own
    ]
    if incoming_ids:
        # A hot source's share matches no local page, so it goes to an extra bin after the last one.
        yield from own.keep(
            "_entries", _find_indices(*incoming_ids, ids).fill_null(len(ids))
        )
    if "_hot" in own:
        links = own.table("_hot")
        columns = dict(zip(links.column_names, links.columns, strict=True))
        src = _find_indices(links["src"], ids, *incoming_ids)
        dst = _find_indices(links["dst"], ids)
        yield from _emit_link_arrays(
            own, "hot", pa.table(columns | {"src": src, "dst": dst})
        )


def sender(
    own: PartitionArrays,
) -> Callable[[str, np.ndarray, str | None], Iterator[Row]]:
    """Return a function that builds message blocks from a name, page shares and a weight column."""
    send_indices = own["_picks"].astype(np.intp)
    sum_remote = _make_share_aggregator(own, "far", 0)

    def send(name: str, shares: np.ndarray, weight_col: str | None) -> Iterator[Row]:
        return _emit_message_blocks(
            own,
            f"_sent_{name}",
            np.concatenate([shares, sum_remote(shares, weight_col)])[send_indices],
        )

    return send


def receiver(
    own: PartitionArrays, pages: int
) -> Callable[[str, np.ndarray, str | None], np.ndarray]:
    """Return a function that sums incoming shares per page, given the arguments used to send."""
    receive_indices = own["_entries"].astype(np.intp)
    sum_local = _make_share_aggregator(own, "near", pages)
    sum_hot = _make_share_aggregator(own, "hot", pages)

    def receive(name: str, shares: np.ndarray, weight_col: str | None) -> np.ndarray:
        received = own[f"_sent_{name}"]
        remote_totals = np.bincount(receive_indices, received, pages)[:pages]
        return (
            sum_local(shares, weight_col)
            + remote_totals
            + sum_hot(np.concatenate([shares, received]), weight_col)
        )

    return receive


@dataclass(frozen=True)
class PackedGraph:
    """Packed arrays for all partitions: ``id``, page columns, links and routing tables."""

    homes: int
    arrays: DataFrame

    def exchange(
        self,
        state: DataFrame,
        columns: Sequence[str],
        send: Callable[[PartitionArrays], Iterable[Row]],
        receive: Callable[[PartitionArrays], Iterable[Row]],
    ) -> DataFrame:
        """Shuffle message blocks from each :func:`sender` to the destination's :func:`receiver`.

        Both callbacks also get ``state`` and the given page ``columns``, which are not shuffled.
        """
        send_arrays = filter_arrays_by_name(
            self.arrays, [*columns, "_picks", "_receivers", "_starts"], "_far_"
        )
        receive_arrays = filter_arrays_by_name(
            self.arrays, [*columns, "_entries"], "_near_", "_hot_"
        )
        messages = map_and_shuffle_arrays(send, state.union(send_arrays), self.homes)
        return map_partition_arrays(
            receive, state.union(receive_arrays).union(messages)
        )


@contextmanager
def packed_graph(
    links: DataFrame, pages: MaterializedTable, columns: Sequence[Column], homes: int
) -> Iterator[PackedGraph]:
    """Pack links (``src``, ``dst`` and any weights) and page ``columns`` into ``homes`` partitions.

    ``pages`` must have a ``SITE`` column and the out-degree in ``_links``, with its sum and maximum
    recorded as the ``links`` and ``most_links`` measures.
    """
    spark = links.sparkSession
    id_type = pages.rows.schema["id"].dataType
    weight_cols = links.drop("src", "dst").columns
    links = links.select(
        *[F.col(endpoint).cast(id_type).alias(endpoint) for endpoint in ("src", "dst")],
        *weight_cols,
    )
    # Hot sources are broadcast, so this threshold caps them at a million for any input.
    threshold = max(
        get_setting(spark, HOT_KEY_ROWS),
        pages.measures["links"] / (10 * MAX_PARTITIONS),
    )
    with ExitStack() as stack:
        stack.enter_context(override_shuffle_partitions(spark, homes))
        assigned_pages = stack.enter_context(housed_by_site(pages.rows, homes))
        partition_lookup = assigned_pages.select("id", HOME)
        # Reuse the pages' partitioning for the lookup, unless a task would hold too many rows.
        if pages.rows.rdd.getNumPartitions() < homes:
            partition_lookup = partition_lookup.repartition(homes, "id")
        partition_lookup = partition_lookup.hint("shuffle_hash")

        def materialize(df: DataFrame) -> DataFrame:
            checkpointed = checkpoint(df)
            stack.callback(checkpointed.release)
            return checkpointed.rows

        hot_links = None
        if pages.measures["most_links"] >= threshold:
            hot_sources = assigned_pages.filter(F.col("_links") >= threshold).select(
                "id", HOME
            )
            hot_sources = F.broadcast(hot_sources.toDF("src", "_src_home"))
            agg_exprs = [
                F.count("*").alias("_repeats"),
                *[F.sum(w).alias(w) for w in weight_cols],
            ]
            link_totals = (
                links.join(hot_sources, "src")
                .groupBy("_src_home", "src", "dst")
                .agg(*agg_exprs)
            )
            hot_links = materialize(
                link_totals.join(partition_lookup.toDF("dst", HOME), "dst")
            )
            links = links.join(hot_sources, "src", "left_anti")

        adjacency = shuffle_compressed(
            "_lists",
            _to_adjacency_lists(links).join(partition_lookup.toDF("src", HOME), "src"),
            homes,
        )
        page_arrays = shuffle_compressed(
            "_pages", assigned_pages.select(HOME, "id", *columns), homes
        )
        packed = materialize(
            map_partition_arrays(_pack_partition, adjacency.union(page_arrays))
        )

        remote_ids = arrays_to_rows(
            packed, partition_lookup.toDF("_exits", HOME).schema
        ).toDF("id", HOME)
        routes, index_inputs = remote_ids.join(
            partition_lookup.toDF("id", "receiver"), "id"
        ), filter_arrays_by_name(packed, ["id"])
        if hot_links is not None:
            remote_hot_links = hot_links.filter(F.col("_src_home") != F.col(HOME))
            routes = routes.union(
                remote_hot_links.select("src", "_src_home", HOME).distinct()
            )
            index_inputs = index_inputs.union(
                shuffle_compressed("_hot", hot_links.drop("_src_home"), homes)
            )
        id_arrays = filter_arrays_by_name(packed, ["id", "_exits"])
        routing_table = materialize(
            map_partition_arrays(
                _build_routing_table,
                id_arrays.union(shuffle_compressed("_routes", routes, homes)),
            )
        )
        receive_index = materialize(
            map_partition_arrays(
                _build_receive_index,
                index_inputs.union(
                    map_and_shuffle_arrays(_send_target_ids, routing_table, homes)
                ),
            )
        )
        yield PackedGraph(homes, packed.union(routing_table).union(receive_index))
