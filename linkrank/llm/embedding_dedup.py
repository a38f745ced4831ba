"""Near-duplicate embedding detection using multi-pass sorting on random-projection LSH keys.

In each pass, a vector's sort key is the concatenated sign bits of random projections, so similar
vectors tend to be adjacent. The sorted vectors are split into windows, and each window is compared
with itself and the next. A run of keys sharing a prefix can span more windows, for example when a
vector has many near-duplicates. Such runs are split into tiles and compared across many tasks.

Candidate pairs are never shuffled. Each pair is counted in the first pass that compares it, and
tasks emit only link counts and partial connected components, which are merged across passes.

A dense cluster (the ``crowd`` column) is a group too large for two windows whose vectors lie within
half the threshold angle of a centre. By the triangle inequality all its members are linked, so
those links are counted without comparison and only pairs with non-members are tiled. Centres are
estimated from a sample; clusters missed by the sample fall back to tiled comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_list_array
from linkrank.llm.components import union_sets, with_components
from linkrank.llm.text import limit_arrow_batch_size
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import RunningAggregate, skew_join, with_running_aggregates

_KEY_BITS = 56
_WINDOWS_PER_STRETCH = 8
_CROWD_SAMPLE = 2000
_SAMPLED_PER_CROWD = 4


def plan_passes(
    count: int, threshold: float, window: int, recall: float
) -> tuple[int, int]:
    """Return the key prefix length in bits and the number of passes needed to reach ``recall``.

    The prefix length is chosen so that a run is about one window long. Vectors that share a prefix
    are always compared, which bounds the probability of missing a pair.
    """
    prefix_bits = max(count // window, 1).bit_length() - 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    num_passes = (
        1
        if collision_prob >= 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )
    return prefix_bits, num_passes


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow in the norm.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dense_cluster_centres(
    vectors: MaterializedTable, min_cosine: float, window: int
) -> list[np.ndarray]:
    sample_df = vectors.rows.filter(
        F.pmod(F.xxhash64("digest"), max(vectors.count, 1)) < _CROWD_SAMPLE
    )
    sample = sample_df.select("embedding").toArrow()
    min_size = max(_SAMPLED_PER_CROWD, 2 * window * len(sample) / max(vectors.count, 1))
    centres = []
    for _, unit_vecs in _unit_vectors(sample["embedding"].combine_chunks()):
        adjacency = unit_vecs @ unit_vecs.T >= min_cosine
        unassigned = np.ones(len(unit_vecs), bool)
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if np.count_nonzero(members := adjacency[row] & unassigned) >= min_size:
                centres.append(unit_vecs[members].sum(axis=0))
                unassigned &= ~members
    return [centre / np.linalg.norm(centre) for centre in centres]


def _dense_cluster_id(
    vectors: MaterializedTable, threshold: float, window: int
) -> Column:
    """Return the id of the first dense cluster containing each vector, or null if none does."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    centres = _dense_cluster_centres(vectors, min_cosine, window)

    def assign_clusters(vectors):
        cluster_ids = np.full(len(vectors), -1, np.int32)
        for indices, unit_vecs in _unit_vectors(vectors):
            for cluster_id, centre in reversed(list(enumerate(centres))):
                if len(centre) == unit_vecs.shape[1]:
                    cluster_ids[indices[unit_vecs @ centre >= min_cosine]] = cluster_id
        return pa.array(cluster_ids, mask=cluster_ids < 0)

    return F.arrow_udf(assign_clusters, "int")("embedding")


def _sort_keys(num_passes: int, seed: int) -> Column:
    def compute_keys(vectors):
        keys = np.empty((len(vectors), num_passes), np.int64)
        for indices, unit_vecs in _unit_vectors(vectors):
            for pass_idx in range(num_passes):
                rng = np.random.default_rng([seed, pass_idx])
                signs = (
                    unit_vecs @ rng.standard_normal((unit_vecs.shape[1], _KEY_BITS)) > 0
                )
                keys[indices, pass_idx] = signs @ (1 << np.arange(_KEY_BITS))
        return to_list_array(keys.ravel(), np.full(len(keys), num_passes))

    return F.arrow_udf(compute_keys, "array<long>")("embedding")


def _window_group_id(window: Column) -> Column:
    return F.floor(window / _WINDOWS_PER_STRETCH).cast("int")


def _assign_windows(
    keyed: MaterializedTable, prefix_bits: int, window: int
) -> DataFrame:
    """Return ``(node, places)`` with each vector's window, run and candidate groups per pass."""
    run_id = F.shiftright("key", _KEY_BITS - prefix_bits).cast("int")
    keys_df = keyed.rows.select(
        "node", "crowd", F.posexplode("keys").alias("sweep", "key")
    )
    sort_cols = ["sweep", "run", "crowd", "key", "node"]
    ranked_df = with_running_aggregates(
        keys_df.withColumn("run", run_id),
        [],
        sort_cols,
        position=RunningAggregate.count(),
    )
    window_id = F.floor(F.col("position") % max(keyed.count, 1) / window).cast("int")
    assignments = store(
        ranked_df.select("node", "sweep", "run", "crowd", window_id.alias("window"))
    )

    joined_df = assignments.rows
    window_id = F.col("window")
    for name, group_cols in {
        "run": ["sweep", "run"],
        "crowd": ["sweep", "run", "crowd"],
    }.items():
        low = F.min(window_id).alias(f"{name}_low")
        high = F.max(window_id).alias(f"{name}_high")
        spans_df = (
            assignments.rows.groupBy(*group_cols)
            .agg(low, high)
            .filter(f"{name}_high - {name}_low > 1")
        )
        joined_df = skew_join(
            joined_df, store(spans_df).rows, group_cols, "left", keyed.count
        )
    low = _window_group_id(F.least("run_low", F.greatest(window_id - 1, F.lit(0))))
    high = _window_group_id(F.greatest("run_high", window_id + 1))
    groups_around_cluster = F.array_union(
        F.sequence(low, _window_group_id(F.col("crowd_low"))),
        F.sequence(_window_group_id(F.col("crowd_high")), high),
    )
    candidate_groups = F.coalesce(groups_around_cluster, F.sequence(low, high)).alias(
        "reach"
    )
    assignment = F.struct("sweep", "window", "run", candidate_groups)
    return joined_df.groupBy("node").agg(
        F.sort_array(F.collect_list(assignment)).alias("places")
    )


def _tiles(vectors: DataFrame, places: DataFrame) -> DataFrame:
    """Replicate each vector to the tiles that pair its window group with a candidate group."""

    def slice_through_pass(field: str) -> Column:
        return F.slice(F.col(f"places.{field}"), 1, F.col("place.sweep") + 1).alias(
            f"{field}s"
        )

    group_id = _window_group_id(F.col("place.window"))
    assigned_df = vectors.join(places, "node").withColumn("place", F.explode("places"))
    return assigned_df.withColumn("other", F.explode("place.reach")).select(
        "place.sweep",
        F.least(group_id, "other").alias("left"),
        F.greatest(group_id, "other").alias("right"),
        *vectors.columns,
        slice_through_pass("window"),
        slice_through_pass("run"),
    )


def _similar_pairs(
    unit_vecs: np.ndarray,
    places: tuple[np.ndarray, ...],
    cross_group: bool,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of similar vectors whose windows are equal, adjacent or share a run."""
    windows, runs, cluster_ids = places
    bounds = [0, *(np.flatnonzero(np.diff(windows)) + 1), len(windows)]
    for index, (left_start, left_end) in enumerate(pairwise(bounds)):
        for right_start, right_end in pairwise(bounds[index:]):
            if (
                windows[right_start] - windows[left_start] > 1
                and runs[right_start] != runs[left_end - 1]
            ):
                break
            group_ids = windows[[left_start, right_start]] // _WINDOWS_PER_STRETCH
            if cross_group == (group_ids[0] != group_ids[1]):
                cross_cluster = (
                    cluster_ids[left_start:left_end, None]
                    != cluster_ids[right_start:right_end]
                )
                is_similar = (
                    unit_vecs[left_start:left_end] @ unit_vecs[right_start:right_end].T
                    >= threshold
                    if cross_cluster.any()
                    else False
                )
                matches = np.flatnonzero(cross_cluster & is_similar)
                left = left_start + matches // (right_end - right_start)
                right = right_start + matches % (right_end - right_start)
                yield left[left < right], right[left < right]


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    windows, runs = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1).T
        for name in ("windows", "runs")
    )
    order = np.lexsort((tile["node"].to_numpy(), runs[-1], windows[-1]))
    tile, windows, runs = tile.take(order), windows[:, order], runs[:, order]
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    cluster_ids = pc.coalesce(
        tile["crowd"], pa.array(-1 - np.arange(len(tile)))
    ).to_numpy()
    cross_group = tile["left"][0].as_py() != tile["right"][0].as_py()
    parents = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    current_pass = len(windows) - 1
    for indices, unit_vecs in _unit_vectors(tile["embedding"].combine_chunks()):
        places = windows[-1, indices], runs[-1, indices], cluster_ids[indices]
        for pairs in _similar_pairs(unit_vecs, places, cross_group, threshold):
            left, right = indices[pairs[0]], indices[pairs[1]]
            for pass_idx, (window, run) in enumerate(zip(windows, runs, strict=True)):
                is_candidate = (np.abs(window[left] - window[right]) <= 1) | (
                    run[left] == run[right]
                )
                is_new = is_candidate == (pass_idx == current_pass)
                left, right = left[is_new], right[is_new]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_sets(parents, left, right)
    result = pa.table({"node": nodes, "label": nodes[parents], "links": link_counts})
    return result.filter(link_counts > 0)


def _deduplicate_vectors(
    embeddings: DataFrame,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return all rows with a vector ``digest`` (null if invalid) and the distinct valid vectors."""
    vector = F.col("embedding")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_valid = F.coalesce(
        has_no_nulls & (max_abs > 0) & (max_abs < math.inf), F.lit(False)
    )
    digest = F.when(
        is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )
    # Input ids may repeat, so generate row ids. Materialising keeps them stable across retries.
    row_id = F.monotonically_increasing_id().alias("row")
    rows = store(
        embeddings.select("vec_id", "embedding", digest.alias("digest"), row_id)
    )
    vectors = store(
        rows.rows.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
    )
    return rows, vectors


def _link_dense_clusters(keyed: MaterializedTable) -> DataFrame:
    members_df = keyed.rows.select("node", "copies", "crowd").dropna()
    totals_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("label"), F.sum("copies").alias("all")
    )
    joined_df = skew_join(
        members_df, store(totals_df).rows, "crowd", at_most=keyed.count
    )
    return joined_df.select(
        "node", "label", (F.col("all") - F.col("copies")).alias("links")
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    window: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``. A
    pair exactly at the threshold is found with probability at least ``recall``. More similar pairs
    are more likely to be found, and identical vectors always are. ``n_links`` is the uncapped
    number of other rows linked directly. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Repeated rows count as duplicates of each other. Rows
    with a null id are linked as usual but never kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError("need 0 < threshold <= 1, 0 < recall < 1 and window >= 1")
    limit_arrow_batch_size(embeddings.sparkSession)
    rows, vectors = _deduplicate_vectors(embeddings)
    prefix_bits, num_passes = plan_passes(vectors.count, threshold, window, recall)
    new_cols = {
        "crowd": _dense_cluster_id(vectors, threshold, window),
        "keys": _sort_keys(num_passes, seed),
    }
    keyed = store(vectors.rows.withColumns(new_cols))
    vectors.release()
    tiles_df = _tiles(
        keyed.rows.drop("digest", "keys"), _assign_windows(keyed, prefix_bits, window)
    )
    tile_links_df = tiles_df.groupBy("sweep", "left", "right").applyInArrow(
        lambda tile: _link_tile(tile, threshold), "node long, label long, links long"
    )
    links = store(tile_links_df.union(_link_dense_clusters(keyed)))
    degrees_df = links.rows.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = keyed.rows.select("digest", "node", "copies").join(
        degrees_df, "node", "left"
    )
    members = store(
        skew_join(
            rows.rows.drop("embedding"), nodes_df, "digest", "left", rows.count
        ).select(
            "vec_id",
            F.coalesce("node", "row").alias("node"),
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                "n_links"
            ),
        )
    )
    components_df = with_components(members, links.rows, component_id="vec_id")
    for intermediate in (rows, keyed, links, members):
        intermediate.release()
    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return components_df.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )
