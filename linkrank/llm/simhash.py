"""Detect near-duplicate texts using SimHash and a self-join of binary tries.

The join traverses pairs of nodes in a trie of fingerprints. A pair is pruned as soon as the
Hamming distance between its prefixes exceeds the error budget.

A trie is built for each rotation of the fingerprint's ``max_distance + 1`` blocks. For any two
matching fingerprints, some rotation has no differing bits in its first block, at most one in its
first two, and so on. The budget can therefore grow with depth without missing a match. This prunes
pairs near the root and lets Spark distribute the subtrees below the first block across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm.arrays import lengths_to_offsets, segment_ids, ranges
from linkrank.llm.components import union_sets, with_components
from linkrank.llm.text import (
    map_text_batches,
    row_key,
    split_on_whitespace,
    string_bytes,
    unused_column_name,
)
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import skew_join

_SEED = 42
_BATCH_SIZE = 1 << 17
_MIN_BUCKETS = 64


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes of all texts and the shingle count per text."""
    words, word_counts = split_on_whitespace(pc.ascii_lower(texts))
    text_bytes, offsets = string_bytes(pc.binary_join_element_wise(words, "", " "))
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    first_word = ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = offsets[first_word]
    ends = offsets[first_word + np.repeat(widths, shingle_counts)] - 1
    hashes = np.empty(len(first_word), "<u8")
    for batch_start in range(0, len(first_word), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes[batch] = [
            xxh64_intdigest(text_bytes[start:end], _SEED) for start, end in spans
        ]
    return hashes, shingle_counts


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, shingle_counts = _shingle_hashes(texts, shingle_words)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = 256 * segment_ids(shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Text is ASCII-lowercased. Text with fewer than ``shingle_words`` words is treated as a single
    shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_batches(
        partial(_fingerprints, shingle_words=shingle_words), "long", text
    )


class _Trie(NamedTuple):
    """A path-compressed trie over sorted distinct keys, with the leaf nodes stored first.

    Node ``v`` covers keys ``first[v]`` to ``last[v]``, which share their top ``depth[v]`` bits.
    """

    first: np.ndarray
    last: np.ndarray
    depth: np.ndarray
    children: np.ndarray


def _build_trie(keys: np.ndarray) -> _Trie:
    num_keys = len(keys)
    first, last = np.tile(np.arange(2 * num_keys - 1, dtype=np.int32), (2, 1))
    depth = np.full(len(first), 64, np.uint8)
    children = np.zeros((2, len(first)), np.int32)
    powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
    low, high, child_slots = np.array([0]), np.array([num_keys - 1]), None
    while len(low):
        split_bit = np.searchsorted(powers, keys[low] ^ keys[high], "right") - 1
        split_index = np.searchsorted(keys, keys[high] & ~(powers[split_bit] - 1))
        nodes = num_keys + split_index - 1
        first[nodes], last[nodes], depth[nodes] = low, high, 63 - split_bit
        if child_slots is not None:
            children.flat[child_slots] = nodes
        children[:, nodes] = low, split_index
        low, high = np.concatenate([low, split_index]), np.concatenate(
            [split_index - 1, high]
        )
        child_slots = np.concatenate([nodes, nodes + len(first)])
        low, high, child_slots = (
            array[low < high] for array in (low, high, child_slots)
        )
    return _Trie(first, last, depth, children)


def _link_keys(keys: np.ndarray, error_budget: np.ndarray) -> np.ndarray:
    """Return the smallest index in each key's connected component.

    Requires at least two sorted distinct keys. Node pairs whose keys are already in one component
    are skipped, so dense clusters cost far less than an all-pairs comparison.
    """
    trie = _build_trie(keys)
    paths = keys[trie.first]
    prefix_masks = np.array(
        [2**64 - 2 ** (64 - depth) for depth in range(65)], np.uint64
    )
    parents = np.arange(len(keys))
    component_ids = np.arange(len(paths))
    stack = [trie.children[:, len(keys) :]]
    edges = []
    num_edges = 0
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _BATCH_SIZE:
            stack.extend(np.array_split(pairs, 2, axis=1))
            continue
        left, right = pairs
        depth = np.minimum(trie.depth[left], trie.depth[right])
        distances = np.bitwise_count((paths[left] ^ paths[right]) & prefix_masks[depth])
        is_candidate = (distances <= error_budget[depth]) & (
            component_ids[left] != component_ids[right]
        )
        edges.append(pairs[:, is_candidate & (depth == 64)])
        num_edges += edges[-1].shape[1]
        left, right = internal_pairs = pairs[:, is_candidate & (depth < 64)]
        shallower, deeper = np.where(
            trie.depth[left] <= trie.depth[right], internal_pairs, internal_pairs[::-1]
        )
        if len(shallower):
            stack.append(
                np.stack([trie.children[:, shallower].ravel(), np.tile(deeper, 2)])
            )
        if not stack or num_edges >= len(keys):
            union_sets(parents, *np.hstack(edges))
            edges, num_edges = [], 0
            run_ids = np.cumsum(np.diff(parents, prepend=0) != 0)
            is_single_component = run_ids[trie.first] == run_ids[trie.last]
            component_ids = np.where(
                is_single_component, parents[trie.first], component_ids
            )
    return parents


def _block_starts(max_distance: int) -> list[int]:
    return [64 * block // (max_distance + 1) for block in range(max_distance + 1)]


def _link_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    keys = tile["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    nodes = tile["node"].to_numpy()[order]
    error_budget = np.searchsorted(_block_starts(max_distance)[1:], np.arange(65))
    parents = (
        _link_keys(keys[order], error_budget) if len(keys) > 1 else np.arange(len(keys))
    )
    has_match = np.bincount(parents)[parents] > 1
    return pa.table({"node": nodes[has_match], "label": nodes[parents[has_match]]})


def _rotations(max_distance: int) -> Iterator[Column]:
    for start in _block_starts(max_distance):
        yield F.shiftleft("node", start).bitwiseOR(
            F.shiftrightunsigned("node", -start % 64)
        )


def _partial_groups(
    nodes: MaterializedTable, max_distance: int, tile_rows: int
) -> DataFrame:
    """Self-join the tries in tiles of at most about ``2 * tile_rows`` fingerprints.

    Subtrees are hashed into buckets by prefix. A skewed bucket, where many fingerprints share a
    prefix, is split into slices, and each pair of slices is compared in its own tile.
    """
    prefix = F.shiftrightunsigned("key", 64 - 64 // (max_distance + 1))
    num_buckets = max(_MIN_BUCKETS, math.ceil(4 * nodes.count / tile_rows))
    rotated = F.posexplode(F.array(*_rotations(max_distance))).alias("rotation", "key")
    bucket = F.col("rotation") * num_buckets + F.pmod(F.xxhash64(prefix), num_buckets)
    keys = nodes.rows.select("node", rotated).select(
        "node", "key", bucket.alias("bundle")
    )
    slice_counts = keys.groupBy("bundle").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    skewed_buckets = store(slice_counts.filter(F.col("slices") > 2))

    slice_id = F.pmod(F.xxhash64("key"), "slices")
    other_slices = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), slice_id)
    joined = skew_join(
        keys,
        skewed_buckets.rows,
        "bundle",
        "left",
        nodes.count if skewed_buckets.count else 0,
    )
    tiles = joined.withColumn("other", F.explode_outer(other_slices)).withColumns(
        {"low": F.least(slice_id, "other"), "high": F.greatest(slice_id, "other")}
    )
    return tiles.groupBy("bundle", "low", "high").applyInArrow(
        lambda tile: _link_tile(tile, max_distance), "node long, label long"
    )


def link_fingerprints(
    df: DataFrame, max_distance: int = 4, tile_rows: int = 500_000, **min_cols: str
) -> DataFrame:
    """Find connected components of rows by ``fingerprint`` Hamming distance <= ``max_distance``.

    No matches are missed. Each ``output="input"`` keyword adds a column with the minimum of the
    input column over the row's component. Fingerprints are deduplicated before building the tries.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    materialized = store(df.withColumnRenamed("fingerprint", "node"))
    nodes = store(materialized.rows.select("node").distinct())
    components = with_components(
        materialized, _partial_groups(nodes, max_distance, tile_rows), **min_cols
    )
    materialized.release()
    nodes.release()
    return components.withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all of its ids are null.
    Null and blank texts share fingerprint 0 and are matched like any other text.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    components = link_fingerprints(fingerprints, max_distance, component_id="doc_id")
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`near_duplicate_groups` group."""
    key = row_key("text")
    key_col = unused_column_name(docs)
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", key.alias("key")
    ).alias("entry")
    fingerprints = docs.select(
        sort_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    components = link_fingerprints(fingerprints, max_distance, first="entry")
    canonical_keys = components.select(F.col("first.key").alias(key_col)).distinct()

    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(f"{key_col}_rest")
    )
    keyed = docs.select("*", key.alias(key_col), tiebreaker.alias(f"{key_col}_rest"))
    deduped = keyed.withColumn(f"{key_col}_copy", row_number).filter(
        F.col(f"{key_col}_copy") == 1
    )
    return deduped.join(canonical_keys, key_col, "left_semi").drop(
        key_col, f"{key_col}_rest", f"{key_col}_copy"
    )
