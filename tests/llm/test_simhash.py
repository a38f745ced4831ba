import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from linkrank.llm import simhash
from linkrank.llm.components import with_components
from linkrank.plans.lineage import store
from linkrank.plans.settings import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    min_component_ids,
    generate_text,
    tokens,
    to_sorted_tuples,
)
from tests.support import collect_by_key, make_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text, shingle_size=4):
    words = tokens(text)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def clustered_fingerprints(seed, count, max_bit_flips):
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
        )
        mutate_existing = rng.random() < 0.9
        values.append(
            rng.choice(values) ^ flip_mask if mutate_existing else rng.getrandbits(64)
        )
    return [to_signed_int64(value) for value in values]


def corpus():
    texts = [generate_text(seed, 400) for seed in range(20)]
    texts += [
        texts[0],
        texts[1].upper(),
        texts[2] + " tail",
        "head " + texts[3],
        generate_text(99, 30_000),
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS, 10))
    return [
        *rows,
        rows[5],
        (None, texts[6]),
        (None, generate_text(50, 40)),
        (10, generate_text(51, 40)),
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = corpus()
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = min_component_ids(
        ids, lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 4
    )
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        zip(ids, fingerprints, groups, strict=True)
    )
    assert groups[20:24] == [10, 11, 12, 13]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = corpus()
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [*rows[:20], rows[24], rows[25], *rows[28:35], *rows[-2:]]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(4, 10), (0, 1000), (7, 1000)])
def test_components_match_brute_force_with_skewed_subtrees(
    spark, max_distance, tile_rows
):
    fingerprints = clustered_fingerprints(max_distance, 900, max_distance + 3)
    fingerprints_df = make_df(
        spark, "id long, fingerprint long", enumerate(fingerprints)
    )
    actual = simhash.link_fingerprints(
        fingerprints_df, max_distance, tile_rows, least="id"
    )
    expected = min_component_ids(
        range(len(fingerprints)),
        lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= max_distance,
    )
    assert collect_by_key(actual.select("id", "least")) == dict(enumerate(expected))


def test_links_dense_cluster_without_all_pairs_comparison():
    keys = np.arange(2**17)
    groups = simhash._link_tile(pa.table({"node": keys, "key": keys}), 4)
    assert groups.num_rows == len(keys)
    assert set(groups["label"].to_pylist()) == {0}


def test_merges_long_chain_of_partial_groups_into_one_component(spark):
    nodes = spark.range(400).selectExpr("id AS node", "1000 - id AS value")
    pairs = [
        (node + step, node) for node in range(399) if node != 299 for step in (0, 1)
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        memberships = make_df(spark, "node long, label long", pairs)
        actual = with_components(store(nodes), memberships, low="value")
    expected = {node: 701 if node < 300 else 601 for node in range(400)}
    assert collect_by_key(actual.select("node", "low")) == expected


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
