import math

import numpy as np

from linkrank.llm import embedding_dedup
from linkrank.llm.embedding_dedup import near_duplicate_vectors, plan_passes
from tests.llm.support import min_component_ids, to_sorted_tuples, with_clashing_columns
from tests.support import collect_by_key, make_df


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def similarity_mask(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ normalized.T >= 0.9


def test_links_match_brute_force_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((400, 32))
    tight_cluster = base[0] + 0.08 * rng.standard_normal((250, 32))
    loose_cluster = base[0] + 0.3 * rng.standard_normal((150, 32))
    neighbours = base[1:60] + 0.25 * rng.standard_normal((59, 32))
    duplicates = [tight_cluster[:5], 3 * base[70:75]]
    matrix = rng.permutation(
        np.vstack([base, tight_cluster, loose_cluster, neighbours, *duplicates])
    )
    adjacency = similarity_mask(matrix)
    labels = min_component_ids(range(len(matrix)), lambda i, j: adjacency[i, j])
    expected = {
        i: (adjacency[i].sum() - 1, label, label == i) for i, label in enumerate(labels)
    }
    df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    assert (
        collect_by_key(near_duplicate_vectors(df, recall=1 - 1e-7, window=8))
        == expected
    )


def test_counts_dense_cluster_links_without_all_pairs_tiling(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles

    def spy_on_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_on_tiles)
    cluster = rng.standard_normal(16) + 0.02 * rng.standard_normal((4000, 16))
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(cluster.tolist())), window=8
    )
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (3999, 0)
    ]
    assert tile_row_counts[0] < 4000 * plan_passes(4000, 0.9, 8, 0.999)[1] * 3


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng, vectors = np.random.default_rng(2), []
    for pair_index in range(600):
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.9001 if pair_index < 300 else 0.8999
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(np.array(vectors).tolist())), window=32
    )
    link_counts = collect_by_key(result_df.select("vec_id", "n_links"))
    assert sum(link_counts[i] == 1 for i in range(600)) >= 0.99 * 600
    assert not any(link_counts[i] for i in range(600, 1200))


def test_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    rows = list(enumerate(invalid + invalid))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    rows += [(None, [2.0, 2.0]), (23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 23, 24]]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id in (20, 21, 22, 22, None)]
    assert to_sorted_tuples(
        near_duplicate_vectors(make_embeddings_df(spark, rows)).collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_links(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0


def test_planned_passes_meet_target_recall_at_every_scale():
    for count in (1, 10**3, 10**6, 10**9):
        bits, passes = plan_passes(count, 0.9, 512, 0.999)
        assert (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** passes <= 0.001
        assert count / 2**bits <= 1024
