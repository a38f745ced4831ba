import math
import random
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.learning import regression, spam
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl
from tests.brute_force import Graph, pairwise_auc
from tests.support import collect_by_key, make_edges_df, make_df, make_ranks_df, tuples


@pytest.fixture
def crawl(spark, crawl_dir):
    return Crawl(spark, crawl_dir)


@pytest.fixture(scope="module")
def listed(duck):
    return {
        page for (page,) in duck.sql("SELECT id FROM vertices WHERE id <> 0").fetchall()
    }


@pytest.fixture(scope="module")
def farmed_web(spark):
    """Build a synthetic graph: pages 1-400 link mostly intra-site and 401-600 form link farms."""
    rng = random.Random(3)
    links = [(0, 1), (1, None), (2, 2), (3, 0)]
    for page in range(1, 401):
        links += [(page, (page - 1) // 10 * 10 + rng.randint(1, 10)) for _ in range(3)]
        links.append((page, rng.randint(1, 420)))
    for page in range(401, 601):
        hub = (page - 1) // 20 * 20 + 1
        links += [(page, hub), (hub, page)]
    sites = [
        (page, f"{(page - 1) // 10}.test" if page <= 500 else None)
        for page in range(602)
    ]
    labels = [
        (page, (page > 400) != (rng.random() < 0.05), rng.random() < 0.4)
        for page in range(1, 601)
    ]
    return (
        make_edges_df(spark, links),
        make_df(spark, "id long, site string", sites),
        make_df(
            spark,
            "id long, is_spam boolean, held_out boolean",
            [*labels, (601, None, False)],
        ),
    )


def test_spam_scores_separate_held_out_pages_without_label_leakage(farmed_web):
    edges, vertices, labels = farmed_web
    model = spam.classify_spam(edges, vertices, labels)
    scores = collect_by_key(model.rows)
    held_out = labels.filter("held_out").collect()
    assert sorted(scores) == list(range(1, 602))
    auc = pairwise_auc(
        [scores[row.id] for row in held_out if row.is_spam],
        [scores[row.id] for row in held_out if not row.is_spam],
    )
    assert auc > 0.85
    assert model.quality["held_out_auc"] == pytest.approx(auc)
    flipped_labels = labels.withColumn("is_spam", F.col("is_spam") != F.col("held_out"))
    assert (
        collect_by_key(spam.classify_spam(edges, vertices, flipped_labels).rows)
        == scores
    )


def test_learned_weights_reduce_rank_of_held_out_spam(farmed_web):
    edges, vertices, labels = farmed_web
    model = spam.rank_with_learned_weights(edges, vertices, labels, iterations=5)
    ranks = collect_by_key(model.rows)
    baseline = Graph(edges.collect(), range(602)).ranks(5)
    assert {page: row[1] for page, row in ranks.items()} == pytest.approx(baseline)
    assert sum(row[0] for row in ranks.values()) == pytest.approx(1.0)
    held_out_spam = [row.id for row in labels.filter("held_out AND is_spam").collect()]
    retained_ratio = sum(ranks[page][0] for page in held_out_spam) / sum(
        baseline[page] for page in held_out_spam
    )
    assert retained_ratio < 0.6
    assert model.quality["spam_rank_kept"] == pytest.approx(retained_ratio)
    assert model.quality["honest_rank_kept"] > 1


def normalized_error(pairs):
    log_rmse = math.sqrt(
        fmean(math.log(predicted / observed) ** 2 for observed, predicted in pairs)
    )
    return log_rmse / pstdev(math.log(observed) for observed, _ in pairs)


def test_regression_predicts_converged_ranks_within_tolerance(crawl, crawl_graph):
    converged = make_ranks_df(crawl.spark, crawl_graph.ranks(100))
    predictions = collect_by_key(
        regression.predict_ranks(crawl.edges, crawl.vertices, converged).rows
    )
    assert normalized_error(predictions.values()) <= 0.25
