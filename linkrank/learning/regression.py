"""Predict provisional ranks for pages missing from the last ranking run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.learning.features import PAGE_FEATURES, page_features, saved_contacts
from linkrank.learning.models import Learned, linear, mean_and_covariance, moments
from linkrank.model import SENTINEL
from linkrank.operators.graph import positive_ranks
from linkrank.operators.pagerank import pagerank
from linkrank.plans.lineage import store

_FEATURES = [*PAGE_FEATURES, "log_rough_rank"]
_ROUGH_RANK_STEPS = 4
_RIDGE = 1.0
_LARGEST_EXPONENT = 700.0


def _ridge_fit(moment_matrix: np.ndarray) -> Column:
    """Fit ridge regression from a moment matrix (label last) and return the prediction column."""
    mean, covariance = mean_and_covariance(moment_matrix)
    penalty = _RIDGE / moment_matrix[0, 0] * np.eye(len(_FEATURES))
    weights = np.linalg.solve(covariance[:-1, :-1] + penalty, covariance[:-1, -1])
    return linear(_FEATURES, weights, mean[-1] - weights @ mean[:-1])


def predict_ranks(
    edges: DataFrame, vertices: DataFrame, ranks: DataFrame, folds: int = 5
) -> Learned:
    """Return ``(id, saved_rank, predicted_rank)`` for every vertex, by regression on log rank.

    The features are a page's graph features and its approximate rank after a few PageRank
    iterations. Pages are hashed into folds and predicted out-of-fold, so no page is predicted from
    its own label. The moments of all folds are aggregated in a single pass. Reports the out-of-fold
    RMSE as ``log_error`` and the standard deviation of the labels as ``log_spread``.
    """
    labels = positive_ranks(ranks).withColumnRenamed("rank", "saved_rank")
    approx_ranks = pagerank(edges, _ROUGH_RANK_STEPS, vertices, sentinel=SENTINEL)
    label_and_fold = {
        "label": F.log("saved_rank"),
        "fold": F.pmod(F.xxhash64("id"), F.lit(folds)),
    }
    with saved_contacts(edges, SENTINEL) as pairs:
        pages = store(
            page_features(pairs, vertices, SENTINEL)
            .join(
                approx_ranks.select("id", F.log("rank").alias("log_rough_rank")), "id"
            )
            .join(vertices, "id", "left_semi")
            .join(labels, "id", "left")
            .withColumns(label_and_fold)
        )
    labelled = pages.rows.filter(F.col("label").isNotNull())
    moments_by_fold = dict(
        labelled.groupBy("fold").agg(moments([*_FEATURES, "label"])).collect()
    )

    def fit_excluding_fold(fold: int) -> Column:
        train_moments = [
            matrix
            for other_fold, matrix in moments_by_fold.items()
            if other_fold != fold
        ]
        return (
            _ridge_fit(np.sum(train_moments, axis=0))
            if train_moments
            else -F.log(F.lit(pages.count))
        )

    log_prediction = F.array(*[fit_excluding_fold(fold) for fold in range(folds)])[
        F.col("fold")
    ]
    clipped = F.greatest(
        F.least(log_prediction, F.lit(_LARGEST_EXPONENT)), F.lit(-_LARGEST_EXPONENT)
    )
    rmse, label_stddev = labelled.agg(
        F.sqrt(F.avg((clipped - F.col("label")) ** 2)), F.stddev_pop("label")
    ).first()
    predictions = pages.rows.select(
        "id", "saved_rank", F.exp(clipped).alias("predicted_rank")
    )
    return Learned.reported(
        "rank regression", predictions, log_error=rmse, log_spread=label_stddev
    )
