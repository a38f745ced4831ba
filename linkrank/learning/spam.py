"""Link spam classification and link down-weighting, trained on labelled pages.

Labels are ``(id, is_spam, held_out)`` rows. Held-out labels are used for evaluation only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.learning.features import (
    PAGE_FEATURES,
    page_features,
    same_site,
    saved_contacts,
)
from linkrank.learning.models import (
    Learned,
    area_under_curve,
    fit_logistic,
    linear,
    logistic_weights,
)
from linkrank.model import ITERATIONS, SENTINEL
from linkrank.operators.graph import page_sites
from linkrank.operators.walks import Walk, run_walks
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import skew_join

_SPAM_FEATURES = [
    *PAGE_FEATURES,
    "source_spam_rate",
    "target_spam_rate",
    "site_spam_rate",
]
_SCORE_DIGITS = 6


def _resolve_labels(
    labels: DataFrame, vertices: DataFrame, held_out: bool
) -> DataFrame:
    split_labels = labels.filter(
        (F.col("held_out") == held_out) & F.col("is_spam").isNotNull()
    )
    return split_labels.join(vertices, "id", "left_semi").select("id", "is_spam")


def _with_spam_rates(
    pages: DataFrame, vertices: DataFrame, train_labels: MaterializedTable
) -> DataFrame:
    """Add the ``is_spam`` training label and the smoothed neighbour and site spam rates.

    Rates exclude a page's own label, so they are comparable for labelled and unlabelled pages.
    """
    spam_flag = F.col("is_spam").cast("int")

    def smoothed_rate(spam_count: Column, labelled_count: Column) -> Column:
        return (F.zeroifnull(spam_count) + train_labels.measures["prior"]) / (
            F.zeroifnull(labelled_count) + 1
        )

    agg_exprs = [
        F.sum(spam_flag).alias("site_spam"),
        F.count(spam_flag).alias("site_labelled"),
    ]
    sites = page_sites(vertices)
    site_counts = sites.join(train_labels.rows, "id").groupBy("site").agg(*agg_exprs)
    for lookup in (
        train_labels.rows,
        skew_join(sites, site_counts, "site").drop("site"),
    ):
        pages = pages.join(lookup, "id", "left")
    return pages.withColumns(
        {
            "source_spam_rate": smoothed_rate(
                F.col("source_marks"), F.col("source_marked")
            ),
            "target_spam_rate": smoothed_rate(
                F.col("target_marks"), F.col("target_marked")
            ),
            "site_spam_rate": smoothed_rate(
                F.col("site_spam") - F.zeroifnull(spam_flag),
                F.col("site_labelled") - spam_flag.isNotNull().cast("int"),
            ),
        }
    )


def _describe(
    pairs: MaterializedTable, vertices: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the spam features for every page, with ``is_spam`` set for training pages only."""
    prior = F.zeroifnull(F.avg(F.col("is_spam").cast("int")))
    train_labels = store(_resolve_labels(labels, vertices, held_out=False), prior=prior)
    flags = train_labels.rows.select("id", F.col("is_spam").cast("int").alias("mark"))
    features = _with_spam_rates(
        page_features(pairs, vertices, SENTINEL, flags), vertices, train_labels
    )
    return store(features.select("id", "site", "is_spam", *_SPAM_FEATURES)).rows


def classify_spam(edges: DataFrame, vertices: DataFrame, labels: DataFrame) -> Learned:
    """Return ``(id, spam_score)`` for every vertex, based on its graph features and spam rates.

    Reports ``held_out_auc``, the area under the ROC curve on the held-out labels.
    """
    with saved_contacts(edges, SENTINEL) as pairs:
        pages = _describe(pairs, vertices, labels)
    probability = fit_logistic(
        pages.filter(F.col("is_spam").isNotNull()), _SPAM_FEATURES, "is_spam"
    )
    # Materialize before the joins, which would otherwise carry all the feature columns.
    scored = store(
        pages.select("id", F.round(probability, _SCORE_DIGITS).alias("spam_score"))
    )
    scores = scored.rows.join(vertices, "id", "left_semi")
    held_out_scores = scores.join(
        _resolve_labels(labels, vertices, held_out=True), "id"
    )
    auc = area_under_curve(held_out_scores, "spam_score", "is_spam")
    return Learned.reported("spam classifier", scores, held_out_auc=auc)


def _weigh_links(pairs: MaterializedTable, pages: DataFrame) -> DataFrame:
    """Fit a logistic model on the links into labelled pages, then compute a weight for every link.

    Only the training links are joined to the full feature set. The model is linear, so for scoring
    a page's features reduce to one log-odds term for each link endpoint.
    """
    links = pairs.rows.filter(F.col("sent") > 0)
    link_features = {
        "same_site": same_site(),
        "mutual": (F.col("received") > 0).cast("double"),
    }

    def join_endpoint(
        df: DataFrame, endpoint: str, page_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        prefixed = page_attrs.toDF(
            endpoint, *[f"{endpoint}_{name}" for name in page_attrs.columns[1:]]
        )
        return skew_join(
            df, prefixed.hint("shuffle_hash"), endpoint, how, pairs.count, like=links
        )

    # Exclude the source's spam rates, which would leak the target's label.
    feature_cols = [*link_features, *(f"src_{name}" for name in PAGE_FEATURES)]
    feature_cols += [f"dst_{name}" for name in _SPAM_FEATURES]
    labelled = pages.filter(F.col("is_spam").isNotNull())
    train_links = join_endpoint(links, "dst", labelled.select("id"), "left_semi")
    train_links = join_endpoint(
        join_endpoint(train_links, "src", pages), "dst", labelled
    ).withColumns(link_features)
    sample_weight = 1 / F.expm1("dst_log_sources")
    dst_is_spam = F.col("dst_is_spam")
    examples = store(
        train_links.select(dst_is_spam, *feature_cols).dropna(),
        spam=F.sum(F.when(dst_is_spam, sample_weight)),
        honest=F.sum(F.when(~dst_is_spam, sample_weight)),
    )
    totals = examples.measures
    balanced_weight = sample_weight / F.when(
        dst_is_spam, totals["spam"] or 1.0
    ).otherwise(totals["honest"] or 1.0)
    coefs, intercept = logistic_weights(
        examples.rows, feature_cols, "dst_is_spam", balanced_weight
    )
    examples.release()

    link_coefs, src_coefs, dst_coefs = np.split(
        coefs, [len(link_features), len(link_features) + len(PAGE_FEATURES)]
    )
    sources = pages.select("id", "site", linear(PAGE_FEATURES, src_coefs).alias("odds"))
    targets = pages.select(
        "id", "site", linear(_SPAM_FEATURES, dst_coefs).alias("odds")
    )
    scored = join_endpoint(
        join_endpoint(links, "dst", targets, "left"), "src", sources, "left"
    ).withColumns(link_features)
    log_odds = (
        linear(list(link_features), link_coefs, intercept)
        + F.col("src_odds")
        + F.col("dst_odds")
    )
    weight = F.least(F.exp(-log_odds), F.lit(1.0))
    weighted_links = scored.select(
        "src", "dst", F.col("sent").alias("links"), weight.alias("weight")
    )
    return weighted_links.sortWithinPartitions("src")


def learn_link_weights(
    edges: DataFrame, vertices: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``(src, dst, links, weight)`` per linked pair, with a weight between 0 and 1.

    A model trained on the links into labelled pages predicts which links lead to spam. The weight
    is the non-spam to spam likelihood ratio of a link's features, capped at 1, so links that look
    legitimate keep their full weight. In training, the sample weights of the links into a page sum
    to one, so that pages with a high in-degree do not dominate the model.
    """
    with saved_contacts(edges, SENTINEL) as pairs:
        return store(_weigh_links(pairs, _describe(pairs, vertices, labels))).rows


def rank_with_learned_weights(
    edges: DataFrame,
    vertices: DataFrame,
    labels: DataFrame,
    iterations: int = ITERATIONS,
) -> Learned:
    """Return ``(id, rank, plain_rank)``, the ranks with and without learned link weights.

    Weight removed from a link becomes dangling mass. Redistributing it over the page's other links
    would leave a link farm unaffected, since all of its links are equally suspicious. Reports the
    fraction of unweighted rank retained by held-out spam pages and by held-out non-spam pages.
    """
    weights = learn_link_weights(edges, vertices, labels)
    effective_weight = F.col("links") * F.col("weight")
    dangling_edges = weights.groupBy("src").agg(
        F.lit(SENTINEL), F.lit(0), F.sum(F.col("links") - effective_weight)
    )
    ranks = run_walks(
        weights.withColumn("weight", effective_weight).union(dangling_edges),
        iterations,
        [Walk("rank", weight="weight"), Walk("plain_rank", weight="links")],
        vertices=vertices,
        sentinel=SENTINEL,
    ).ranks
    held_out_ranks = ranks.join(_resolve_labels(labels, vertices, held_out=True), "id")
    retention = dict(
        held_out_ranks.groupBy("is_spam")
        .agg(F.sum("rank") / F.sum("plain_rank"))
        .collect()
    )
    return Learned.reported(
        "link weights",
        ranks,
        spam_rank_kept=retention.get(True),
        honest_rank_kept=retention.get(False),
    )
