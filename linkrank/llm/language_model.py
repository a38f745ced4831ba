"""Text scoring with an n-gram model trained on the corpus and smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. An estimate's reliability depends on its context count, so there is one set of
mixture weights per *bucket*: the highest order with an observed context, and that context's count
rounded down to a power of two. The weights are fitted by expectation-maximisation on a held-out
("deleted") split of the training text, using counts from the rest. The final model uses all counts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import lengths_to_offsets
from linkrank.llm.ngram_counts import Chunk, CountedCorpus, CorpusTotals, count_ngrams
from linkrank.llm.text import sanitize_text

_COUNT_LEVELS = 64
# Held-out tokens are counted in histogram cells. Each estimate is quantised in steps of 0.5 in
# log2 space, relative to the token's largest estimate.
_CELL_BITS = 6
_NEGLIGIBLE_LEVEL = 2**_CELL_BITS - 1
_TOLERANCE = 1e-6
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def _token_probabilities(
    chunk: Chunk, counts: list[np.ndarray], totals: CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability per n-gram order (order 0 is uniform)."""
    doc_starts = lengths_to_offsets(chunk.lengths)[:-1]
    estimates = np.zeros((len(counts) + 1, len(chunk.codes)))
    estimates[0] = 1 / (totals.vocabulary + 1)
    buckets = np.zeros(len(chunk.codes), np.int32)
    context_counts = np.full(len(chunk.codes), totals.tokens)
    for n, ngram_counts in enumerate(counts, 1):
        np.divide(ngram_counts, np.maximum(context_counts, 1), out=estimates[n])
        buckets = np.where(
            context_counts > 0,
            n * _COUNT_LEVELS + np.frexp(context_counts)[1] - 1,
            buckets,
        )
        # Every word is followed by a token, so an n-gram's count is also its count as a context.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[doc_starts] = totals.documents
    return buckets, estimates


def _count_cells(
    chunk: Chunk, counts: list[np.ndarray], totals: CorpusTotals
) -> pa.Table:
    buckets, estimates = _token_probabilities(chunk, counts, totals)
    cells = buckets.astype(np.int64)
    max_estimate = estimates.max(axis=0)
    for estimate in estimates[::-1]:
        with np.errstate(divide="ignore"):
            levels = np.minimum(
                np.rint(2 * np.log2(max_estimate / estimate)), _NEGLIGIBLE_LEVEL
            )
        cells = cells << _CELL_BITS | levels.astype(np.int64)
    cells, token_counts = np.unique(cells, return_counts=True)
    cell_buckets = cells >> _CELL_BITS * len(estimates)
    return pa.table({"bucket": cell_buckets, "cell": cells, "tokens": token_counts})


def _fit_bucket_weights(cells: pa.Table) -> pa.Table:
    """Fit one bucket's weights by EM. A pseudocount of 0.5 per order keeps them all positive."""
    cells = cells.sort_by("cell")
    num_orders = cells["bucket"][0].as_py() // _COUNT_LEVELS + 1
    levels = (
        cells["cell"].to_numpy()[:, None] >> _CELL_BITS * np.arange(num_orders)
        & _NEGLIGIBLE_LEVEL
    )
    likelihoods = np.where(levels < _NEGLIGIBLE_LEVEL, 2 ** (-levels / 2), 0)
    token_counts = cells["tokens"].to_numpy()
    weights = np.full(num_orders, 1 / num_orders)
    delta = 1.0
    while delta > _TOLERANCE:
        expected_counts = (
            weights * (token_counts / (likelihoods @ weights) @ likelihoods) + 0.5
        )
        delta = np.abs(expected_counts / expected_counts.sum() - weights).max()
        weights = expected_counts / expected_counts.sum()
    return pa.table({"bucket": cells["bucket"][:1], "weights": [weights]})


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights, indexed by highest usable order, log2 of its context count, and order.

    A bucket with no held-out tokens falls back to the nearest fitted bucket of the same order, or
    to uniform weights if there is none.
    """
    count_fn = partial(_count_cells, totals=corpus.totals(without_deleted=True))
    partial_counts_df = corpus.map(
        count_fn, "bucket long, cell long, tokens long", deleted_only=True
    )
    cells_df = partial_counts_df.groupBy("bucket", "cell").agg(
        F.sum("tokens").alias("tokens")
    )
    by_bucket = cells_df.groupBy("bucket")
    fitted = dict(
        by_bucket.applyInArrow(
            _fit_bucket_weights, "bucket long, weights array<double>"
        ).collect()
    )

    num_orders = len(corpus.answers) + 1
    weights = np.zeros((num_orders * _COUNT_LEVELS, num_orders))
    for bucket, bucket_weights in enumerate(weights):
        n = bucket // _COUNT_LEVELS
        candidates = [
            (abs(other - bucket), other)
            for other in fitted
            if other // _COUNT_LEVELS == n
        ]
        bucket_weights[: n + 1] = (
            fitted[min(candidates)[1]] if candidates else 1 / (n + 1)
        )
    return weights.reshape(num_orders, _COUNT_LEVELS, num_orders)


def _score_chunk(
    chunk: Chunk,
    counts: list[np.ndarray],
    totals: CorpusTotals,
    weights: np.ndarray,
    added: float,
) -> pa.Table:
    buckets, estimates = _token_probabilities(chunk, counts, totals)
    weights_by_order = weights.reshape(-1, len(estimates)).T
    mixture_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights_by_order, estimates, strict=True)
    )
    unigram_probs = (counts[0] + added) / (
        totals.tokens + added * (totals.vocabulary + 1)
    )
    sum_by_doc = partial(
        np.add.reduceat, indices=lengths_to_offsets(chunk.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "trained": chunk.trained,
            "n_tokens": chunk.lengths,
            "n_known": sum_by_doc(counts[0] > 0, dtype=np.int64),
            "base_score": sum_by_doc(np.log10(unigram_probs)),
            "score": sum_by_doc(np.log10(mixture_probs)),
        }
    )


def count_corpus(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    delete_one_in: int = 10,
    **sizes: int,
) -> CountedCorpus:
    """Count n-grams in rows matching ``train_filter``, then look up the counts for all rows.

    One in ``delete_one_in`` training texts is held out for fitting weights. The split is by content
    hash, so duplicates stay in the same split. ``sizes`` are forwarded to :func:`count_ngrams`.
    """
    if not 1 <= order <= 4 or delete_one_in < 2:
        raise ValueError("need an order from 1 to 4 and delete_one_in >= 2")
    is_train = F.coalesce(train_filter, F.lit(False)).alias("trained")
    corpus_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), is_train
    )
    is_held_out = F.col("trained") & (F.pmod(F.xxhash64("text"), delete_one_in) == 0)
    return count_ngrams(corpus_df.withColumn("deleted", is_held_out), order, **sizes)


def score_corpus(
    corpus: CountedCorpus, weights: np.ndarray, added: float = 0.1
) -> DataFrame:
    """Return ``(doc_id, trained, n_tokens, n_known, base_score, score, train_tokens)`` per row.

    ``score`` is the log10 probability of the full text and its end token, with all
    out-of-vocabulary words mapped to one unknown token. ``base_score`` is the same quantity under a
    unigram baseline with additive smoothing, using ``added`` as the pseudocount.

    A null or blank text consists of only the end token. Duplicate rows are counted and scored
    separately, and ids may be null. With no training data, every token is unknown and both scores
    are 0.
    """
    totals = corpus.totals()
    score_fn = partial(_score_chunk, totals=totals, weights=weights, added=added)
    scored_df = corpus.map(score_fn, _SCORE_SCHEMA)
    return scored_df.withColumn("train_tokens", F.lit(totals.tokens).cast("long"))


def score_with_language_model(
    docs: DataFrame, train_filter: Column, order: int = 3
) -> DataFrame:
    """Train on rows matching ``train_filter`` and score all rows with :func:`score_corpus`."""
    corpus = count_corpus(docs, train_filter, order)
    return score_corpus(corpus, fit_weights(corpus))
