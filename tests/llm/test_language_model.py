import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm.language_model import (
    count_corpus,
    fit_weights,
    score_corpus,
    score_with_language_model,
)
from linkrank.plans.settings import overridden
from tests.llm.support import EDGE_CASE_TEXTS, documents, tokens

TRAIN_FILTER = "doc_id % 5 != 0"


def generate_markov_text(seed, length):
    """Generate text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    word_ids = [seed % 7, seed % 11]
    while len(word_ids) < length:
        use_context = rng.random() < 0.8
        word_ids.append(
            (word_ids[-1] + 3 * word_ids[-2]) % 23 if use_context else rng.randrange(30)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def trigrams(text):
    padded = [None, None, *tokens(text), ""]
    return [tuple(padded[i : i + 3]) for i in range(len(padded) - 2)]


class NgramCounts:
    def __init__(self, texts):
        ngrams = [
            ngram[3 - n :]
            for text in texts
            for ngram in trigrams(text)
            for n in (1, 2, 3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.words = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, trigram, vocab_size):
        ngrams = [
            trigram[3 - n :] for n in (1, 2, 3) if self.contexts[trigram[3 - n : 2]]
        ]
        bucket = len(ngrams), self.contexts[ngrams[-1][:-1]].bit_length() - 1
        probs = [self.grams[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams]
        return bucket, np.array([1 / (vocab_size + 1), *probs, 0, 0][:4])


@pytest.fixture(scope="module")
def rows():
    texts = [
        *(generate_markov_text(seed, 60) for seed in range(300)),
        *EDGE_CASE_TEXTS,
        generate_markov_text(1, 20_000),
    ]
    doc_rows = list(enumerate(texts))
    return [*doc_rows, doc_rows[1], (None, "W1 unheard")]


@pytest.fixture(scope="module")
def fitted(spark, rows):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        docs_df = documents(spark, rows).repartition(3)
        corpus = count_corpus(
            docs_df, F.expr(TRAIN_FILTER), chunk_bytes=8000, shard_keys=5000
        )
    weights = fit_weights(corpus)
    return weights, score_corpus(corpus, weights).collect()


def training_texts(rows):
    return [text or "" for doc_id, text in rows if doc_id and doc_id % 5]


def test_scores_match_brute_force(rows, fitted):
    weights, scored_rows = fitted
    counts = NgramCounts(training_texts(rows))
    texts = dict(rows)
    total = counts.contexts[()]
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        ngrams = trigrams(texts[row.doc_id])
        unigram_counts = [counts.grams[ngram[2:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (counts.words + 1)))
            for count in unigram_counts
        )
        bucket_estimates = (counts.estimates(ngram, counts.words) for ngram in ngrams)
        score = sum(
            math.log10(weights[bucket] @ probs) for bucket, probs in bucket_estimates
        )
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            np.count_nonzero(unigram_counts),
        )
        assert (row.train_tokens, row.base_score, row.score) == pytest.approx(
            (total, base_score, score)
        )


def test_deleted_interpolation_weights_match_reference_em(rows, fitted):
    weights, texts = fitted[0], training_texts(rows)
    hashes = np.array([xxh64_intdigest(text.encode(), 42) for text in texts], np.uint64)
    is_held_out = dict(zip(texts, hashes.view(np.int64) % 10 == 0, strict=True))
    counts = NgramCounts(t for t in texts if not is_held_out[t])
    vocab_size = NgramCounts(texts).words
    probs_by_bucket = {}
    for ngram in (
        ngram for text in texts if is_held_out[text] for ngram in trigrams(text)
    ):
        bucket, probs = counts.estimates(ngram, vocab_size)
        probs_by_bucket.setdefault(bucket, []).append(probs)
    bucket = max(probs_by_bucket, key=lambda bucket: len(probs_by_bucket[bucket]))
    likelihoods = np.array(probs_by_bucket[bucket])
    expected = np.full(4, 0.25)
    for _ in range(2000):
        expected = (likelihoods * expected / (likelihoods @ expected)[:, None]).sum(
            axis=0
        ) + 0.5
        expected /= expected.sum()
    assert weights[bucket] == pytest.approx(expected, abs=0.02)
    assert np.allclose(weights.sum(axis=2), 1)


def test_model_outperforms_unigram_baseline_on_held_out_texts(fitted):
    held_out = [row for row in fitted[1] if not row.trained]
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_empty_training_set(spark):
    (row,) = score_with_language_model(
        documents(spark, [(0, "a b")]), F.expr(TRAIN_FILTER)
    ).collect()
    assert tuple(row) == (0, False, 3, 0, 0.0, 0.0, 0)
    assert (
        score_with_language_model(documents(spark, []), F.expr(TRAIN_FILTER)).count()
        == 0
    )
