"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text.

The models use character n-grams, so they generalise to new forms of a known insult. Toxic texts
are rare and consist mostly of ordinary words, so two independent models would differ mainly by
sampling noise. An n-gram therefore keeps its per-class counts only if they differ significantly.
Rare and non-discriminative n-grams use the pooled count of both classes, and both models back off
to shared continuation counts.

The score increases with the *margin*: the toxic minus the ordinary log-likelihood, normalised by
text length. In most contexts the two models are equal and cancel, so only the others are stored.
N-grams unseen in both classes carry no evidence and are excluded from both likelihoods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_list_array
from linkrank.llm.sampling import labelled_sample
from linkrank.llm.text import char_ngram_hashes, map_text_batches, tokenize_normalized
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import skew_join

DISCOUNT = 0.75
# An n-gram is discriminative if it is over LIFT times as frequent in one class, at p = 0.001.
LIFT = 3.0
G_STATISTIC = 10.83
# Added to every text's word count, so that one unusual word cannot flag a short text as toxic.
EXTRA_WORDS = 100

_CLASSES = ("ordinary", "toxic")
# Model k holds out fold k for calibration; the last model is trained on all folds.
_FOLDS = 5


def _margins(texts: pa.Array, order: int, models: Sequence[pd.Series]) -> np.ndarray:
    """Compute each text's margin per model. Models map n-gram hashes to log probability ratios."""
    words = tokenize_normalized(texts)
    padded = pc.binary_join_element_wise("^" * (order - 1), words.vocabulary, "$", "")
    word_indices, hashes = char_ngram_hashes(padded, order)
    margins = np.empty((len(texts), len(models)))
    for model_index, ratios in enumerate(models):
        indices = ratios.index.get_indexer(hashes)
        known = np.flatnonzero(indices >= 0)
        word_scores = np.bincount(
            word_indices[known], ratios.to_numpy()[indices[known]], len(padded)
        )
        margins[:, model_index] = words.sums(word_scores)
    return margins / (words.counts + EXTRA_WORDS)[:, None]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram log probability ratios, and the logistic calibration from margin to score."""

    order: int
    ratios: pd.Series
    threshold: float
    slope: float

    def _margins(self, texts: pa.Array) -> np.ndarray:
        return _margins(texts, self.order, [self.ratios])[:, 0]

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(self.slope * (self._margins(texts) - self.threshold)))

    def margin(self, text: Column | str = "text") -> Column:
        """Return the full text's toxic minus ordinary log-likelihood, normalised by length."""
        return map_text_batches(
            lambda texts: pa.array(self._margins(texts)), "double", text
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a score in [0, 1]; 0.5 or above is toxic. Null and empty texts score below 0.5."""
        return map_text_batches(self._scores, "double", text)


def _count_ngrams(sample: DataFrame, order: int) -> MaterializedTable:
    """Count each ``gram`` per class and model, in columns such as ``toxic0``.

    A word counts once per distinct preceding word, as in Kneser-Ney continuation counts, so
    duplicate texts do not inflate the counts.
    """
    words_col = map_text_batches(
        lambda texts: tokenize_normalized(texts).lists(), "array<string>"
    ).alias("words")
    words = sample.select("label", "fold", words_col).select(
        "*", F.posexplode_outer("words")
    )
    prev_hash = F.hash(F.get("words", F.col("pos") - 1)).alias("before")
    bigrams = words.where(F.isnotnull("col")).groupBy(
        "label", prev_hash, F.col("col").alias("word")
    )
    bigram_folds = bigrams.agg(F.bit_or(F.expr("shiftleft(1, fold)")).alias("folds"))
    counts = {
        f"{name}{model}": F.count_if(
            (F.col("label") == label) & (F.col("folds") != 1 << model)
        )
        for label, name in enumerate(_CLASSES)
        for model in range(_FOLDS + 1)
    }
    vocabulary = bigram_folds.groupBy("word").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    padded = vocabulary.withColumn(
        "padded", F.concat(F.lit("^" * (order - 1)), "word", F.lit("$"))
    )
    starts = padded.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("word") + 1))
    )
    ngrams = starts.groupBy(F.substr("padded", "start", F.lit(order)).alias("gram"))
    sums = {name: F.zeroifnull(F.sum(name)) for name in counts}
    return store(
        ngrams.agg(*[total.alias(name) for name, total in sums.items()]), **sums
    )


def _context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1)


def _suffixes(min_len: int, max_len: int) -> Column:
    return F.explode(
        F.array(*[F.right("gram", F.lit(n)) for n in range(min_len, max_len + 1)])
    )


def _shared_backoff(
    ngrams: DataFrame, targets: MaterializedTable, order: int
) -> DataFrame:
    """Return ``(gram, backoff)``, each target n-gram's interpolated lower-order probability."""
    extended = ngrams.select(_suffixes(2, order).alias("extended")).distinct()
    continuations = extended.groupBy(
        F.substr("extended", F.lit(2)).alias("suffix")
    ).count()
    window = Window.partitionBy(_context("suffix"))
    total = F.sum("count").over(window)
    level = F.struct(
        F.length("suffix").alias("order"),
        ((F.col("count") - DISCOUNT) / total).alias("own"),
        (DISCOUNT * F.count("*").over(window) / total).alias("spare"),
    )
    levels = continuations.select("suffix", level.alias("level"))
    suffixes = (
        targets.rows.select("gram")
        .distinct()
        .withColumn("suffix", _suffixes(1, order - 1))
    )
    backoff = F.aggregate(
        F.sort_array(F.collect_list("level")),
        F.lit(1 / 0x110000),
        lambda acc, level: level.own + level.spare * acc,
    )
    joined = skew_join(suffixes, levels, "suffix", at_most=targets.count)
    return joined.groupBy("gram").agg(backoff.alias("backoff"))


def _significantly_exceeds(count: Column, other: Column, odds: Column) -> Column:
    """Check whether ``count : other`` is significantly above ``odds : 1``, using a G-test."""
    expected = (count + other) / (odds + 1)
    terms = [count * F.log(count / (odds * expected)), other * F.log(other / expected)]
    return (count > odds * other) & (2 * sum(map(F.zeroifnull, terms)) > G_STATISTIC)


def _class_counts(ngrams: MaterializedTable) -> DataFrame:
    """Return ``(model, gram, context, ordinary, toxic)`` for contexts with a discriminative n-gram.

    Per-class counts are scaled to the full sample size, so pooled counts are equal in both classes.
    """
    models = []
    for model in range(_FOLDS + 1):
        ordinary, toxic = (ngrams.measures[f"{name}{model}"] for name in _CLASSES)
        odds = F.lit(toxic / ordinary if toxic and ordinary else None).cast("double")
        counts = [F.col(f"{name}{model}").alias(name) for name in _CLASSES]
        models.append(
            F.struct(F.lit(model).alias("model"), odds.alias("odds"), *counts)
        )
    ordinary = F.col("ordinary")
    toxic = F.col("toxic")
    odds = F.col("odds")
    df = ngrams.rows.select(
        "gram", _context("gram").alias("context"), F.inline(F.array(*models))
    )
    df = df.where(ordinary + toxic > 0)
    differs = _significantly_exceeds(
        toxic, ordinary, LIFT * odds
    ) | _significantly_exceeds(ordinary, toxic, LIFT / odds)
    is_discriminative = F.when(ordinary + toxic > 0, differs)
    contexts = store(df.where(is_discriminative).select("model", "context").distinct())
    return df.join(contexts.rows, ["model", "context"], "left_semi").select(
        "model",
        "gram",
        "context",
        F.when(is_discriminative, ordinary * (1 + odds))
        .otherwise(ordinary + toxic)
        .alias("ordinary"),
        F.when(is_discriminative, toxic * (1 + 1 / odds))
        .otherwise(ordinary + toxic)
        .alias("toxic"),
    )


def _index_by_hash(table: pa.Table, order: int) -> pd.Series:
    hashes = char_ngram_hashes(table["gram"].combine_chunks().cast(pa.string()), order)[
        1
    ]
    ratios = pd.Series(table["ratio"].to_numpy(), hashes)
    return ratios[~ratios.index.duplicated()]


def _estimate(ngrams: MaterializedTable, order: int) -> list[pd.Series]:
    """Estimate each model's toxic-to-ordinary log probability ratios where the classes differ."""
    counts = store(_class_counts(ngrams))
    window = Window.partitionBy("model", "context").orderBy("gram")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def smoothed_probability(class_col: str) -> Column:
        discount = F.least(class_col, F.lit(DISCOUNT))
        mass = (
            F.col(class_col)
            - discount
            + F.sum(discount).over(window) * F.col("backoff")
        )
        return F.coalesce(F.try_divide(mass, F.sum(class_col).over(window)), "backoff")

    ratio = F.log(
        smoothed_probability("toxic") / smoothed_probability("ordinary")
    ).alias("ratio")
    with_backoff = counts.rows.join(_shared_backoff(ngrams.rows, counts, order), "gram")
    table = with_backoff.select("model", "gram", ratio).toArrow()
    counts.release()
    models = (table.filter(pc.field("model") == model) for model in range(_FOLDS + 1))
    return [_index_by_hash(model, order) for model in models]


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a positive threshold by minimising weighted errors, then a slope by minimising log loss."""
    levels, inverse = np.unique(
        np.append(np.maximum(margins, 0), 0), return_inverse=True
    )
    errors = np.cumsum(
        np.bincount(inverse[:-1], np.where(is_toxic, weights, -weights), len(levels))
    )
    thresholds = (levels + np.append(levels[1:], levels[-1] + 0.1)) / 2
    threshold = thresholds[np.argmin(errors)]
    signed_margins = np.where(is_toxic, margins - threshold, threshold - margins)
    slopes = np.geomspace(1, 10, 32) / threshold
    losses = [weights @ np.logaddexp(0, -slope * signed_margins) for slope in slopes]
    return float(threshold), float(slopes[np.argmin(losses)])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, order: int = 7
) -> ToxicityModel:
    """Train on up to ``sample_rows`` documents, labelled by ``(doc_id, toxic)`` in ``labels``.

    The sample is class-balanced. Labels other than 0 and 1, including null, are ignored. The score
    is calibrated by cross-validation, weighted to the proportion of toxic rows among all labels.
    If either class has no texts, the model never predicts toxic.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    int_labels = labels.select("doc_id", F.col("toxic").try_cast("int").alias("label"))
    sample = labelled_sample(
        docs, int_labels.where(F.col("label").isin(0, 1)), sample_rows
    )
    # Assign folds by text hash so that duplicates of training texts cannot leak into validation.
    with_folds = sample.rows.withColumn("fold", F.pmod(F.hash("text"), _FOLDS))
    ngrams = _count_ngrams(with_folds, order)
    *cv_models, final_model = _estimate(ngrams, order)
    ngrams.release()

    compute_margins = partial(_margins, order=order, models=cv_models)
    margins = map_text_batches(
        lambda texts: to_list_array(
            compute_margins(texts).ravel(), np.full(len(texts), _FOLDS)
        ),
        "array<double>",
    )
    out_of_fold = with_folds.select(
        F.get(margins, "fold").alias("margin"), "label", "population"
    ).toArrow()
    sample.release()
    out_of_fold = out_of_fold.sort_by([("margin", "ascending"), ("label", "ascending")])
    margin, label, population = (column.to_numpy() for column in out_of_fold.columns)
    weights = population / np.bincount(label, minlength=2)[label]
    return ToxicityModel(order, final_model, *_calibrate(margin, label == 1, weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including duplicates, without a shuffle.

    ``predicted`` is 1 if the score is at least 0.5. Null and empty texts score below that.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic."""
    return docs.where(model.score() < 0.5)
