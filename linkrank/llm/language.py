"""Language identification using word frequencies with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest character n-grams present
in the model. Each text is assigned the language with the highest total word score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_struct_array
from linkrank.llm.sampling import labelled_sample
from linkrank.llm.text import (
    char_ngram_hashes,
    map_text_batches,
    tokenize_normalized,
    string_hashes,
)
from linkrank.plans.lineage import store

UNDETERMINED = "und"

_WHOLE_WORD = 0
# Pseudocount for a feature unseen in a language, relative to the largest language sample.
_UNSEEN_COUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A classifier holding word and n-gram hashes, with feature indices and gains per language.

    A gain is a feature's log10 frequency minus that of an unseen feature.
    """

    languages: list[str]
    longest_gram: int
    features: pd.Index
    gains: list[tuple[np.ndarray, np.ndarray]]

    def _evidence(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and their matching feature indices."""
        feature_ids = self.features.get_indexer(string_hashes(words))
        unmatched = np.flatnonzero(feature_ids < 0)
        matches = [(np.flatnonzero(feature_ids >= 0), feature_ids[feature_ids >= 0])]
        for n in range(self.longest_gram, 0, -1):
            padded = pc.binary_join_element_wise(" ", words.take(unmatched), " ", "")
            word_ids, hashes = char_ngram_hashes(padded, n)
            feature_ids = self.features.get_indexer(hashes)
            matches.append(
                (unmatched[word_ids[feature_ids >= 0]], feature_ids[feature_ids >= 0])
            )
            unmatched = np.delete(unmatched, word_ids[feature_ids >= 0])
        return tuple(np.hstack(matches))

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = tokenize_normalized(texts, digits=False)
            word_ids, feature_ids = self._evidence(words.vocabulary)
            match_counts = np.maximum(
                np.bincount(word_ids, minlength=len(words.vocabulary)), 1
            )
            log_scores = np.empty((len(texts), len(self.languages)))
            for lang_idx, (lang_feature_ids, gains) in enumerate(self.gains):
                match_gains = np.bincount(lang_feature_ids, gains, len(self.features))[
                    feature_ids
                ]
                log_scores[:, lang_idx] = words.sums(
                    np.bincount(word_ids, match_gains, len(match_counts)) / match_counts
                )
            # Words in a text are highly correlated, so damp the log odds by sqrt(word count).
            log_odds = log_scores - log_scores.max(axis=1, keepdims=True)
            odds = 10 ** (log_odds / np.sqrt(np.maximum(words.counts, 1))[:, None])
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions[has_letters] = log_scores.argmax(axis=1)[has_letters]
            scores[has_letters] = 1 / odds.sum(axis=1)[has_letters]
        return to_struct_array(lang_pred=labels.take(predictions), score=scores)

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` and a confidence ``score`` in [0, 1] for the full text.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Ties are broken by most labelled documents, then by language name.
        """
        return map_text_batches(self._predict, "lang_pred string, score double", text)


def _count_features(sample_df: DataFrame, longest_gram: int) -> DataFrame:
    """Return ``(label, n, feature, count)`` for words and their space-padded character n-grams."""
    tokens = map_text_batches(
        lambda texts: tokenize_normalized(texts, digits=False).lists(), "array<string>"
    )
    words_df = sample_df.select("label", F.explode_outer(tokens).alias("word")).dropna()
    num_partitions = sample_df.sparkSession.sparkContext.defaultParallelism
    word_counts_df = (
        words_df.groupBy("label", "word").count().repartition(num_partitions, "word")
    )
    n = F.col("n")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    lengths = F.sequence(
        F.lit(_WHOLE_WORD), F.least(F.lit(longest_gram), F.length("padded"))
    )
    last_start = F.when(n == _WHOLE_WORD, 1).otherwise(F.length("padded") - n + 1)
    ngrams_df = (
        word_counts_df.withColumn("padded", padded)
        .withColumn("n", F.explode(lengths))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    )
    feature = F.when(n == _WHOLE_WORD, F.col("word")).otherwise(
        F.substr("padded", "start", "n")
    )
    features_df = ngrams_df.select(
        "label", "n", feature.alias("feature"), "count"
    ).where("feature != ' '")
    return features_df.groupBy("label", "n", "feature").agg(
        F.sum("count").alias("count")
    )


def _feature_hashes(table: pa.Table) -> np.ndarray:
    lengths = table["n"].to_numpy()
    hashes = np.empty(len(table), np.uint64)
    for n in np.unique(lengths).tolist():
        strings = (
            table["feature"].filter(lengths == n).combine_chunks().cast(pa.string())
        )
        is_word = n == _WHOLE_WORD
        hashes[lengths == n] = (
            string_hashes(strings) if is_word else char_ngram_hashes(strings, n)[1]
        )
    return hashes


def fit_languages(
    docs: DataFrame,
    sample_rows: int = 10_000,
    longest_gram: int = 5,
    min_frequency: float = 5e-7,
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` of at most ``sample_rows`` documents.

    The sample is stratified equally by language and excludes rows with a null id or language.
    Features below ``min_frequency`` are pruned, so each language has at most ``1 / min_frequency``
    words, with the same limit for n-grams of each length.
    """
    labels_df = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = labelled_sample(docs, labels_df, sample_rows)
    sort_keys = sample.rows.select(-F.col("population"), "label").distinct().collect()
    languages = [label for _, label in sorted(sort_keys)]

    counts = store(_count_features(sample.rows, longest_gram))
    totals_df = counts.rows.groupBy("label", "n").agg(F.sum("count").alias("total"))
    totals_df = totals_df.withColumn(
        "largest", F.max("total").over(Window.partitionBy("n"))
    )
    frequency = F.col("count") / F.col("total")
    gain = F.log10(frequency * F.col("largest") / _UNSEEN_COUNT).alias("gain")
    frequent_df = counts.rows.join(F.broadcast(totals_df), ["label", "n"]).where(
        frequency >= min_frequency
    )
    table = frequent_df.select("label", "n", "feature", gain).toArrow()
    sample.release()
    counts.release()

    features, feature_ids = np.unique(_feature_hashes(table), return_inverse=True)
    gains = table["gain"].to_numpy().astype(np.float32)
    masks = (pc.equal(table["label"], language).to_numpy() for language in languages)
    gains_by_language = [
        (feature_ids[mask].astype(np.int32), gains[mask]) for mask in masks
    ]
    return LanguageModel(languages, longest_gram, pd.Index(features), gains_by_language)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, including duplicates, without a shuffle.

    See :meth:`LanguageModel.predict` for null handling and tie-breaking.
    """
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )
