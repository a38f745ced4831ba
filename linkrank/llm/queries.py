"""Queries that run each operator on a corpus directory, as functions of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``conversations``. Models are trained with one fold of the documents held out for evaluation.
"""

from __future__ import annotations

import logging
import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.chat import format_conversations
from linkrank.llm.decontamination import find_leaks
from linkrank.llm.embedding_dedup import near_duplicate_vectors
from linkrank.llm.language import fit_languages, identify_languages
from linkrank.llm.language_model import score_with_language_model
from linkrank.llm.licenses import scan_licenses
from linkrank.llm.mixing import cyclic_weights, plan_mix
from linkrank.llm.simhash import near_duplicate_groups
from linkrank.llm.token_output import TokenizerConfig, read_token_ids, write_token_ids
from linkrank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from linkrank.plans.lineage import new_temp_path
from linkrank.sources.tables import table_path

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
MIX = {"scale": 1.5, "max_repeats": 2}
SIMHASH = {"shingle_words": 4, "max_distance": 4}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return (doc_fold == fold).alias("held_out")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses that make up a whole document or appear in it as standalone lines."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(
        load_table(spark, data_dir, "documents"), cyclic_weights(*SOURCE_WEIGHTS), **MIX
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


# Water-filling: sources hit their caps in cap / weight order; use the highest candidate level.
SOURCE_TARGETS_SQL = f"""WITH
sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 2 * source_size::DOUBLE AS cap,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - sum(cap) OVER earlier + cap)
        / (sum(weight) OVER () - sum(weight) OVER earlier + weight) AS level
    FROM sources WINDOW earlier AS (ORDER BY cap / weight, source))
SELECT doc_id, size, source_size, least(cap, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def export_token_ids(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to a new directory, then read them back and return per-document metadata.

    ``folder`` defaults to a temporary path on shared storage, and ``tokenizer_dir`` defaults to
    the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = folder or new_temp_path(spark, "token-ids")
    write_token_ids(
        docs, folder, TokenizerConfig(tokenizer_path, END_ID, drops_white_space=True)
    )
    log.info("wrote token ids to %s", folder)
    written = read_token_ids(spark, folder, as_bytes=True)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export packed token files and return each document's offset, length and checksum."""
    return export_token_ids(load_table(spark, data_dir, "documents"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(load_table(spark, data_dir, "documents"), **SIMHASH)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance."""
    docs = load_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, load_table(spark, data_dir, "benchmark"))
    by_document = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("items"),
        F.min("edits").alias("edits"),
    )
    return (
        docs.select("doc_id")
        .join(by_document, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("edits").alias("contaminated"),
            F.coalesce("items", F.array()).alias("item_ids"),
            "edits",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that are a prefix of another."""
    return format_conversations(load_table(spark, data_dir, "conversations"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    held_out = _in_fold(0, 10)
    scored = score_with_language_model(
        load_table(spark, data_dir, "documents"), ~held_out, order=3
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select("doc_id", held_out, *count_cols, "base_score", "score")


# In addition to documents, this query reads a held_out table of the ids excluded from training.
WORD_COUNT_LIKELIHOODS_SQL = f"""WITH
lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
tokens AS (SELECT doc_id, unnest(list_append({_WORDS_SQL}, '')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS seen FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY 1),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the corpus's labelled documents."""
    labels = load_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return fit_toxicity(load_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = score_toxicity(
        load_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", _in_fold(0, 5), "score", "predicted")
