"""Convert raw documents to packed token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its
result is written as Parquet to the shared directory and read back by the next stage, so losing an
executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import queries
from linkrank.llm.decontamination import drop_contaminated
from linkrank.llm.mixing import cyclic_weights, mix_sources
from linkrank.llm.simhash import drop_near_duplicates
from linkrank.llm.toxicity import drop_toxic
from linkrank.plans.lineage import new_temp_path, scratch_scope
from linkrank.session import get_session
from linkrank.sources.filesystem import StoragePath

TOKEN_FOLDER = "spark.linkrank.tokenFolder"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, **queries.SIMHASH)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, queries.load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_sources(docs, cyclic_weights(*queries.SOURCE_WEIGHTS), **queries.MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's offset in them.

    Files go to the new directory configured by ``TOKEN_FOLDER``, or the shared directory if unset.
    """
    return queries.export_token_ids(docs, spark.conf.get(TOKEN_FOLDER, None))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return ``(doc_id, start, n_tokens, ids_crc32)`` per output document.

    A document sampled twice during mixing has two rows. Null and empty texts pass the toxicity and
    contamination filters and count as duplicates of each other. Repeated rows are deduplicated.
    Extra columns pass through every stage but the last, and empty input yields an empty corpus.
    """
    docs = queries.load_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        stage_path = new_temp_path(spark, f"stage-{name}")
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        if previous_path:
            StoragePath(spark, previous_path).remove()
        docs = spark.read.parquet(stage_path)
        previous_path = stage_path
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    spark = get_session("corpus-pipeline", {TOKEN_FOLDER: args.output})
    print(f"{run(spark, args.corpus).count()} documents written to {args.output}")


if __name__ == "__main__":
    main()
