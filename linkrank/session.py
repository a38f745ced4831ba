"""Spark session setup, tuned for long-running iterative jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from linkrank.plans.settings import is_local

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs delete their superseded checkpoints; this also cleans up the final ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size the codegen cache for a full iteration to avoid recompiling in the next one.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows plan construction in each iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    name: str = "linkrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The library works with any session, but this one is faster."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=config).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
