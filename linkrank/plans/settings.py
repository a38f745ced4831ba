"""Session settings that the library reads, and the partition counts derived from them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS = "spark.linkrank.hotKeyRows"
PARTITION_ROWS = "spark.linkrank.partitionRows"

_DEFAULTS = {HOT_KEY_ROWS: 250_000, PARTITION_ROWS: 2_000_000}
_MIN_ROWS_PER_TASK = 100_000
# Beyond this, the overhead of tracking shuffle blocks outweighs the cost of larger partitions.
MAX_PARTITIONS = 100_000
# Every slice rescans the input, so the slice count must not grow with the input size.
_MAX_SLICES = 6


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return enough partitions to use the cores, or a multiple of the core count for large data."""
    num_cores = spark.sparkContext.defaultParallelism
    parallelism = min(num_cores, math.ceil(num_rows / _MIN_ROWS_PER_TASK))
    min_partitions = math.ceil(num_rows / get_setting(spark, PARTITION_ROWS))
    if min_partitions <= num_cores:
        return max(2, parallelism, min_partitions)
    return min(math.ceil(min_partitions / num_cores) * num_cores, MAX_PARTITIONS)


def slices(spark: SparkSession, num_rows: int, key: str) -> list[Column]:
    """Return predicates that split rows by ``key`` hash, to limit a shuffle's peak disk usage."""
    rows_per_slice = (
        get_setting(spark, PARTITION_ROWS) * spark.sparkContext.defaultParallelism
    )
    num_slices = min(math.ceil(num_rows / rows_per_slice), _MAX_SLICES)
    if num_slices <= 1:
        return [F.lit(True)]
    return [
        F.pmod(F.xxhash64(key), F.lit(num_slices)) == index
        for index in range(num_slices)
    ]


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count to match already partitioned data."""
    return overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def allow_colocated_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow shuffle-free joins of data that is co-partitioned on a subset of the join keys."""
    return overridden(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def dropping_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection and accumulate across iterations.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def disable_adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable AQE, which hides the partitioning of checkpoints and caches.

    Iterative jobs size their partitions and handle skew up front, so they gain nothing from
    re-planning, and they save a shuffle per iteration when Spark knows their state's partitioning.
    """
    return overridden(spark, {"spark.sql.adaptive.enabled": "false"})
