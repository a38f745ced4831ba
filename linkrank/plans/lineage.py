"""Truncate lineage by materializing to shared storage, so long jobs survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.settings import (
    dropping_shuffles,
    disable_adaptive_execution,
    is_local,
)
from linkrank.sources.filesystem import StoragePath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_LARGEST_ESTIMATE = 10**400


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame on shared storage, with its row count and the metrics observed on write."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    folder: str | None

    def release(self) -> None:
        """Delete the backing files. Call this only when the rows will not be read again."""
        if self.folder is not None:
            StoragePath(self.rows.sparkSession, self.folder).remove()


_scope: ContextVar[list[MaterializedTable] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release every table materialized within the context, or a decorated function, on exit.

    Operators return lazy DataFrames that still depend on their materialized tables, so the scope
    should be opened by the caller that writes the result to permanent storage.
    """
    tables: list[MaterializedTable] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.release()


def _saved(
    rows: DataFrame, observation: Observation, folder: str | None
) -> MaterializedTable:
    metrics = observation.get
    table = MaterializedTable(rows, metrics.pop("count"), metrics, folder)
    if (tables := _scope.get()) is not None:
        tables.append(table)
    return table


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_dir
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="linkrank-")
    if active_dir is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``count`` and the given aggregates on the next action.

    Do not shuffle afterwards: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    exprs = [
        metric.alias(name)
        for name, metric in {"count": F.count("*"), **measures}.items()
    ]
    return rows.observe(observation, *exprs), observation


def _has_small_size_estimate(rows: DataFrame) -> bool:
    """Return whether the plan's size estimate is within the limit, or False if unavailable."""
    try:
        return (
            rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            <= _LARGEST_ESTIMATE
        )
    except (AttributeError, Py4JError):
        return False


def _get_checkpoint_dir(rows: DataFrame) -> str | None:
    """Return the checkpoint's directory, or None if unavailable, which leaves cleanup to Spark."""
    try:
        return rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
    except (AttributeError, Py4JError):
        return None


def checkpoint(rows: DataFrame, **measures: Column) -> MaterializedTable:
    """Write a reliable checkpoint, preserving the partitioning for the next join.

    A checkpoint inherits its plan's size estimate, and a loop that self-joins its state squares
    that estimate on every iteration. Before the number grows large enough to slow down the planner,
    this falls back to :func:`store`, which resets the estimate.
    """
    get_shared_dir(rows.sparkSession)
    with disable_adaptive_execution(rows.sparkSession), dropping_shuffles(
        rows.sparkSession
    ):
        observed, observation = observe_metrics(rows, **measures)
        if not _has_small_size_estimate(observed):
            return store(rows, **measures)
        checkpointed = observed.checkpoint()
    return _saved(checkpointed, observation, _get_checkpoint_dir(checkpointed))


def store(rows: DataFrame, **measures: Column) -> MaterializedTable:
    """Write a temporary Parquet table, which is compact, supports pruning and has a known size."""
    spark = rows.sparkSession
    path = new_temp_path(spark, "scratch")
    with dropping_shuffles(spark):
        rows, observation = observe_metrics(rows, **measures)
        rows.write.parquet(path)
    return _saved(spark.read.schema(rows.schema).parquet(path), observation, path)
