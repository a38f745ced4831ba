"""Parquet file source and state management for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.lineage import scratch_scope, store
from linkrank.sources.filesystem import StoragePath
from linkrank.sources.tables import SCHEMAS, create_literal_df
from linkrank.sources.versions import OutputFolder
from linkrank.streaming.tables import KeyedTable

BatchHandler = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]

FILES_PER_BATCH = 1000

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class Feed:
    """Source, storage location and trigger settings for a streaming job.

    Attributes:
        source: A directory that Parquet files are moved into, or a single file.
        folder: The job's dedicated directory on shared storage for tables and checkpoints. Reuse
            it to resume the job.
        files_per_batch: Maximum number of files per micro-batch.
        interval: Trigger interval, such as ``"1 minute"``. If set, the job runs until stopped. By
            default it processes the available files and returns.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None

    def rows(self, table_name: str) -> DataFrame:
        """Read the source as a stream using the declared schema of ``table_name``."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not StoragePath(self.spark, self.source).is_file():
            return reader.parquet(self.source)
        # File streams require a directory or a glob, so match a single file with a glob pattern.
        parent, slash, name = self.source.rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")

    def output(self, name: str) -> OutputFolder:
        """Return a versioned output that each batch replaces in full."""
        return OutputFolder(self.spark, f"{self.folder}/{name}")

    def table(
        self, name: str, keys: Sequence[str], scope: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table that each batch upserts by key and reads by ``scope`` or by key."""
        return KeyedTable(self.output(name), keys, scope)

    def run(
        self, df: DataFrame, handler: BatchHandler, get_rejected: Transform
    ) -> None:
        """Pass each micro-batch to ``handler`` and quarantine the rows from ``get_rejected``.

        The source is read once. After a failure Spark replays the last batch with the same ID, so
        ``handler`` must be idempotent. If there are no batches to process, it is called with an
        empty one so that its tables always exist.
        """
        processed_batch_ids: list[int] = []

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            staged_df = self.spark.read.schema(batch_df.schema).parquet(
                store(batch_df).folder
            )
            quarantine_path = f"{self.folder}/quarantine/batch={batch_id}"
            if not StoragePath(self.spark, f"{quarantine_path}/_SUCCESS").exists():
                get_rejected(staged_df).write.parquet(quarantine_path, mode="append")
            handler(staged_df, batch_id)
            processed_batch_ids.append(batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=f"{self.folder}/progress")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not processed_batch_ids:
            process_batch(
                create_literal_df(self.spark, df.schema.toDDL()), _BEFORE_FIRST_BATCH
            )
