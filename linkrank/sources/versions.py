"""Versioned output directories with atomic commits and no in-place overwrites.

Each write goes to a new subdirectory (``v00000001``, ``v00000002``, ...) and is committed once its
``_REPORT.json`` exists. Readers use the latest committed version. A rerun therefore supersedes the
previous output, while an interrupted run leaves the previous output readable.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkrank.plans.lineage import observe_metrics
from linkrank.sources.filesystem import StoragePath

log = logging.getLogger(__name__)

REPORT_FILE = "_REPORT.json"
_VERSION_DIGITS = 8

Writer = Callable[[DataFrame, str], None]


def make_table_writer(*partition_cols: str) -> Writer:
    """Return a Parquet writer that partitions its output by ``partition_cols``."""
    return lambda rows, path: rows.write.parquet(path, partitionBy=list(partition_cols))


@dataclass(frozen=True)
class Version:
    """A committed output version, with its path, report and schema."""

    spark: SparkSession
    path: str
    report: dict[str, Any]
    schema: StructType

    @property
    def name(self) -> str:
        """The name of the version's subdirectory."""
        return self.path.rpartition("/")[2]

    def table(self) -> DataFrame:
        """Read this version as a DataFrame. It must have been written as Parquet."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


@dataclass(frozen=True)
class OutputFolder:
    """A versioned output directory. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    @property
    def quarantine(self) -> OutputFolder:
        """The output for input records rejected by the job that writes this directory."""
        return OutputFolder(self.spark, f"{self.path}/quarantine")

    def _names(self) -> list[str]:
        return StoragePath(self.spark, self.path).names(
            "v" + "[0-9]" * _VERSION_DIGITS + "*"
        )

    def version(self, name: str) -> Version | None:
        """Return the version in subdirectory ``name``, or ``None`` if it is not committed."""
        commit_marker = StoragePath(self.spark, f"{self.path}/{name}/{REPORT_FILE}")
        if not commit_marker.exists():
            return None
        report = json.loads(commit_marker.read_text())
        schema = StructType.fromJson(report.pop("schema"))
        return Version(self.spark, f"{self.path}/{name}", report, schema)

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self.version, reversed(self._names())))

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return version

    def readable_path(self) -> str:
        """Return the current version's path, or the base path if it is unversioned."""
        return self.current().path if self._names() else self.path

    def publish(
        self,
        rows: DataFrame,
        writer: Writer | None = None,
        *,
        label: str = "",
        facts: Mapping[str, Any] | None = None,
        after: Version | None = None,
        **measures: Column,
    ) -> Version:
        """Write and commit ``rows`` as the next version, by default as a Parquet table.

        The report contains the metadata in ``facts``, plus the row ``count`` and the metrics in
        ``measures``, which are aggregated during the write. The report is also logged. A caller
        that just wrote the latest version can pass it as ``after`` to skip the directory listing.
        """
        names = [after.name] if after else self._names()
        version_id = (
            max((int(name[1 : _VERSION_DIGITS + 1]) for name in names), default=0) + 1
        )
        path = f"{self.path}/v{version_id:0{_VERSION_DIGITS}d}" + (
            f"-{label}" if label else ""
        )
        rows, observation = observe_metrics(rows, **measures)
        (writer or make_table_writer())(rows, path)
        report = {**(facts or {}), **observation.get}
        report_json = json.dumps({**report, "schema": rows.schema.jsonValue()})
        StoragePath(self.spark, f"{path}/{REPORT_FILE}").write_text(report_json)
        log.info("published %s: %s", path, report)
        return Version(self.spark, path, report, rows.schema)
