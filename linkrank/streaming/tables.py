"""Parquet tables for streaming upserts, whose cost scales with batch size rather than table size.

As in an LSM tree, a table consists of a few *parts*, each at least twice as large as the next newer
one. A batch adds a part and compacts only parts of similar size into it, so a row is rewritten once
per doubling of the table. Each part is hash-partitioned into buckets of bounded size by the table's
*scope*, its lookup columns. A lookup reads only the buckets that its values hash to.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import union_all
from linkrank.plans.lineage import scratch_scope, store
from linkrank.plans.settings import PARTITION_ROWS, get_setting
from linkrank.plans.skew import skew_join
from linkrank.sources.versions import OutputFolder, Version, make_table_writer

_HASH_BITS = 20
_BEFORE_ANY_BATCH = -2


class KeyedTable:
    """A single-writer table with one row per key.

    The ``scope`` columns default to the key columns and must not change for a given key. Each write
    records its batch ID, so replaying a batch is idempotent.
    """

    def __init__(
        self, folder: OutputFolder, keys: Sequence[str], scope: Sequence[str] = ()
    ) -> None:
        self.folder = folder
        self._scope = list(scope or keys)
        self._identity = list(dict.fromkeys([*keys, *self._scope]))
        self._written: Version | None = None
        latest = folder.latest()
        self.parts = (
            [*map(folder.version, latest.report["older_parts"]), latest]
            if latest
            else []
        )

    def _bucket(self, bits: int) -> Column:
        scope_hash = F.xxhash64(*[F.col(name) for name in self._scope])
        return F.pmod(scope_hash, F.lit(2**bits)).cast("int").alias("_bucket")

    def _rows(self, part: Version, hashes: Collection[int] | None = None) -> DataFrame:
        buckets = set(part.report["buckets"])
        if hashes is not None:
            buckets &= {value % 2 ** part.report["bits"] for value in hashes}
        paths = [f"{part.path}/_bucket={bucket}" for bucket in sorted(buckets)]
        return part.spark.read.schema(part.schema).parquet(*paths).drop("_bucket")

    def _combined(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. The oldest, largest part is filtered, not aggregated."""
        base_df, *delta_dfs = part_dfs
        if not delta_dfs:
            return base_df
        indexed_dfs = (
            df.withColumn("_order", F.lit(index)) for index, df in enumerate(delta_dfs)
        )
        latest = F.max_by(F.struct(*base_df.columns), "_order").alias("_last")
        latest_df = (
            union_all(indexed_dfs)
            .groupBy(*self._identity)
            .agg(latest)
            .select("_last.*")
        )
        updated_keys_df = union_all(df.select(*self._identity) for df in delta_dfs)
        return latest_df.unionByName(
            base_df.join(updated_keys_df, self._identity, "left_anti")
        )

    def _current(self, hashes: Collection[int] | None = None) -> DataFrame:
        part_dfs = [
            self._rows(part, hashes) for part in self.parts or [self.folder.current()]
        ]
        return self._combined(part_dfs).filter("NOT _gone").drop("_gone")

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return bool(self.parts)

    def includes(self, batch: int) -> bool:
        """Return whether this batch has already been committed."""
        return self.exists() and self.parts[-1].report["batch"] >= batch

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current()

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the scope columns."""
        schema = self.parts[0].schema
        scope_cols = [F.col(name).cast(schema[name].dataType) for name in self._scope]
        hashes = F.collect_set(self._bucket(_HASH_BITS))
        scopes = store(lookup_df.select(*scope_cols).distinct(), hashes=hashes)
        row_count = sum(part.report["count"] for part in self.parts)
        candidates_df = self._current(scopes.measures["hashes"])
        return skew_join(
            candidates_df, scopes.rows, self._scope, "left_semi", row_count
        )

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet."""
        if not self.exists():
            self.upsert(rows, _BEFORE_ANY_BATCH)

    @scratch_scope()
    def upsert(
        self, rows: DataFrame, batch: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete other rows that match ``replacing`` on the scope columns."""
        if self.includes(batch):
            return
        rows = rows.withColumn("_gone", F.lit(False))
        if self.exists() and replacing is not None:
            existing_keys_df = self.read_matching(replacing).select(*self._identity)
            rows = rows.join(existing_keys_df, self._identity, "full").fillna(
                {"_gone": True}
            )
        update = store(rows)

        older = list(self.parts)
        to_merge = [update.rows]
        row_count = update.count
        while older and older[-1].report["count"] <= 2 * row_count:
            row_count += older[-1].report["count"]
            to_merge.insert(0, self._rows(older.pop()))
        rows = (
            self._combined(to_merge)
            if older
            else self._combined(to_merge).filter("NOT _gone")
        )
        num_buckets = math.ceil(
            row_count / get_setting(rows.sparkSession, PARTITION_ROWS)
        )
        bits = min(max(num_buckets - 1, 0).bit_length(), _HASH_BITS)
        self._written = self.folder.publish(
            rows.select("*", self._bucket(bits)).hint("rebalance", "_bucket"),
            make_table_writer("_bucket"),
            facts={
                "batch": batch,
                "bits": bits,
                "older_parts": [part.name for part in older],
            },
            after=self._written,
            buckets=F.collect_set("_bucket"),
        )
        self.parts = [*older, self._written]
