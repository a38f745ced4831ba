"""Joins and ordered aggregates that stay balanced under data skew.

Hot keys are detected by sampling. The sample only determines how a key's rows are distributed, so
it can affect a job's performance but never its result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.plans.lineage import store
from linkrank.plans.settings import (
    HOT_KEY_ROWS,
    MAX_PARTITIONS,
    choose_num_partitions,
    get_setting,
)

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_HOT_KEY = 8
_MAX_SPLITS_PER_SIDE = 4096
_DIGEST = "_hot_key_digest"
_SALTS = "_hot_key_salts"
_SALT = "_hot_key_salt"


@dataclass(frozen=True)
class HotKeys:
    """A table of the keys with too many rows for one task, and the salt count for each."""

    digest: Column
    table: DataFrame

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        hashed = rows.withColumn(_DIGEST, self.digest)
        return hashed.join(F.broadcast(self.table), _DIGEST, how).drop(_DIGEST)

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._joined(rows, "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self._joined(rows, "left_anti")

    def join(
        self, rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Join after salting the hot keys in ``rows`` and replicating ``lookup`` for each salt."""
        num_salts = F.coalesce(_SALTS, F.lit(1))
        bigint_cols = [
            rows[i] for i, (_, dtype) in enumerate(rows.dtypes) if dtype == "bigint"
        ]
        # The partition id spreads even duplicate rows and, unlike a counter, is stable on retry.
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *bigint_cols), num_salts)
        salted = self._joined(rows, "left").withColumn(_SALT, salt).drop(_SALTS)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        replicated = (
            self._joined(lookup, "left").withColumn(_SALT, all_salts).drop(_SALTS)
        )
        return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> HotKeys | None:
    """Return the values of ``keys`` with too many rows for one task, or None if there are none.

    A key with under a millionth of the rows fills less than a tenth of even the smallest partition,
    so it is not hot. This caps the broadcast table at a million rows for any input.
    ``at_most`` is a known upper bound on rows per key; below the threshold, sampling is skipped.
    """
    threshold = get_setting(rows.sparkSession, HOT_KEY_ROWS)
    if at_most is not None and at_most < threshold:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    # Cast so that the same keys hash identically in a DataFrame with different key types.
    dtypes = dict(rows.dtypes)
    digest = F.xxhash64(*[F.col(key).try_cast(dtypes[key]) for key in keys])
    size = F.col("size")
    sampled = rows.select(*keys).sample(fraction, seed=0).groupBy(digest.alias(_DIGEST))
    key_counts = sampled.agg(F.count("*").alias("size"))
    candidates = store(
        key_counts.filter(size >= threshold * fraction), sampled=F.sum(size)
    )
    if not candidates.count:
        candidates.release()
        return None
    min_size = max(
        threshold * fraction, candidates.measures["sampled"] / (10 * MAX_PARTITIONS)
    )
    num_salts = F.ceil(_SALTS_PER_HOT_KEY * size / min_size).alias(_SALTS)
    return HotKeys(
        digest, candidates.rows.filter(size >= min_size).select(_DIGEST, num_salts)
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    return (
        rows.join(lookup, keys, how)
        if hot_keys is None
        else hot_keys.join(rows, lookup, keys, how)
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` with ``lookup``, which has one row (or a small, bounded number) per key.

    Runs a single join with hot keys salted. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. ``like`` is a DataFrame with the same keys as ``rows`` that is cheaper to sample.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = find_hot_keys(rows if like is None else like, keys, at_most)
    return _salted_join(rows, lookup, keys, how, hot_keys)


def join_link_endpoints(
    links: DataFrame, pages: DataFrame, how: str = "inner", at_most: int | None = None
) -> DataFrame:
    """Join page columns onto both link endpoints, as ``src_<column>`` and ``dst_<column>``."""
    joined = links
    for endpoint in ("src", "dst"):
        prefixed = pages.toDF(
            *[
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in pages.columns
            ]
        )
        joined = _salted_join(
            joined, prefixed, [endpoint], how, find_hot_keys(links, [endpoint], at_most)
        )
    return joined


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Each hot key's cross product is split into a grid of tiles that are distributed across tasks.
    Both inputs are scanned twice, so they should be cheap to read.
    """
    spark = left.sparkSession
    tile_size = get_setting(spark, HOT_KEY_ROWS)
    grid_cols = ["_row", "_column"]

    def count_by_key(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count("*").cast("double").alias(name))

    def choose_num_splits(name: str) -> Column:
        return F.least(
            F.ceil(F.col(name) / math.sqrt(tile_size)), F.lit(_MAX_SPLITS_PER_SIDE)
        )

    # Treat unmatched keys as having one match, since their rows would also skew the shuffle.
    key_counts = (
        count_by_key(left, "_row")
        .join(count_by_key(right, "_column"), key, "full")
        .fillna(1, grid_cols)
    )
    hot_keys = store(
        key_counts.withColumn("_matches", F.col("_row") * F.col("_column"))
        .filter(F.col("_matches") > tile_size)
        .withColumns({name: choose_num_splits(name) for name in grid_cols}),
        matches=F.sum("_matches"),
    )
    if not hot_keys.count:
        return left.join(right, key)

    def exclude_hot_keys(rows: DataFrame) -> DataFrame:
        return skew_join(rows, hot_keys.rows, key, "left_anti")

    def partition_by_tile(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), salt_col)
        salted = skew_join(rows, hot_keys.rows.drop("_matches"), key).withColumn(
            salt_col, salt
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated.repartition(
            choose_num_partitions(spark, hot_keys.measures["matches"]), key, *grid_cols
        )

    joined_tiles = partition_by_tile(left, "_row", "_column").join(
        partition_by_tile(right, "_column", "_row"), [key, *grid_cols]
    )
    return (
        exclude_hot_keys(left)
        .join(exclude_hot_keys(right), key)
        .unionByName(joined_tiles.drop(*grid_cols))
    )


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``position``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def global_top_n(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order``, numbered in ``position``."""
    entry = F.struct(*order, F.struct(*rows.columns).alias("row"))
    top_rows = (
        rows.orderBy(*order)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    numbered = top_rows.select(F.posexplode("best").alias("index", "entry"))
    return numbered.select((F.col("index") + 1).alias("position"), "entry.row.*")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a group that can be merged from partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        """Sum the preceding values (0 if there are none)."""
        return cls(
            value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
        )

    @classmethod
    def count(cls) -> RunningAggregate:
        """Count the preceding rows."""
        return cls.sum(F.lit(1))

    @classmethod
    def min(cls, value: Column) -> RunningAggregate:
        """Take the minimum of the preceding values (null if there are none)."""
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column) -> RunningAggregate:
        """Take the maximum of the preceding values (null if there are none)."""
        return cls(value, F.max, F.greatest)


def _aggregate_preceding_rows(
    group: Sequence[str],
    order: Sequence[Column | str],
    measure: RunningAggregate,
    value: Column,
) -> Column:
    window = Window.partitionBy(*group).orderBy(*order)
    return measure.aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregates_by_range(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per range partition, offset by the totals of preceding ranges."""
    # Range boundaries are sampled; materialize the rows so both reads below see the same ranges.
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = store(partitioned, ranges=F.zeroifnull(F.max("_range")) + 1)
    range_keys = ["_range", *group]
    offset_measures = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    totals = materialized.rows.groupBy(*range_keys).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in offset_measures.items()
        ]
    )
    # One row per range plus one per hot group, regardless of the data size.
    offsets = totals.withColumns(
        {
            name: _aggregate_preceding_rows(group, ["_range"], measure, F.col(name))
            for name, measure in offset_measures.items()
        }
    )
    result_cols = {
        name: measure.combine(
            _aggregate_preceding_rows(range_keys, order, measure, measure.value),
            F.col(f"_carried_{name}"),
        )
        for name, measure in measures.items()
    }
    repartitioned = materialized.rows.repartitionById(
        materialized.measures["ranges"], "_range"
    )
    return (
        repartitioned.join(F.broadcast(offsets), range_keys)
        .withColumns(result_cols)
        .drop("_range", *offset_measures)
    )


def with_tiebreak(rows: DataFrame) -> DataFrame:
    """Add a unique ``tiebreak`` column, materialized so that it is stable across retries."""
    return store(rows.withColumn("tiebreak", F.monotonically_increasing_id())).rows


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    at_most: int | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, without forcing a group into one task.

    Hot groups, or all rows when ``group`` is empty, are range-partitioned by ``order``. The group
    columns must not be null. Rows that tie on ``order`` stay in one partition, so inputs with
    unbounded duplicates should go through :func:`with_tiebreak` first. ``at_most`` is a known
    upper bound on rows per group.
    """
    if not group:
        return _running_aggregates_by_range(rows, group, order, measures)
    window_cols = {
        name: measure.combine(
            _aggregate_preceding_rows(group, order, measure, measure.value), F.lit(None)
        )
        for name, measure in measures.items()
    }
    hot_keys = find_hot_keys(rows, group, at_most)
    if hot_keys is None:
        return rows.withColumns(window_cols)
    hot_results = _running_aggregates_by_range(
        hot_keys.only(rows), group, order, measures
    )
    return hot_keys.without(rows).withColumns(window_cols).unionByName(hot_results)
