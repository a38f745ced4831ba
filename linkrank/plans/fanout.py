"""Pre-partitioned, cached links for algorithms that propagate values on every iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.settings import (
    disable_adaptive_execution,
    override_shuffle_partitions,
)
from linkrank.plans.skew import HotKeys, find_hot_keys


@contextmanager
def cached(rows: DataFrame, partitions: int, *keys: str) -> Iterator[DataFrame]:
    """Cache the rows within the context, hash-partitioned by ``keys`` or round-robin if none."""
    with disable_adaptive_execution(rows.sparkSession):
        rows = rows.repartition(partitions, *keys).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Fanout:
    """Cached links that can be joined on their source repeatedly without being shuffled."""

    keys: list[str]
    links: DataFrame
    hot: HotKeys | None = None
    hot_links: DataFrame | None = None

    @property
    def all_links(self) -> DataFrame:
        """All links, including those of hot sources."""
        return (
            self.links if self.hot is None else self.links.unionByName(self.hot_links)
        )

    def send(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each link to its source's row in ``values``, which has one row per ``id``.

        If ``how`` is ``left_anti``, return the links whose source is missing from ``values``.
        """
        values = values.withColumnRenamed("id", "src")
        joined = self.links.join(values.hint("shuffle_hash"), self.keys, how)
        if self.hot is None:
            return joined
        hot_values = F.broadcast(self.hot.only(values))
        return joined.unionByName(self.hot_links.join(hot_values, self.keys, how))

    def total(self, values: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Join each link to its source's values and sum ``exprs`` by target."""
        sums = [F.sum(expr).alias(name) for name, expr in exprs.items()]
        return self.send(values).groupBy(F.col("dst").alias("id")).agg(*sums)


@contextmanager
def fanout(
    links: DataFrame,
    partitions: int,
    at_most: int | None = None,
    keys: Sequence[str] = ("src",),
    pack: Callable[[DataFrame], DataFrame] = lambda links: links,
) -> Iterator[Fanout]:
    """Partition links by source, distributing those of hot sources round-robin to avoid skew.

    The values of hot sources, one row per hot key, are broadcast to their links. ``at_most`` is a
    known upper bound on the number of links per source. Within the context, shuffles use the same
    partition count, so values grouped by target can be joined again without another shuffle.
    ``pack`` runs after hot-key detection and may combine several links of a source into one row.
    """
    hot_keys = find_hot_keys(links, keys, at_most)
    with ExitStack() as stack:
        enter = stack.enter_context
        enter(override_shuffle_partitions(links.sparkSession, partitions))
        non_hot_links = links if hot_keys is None else hot_keys.without(links)
        links_by_source = enter(cached(pack(non_hot_links), partitions, *keys))
        hot_links = (
            None
            if hot_keys is None
            else enter(cached(pack(hot_keys.only(links)), partitions))
        )
        yield Fanout(list(keys), links_by_source, hot_keys, hot_links)
