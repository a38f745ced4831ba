"""Iterative PageRank: damped random walks over a graph that is partitioned once.

Links are cached by source and pages by id, using the same partitioner. Each iteration runs a
co-partitioned join of ranks and links, shuffles the partially aggregated contributions by target,
runs a co-partitioned join with the pages and checkpoints. That is one shuffle and one job per
iteration. The dangling mass for the next iteration is observed while the checkpoint is written, so
only a few scalars are sent to the driver.

Multiple walks over the same links are computed together, one column each, and share all of that
work. For a long run on a large graph with known sites, the graph is partitioned by site and packed
into arrays, which keeps most contributions partition-local. When walks differ only in their damping
factor, contributions are computed for just one of them.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import is_finite, or_zero, ratio, non_inlined_literal
from linkrank.model import DAMPING, check_damping, check_iterations, check_page_count
from linkrank.operators.graph import PageId, is_page, union_all, usable_links
from linkrank.operators.packed_steps import WalkStep, next_ranks, send_shares
from linkrank.plans.arrays import arrays_to_rows, filter_arrays_by_name
from linkrank.plans.fanout import Fanout, cached, fanout
from linkrank.plans.lineage import MaterializedTable, checkpoint
from linkrank.plans.locality import (
    SITE,
    has_sites,
    hash_sites,
    should_partition_by_site,
)
from linkrank.plans.packing import (
    PackedGraph,
    choose_num_packed_partitions,
    is_packable,
    packed_graph,
)
from linkrank.plans.settings import choose_num_partitions, override_shuffle_partitions

log = logging.getLogger(__name__)

PROMINENT = 100
# With fewer iterations, partitioning the graph by site costs more than it saves.
_STEPS_WORTH_PLACING = 5


@dataclass(frozen=True)
class Walk:
    """Configuration for one rank vector.

    Attributes:
        name: The output column for the ranks.
        alpha: The damping factor: the probability of following a link rather than teleporting.
        weight: A non-negative link column. A page distributes its rank in proportion to it,
            or uniformly if it is omitted.
        jump: A non-negative page column with teleport weights. Teleports and dangling mass are
            distributed in proportion to it, or uniformly if it is omitted.
        start: A page column with the initial ranks, which are not renormalised.
            Defaults to the teleport distribution.

    Null ``jump`` and ``start`` values are treated as 0.
    """

    name: str = "rank"
    alpha: float = DAMPING
    weight: str | None = None
    jump: str | None = None
    start: str | None = None

    def __post_init__(self) -> None:
        check_damping(self.alpha)


@dataclass(frozen=True)
class StepMetrics:
    """Metrics for one iteration of one walk.

    Attributes:
        dangling_mass: The rank not passed on to any page, at the start of the iteration.
        total_rank: The sum of the ranks after the iteration.
        change: The sum of the absolute rank changes (L1 norm).
        relative_change: The largest relative change of any rank. The denominator has a lower
            bound of ``PROMINENT`` times the average rank.

    The two change metrics are computed only for runs with a stopping condition.
    """

    walk: str
    iteration: int
    dangling_mass: float
    total_rank: float
    change: float | None = None
    relative_change: float | None = None


@dataclass(frozen=True)
class RankingResult:
    """Final ranks (``id`` and a column per walk), page count and per-iteration history of a run."""

    ranks: DataFrame
    pages: int
    trace: list[StepMetrics]
    snapshots: list[DataFrame]


def _link_weight(name: str | None) -> Column:
    return F.col(name) if name else F.lit(1)


def _out_weight_col_name(weight: str | None) -> str:
    """Return the name of the column holding a page's total out-link weight."""
    return f"_out_{weight or ''}"


def _dangling_col_name(weight: str | None) -> str:
    """Return the name of the column holding the dangling fraction of a page's rank."""
    return f"_dangling_{weight or ''}"


def _build_page_table(
    links: DataFrame,
    extra_page_dfs: Sequence[DataFrame],
    weights: Sequence[str | None],
    sentinel: PageId | None,
) -> DataFrame:
    """Build one row per source or extra page, with link totals and any site, in one shuffle."""
    is_dangling = ~is_page("dst", sentinel)
    sources = links.select(
        F.col("src").alias("id"),
        F.lit(1).alias("_links"),
        *[_link_weight(name).alias(_out_weight_col_name(name)) for name in weights],
        *[
            F.when(is_dangling, _link_weight(name))
            .otherwise(0)
            .alias(_dangling_col_name(name))
            for name in weights
        ],
    )
    agg_exprs = [F.count("_links").alias("_links")]
    for name in weights:
        out_weight = F.sum(_out_weight_col_name(name))
        dangling_fraction = ratio(
            F.sum(_dangling_col_name(name)), out_weight, otherwise=1.0
        )
        agg_exprs += [
            out_weight.alias(_out_weight_col_name(name)),
            dangling_fraction.alias(_dangling_col_name(name)),
        ]
    page_rows = union_all([sources, *extra_page_dfs]).filter(is_page("id", sentinel))
    if SITE in page_rows.columns:
        agg_exprs.append(F.min(SITE).alias(SITE))
    return page_rows.groupBy("id").agg(*agg_exprs)


def _jump_weight(walk: Walk) -> Column:
    return or_zero(walk.jump) if walk.jump else F.lit(1.0)


def _start_weight(walk: Walk) -> Column:
    return or_zero(walk.start) if walk.start else _jump_weight(walk)


def _checkpoint_pages_with_metrics(
    pages: DataFrame, walks: Sequence[Walk]
) -> MaterializedTable:
    """Checkpoint the pages, collecting the graph size and the metrics for the first iteration."""
    metrics = {"links": F.sum("_links"), "most_links": F.max("_links")}
    for walk in walks:
        metrics[f"jump_{walk.name}"] = F.sum(_jump_weight(walk))
        dangling = _start_weight(walk) * F.col(_dangling_col_name(walk.weight))
        metrics[f"dangling_{walk.name}"] = F.sum(dangling)
    metrics = {name: F.zeroifnull(value) for name, value in metrics.items()}
    if initial_ranks := [or_zero(walk.start) for walk in walks if walk.start]:
        metrics["unusable"] = F.min(
            F.when(~F.forall(F.array(*initial_ranks), is_finite), F.col("id"))
        )
    page_table = checkpoint(pages, **metrics)
    if (invalid_page := page_table.measures.get("unusable")) is not None:
        raise ValueError(f"page {invalid_page} must start from a single, finite rank")
    return page_table


def _previous_rank_col_name(walk: Walk) -> str:
    """Return the name of the column holding a walk's ranks from the previous iteration."""
    return f"_earlier_{walk.name}"


def _build_step_metrics(
    walk: Walk, pages: int, track_change: bool
) -> dict[str, Column]:
    rank = F.col(walk.name)
    metrics = {
        "total": F.sum(rank),
        "dangling": F.sum(rank * F.col(_dangling_col_name(walk.weight))),
    }
    if track_change:
        change = F.abs(rank - F.col(_previous_rank_col_name(walk)))
        denominator = F.greatest(rank, F.lit(PROMINENT / max(pages, 1)))
        metrics |= {"change": F.sum(change), "relative": F.max(change / denominator)}
    return {f"{name}_{walk.name}": or_zero(metric) for name, metric in metrics.items()}


def _find_base_walk(walk: Walk, walks: Sequence[Walk]) -> Walk:
    """Return the walk from which this walk's updates are derived, which may be the walk itself.

    When a walk starts from its teleport distribution, iteration t changes its ranks by
    ``alpha ** t`` times a vector that does not depend on ``alpha``. The walk with the highest
    damping factor is used as the base, so that rounding errors are scaled down.
    """
    if walk.start:
        return walk
    candidates = [
        w
        for w in walks
        if not w.start and (w.weight, w.jump) == (walk.weight, walk.jump)
    ]
    return max(candidates, key=lambda candidate: candidate.alpha)


def _delta_scale_factor(walk: Walk, base_walk: Walk, iteration: int) -> float:
    """Return the ratio of a walk's rank delta to that of its base walk at this iteration."""
    return (walk.alpha / (base_walk.alpha or 1)) ** iteration


def _jump(walk: Walk) -> str:
    """Return the name of the array holding a walk's teleport probability for each page."""
    return f"_jump_{walk.name}"


def _jump_total(
    walk: Walk, page_table: MaterializedTable, num_pages: int | None
) -> float:
    """Return the normalisation constant for a walk's teleport weights."""
    total = page_table.measures[f"jump_{walk.name}"]
    return (total if walk.jump else num_pages or total) or 1.0


def _initial_rank(walk: Walk, total: float) -> Column:
    return (_start_weight(walk) / (1.0 if walk.start else total)).alias(walk.name)


class _Walker(ABC):
    """Walk state between iterations. ``totals`` maps each walk to its total teleport weight."""

    def __init__(
        self, totals: Mapping[Walk, float], page_table: MaterializedTable
    ) -> None:
        self._walks = list(totals)
        self._leaders = list(
            dict.fromkeys(_find_base_walk(walk, self._walks) for walk in totals)
        )
        self._mass = {
            walk.name: page_table.measures[f"dangling_{walk.name}"]
            / (1.0 if walk.start else total)
            for walk, total in totals.items()
        }

    @property
    @abstractmethod
    def ranks(self) -> DataFrame:
        """The current ranks, as ``id`` and one column per walk."""

    @abstractmethod
    def _advance(self, iteration: int) -> MaterializedTable:
        """Advance to the next state and return it with its metrics."""

    def _jumping(self, walk: Walk) -> float:
        return 1 - walk.alpha + walk.alpha * self._mass[walk.name]

    def step(self, iteration: int) -> tuple[MaterializedTable, list[StepMetrics]]:
        """Advance all walks by one iteration."""
        state = self._advance(iteration)
        step_metrics = [
            StepMetrics(
                name,
                iteration,
                mass,
                state.measures[f"total_{name}"],
                state.measures.get(f"change_{name}"),
                state.measures.get(f"relative_{name}"),
            )
            for name, mass in self._mass.items()
        ]
        self._mass = {name: state.measures[f"dangling_{name}"] for name in self._mass}
        return state, step_metrics


class _RowWalker(_Walker):
    """Runs walks with one row per page, reusing column expressions across iterations."""

    def __init__(
        self,
        totals: Mapping[Walk, float],
        page_table: MaterializedTable,
        pages: DataFrame,
        hops: Sequence[Fanout],
        track_change: bool,
    ) -> None:
        super().__init__(totals, page_table)
        self._pages = pages
        self._hops = hops
        self._track_change = track_change
        self._fixed = [F.col("id")]
        for weight in dict.fromkeys(walk.weight for walk in totals):
            self._fixed += [
                F.col(_out_weight_col_name(weight)),
                F.col(_dangling_col_name(weight)),
            ]
        base_walks = self._leaders
        self._per_weight = [
            F.try_divide(w.name, _out_weight_col_name(w.weight)).alias(w.name)
            for w in base_walks
        ]
        self._received = {
            w.name: F.col(w.name) * _link_weight(w.weight) for w in base_walks
        }
        self._followed = {
            walk.name: walk.alpha * or_zero(walk.name) for walk in base_walks
        }
        self._jump = {
            walk.name: _jump_weight(walk) / totals[walk] for walk in base_walks
        }
        self._measures: dict[str, Column] = {}
        for walk in totals:
            self._measures |= _build_step_metrics(walk, page_table.count, track_change)
        self._state = pages.select(
            *self._fixed, *starmap(_initial_rank, totals.items())
        )

    @property
    def ranks(self) -> DataFrame:
        return self._state.select("id", *[walk.name for walk in self._walks])

    def _inflow(self) -> DataFrame:
        """Sum each page's incoming rank contributions, with one column per base walk."""
        contributions = self._state.select("id", *self._per_weight)
        for hop in self._hops:
            contributions = hop.total(contributions, self._received)
        return contributions

    def _next_rank(self, walk: Walk, iteration: int) -> Column:
        base_walk = _find_base_walk(walk, self._walks)
        teleport_mass = non_inlined_literal(self._jumping(base_walk), "id")
        rank = (
            teleport_mass * self._jump[base_walk.name] + self._followed[base_walk.name]
        )
        if base_walk == walk:
            return rank
        scale = non_inlined_literal(
            _delta_scale_factor(walk, base_walk, iteration), "id"
        )
        return scale * rank + (
            F.col(_previous_rank_col_name(walk))
            - scale * F.col(_previous_rank_col_name(base_walk))
        )

    def _advance(self, iteration: int) -> MaterializedTable:
        contributions, previous_cols = self._inflow(), []
        if self._track_change or len(self._received) < len(self._walks):
            # Use a union because a join would square the size estimate on every iteration.
            previous_cols = [_previous_rank_col_name(walk) for walk in self._walks]
            grouped = union_all(
                [contributions, self.ranks.toDF("id", *previous_cols)]
            ).groupBy("id")
            contributions = grouped.agg(
                *[F.max(name).alias(name) for name in (*self._received, *previous_cols)]
            )
        rank_cols = [
            self._next_rank(walk, iteration).alias(walk.name) for walk in self._walks
        ]
        joined = self._pages.join(contributions.hint("shuffle_hash"), "id", "left")
        state = checkpoint(
            joined.select(*self._fixed, *rank_cols, *previous_cols), **self._measures
        )
        self._state = state.rows
        return state


class _PackedWalker(_Walker):
    """Runs walks on per-partition arrays, over a graph packed with :meth:`columns`."""

    def __init__(
        self,
        totals: Mapping[Walk, float],
        page_table: MaterializedTable,
        graph: PackedGraph,
        track_change: bool,
    ) -> None:
        super().__init__(totals, page_table)
        self._graph = graph
        self._prominent = PROMINENT / page_table.count
        self._schema = page_table.rows.select(
            "id", *starmap(_initial_rank, totals.items())
        ).schema
        agg_funcs = {"total": F.sum, "dangling": F.sum}
        if track_change:
            agg_funcs |= {"change": F.sum, "relative": F.max}
        self._measures = {
            f"{metric}_{walk.name}": agg_func(
                F.col("measures")[f"{metric}_{walk.name}"]
            )
            for walk in totals
            for metric, agg_func in agg_funcs.items()
        }
        self._state = graph.arrays

    @staticmethod
    def columns(totals: Mapping[Walk, float]) -> list[Column]:
        """Return the page columns required by the walks."""
        columns = {}
        for walk, total in totals.items():
            columns[walk.name] = _initial_rank(walk, total)
            columns[_jump(walk)] = _jump_weight(walk) / total
            columns |= {
                name: or_zero(name)
                for name in (
                    _out_weight_col_name(walk.weight),
                    _dangling_col_name(walk.weight),
                )
            }
        return [column.alias(name) for name, column in columns.items()]

    @property
    def ranks(self) -> DataFrame:
        return arrays_to_rows(self._state, self._schema)

    def _move(self, walk: Walk, iteration: int) -> WalkStep:
        derived_walks = [
            w
            for w in self._walks
            if w != walk and _find_base_walk(w, self._walks) == walk
        ]
        array_names = (
            walk.name,
            walk.weight,
            _out_weight_col_name(walk.weight),
            _dangling_col_name(walk.weight),
            _jump(walk),
        )
        scale_factors = {
            w.name: _delta_scale_factor(w, walk, iteration) for w in derived_walks
        }
        return WalkStep(*array_names, walk.alpha, self._jumping(walk), scale_factors)

    def _advance(self, iteration: int) -> MaterializedTable:
        steps = [self._move(walk, iteration) for walk in self._leaders]
        updated_arrays = self._graph.exchange(
            filter_arrays_by_name(self._state, self._schema.names),
            [name for step in steps for name in (step.out, step.dangling, step.jump)],
            partial(send_shares, steps),
            partial(next_ranks, steps, self._prominent),
        )
        state = checkpoint(updated_arrays, **self._measures)
        self._state = state.rows
        return state


def run_walks(
    edges: DataFrame,
    iterations: int,
    walks: Sequence[Walk] = (Walk(),),
    *,
    vertices: DataFrame | None = None,
    attributes: DataFrame | None = None,
    relay: DataFrame | None = None,
    sentinel: PageId | None = None,
    num_pages: int | None = None,
    partitions: int | None = None,
    until: Callable[[StepMetrics], bool] | None = None,
    keep_snapshots: bool = False,
) -> RankingResult:
    """Run every walk for at most ``iterations`` iterations.

    Args:
        edges: The links, including the ``weight`` columns referenced by the walks.
        vertices: Pages to rank in addition to the link endpoints. An optional ``site`` column
            does not affect the ranks, but reduces shuffling on large graphs.
        attributes: At most one row per ``id``, with the ``jump`` and ``start`` columns referenced
            by the walks. Ids that are not pages are ignored.
        relay: Second-hop links that make every link a two-hop path. The targets of ``edges`` are
            then intermediate nodes rather than pages, and each relay link forwards the fraction
            ``weight`` of the rank that its node receives.
        num_pages: Overrides N in the PageRank formula, which defaults to the number of pages.
        partitions: Overrides the partition count chosen from the size of the graph.
        until: Stopping condition. The run ends after the first iteration at which it holds for
            every walk.
        keep_snapshots: Keeps the ranks of every iteration instead of only the last.
    """
    check_iterations(iterations)
    check_page_count(num_pages)
    spark = edges.sparkSession
    weights = list(dict.fromkeys(walk.weight for walk in walks))
    links = usable_links(edges, sentinel).select("src", "dst", *filter(None, weights))
    extra_page_dfs = [
        (links if relay is None else relay).select(F.col("dst").alias("id"))
    ]
    allow_site_partitioning = relay is None and iterations >= _STEPS_WORTH_PLACING
    if allow_site_partitioning and has_sites(vertices):
        extra_page_dfs.append(hash_sites(vertices))
    elif vertices is not None:
        extra_page_dfs.append(vertices.select("id"))
    pages = _build_page_table(links, extra_page_dfs, weights, sentinel)
    if attributes is not None:
        pages = pages.join(attributes, "id", "left")
    with (
        override_shuffle_partitions(spark, partitions) if partitions else nullcontext()
    ):
        page_table = _checkpoint_pages_with_metrics(pages, walks)
    graph_size = page_table.count + page_table.measures["links"]
    totals = {walk: _jump_total(walk, page_table, num_pages) for walk in walks}

    with ExitStack() as stack:
        enter = stack.enter_context
        page_links = links.filter(is_page("dst", sentinel))
        if (
            allow_site_partitioning
            and should_partition_by_site(vertices, page_table.measures["links"])
            and is_packable(pages)
        ):
            num_packed_partitions = partitions or choose_num_packed_partitions(
                spark, graph_size
            )
            graph = enter(
                packed_graph(
                    page_links,
                    page_table,
                    _PackedWalker.columns(totals),
                    num_packed_partitions,
                )
            )
            walker = _PackedWalker(
                totals, page_table, graph, track_change=until is not None
            )
        else:
            partitions = partitions or choose_num_partitions(spark, graph_size)
            hops = [
                enter(fanout(page_links, partitions, page_table.measures["most_links"]))
            ]
            if relay is not None:
                hops.append(enter(fanout(relay, partitions)))
            pages = enter(
                cached(page_table.rows.drop("_links", SITE), partitions, "id")
            )
            walker = _RowWalker(
                totals, page_table, pages, hops, track_change=until is not None
            )

        trace: list[StepMetrics] = []
        snapshots: list[DataFrame] = []
        previous_state = None
        for iteration in range(1, iterations + 1):
            state, step_metrics = walker.step(iteration)
            trace += step_metrics
            for entry in step_metrics:
                log.info("%s", entry)
            if keep_snapshots:
                snapshots.append(walker.ranks)
            elif previous_state is not None:
                previous_state.release()
            previous_state = state
            if until is not None and all(map(until, step_metrics)):
                break
    if trace:
        page_table.release()
    return RankingResult(walker.ranks, page_table.count, trace, snapshots)
