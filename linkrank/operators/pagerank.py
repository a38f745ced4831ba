"""PageRank for a fixed number of iterations or to a given accuracy, plus run diagnostics.

See :func:`rank_graph` for the ``options`` these functions accept.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.model import DAMPING
from linkrank.operators.adjacency import adjacency_to_edges
from linkrank.operators.graph import PageId, is_page, union_all
from linkrank.operators.steps import rank_sum
from linkrank.operators.walks import StepMetrics, RankingResult, Walk, run_walks
from linkrank.sources.tables import create_literal_df

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100


def rank_graph(
    edges: DataFrame,
    iterations: int,
    vertices: DataFrame | None = None,
    initial: DataFrame | None = None,
    *,
    alpha: float = DAMPING,
    **options: Any,
) -> RankingResult:
    """Run PageRank and return the ranks with per-iteration metrics.

    The pages are the link endpoints plus ``vertices``, which defaults to the ids in ``initial``.
    Ranks start at 1/N or, if ``initial`` is given, at their value there (0 for missing pages).
    Duplicate ids and NaN or infinite ranks in ``initial`` raise a ``ValueError``.
    ``options`` are passed to :func:`~linkrank.operators.walks.run_walks`; the most common are
    ``sentinel``, ``num_pages`` and ``partitions``.
    """
    walk, start_ranks = Walk(alpha=alpha), None
    if initial is not None:
        walk = Walk(alpha=alpha, start="start")
        rank_if_unique = F.when(F.count("*") == 1, F.max("rank")).otherwise(
            float("nan")
        )
        start_ranks = initial.groupBy("id").agg(rank_if_unique.alias("start"))
        vertices = initial if vertices is None else vertices
    return run_walks(
        edges, iterations, [walk], vertices=vertices, attributes=start_ranks, **options
    )


def pagerank(
    edges: DataFrame,
    iterations: int,
    vertices: DataFrame | None = None,
    initial: DataFrame | None = None,
    **options: Any,
) -> DataFrame:
    """Return ``(id, rank)`` for every page after exactly ``iterations`` iterations."""
    return rank_graph(edges, iterations, vertices, initial, **options).ranks


def pagerank_step(edges: DataFrame, ranks: DataFrame, **options: Any) -> DataFrame:
    """Advance a rank vector by one iteration."""
    return pagerank(edges, 1, initial=ranks, **options)


def pagerank_adjacency(
    adjacency: DataFrame, iterations: int, **options: Any
) -> DataFrame:
    """Run PageRank on adjacency records, starting from their current ranks.

    The result is valid input for another run. A target without a record becomes a dangling page
    with an initial rank of 0.
    """
    duplicate = adjacency.groupBy("id").count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"page {duplicate.id} has more than one adjacency record")
    ranks = pagerank(
        adjacency_to_edges(adjacency), iterations, initial=adjacency, **options
    )
    joined = ranks.join(adjacency.select("id", "links"), "id", "left")
    return joined.select("id", F.coalesce("links", F.array()).alias("links"), "rank")


def rank_until_converged(
    edges: DataFrame,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
    **options: Any,
) -> DataFrame:
    """Iterate until the L1 change is below ``tolerance`` and return ``(id, rank, iterations)``.

    If the run does not converge within ``max_iterations``, log a warning and return the last ranks.
    """

    def has_converged(step: StepMetrics) -> bool:
        return step.change < tolerance

    result = rank_graph(edges, max_iterations, until=has_converged, **options)
    if result.trace and has_converged(result.trace[-1]):
        log.info("converged after %d iterations", len(result.trace))
    else:
        log.warning("not converged after %d iterations", len(result.trace))
    return result.ranks.withColumn("iterations", F.lit(len(result.trace)))


def estimate_ranks(
    edges: DataFrame,
    error: float,
    prominent_error: float = float("inf"),
    alpha: float = DAMPING,
    **options: Any,
) -> RankingResult:
    """Iterate until the L1 distance to the converged ranks is at most ``error``.

    Each iteration contracts the change by a factor of ``alpha`` or better, so the remaining error
    is guaranteed to be at most ``alpha / (1 - alpha)`` times the last change. The same
    extrapolation is applied per page to bring high-ranking pages within the relative error
    ``prominent_error``, but that is an estimate rather than a bound.
    """

    def is_within_tolerance(step: StepMetrics) -> bool:
        within_l1_bound = alpha * step.change <= (1 - alpha) * error
        return (
            within_l1_bound
            and alpha * step.relative_change <= (1 - alpha) * prominent_error
        )

    result = rank_graph(
        edges, MAX_ITERATIONS, alpha=alpha, until=is_within_tolerance, **options
    )
    if not is_within_tolerance(result.trace[-1]):
        raise RuntimeError(
            f"the ranks are not within {error} after {MAX_ITERATIONS} iterations"
        )
    return result


def rank_staleness(
    edges: DataFrame, ranks: DataFrame, alpha: float = DAMPING, **options: Any
) -> DataFrame:
    """Run one iteration and return a single row showing whether stored ranks need recomputing.

    ``change`` is the L1 change from that iteration. ``error_at_least`` and ``error_at_most`` bound
    the L1 distance between the stored ranks and this graph's converged ranks.
    """
    result = rank_graph(
        edges, 1, initial=ranks, alpha=alpha, until=lambda _: True, **options
    )
    schema = "pages long, change double"
    change = F.col("change")
    return create_literal_df(
        edges.sparkSession, schema, [(result.pages, result.trace[0].change)]
    ).select(
        "*",
        (change / (1 + alpha)).alias("error_at_least"),
        F.try_divide(change, F.lit(1 - alpha)).alias("error_at_most"),
    )


def rank_history(
    edges: DataFrame,
    iterations: int,
    path: str | None = None,
    alpha: float = DAMPING,
    **options: Any,
) -> DataFrame:
    """Return ``(iteration, phase, id, rank)`` for every iteration.

    Phase ``damped`` is before the dangling mass is redistributed, and ``final`` is after. If
    ``path`` is given, the snapshots are written there as Parquet, partitioned by iteration and
    phase. The path must not already exist.
    """
    result = rank_graph(edges, iterations, alpha=alpha, keep_snapshots=True, **options)
    num_pages = options.get("num_pages") or result.pages or 1

    def explode_phases(
        ranks: DataFrame, iteration: int, dangling_mass: float
    ) -> DataFrame:
        damped = F.col("rank") - alpha * dangling_mass / num_pages
        rank_by_phase = F.create_map(
            F.lit("damped"), damped, F.lit("final"), F.col("rank")
        )
        exploded = ranks.select("id", F.explode(rank_by_phase).alias("phase", "rank"))
        return exploded.select(
            F.lit(iteration).alias("iteration"), "phase", "id", "rank"
        )

    snapshots = [
        explode_phases(ranks, step.iteration, step.dangling_mass)
        for ranks, step in zip(result.snapshots, result.trace, strict=True)
    ]
    history = union_all(snapshots or [explode_phases(result.ranks.limit(0), 0, 0.0)])
    if path is None:
        return history
    history.write.partitionBy("iteration", "phase").parquet(path)
    return (
        edges.sparkSession.read.schema(history.schema)
        .parquet(path)
        .select(*history.columns)
    )


def mass_trace(edges: DataFrame, iterations: int, **options: Any) -> DataFrame:
    """Return the input ``dangling_mass`` and output ``total_rank`` of each ``iteration``."""
    trace = rank_graph(edges, iterations, **options).trace
    return create_literal_df(
        edges.sparkSession,
        "iteration int, dangling_mass double, total_rank double",
        [(step.iteration, step.dangling_mass, step.total_rank) for step in trace],
    )


def run_summary(
    ranks: DataFrame,
    iterations: int,
    k: int | None = None,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Summarize a finished run in one row. ``k`` is the size of the input chain graph, if any."""
    return ranks.filter(is_page("id", sentinel)).agg(
        F.lit(k).cast("long").alias("k"),
        F.count("*").alias("pages"),
        F.lit(iterations).alias("iterations"),
        rank_sum().alias("total_rank"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
