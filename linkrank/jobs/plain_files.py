"""Jobs that write part files directly to a new directory, for tools without versioning support."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import non_inlined_literal
from linkrank.model import DAMPING, ITERATIONS, SENTINEL, check_damping
from linkrank.operators import steps
from linkrank.operators.adjacency import with_missing_targets
from linkrank.operators.graph import usable_ranks, usable_records
from linkrank.plans.lineage import checkpoint, observe_metrics, scratch_scope, store
from linkrank.plans.settings import choose_num_partitions, override_shuffle_partitions
from linkrank.sources.adjacency_text import (
    order_by_page,
    read_adjacency,
    sentinel_for,
    write_adjacency,
)
from linkrank.sources.filesystem import StoragePath
from linkrank.sources.rank_text import read_rank_tuples, write_rank_tuples
from linkrank.sources.versions import OutputFolder, Writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PhaseOutput:
    """Output path, record count and total rank for one phase of an iteration."""

    iteration: int
    phase: str
    path: str
    count: int
    total_rank: float


def _raise_if_exists(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if StoragePath(spark, path).exists():
            raise FileExistsError(f"{path} exists already")


def _write(df: DataFrame, writer: Writer, path: str) -> dict[str, Any]:
    df, observation = observe_metrics(df, total_rank=steps.rank_sum())
    writer(df, path)
    log.info("wrote %s: %s", path, observation.get)
    return {"path": path, **observation.get}


@scratch_scope()
def rank_in_phases(
    adjacency: DataFrame,
    intermediate: str,
    output: str,
    iterations: int = ITERATIONS,
    alpha: float = DAMPING,
) -> list[PhaseOutput]:
    """Rank adjacency records, one per id, writing both phases of each iteration as adjacency text.

    The ``damped`` phase holds ranks before dangling mass is redistributed, and ``final`` after.
    Each phase gets its own directory under ``intermediate``, except the last, which is written to
    ``output``. Files are sorted lexicographically by id, and any phase can be input to another run.
    """
    check_damping(alpha)
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    spark = adjacency.sparkSession
    phase_keys = product(range(1, iterations + 1), ("damped", "final"))
    paths = {key: f"{intermediate}/iteration-{key[0]}-{key[1]}" for key in phase_keys}
    paths[iterations, "final"] = output
    _raise_if_exists(spark, *paths.values())

    dangling_sum = steps.record_dangling_sum(SENTINEL)
    records = with_missing_targets(usable_records(adjacency, SENTINEL), SENTINEL)
    state = store(
        records, mass=dangling_sum, links=F.zeroifnull(F.sum(F.size("links")))
    )
    if duplicate := state.rows.groupBy("id").count().filter(F.col("count") > 1).first():
        raise ValueError(f"page {duplicate.id} has more than one adjacency record")
    num_pages, phases = state.count, []
    with override_shuffle_partitions(
        spark, choose_num_partitions(spark, num_pages + state.measures["links"])
    ):
        for iteration in range(1, iterations + 1):
            contributions, _ = steps.split_dangling(
                steps.scatter_shares(state.rows), SENTINEL
            )
            adjacency_lists = state.rows.select("id", "links")
            inflow = steps.fill_unlinked(
                steps.sum_inflow(contributions), adjacency_lists
            )
            damped = steps.apply_damping(inflow, num_pages, alpha).withColumn(
                "damped", F.col("rank")
            )
            dangling_mass = non_inlined_literal(state.measures["mass"], "id")
            ranks = steps.redistribute_dangling(
                damped.drop("inflow"), dangling_mass, num_pages, alpha
            )
            sorted_ranks = ranks.sortWithinPartitions(F.col("id").cast("string"))
            previous_state, state = state, checkpoint(sorted_ranks, mass=dangling_sum)
            previous_state.release()
            for phase, rank_col in (("damped", "damped"), ("final", "rank")):
                phase_df = state.rows.withColumn("rank", F.col(rank_col))
                report = _write(phase_df, write_adjacency, paths[iteration, phase])
                phases.append(PhaseOutput(iteration, phase, **report))
    return phases


def export_current(spark: SparkSession, published: str, folder: str) -> dict[str, Any]:
    """Export the current ranks or adjacency records of a versioned output as plain text files.

    Ranks are written as (id,rank) lines, including the sentinel row. Adjacency records are sorted
    lexicographically by id. Older versions and quarantined rows are excluded. Raises
    ``FileExistsError`` if ``folder`` already exists.
    """
    _raise_if_exists(spark, folder)
    version = OutputFolder(spark, published).current()
    if not {"id", "rank"} <= set(version.schema.names):
        raise ValueError(f"{published} holds neither ranks nor adjacency records")
    is_parquet = bool(StoragePath(spark, version.path).names("*.parquet"))
    id_type = (
        "string" if version.schema["id"].dataType.typeName() == "string" else "long"
    )
    sentinel = sentinel_for(id_type)
    if "links" in version.schema.names:
        records = (
            version.table()
            if is_parquet
            else read_adjacency(spark, version.path, id_type)
        )
        return _write(
            order_by_page(usable_records(records, sentinel)), write_adjacency, folder
        )
    ranks = version.table() if is_parquet else read_rank_tuples(spark, version.path)
    return _write(
        steps.with_sentinel(usable_ranks(ranks), sentinel), write_rank_tuples, folder
    )
