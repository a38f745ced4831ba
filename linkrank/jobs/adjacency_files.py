"""Jobs on adjacency records: loading, upserting and resumable PageRank.

A PageRank run saves each iteration's records as a version in its intermediate directory. That
version and its report hold all the state the next iteration needs, so it serves as a checkpoint
that both truncates lineage and lets a restarted run resume.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import non_inlined_literal
from linkrank.model import (
    DAMPING,
    ITERATIONS,
    SENTINEL,
    check_damping,
    check_iterations,
    check_page_count,
)
from linkrank.operators import steps
from linkrank.operators.adjacency import (
    latest_records,
    reconcile_records,
    upsert_records,
    with_missing_targets,
)
from linkrank.operators.graph import PageId, usable_records
from linkrank.plans.fanout import cached
from linkrank.plans.lineage import MaterializedTable, scratch_scope, store
from linkrank.plans.settings import (
    disable_adaptive_execution,
    choose_num_partitions,
    override_shuffle_partitions,
)
from linkrank.plans.skew import skew_join
from linkrank.sources.adjacency_text import (
    format_adjacency_line,
    order_by_page,
    parse_adjacency,
    sentinel_for,
    write_adjacency,
)
from linkrank.sources.lines import LineReader, read_lines
from linkrank.sources.tables import SCHEMAS, create_literal_df
from linkrank.sources.versions import OutputFolder, Version

_POSITION_COLUMNS = ["file_name", "line_id", "position"]


@dataclass(frozen=True)
class _RunSettings:
    alpha: float
    sentinel: PageId | None
    num_pages: int | None

    @cached_property
    def measures(self) -> dict[str, Column]:
        """Aggregate metrics reported for every saved iteration."""
        return {
            "links": F.zeroifnull(F.sum(F.size("links"))),
            "total_rank": steps.rank_sum(),
            "dangling_mass": steps.record_dangling_sum(self.sentinel),
        }


def _save_iteration(
    folder: OutputFolder, records: DataFrame, iteration: int, settings: _RunSettings
) -> Version:
    metadata = {"iteration": iteration, "settings": asdict(settings)}
    return folder.publish(
        records, label=f"iteration-{iteration}", facts=metadata, **settings.measures
    )


def start_run(
    adjacency: DataFrame,
    intermediate: str,
    alpha: float = DAMPING,
    sentinel: PageId | None = SENTINEL,
    num_pages: int | None = None,
) -> Version:
    """Save adjacency records, one per id, as iteration 0 of a new run."""
    check_damping(alpha)
    check_page_count(num_pages)
    records = with_missing_targets(usable_records(adjacency, sentinel), sentinel)
    sink = OutputFolder(adjacency.sparkSession, intermediate)
    return _save_iteration(sink, records, 0, _RunSettings(alpha, sentinel, num_pages))


def resume_run(spark: SparkSession, intermediate: str, iterations: int) -> Version:
    """Resume from the last fully saved iteration and run up to a total of ``iterations``."""
    check_iterations(iterations)
    sink = OutputFolder(spark, intermediate)
    latest = sink.current()
    last_iteration = latest.report["iteration"]
    settings = _RunSettings(**latest.report["settings"])
    if last_iteration > iterations:
        raise ValueError(
            f"{intermediate} is already at iteration {last_iteration}, past {iterations}"
        )
    num_pages = settings.num_pages or latest.report["count"]
    num_partitions = choose_num_partitions(
        spark, latest.report["count"] + latest.report["links"]
    )
    with (
        disable_adaptive_execution(spark),
        override_shuffle_partitions(spark, num_partitions),
        cached(latest.table().drop("rank"), num_partitions, "id") as adjacency,
    ):
        for iteration in range(last_iteration + 1, iterations + 1):
            ranked = adjacency.join(
                latest.table().select("id", "rank").hint("shuffle_hash"), "id"
            )
            contributions, _ = steps.split_dangling(
                steps.scatter_shares(ranked), settings.sentinel
            )
            inflow = steps.fill_unlinked(steps.sum_inflow(contributions), adjacency)
            dangling_mass = non_inlined_literal(latest.report["dangling_mass"], "id")
            records = steps.update_ranks(
                inflow, dangling_mass, num_pages, settings.alpha
            )
            latest = _save_iteration(sink, records, iteration, settings)
    return latest


def finish_run(
    spark: SparkSession, intermediate: str, output: str, iterations: int = ITERATIONS
) -> Version:
    """Complete a new or interrupted run from its latest checkpoint and publish adjacency text."""
    records = order_by_page(resume_run(spark, intermediate, iterations).table())
    return OutputFolder(spark, output).publish(
        records,
        write_adjacency,
        facts={"iterations": iterations},
        total_rank=steps.rank_sum(),
    )


def publish_contributions(adjacency: DataFrame, output: str) -> tuple[Version, Version]:
    """Publish each link's rank contribution, split into the "linked" and "dangling" tables."""
    contributions = steps.scatter_shares(usable_records(adjacency, SENTINEL), SENTINEL)
    linked, dangling = steps.split_dangling(contributions, SENTINEL)
    spark = adjacency.sparkSession
    mass = F.zeroifnull(F.sum("share"))
    return (
        OutputFolder(spark, f"{output}/linked").publish(linked, mass=mass),
        OutputFolder(spark, f"{output}/dangling").publish(dangling, mass=mass),
    )


def _parse_and_materialize(
    lines: DataFrame, id_type: str = "long"
) -> MaterializedTable:
    """Parse and materialize adjacency records, keeping the raw text only for malformed ones."""
    records = parse_adjacency(lines, id_type)
    return store(records.withColumn("record", F.when(~F.col("valid"), F.col("record"))))


def malformed_records(records: DataFrame) -> DataFrame:
    """Return quarantine rows for the invalid parsed records."""
    malformed = records.filter(~F.col("valid"))
    return malformed.select(
        *_POSITION_COLUMNS, "record", F.lit("malformed").alias("reason")
    )


@scratch_scope()
def rank_adjacency_files(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    iterations: int = ITERATIONS,
    alpha: float = DAMPING,
    id_type: str = "long",
    num_pages: int | None = None,
    read: LineReader = read_lines,
) -> Version:
    """Run PageRank on adjacency text files, starting from their ranks, and publish the same format.

    Identical records for a page are deduplicated. Malformed records and all conflicting records
    for a page are quarantined with the file name and line id provided by ``read``.
    """
    check_iterations(iterations)
    check_damping(alpha)
    check_page_count(num_pages)
    sentinel = sentinel_for(id_type)

    parsed = _parse_and_materialize(read(spark, source), id_type)
    valid_records = parsed.rows.filter("valid")
    pages = store(reconcile_records(valid_records))
    conflicting_ids = pages.rows.filter("conflicting").select("id")
    conflicts = skew_join(
        valid_records, conflicting_ids, "id", "left_semi", parsed.count
    )
    conflicts = conflicts.select(
        *_POSITION_COLUMNS, format_adjacency_line(), F.lit("conflicting")
    )
    OutputFolder(spark, output).quarantine.publish(
        malformed_records(parsed.rows).union(conflicts)
    )
    start_run(
        pages.rows.filter(~F.col("conflicting")),
        intermediate,
        alpha,
        sentinel,
        num_pages,
    )
    return finish_run(spark, intermediate, output, iterations)


@scratch_scope()
def load_adjacency(lines: DataFrame, output: str) -> Version:
    """Publish valid adjacency text records as a typed table and quarantine malformed ones."""
    sink = OutputFolder(lines.sparkSession, output)
    parsed = _parse_and_materialize(lines)
    sink.quarantine.publish(malformed_records(parsed.rows))
    return sink.publish(
        parsed.rows.filter("valid").select(*_POSITION_COLUMNS, "id", "links", "rank")
    )


@scratch_scope()
def upsert_adjacency(
    lines: DataFrame, table: str, initial: DataFrame | None = None
) -> Version:
    """Upsert adjacency text into a stored table, using the latest input record for each page.

    If the table does not exist, it is initialized from ``initial``. The ``action`` column records
    what the latest upsert did to each row.
    """
    spark = lines.sparkSession
    sink = OutputFolder(spark, table)
    if current := sink.latest():
        existing = current.table()
    elif initial is not None:
        existing = usable_records(initial, SENTINEL)
    else:
        existing = create_literal_df(spark, SCHEMAS["adjacency"])
    parsed = _parse_and_materialize(lines)
    sink.quarantine.publish(malformed_records(parsed.rows))
    return sink.publish(
        upsert_records(existing, latest_records(parsed.rows.filter("valid")))
    )
