"""Jobs that convert ranks between tables and (id,rank) text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import is_blank
from linkrank.operators.graph import usable_ranks
from linkrank.operators.runs import latest_ranks
from linkrank.operators.steps import rank_sum, with_sentinel
from linkrank.plans.lineage import scratch_scope, store
from linkrank.sources.rank_text import parse_rank_tuples, write_rank_tuples
from linkrank.sources.versions import OutputFolder, Version, make_table_writer


def export_ranks(ranks: DataFrame, output: str) -> Version:
    """Publish a table's finite ranks as (id,rank) text, including one sentinel row."""
    output_ranks = with_sentinel(usable_ranks(ranks))
    sink = OutputFolder(ranks.sparkSession, output)
    return sink.publish(output_ranks, write_rank_tuples, total_rank=rank_sum())


def _parse_runs(lines: DataFrame, folder: OutputFolder) -> DataFrame:
    parsed = parse_rank_tuples(lines)
    malformed = parsed.filter(~F.col("valid") & ~is_blank(F.col("line")))
    folder.quarantine.publish(malformed.select(*lines.columns))
    return latest_ranks(parsed).drop("copies")


def load_rank_runs(lines: DataFrame, output: str) -> Version:
    """Publish rank text from several runs as a table partitioned by run; quarantine bad lines.

    If a task retry wrote duplicate lines for a page, the latest line is kept.
    """
    sink = OutputFolder(lines.sparkSession, output)
    return sink.publish(_parse_runs(lines, sink), make_table_writer("run_no"))


@scratch_scope()
def publish_rank_runs(lines: DataFrame, output: str) -> Version:
    """Parse runs as in :func:`load_rank_runs` and publish one version per run, oldest first."""
    sink = OutputFolder(lines.sparkSession, output)
    runs = store(_parse_runs(lines, sink), numbers=F.collect_set("run_no"))
    for run_no in sorted(runs.measures["numbers"]) or [None]:
        ranks = runs.rows.filter(F.col("run_no") == F.lit(run_no)).drop("run_no")
        version = sink.publish(ranks, facts={"run_no": run_no}, total_rank=rank_sum())
    return version
