"""Command-line interface. Commands print a report of their published output as one JSON line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linkrank import model, queries
from linkrank.jobs import adjacency_files, chains, edge_lists, plain_files, refresh
from linkrank.plans.lineage import scratch_scope
from linkrank.queries.crawl import Crawl
from linkrank.session import get_session
from linkrank.sources.adjacency_text import ID_PATTERNS, read_adjacency
from linkrank.sources.tables import read_table
from linkrank.sources.versions import OutputFolder, Version
from linkrank.streaming import graph, monitors
from linkrank.streaming.feed import FILES_PER_BATCH, Feed

Report = dict[str, Any]

STREAMS: dict[str, Callable[[Feed, Crawl], DataFrame]] = {
    "adjacency": lambda ctx, _: graph.ingest_adjacency(ctx),
    "link-states": lambda ctx, _: graph.track_link_states(ctx),
    "inflow": lambda ctx, crawl: graph.track_inflow(
        ctx, crawl.edges, crawl.saved_ranks
    ),
    "ranks": lambda ctx, crawl: graph.refresh_ranks(ctx, crawl.edges, crawl.vertices),
    "hourly": lambda ctx, _: monitors.hourly_changes(ctx),
    "trending": lambda ctx, _: monitors.trending_targets(ctx),
    "bursts": lambda ctx, crawl: monitors.link_bursts(ctx, crawl.vertices),
    "short-lived": lambda ctx, _: monitors.short_lived_links(ctx),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`linkrank.queries`, by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_query and not name.startswith("_"):
                registry[name] = function
    return registry


def _validated_type(
    convert: Callable[[str], Any], validate: Callable[[Any], None]
) -> Callable[[str], Any]:
    def parse(text: str) -> Any:
        try:
            value = convert(text)
            validate(value)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error
        return value

    return parse


def _rank_edges(
    spark: SparkSession, edges: str, vertices: str | None, **options: Any
) -> Version:
    """Rank a Parquet edge list and publish (id,rank) text."""
    vertex_df = read_table(spark, vertices, "vertices") if vertices else None
    return edge_lists.rank_edge_list(
        read_table(spark, edges, "edges"), vertices=vertex_df, **options
    )


def _rank_phases(
    spark: SparkSession, source: str, parquet: bool, **options: Any
) -> Report:
    """Rank adjacency records, writing both phases of every iteration as adjacency text."""
    records = (
        read_table(spark, source, "adjacency")
        if parquet
        else read_adjacency(spark, source)
    )
    return {
        "phases": [
            asdict(phase) for phase in plain_files.rank_in_phases(records, **options)
        ]
    }


def _merge_changes(
    spark: SparkSession, edges: str, changes: str, output: str
) -> Version:
    """Merge a link change log into a stored link table."""
    change_log = read_table(spark, changes, "edge_changes")
    return refresh.merge_edge_changes(
        read_table(spark, edges, "edges"), change_log, output
    )


def _rerank(
    spark: SparkSession, data_dir: str, output: str, iterations: int
) -> Version:
    """Apply a crawl's link changes and warm-start PageRank from its published ranks."""
    crawl = Crawl(spark, data_dir)
    change_log = crawl.table("edge_changes")
    return refresh.rerank_after_changes(
        crawl.edges, crawl.vertices, change_log, crawl.saved_ranks, output, iterations
    )


def _backfill(spark: SparkSession, data_dir: str, output: str, iterations: int) -> None:
    """Backfill a crawl's end-of-week ranks for weeks missing from the output."""
    crawl = Crawl(spark, data_dir)
    change_log = crawl.table("edge_changes")
    refresh.backfill_weekly_ranks(
        crawl.edges, crawl.vertices, change_log, output, iterations
    )


def _stream(
    spark: SparkSession,
    stream: str,
    source: str,
    data_dir: str,
    output: str,
    **pace: Any,
) -> None:
    """Stream files from a source directory; rerun with the same output to resume."""
    STREAMS[stream](Feed(spark, source, output, **pace), Crawl(spark, data_dir))


@scratch_scope()
def _query(spark: SparkSession, query: str, data_dir: str, output: str) -> Version:
    """Run a named query on a crawl and publish its result as a table."""
    return OutputFolder(spark, output).publish(named_queries()[query](spark, data_dir))


_COMMANDS: dict[str, tuple[Callable[..., Version | Report | None], str]] = {
    "rank-chains": (chains.rank_chains, "k iterations output --alpha --partitions"),
    "summarise-chains": (
        chains.summarise_chain_run,
        "k iterations output --partitions",
    ),
    "export-chains": (chains.export_chains, "output k"),
    "rank-chain-files": (chains.rank_chain_files, "k output --iterations"),
    "rank-files": (
        adjacency_files.rank_adjacency_files,
        "source intermediate output --iterations --alpha --id-type --num-pages",
    ),
    "resume": (adjacency_files.finish_run, "intermediate output --iterations"),
    "rank-phases": (
        _rank_phases,
        "source intermediate output --iterations --alpha --parquet",
    ),
    "export": (plain_files.export_current, "published folder"),
    "rank-edges": (
        _rank_edges,
        "edges output --vertices --iterations --alpha --sentinel",
    ),
    "rank-csv": (
        edge_lists.rank_csv_graph,
        "node_files edge_files output --iterations --alpha",
    ),
    "merge-changes": (_merge_changes, "edges changes output"),
    "rerank": (_rerank, "data_dir output --iterations"),
    "backfill-weeks": (_backfill, "data_dir output --iterations"),
    "stream": (_stream, "stream source data_dir output --files-per-batch --interval"),
    "query": (_query, "query data_dir output"),
}


def _arguments() -> dict[str, dict[str, Any]]:
    return {
        "k": {
            "type": _validated_type(int, model.check_chain_count),
            "help": "chains, and pages in each",
        },
        "iterations": {
            "type": _validated_type(int, model.check_iterations),
            "default": model.ITERATIONS,
        },
        "alpha": {
            "type": _validated_type(float, model.check_damping),
            "default": model.DAMPING,
            "help": "damping: the chance of following a link",
        },
        "num-pages": {
            "type": _validated_type(int, model.check_page_count),
            "help": "N, if not counted",
        },
        "sentinel": {"type": int, "help": "the id that stands for no page"},
        "partitions": {
            "type": int,
            "help": "overrides the count chosen from the graph's size",
        },
        "id-type": {"choices": sorted(ID_PATTERNS), "default": "long"},
        "source": {"help": "input file or folder"},
        "intermediate": {"help": "folder for the records of each iteration"},
        "output": {"help": "output folder"},
        "parquet": {
            "action": "store_true",
            "help": "the source is a Parquet table, not text",
        },
        "published": {"help": "output folder of a job"},
        "folder": {"help": "new folder for the part files"},
        "edges": {"help": "Parquet table of (src, dst)"},
        "vertices": {"help": "Parquet table of (id), for pages without links"},
        "changes": {"help": "Parquet log of link changes"},
        "node_files": {"help": "CSV files of ids"},
        "edge_files": {"help": "CSV files of src,dst"},
        "data_dir": {"help": "folder with the tables of a crawl"},
        "stream": {"choices": sorted(STREAMS)},
        "files-per-batch": {"type": int, "default": FILES_PER_BATCH},
        "interval": {
            "help": "keep running, with a batch this often, such as '1 minute'"
        },
        "query": {
            "choices": sorted(named_queries()),
            "metavar": "query",
            "help": "%(choices)s",
        },
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which rejects invalid values before Spark starts."""
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = _arguments()
    for name, (job, arg_names) in _COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name.removeprefix("--")])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    result = options.pop("job")(get_session(), **options)
    if isinstance(result, Version):
        result = {"path": result.path, **result.report}
    if result is not None:
        print(json.dumps(result))
