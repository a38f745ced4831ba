"""Data quality checks for the graphs and text files that a ranking is based on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import is_blank
from linkrank.model import SENTINEL
from linkrank.operators.degrees import page_degrees
from linkrank.operators.graph import PageId, is_link, is_page, union_all
from linkrank.operators.runs import latest_ranks
from linkrank.plans.lineage import store
from linkrank.plans.skew import skew_join
from linkrank.sources.adjacency_text import parse_adjacency
from linkrank.sources.rank_text import parse_rank_tuples


def _sums(*columns: str) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in columns]


def graph_audit(
    edges: DataFrame, vertices: DataFrame, sentinel: PageId | None = None
) -> DataFrame:
    """Return a one-row summary of the link and page counts that affect a ranking.

    A dead end has no link to a page, an unlinked page has no in-link, and an isolated page is both.
    A partly dangling page links to pages and to the sentinel.
    """
    ignored_count = (
        edges.agg(F.count_if(~is_link(sentinel))).scalar().alias("ignored_rows")
    )
    listed_count = vertices.agg(F.count_if(is_page("id", sentinel))).scalar()
    is_dead_end = F.col("targets") == 0
    is_unlinked = F.col("in_links") == 0
    has_sentinel_link = F.col("sentinel_links") > 0
    pages = page_degrees(edges, vertices, sentinel).withColumns(
        {
            "links": F.col("out_links"),
            "repeated_links": F.col("out_links")
            - F.col("targets")
            - has_sentinel_link.cast("int"),
        }
    )
    link_count_cols = ["links", "repeated_links", "self_links", "sentinel_links"]
    page_conditions = {
        "dead_end_pages": is_dead_end,
        "partly_dangling_pages": has_sentinel_link & ~is_dead_end,
        "unlinked_pages": is_unlinked,
        "isolated_pages": is_dead_end & is_unlinked,
    }
    totals = pages.agg(
        *_sums(*link_count_cols),
        F.count("*").alias("pages"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in page_conditions.items()
        ],
    )
    unlisted_count = (F.col("pages") - listed_count).alias("unlisted_pages")
    return totals.select(
        ignored_count, *link_count_cols, "pages", unlisted_count, *page_conditions
    )


def adjacency_file_audit(lines: DataFrame) -> DataFrame:
    """Report lines, valid, invalid and duplicate records, and total rank per adjacency text file.

    A record is a duplicate if its id has an earlier valid record in any file. ``unknown_links``
    counts links to pages with no valid record in any file.
    """
    records = store(parse_adjacency(lines).drop("record")).rows
    valid = records.filter("valid")
    first_occurrence = F.min(F.struct("line_id", "position", "file_name"))
    first_records = store(
        valid.groupBy("id").agg(first_occurrence["file_name"].alias("file_name"))
    ).rows
    targets = valid.select("file_name", F.explode("links").alias("id"))
    unknown_links = skew_join(
        targets.filter(is_page("id", SENTINEL)),
        first_records.select("id"),
        "id",
        "left_anti",
    )
    partial_stats = [
        lines.groupBy("file_name").agg(
            F.count("*").alias("lines"),
            F.count_if(is_blank(F.col("line"))).alias("blank_lines"),
        ),
        records.groupBy("file_name").agg(
            F.count_if("valid").alias("valid_records"),
            F.count_if(~F.col("valid")).alias("invalid_records"),
            F.sum(F.when(F.col("valid"), F.col("rank"))).alias("total_rank"),
        ),
        first_records.groupBy("file_name").agg(F.count("*").alias("first_records")),
        unknown_links.groupBy("file_name").agg(F.count("*").alias("unknown_links")),
    ]
    count_cols = ["lines", "blank_lines", "valid_records", "invalid_records"]
    sums = _sums(*count_cols, "first_records", "unknown_links", "total_rank")
    file_stats = union_all(partial_stats).groupBy("file_name").agg(*sums)
    duplicate_count = (F.col("valid_records") - F.col("first_records")).alias(
        "repeated_records"
    )
    return file_stats.select(
        "file_name", *count_cols, duplicate_count, "unknown_links", "total_rank"
    )


def rank_file_audit(lines: DataFrame) -> DataFrame:
    """Report files, invalid lines, sentinel presence, duplicate pages and total rank per run."""
    parsed = parse_rank_tuples(lines)
    line_stats = parsed.groupBy("run_no").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("lines"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
        F.bool_or(F.col("valid") & (F.col("id") == SENTINEL)).alias("has_sentinel"),
    )
    page_stats = (
        latest_ranks(parsed)
        .groupBy("run_no")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("copies") > 1).alias("repeated_pages"),
            F.sum("rank").alias("total_rank"),
        )
    )
    return line_stats.join(page_stats, "run_no", "left").fillna(0)
