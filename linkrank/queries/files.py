"""Queries that read, validate, rank and write the text formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs import adjacency_files, edge_lists, plain_files, rank_files
from linkrank.operators import audits, runs
from linkrank.operators.graph import union_all
from linkrank.plans.lineage import new_temp_path
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl, with_links_as_text
from linkrank.sources import adjacency_text
from linkrank.sources.lines import (
    read_lines,
    read_unpacked_lines,
    unpack_lines,
    with_line_numbers,
)
from linkrank.sources.rank_text import parse_rank_tuples
from linkrank.sources.versions import OutputFolder

_PHASE_ITERATIONS = 5

_NON_CONFLICTING_RECORDS = """
records AS (
    SELECT * FROM (SELECT DISTINCT id, targets, rank FROM valid_records)
    QUALIFY count(*) OVER (PARTITION BY id) = 1)"""


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse adjacency text into a typed table, quarantining malformed records."""
    lines = Crawl(spark, data_dir).table("adjacency_lines")
    output = adjacency_files.load_adjacency(lines, new_temp_path(spark, "adjacency"))
    return with_links_as_text(output.table().drop("file_name"))


READ_ADJACENCY_SQL = f"""WITH {sql.text_records()}
SELECT line_id, position::INT AS position, id, {sql.JOINED_TARGETS}, rank FROM valid_records"""


def adjacency_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid records, duplicate ids and unknown targets in each adjacency file."""
    return audits.adjacency_file_audit(Crawl(spark, data_dir).table("adjacency_lines"))


ADJACENCY_FILE_AUDIT_SQL = f"""WITH {sql.text_records()},
repeats AS (
    SELECT file_name FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id, position) > 1),
strays AS (
    SELECT file_name FROM (SELECT file_name, unnest(targets) AS id FROM valid_records)
    ANTI JOIN valid_records USING (id) WHERE id <> 0)
SELECT f.*,
    (SELECT count(*) FROM valid_records WHERE file_name = f.file_name) AS valid_records,
    (SELECT count(*) FROM parsed WHERE file_name = f.file_name AND NOT valid) AS invalid_records,
    (SELECT count(*) FROM repeats WHERE file_name = f.file_name) AS repeated_records,
    (SELECT count(*) FROM strays WHERE file_name = f.file_name) AS unknown_links,
    coalesce((SELECT sum(rank) FROM valid_records WHERE file_name = f.file_name), 0) AS total_rank
FROM (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (line_id NOT IN (SELECT line_id FROM pieces)) AS blank_lines
    FROM adjacency_lines GROUP BY file_name) AS f"""


def write_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write adjacency text ordered by id, and read it back with file names and line numbers."""
    output_dir = new_temp_path(spark, "adjacency-text")
    ordered = adjacency_text.order_by_page(Crawl(spark, data_dir).records)
    adjacency_text.write_adjacency(ordered, output_dir)
    records = adjacency_text.parse_adjacency(
        with_line_numbers(read_lines(spark, output_dir))
    )
    return with_links_as_text(
        records.select("id", "links", "rank", "file_name", "line_no")
    )


def order_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacency records in file order: sorted lexicographically by id in each partition."""
    return with_links_as_text(
        adjacency_text.order_by_page(Crawl(spark, data_dir).records)
    )


ORDER_BY_PAGE_SQL = (
    f"WITH {sql.STORED_RECORDS} SELECT id, {sql.JOINED_TARGETS}, rank FROM records"
)


def _rank_archived_files(spark: SparkSession, data_dir: str, id_type: str) -> DataFrame:
    temp_dir = new_temp_path(spark, "adjacency-ranks")
    input_dir, iterations_dir, output_dir = (
        f"{temp_dir}/{name}" for name in ("input", "iterations", "final")
    )
    unpack_lines(Crawl(spark, data_dir).table("adjacency_lines"), input_dir)
    output = adjacency_files.rank_adjacency_files(
        spark,
        input_dir,
        iterations_dir,
        output_dir,
        id_type=id_type,
        read=read_unpacked_lines,
    )
    return adjacency_text.read_adjacency(spark, output.path, id_type)


def adjacency_file_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank adjacency text files starting from their stored ranks, and write the same format."""
    return with_links_as_text(_rank_archived_files(spark, data_dir, "long"))


ADJACENCY_FILE_RANK_JOB_SQL = f"""
WITH {sql.text_records()}, {_NON_CONFLICTING_RECORDS}, {sql.RECORD_GRAPH}, {sql.ranking(start="records")}
SELECT id, {sql.JOINED_TARGETS}, ranked.rank FROM ranked LEFT JOIN records USING (id)"""


def text_id_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank adjacency text whose ids are arbitrary strings, never parsed as numbers."""
    return _rank_archived_files(spark, data_dir, "string").select("id", "rank")


TEXT_ID_RANK_JOB_SQL = f"""
WITH {sql.text_records("VARCHAR")}, {_NON_CONFLICTING_RECORDS}, {sql.RECORD_GRAPH},
{sql.ranking(start="records")}
SELECT id, rank FROM ranked"""


def csv_graph_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and rank a graph from node and edge CSV files, quarantining malformed lines."""
    temp_dir = new_temp_path(spark, "csv-ranks")
    lines = Crawl(spark, data_dir).table("csv_lines")
    for prefix in ("nodes", "edges"):
        unpack_lines(
            lines.filter(F.col("file_name").startswith(prefix)), f"{temp_dir}/{prefix}"
        )
    nodes_dir, edges_dir, output_dir = (
        f"{temp_dir}/{name}" for name in ("nodes", "edges", "ranks")
    )
    return edge_lists.rank_csv_graph(
        spark, nodes_dir, edges_dir, output_dir, read=read_unpacked_lines
    ).table()


CSV_GRAPH_RANK_JOB_SQL = f"""WITH {sql.CSV_FIELDS},
links AS (
    SELECT fields[1] AS src, fields[2] AS dst FROM csv_fields
    WHERE starts_with(file_name, 'edges') AND len(fields) = 2 AND src <> 0 AND dst IS NOT NULL),
page_ids AS (
    SELECT id FROM (
        SELECT fields[1] AS id FROM csv_fields
        WHERE starts_with(file_name, 'nodes') AND len(fields) = 1
        UNION SELECT src FROM links UNION SELECT dst FROM links)
    WHERE id <> 0),
{sql.ranking()}
SELECT id, rank FROM ranked"""


def edges_to_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge list as adjacency text with uniform ranks, and read it back."""
    crawl = Crawl(spark, data_dir)
    output = edge_lists.export_adjacency(
        crawl.edges, new_temp_path(spark, "graph"), crawl.vertices
    )
    return with_links_as_text(adjacency_text.read_adjacency(spark, output.path))


EDGES_TO_ADJACENCY_SQL = f"""WITH {sql.GRAPH}
SELECT id, coalesce(string_agg(dst, ',' ORDER BY dst), '0') AS links, 1 / count(*) OVER () AS rank
FROM page_ids LEFT JOIN links ON src = id GROUP BY id"""


def write_rank_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published ranks as (id,rank) text, and read the lines back."""
    ranks = Crawl(spark, data_dir).table("saved_ranks")
    output = rank_files.export_ranks(ranks, new_temp_path(spark, "rank-text"))
    return parse_rank_tuples(read_lines(spark, output.path)).select(
        "id", "rank", "line"
    )


def read_rank_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rank text of previous runs into a table with one rank per run and page."""
    lines = Crawl(spark, data_dir).table("rank_lines")
    return rank_files.load_rank_runs(lines, new_temp_path(spark, "rank-runs")).table()


READ_RANK_TUPLES_SQL = f"WITH {sql.RANK_TUPLES} SELECT run_no, id, rank FROM run_ranks"


def rank_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, duplicate pages, sentinel presence and total rank per saved run."""
    return audits.rank_file_audit(Crawl(spark, data_dir).table("rank_lines"))


RANK_FILE_AUDIT_SQL = f"""WITH {sql.RANK_TUPLES}
SELECT r.*, count(id) AS pages, count(*) FILTER (copies > 1) AS repeated_pages,
       coalesce(sum(rank), 0) AS total_rank
FROM (
    SELECT run_no, count(DISTINCT file_name) AS files, count(*) AS lines,
           count(*) FILTER (NOT valid) AS invalid_lines, bool_or(valid AND id = 0) AS has_sentinel
    FROM tuples GROUP BY run_no) AS r
LEFT JOIN run_ranks USING (run_no) GROUP BY ALL"""


def _load_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.latest_ranks(
        parse_rank_tuples(Crawl(spark, data_dir).table("rank_lines"))
    )


def compare_rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved run with the previous run, page by page."""
    return runs.compare_runs(_load_saved_runs(spark, data_dir))


COMPARE_RANK_RUNS_SQL = f"""WITH {sql.RANK_TUPLES},
sizes AS (
    SELECT run_no, count(*) AS now, lag(run_no) OVER (ORDER BY run_no) AS previous_run_no,
           lag(count(*)) OVER (ORDER BY run_no) AS earlier
    FROM run_ranks GROUP BY run_no)
SELECT s.run_no, previous_run_no, count(b.id) AS common_pages,
       max(now) - count(b.id) AS added_pages, max(earlier) - count(b.id) AS dropped_pages,
       count(*) FILTER (a.rank <> b.rank) AS changed_pages,
       coalesce(sum(abs(a.rank - b.rank)), 0) AS total_change,
       coalesce(max(abs(a.rank - b.rank)), 0) AS max_change
FROM sizes AS s JOIN run_ranks AS a ON a.run_no = s.run_no
LEFT JOIN run_ranks AS b ON b.run_no = previous_run_no AND b.id = a.id
WHERE previous_run_no IS NOT NULL GROUP BY ALL"""


def rank_order_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kendall's tau between each pair of saved runs over their common pages."""
    return runs.approx_kendall_tau(_load_saved_runs(spark, data_dir))


def adjacency_phase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each iteration as adjacency text, before and after redistributing dangling rank."""
    temp_dir = new_temp_path(spark, "adjacency-phases")
    phases = plain_files.rank_in_phases(
        Crawl(spark, data_dir).records,
        f"{temp_dir}/phases",
        f"{temp_dir}/final",
        _PHASE_ITERATIONS,
    )
    phase_records = union_all(
        adjacency_text.read_adjacency(spark, phase.path).select(
            F.lit(phase.iteration).alias("iteration"),
            F.lit(phase.phase).alias("phase"),
            "*",
        )
        for phase in phases
    )
    return with_links_as_text(phase_records)


ADJACENCY_PHASE_FILES_SQL = f"""
WITH {sql.STORED_RECORDS}, {sql.RECORD_GRAPH}, {sql.ranking(_PHASE_ITERATIONS, start="records")}
SELECT iteration, phase, id, {sql.JOINED_TARGETS}, if(phase = 'damped', damped, steps.rank) AS rank
FROM {sql.all_steps(_PHASE_ITERATIONS)} AS steps LEFT JOIN records USING (id),
    unnest(['damped', 'final']) AS phases(phase)"""


def plain_folder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ranks and records, and export the current versions as plain files for other tools."""
    crawl = Crawl(spark, data_dir)
    temp_dir = new_temp_path(spark, "plain-export")
    rank_files.publish_rank_runs(
        crawl.table("rank_lines"), f"{temp_dir}/published/ranks"
    )
    OutputFolder(spark, f"{temp_dir}/published/records").publish(crawl.records)
    parsers = {"ranks": parse_rank_tuples, "records": adjacency_text.parse_adjacency}
    exports = []
    for name, parse in parsers.items():
        plain_files.export_current(
            spark, f"{temp_dir}/published/{name}", f"{temp_dir}/{name}"
        )
        lines = read_lines(spark, f"{temp_dir}/{name}")
        exports.append(parse(lines).withColumn("result", F.lit(name)))
    file_name = F.substring_index("file_name", "/", -1).alias("file_name")
    return with_links_as_text(
        union_all(exports).select("result", "id", "links", "rank", file_name)
    )


CURRENT_RANKS_AND_RECORDS_SQL = f"""WITH {sql.RANK_TUPLES}, {sql.STORED_RECORDS}
SELECT 'records' AS result, id, {sql.JOINED_TARGETS}, rank FROM records
UNION ALL SELECT 'ranks', 0, NULL, 0
UNION ALL SELECT 'ranks', id, NULL, rank FROM run_ranks QUALIFY run_no = max(run_no) OVER ()"""
