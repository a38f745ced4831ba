"""Batch updates to stored links, adjacency records and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import adjacency_files, refresh
from linkrank.operators.changes import live_links
from linkrank.plans.lineage import new_temp_path
from linkrank.queries import sql
from linkrank.queries.crawl import Crawl, with_links_as_text


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the edge table and return the active links."""
    crawl = Crawl(spark, data_dir)
    change_log = crawl.table("edge_changes")
    table_path = new_temp_path(spark, "links")
    return live_links(
        refresh.merge_edge_changes(crawl.edges, change_log, table_path).table()
    )


MERGE_EDGE_CHANGES_SQL = f"WITH {sql.LIVE_GRAPH} SELECT src, dst, changed_at FROM links"


def rerank_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply link changes, warm-start PageRank from the published ranks and publish the result."""
    crawl = Crawl(spark, data_dir)
    change_log = crawl.table("edge_changes")
    output_path = new_temp_path(spark, "reranked")
    return refresh.rerank_after_changes(
        crawl.edges, crawl.vertices, change_log, crawl.table("saved_ranks"), output_path
    ).table()


RERANK_AFTER_CHANGES_SQL = f"""WITH {sql.LIVE_GRAPH}, {sql.SAVED_RANKS}, {sql.ranking(start="saved")}
SELECT id, rank FROM ranked"""


def upsert_saved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed ranks into a copy of the published ranks and return each row's action."""
    crawl = Crawl(spark, data_dir)
    table_path = new_temp_path(spark, "rank-table")
    return refresh.upsert_ranks(
        crawl.fresh_ranks(), table_path, crawl.table("saved_ranks")
    ).table()


UPSERT_SAVED_RANKS_SQL = f"""WITH {sql.GRAPH}, {sql.ranking()}
SELECT id,
       CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       if(isfinite(a.rank), a.rank, NULL) AS old_rank, b.rank AS new_rank
FROM saved_ranks AS a FULL JOIN ranked AS b USING (id) WHERE id <> 0"""


def upsert_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later crawl's adjacency text into a copy of the stored adjacency table."""
    crawl = Crawl(spark, data_dir)
    lines = crawl.table("adjacency_lines")
    table_path = new_temp_path(spark, "adjacency")
    merged = adjacency_files.upsert_adjacency(
        lines, table_path, crawl.table("adjacency")
    )
    return with_links_as_text(merged.table())


UPSERT_ADJACENCY_SQL = f"""WITH {sql.text_records()}, {sql.STORED_RECORDS}
SELECT id, {sql.JOINED_TARGETS}, rank,
       if(id IN (SELECT id FROM records), 'update', 'insert') AS action
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC, position DESC) = 1
UNION ALL
SELECT id, {sql.JOINED_TARGETS}, rank, 'keep' FROM records ANTI JOIN valid_records USING (id)"""


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's validity intervals (SCD Type 2) for point-in-time graph queries."""
    crawl = Crawl(spark, data_dir)
    change_log = crawl.table("edge_changes")
    output_path = new_temp_path(spark, "link-history")
    return refresh.record_link_history(crawl.edges, change_log, output_path).table()


LINK_LIFETIMES_SQL = f"""WITH {sql.GRAPH}, {sql.CHANGES},
turns AS (
    SELECT * FROM (
        SELECT src, dst, op, changed_at, change_id FROM changes
        UNION SELECT src, dst, 'add', NULL, NULL FROM links)
    QUALIFY op <> lag(op, 1, 'remove') OVER (
        PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id))
SELECT src, dst, (count(*) FILTER (op = 'add') OVER history)::INT AS version,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM turns WINDOW history AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op = 'add'"""


def weekly_rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ranks for the graph snapshot at the end of each week in the change log."""
    crawl = Crawl(spark, data_dir)
    change_log = crawl.table("edge_changes")
    output_path = new_temp_path(spark, "weekly-ranks")
    return refresh.backfill_weekly_ranks(
        crawl.edges, crawl.vertices, change_log, output_path
    )


WEEKLY_RANK_SERIES_SQL = f"""WITH {sql.GRAPH}, {sql.CHANGES},
dated AS (SELECT *, date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS monday
          FROM changes),
weeks AS (SELECT DISTINCT monday AS week_start FROM dated),
week_links AS (
    SELECT week_start, src, dst, 1 FROM weeks, (
        SELECT src, dst, op, changed_at, change_id, monday FROM dated
        UNION SELECT src, dst, 'add', NULL, NULL, NULL FROM links)
    WHERE monday IS NULL OR monday <= week_start
    QUALIFY op = 'add' AND 1 = row_number() OVER (
        PARTITION BY week_start, src, dst ORDER BY changed_at DESC NULLS LAST, change_id DESC)),
week_pages AS (
    SELECT week_start, id, 0.85, 1, NULL FROM (
        SELECT week_start, id FROM weeks, vertices
        UNION SELECT week_start, unnest([src, dst]) FROM week_links)
    WHERE id <> 0),
{sql.walks("FROM week_pages", "FROM week_links")}
SELECT walk AS week_start, id, rank FROM ranked"""
