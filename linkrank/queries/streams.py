"""Streaming queries, each run over all available data in its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.queries import sql
from linkrank.queries.crawl import Crawl, with_links_as_text
from linkrank.streaming import graph, monitors


def stream_adjacency_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update an adjacency table as crawl files arrive."""
    records = graph.ingest_adjacency(Crawl(spark, data_dir).feed("adjacency_lines"))
    return with_links_as_text(
        records.select("id", "links", "rank", "line_id", "records")
    )


STREAM_ADJACENCY_INGEST_SQL = f"""WITH {sql.text_records()}
SELECT id, {sql.JOINED_TARGETS}, rank, line_id, count(*) OVER (PARTITION BY id) AS records
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC, position DESC) = 1"""


def stream_edge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of each changed link, handling duplicate and out-of-order events."""
    return graph.track_link_states(Crawl(spark, data_dir).feed("edge_changes"))


STREAM_EDGE_STATE_SQL = f"""WITH {sql.CHANGES}
SELECT src, dst, op = 'add' AS live, change_id, changed_at, changes FROM latest"""


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link additions, removals, distinct source pages and late events per hour."""
    return monitors.hourly_changes(Crawl(spark, data_dir).feed("edge_changes"))


STREAM_HOURLY_CHANGES_SQL = f"""WITH {sql.CHANGES}
SELECT to_timestamp(3600 * floor(epoch(changed_at) / 3600)) AS hour_start,
       count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes,
       count(DISTINCT src) AS sources,
       count(*) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM changes GROUP BY ALL"""


def stream_trending_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten pages by net in-link gain over a 24-hour sliding window."""
    return monitors.trending_targets(Crawl(spark, data_dir).feed("edge_changes"))


STREAM_TRENDING_TARGETS_SQL = f"""WITH {sql.CHANGES},
gains AS (
    SELECT to_timestamp(21600 * (floor(epoch(changed_at) / 21600) - back)) AS window_start,
           dst AS id, sum(if(op = 'add', 1, -1))::BIGINT AS gain
    FROM changes, range(4) AS slides(back) WHERE dst <> 0 GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, id)::INT AS position,
       id, gain
FROM gains WHERE gain > 0 QUALIFY position <= 10"""


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that add many links in one session window, a sign of rank manipulation."""
    crawl = Crawl(spark, data_dir)
    return monitors.link_bursts(crawl.feed("edge_changes"), crawl.vertices)


STREAM_LINK_BURSTS_SQL = f"""WITH {sql.CHANGES},
pauses AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY src ORDER BY changed_at)
        + INTERVAL 30 MINUTE AS paused
    FROM changes WHERE op = 'add'),
sessions AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY src ORDER BY changed_at) AS number
    FROM pauses)
SELECT src, site, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS adds,
       count(DISTINCT dst) AS targets
FROM sessions LEFT JOIN vertices ON id = src GROUP BY src, site, number HAVING count(*) >= 10"""


def stream_short_lived_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match link additions with removals that follow within a day."""
    return monitors.short_lived_links(Crawl(spark, data_dir).feed("edge_changes"))


STREAM_SHORT_LIVED_LINKS_SQL = f"""WITH {sql.CHANGES}
SELECT a.change_id AS add_id, src, dst, a.changed_at AS added_at, r.change_id AS remove_id,
       r.changed_at AS removed_at
FROM changes AS a JOIN changes AS r USING (src, dst)
WHERE a.op = 'add' AND r.op = 'remove' AND r.changed_at > a.changed_at
    AND r.changed_at <= a.changed_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY a.change_id ORDER BY r.changed_at, r.change_id) = 1"""


def stream_live_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each page's in-link count and rank inflow as links change."""
    crawl = Crawl(spark, data_dir)
    return graph.track_inflow(
        crawl.feed("edge_changes"), crawl.edges, crawl.table("saved_ranks")
    )


STREAM_LIVE_INFLOW_SQL = f"""WITH {sql.LIVE_GRAPH}, {sql.SAVED_RANKS}
SELECT dst AS id, count(*) AS in_links, coalesce(sum(share), 0) AS inflow
FROM (
    SELECT dst, rank / count(*) OVER (PARTITION BY src) AS share
    FROM links LEFT JOIN saved ON id = src)
WHERE dst <> 0 GROUP BY dst"""


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ranks as the graph changes, keeping them within 0.02 of their converged values."""
    crawl = Crawl(spark, data_dir)
    return graph.refresh_ranks(crawl.feed("edge_changes"), crawl.edges, crawl.vertices)
