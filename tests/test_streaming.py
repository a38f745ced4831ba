"""Streaming results must match a batch run over the full input, regardless of arrival order."""

import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkrank.cli import STREAMS
from linkrank.plans.settings import (
    PARTITION_ROWS,
    overridden,
    override_shuffle_partitions,
)
from linkrank.queries import streams, updates
from linkrank.queries.crawl import Crawl, with_links_as_text
from linkrank.sources.tables import SCHEMAS, table_path
from linkrank.sources.versions import OutputFolder
from linkrank.streaming import graph, monitors, tables
from linkrank.streaming.feed import Feed
from tests.brute_force import Graph
from tests.support import (
    make_arrow_table,
    assert_same_table,
    collect_by_key,
    make_edges_df,
    make_df,
    make_ids_df,
    make_ranks_df,
    tuples,
)

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    with override_shuffle_partitions(spark, 2):
        yield Feed(
            spark, str(tmp_path / "arrivals"), str(tmp_path / "job"), files_per_batch=1
        )


def write_change_file(feed, name, changes):
    rows = [
        (change_id, src, dst, op, NOON + timedelta(minutes=minute), NOON)
        for change_id, src, dst, op, minute in changes
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["edge_changes"], rows), f"{feed.source}/{name}.parquet"
    )


def l1_distance(actual, expected):
    assert actual.keys() == expected.keys()
    return sum(abs(actual[page] - expected[page]) for page in expected)


@pytest.mark.parametrize(
    ("stream", "statement"),
    [
        ("adjacency", streams.STREAM_ADJACENCY_INGEST_SQL),
        ("link-states", streams.STREAM_EDGE_STATE_SQL),
        ("inflow", streams.STREAM_LIVE_INFLOW_SQL),
        ("hourly", streams.STREAM_HOURLY_CHANGES_SQL),
        ("trending", streams.STREAM_TRENDING_TARGETS_SQL),
        ("bursts", streams.STREAM_LINK_BURSTS_SQL),
        ("short-lived", streams.STREAM_SHORT_LIVED_LINKS_SQL),
    ],
    ids=lambda value: value if value in STREAMS else "sql",
)
def test_out_of_order_batches_match_sql_after_restart(
    spark, feed, crawl_dir, duck, stream, statement
):
    table_name = "adjacency_lines" if stream == "adjacency" else "edge_changes"
    rows = pq.read_table(table_path(crawl_dir, table_name))
    arrival_order = random.Random(6).sample(range(rows.num_rows), rows.num_rows)
    for run_batches in ([0, 1], [2]):
        for batch_id in run_batches:
            pq.write_table(
                rows.take(arrival_order[batch_id::3]),
                f"{feed.source}/{batch_id}.parquet",
            )
        result_df = STREAMS[stream](feed, Crawl(spark, crawl_dir))
    if stream == "adjacency":
        result_df = with_links_as_text(result_df)
    expected = duck.sql(statement).to_arrow_table()
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)


@contextmanager
def failing_after_one_write():
    original_upsert = tables.KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables.KeyedTable, "upsert", upsert_then_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            yield


def test_batch_retry_after_write_is_idempotent(feed):
    # The malformed record is synthetic test data.
    lines = make_arrow_table(
        SCHEMAS["adjacency_lines"], [(1, "a", "1,[2],0.5 1,[3],0.5 oops")]
    )
    pq.write_table(lines, f"{feed.source}/first.parquet")
    with failing_after_one_write():
        graph.ingest_adjacency(feed)
    for _ in range(2):
        adjacency_df = graph.ingest_adjacency(feed)
        assert tuples(adjacency_df.select("id", "links", "records")) == [(1, [3], 2)]
    quarantine_df = feed.spark.read.parquet(f"{feed.folder}/quarantine")
    assert tuples(quarantine_df.select("file_name", "line_id", "record")) == [
        ("a", 1, "oops")
    ]


def test_inflow_recovers_from_failure_between_table_writes(spark, feed):
    removed_links = [(1, 3), (2, 3), (1, 4)]
    edges_df = make_edges_df(spark, [*removed_links, (9, 3)])
    ranks_df = make_ranks_df(spark, {1: 0.2, 2: 0.7})
    graph.track_inflow(feed, edges_df, ranks_df)
    removals = [
        (change_id, *link, "remove", 0) for change_id, link in enumerate(removed_links)
    ]
    write_change_file(feed, "changes", [*removals, (7, 2, 5, "add", 0)])
    with failing_after_one_write():
        graph.track_inflow(feed, edges_df, ranks_df)
    assert tuples(graph.track_inflow(feed, edges_df, ranks_df)) == [
        (3, 1, 0.0),
        (5, 1, 0.7),
    ]


def test_late_event_merges_two_bursts(spark, feed):
    vertices_df = make_df(spark, SCHEMAS["vertices"], [])
    write_change_file(
        feed, "first", [(minute, 1, 2, "add", minute) for minute in (0, 1, 61, 62)]
    )
    initial_df = monitors.link_bursts(feed, vertices_df, min_adds=2)
    assert [row.adds for row in initial_df.collect()] == [2, 2]
    write_change_file(
        feed, "late", [(31, 1, 3, "add", 31), (1, 1, 2, "add", 1), (99, 1, 2, None, 5)]
    )
    merged_df = monitors.link_bursts(feed, vertices_df, min_adds=2)
    assert tuples(merged_df.select("src", "adds", "targets")) == [(1, 5, 2)]
    assert tuples(
        spark.read.parquet(f"{feed.folder}/quarantine").select("change_id")
    ) == [(99,)]


def test_ranks_are_published_before_and_after_every_batch(spark, feed):
    links = [(1, 2), (2, 3), (3, 1), (3, 4)]
    edges_df = make_edges_df(spark, links)
    vertices_df = make_ids_df(spark, [9])
    ranks = collect_by_key(graph.refresh_ranks(feed, edges_df, vertices_df))
    assert l1_distance(ranks, Graph(links, [9]).ranks(200)) <= 0.02
    write_change_file(feed, "a", [(2, 3, 4, "remove", 5), (3, 1, 5, "add", 5)])
    write_change_file(feed, "b", [(1, 3, 4, "add", 0)])
    ranks = collect_by_key(graph.refresh_ranks(feed, edges_df, vertices_df))
    assert l1_distance(ranks, Graph([*links[:3], (1, 5)], [9]).ranks(200)) <= 0.02
    assert [version.report["batch"] for version in feed.output("ranks").versions()] == [
        1,
        0,
        -1,
    ]


def test_refreshed_crawl_ranks_approximate_converged_ranks(spark, crawl_dir, duck):
    links = [row[:2] for row in duck.sql(updates.MERGE_EDGE_CHANGES_SQL).fetchall()]
    vertices = [page for (page,) in duck.sql("SELECT id FROM vertices").fetchall()]
    ranks = collect_by_key(streams.stream_rank_refresh(spark, crawl_dir))
    assert min(ranks.values()) > 0
    assert l1_distance(ranks, Graph(links, vertices).ranks(100)) <= 0.02


def test_keyed_table_merges_updates_and_deletes_without_full_rewrite(spark, tmp_path):
    def open_table():
        return tables.KeyedTable(OutputFolder(spark, str(tmp_path)), ["id"])

    batches = [
        (range(40), []),
        ([2], [1, 2]),
        ([1, 4], [3]),
        ([55], [4]),
        (range(4, 30), []),
    ]
    expected, part_row_counts = {}, []
    for batch_id, (upserted_ids, replaced_ids) in enumerate(batches):
        updates_df = make_df(
            spark, "id long, position int", [(page, batch_id) for page in upserted_ids]
        )
        open_table().upsert(
            updates_df, batch_id, replacing=make_ids_df(spark, replaced_ids)
        )
        expected = {
            page: value for page, value in expected.items() if page not in replaced_ids
        }
        expected |= dict.fromkeys(upserted_ids, batch_id)
        assert collect_by_key(open_table().read()) == expected
        part_row_counts.append([part.report["count"] for part in open_table().parts])
    assert part_row_counts == [[40], [40, 2], [40, 4], [40, 5], [40]]


def test_single_row_batch_reads_only_affected_buckets(spark, feed):
    links = [(page, page + 1000) for page in range(1, 400)]
    edges_df = make_edges_df(spark, links)
    ranks_df = make_ranks_df(spark, dict.fromkeys(range(1, 400), 0.5))
    with overridden(spark, {PARTITION_ROWS: "50"}):
        graph.track_inflow(feed, edges_df, ranks_df)
        # Corrupt every file unrelated to the changed link, so the next batch fails if it reads one.
        unaffected_files = {
            file: file.read_bytes()
            for file in Path(feed.folder).glob("*/v*/_bucket=*/*.parquet")
            if not {7, 1007} & set(pq.ParquetFile(file).read().column(0).to_pylist())
        }
        assert len(unaffected_files) == 3 * 7
        for file in unaffected_files:
            file.write_text("damaged")
        write_change_file(feed, "one", [(1, 7, 0, "add", 0)])
        unreadable_edges_df = edges_df.filter(
            "raise_error('the edges were read again') IS NULL"
        )
        inflow_df = graph.track_inflow(feed, unreadable_edges_df, ranks_df)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    inflow_df = feed.table("inflow", ["id"]).read().select(*inflow_df.columns)
    assert collect_by_key(inflow_df) == {
        dst: (1, 0.25 if dst == 1007 else 0.5) for _, dst in links
    }
