"""Tests for publishing, quarantine and restarts. The malformed lines are synthetic test data."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import linkrank as lr
from linkrank import cli
from linkrank.jobs import adjacency_files, edge_lists, rank_files, refresh
from linkrank.plans.lineage import get_shared_dir
from linkrank.queries import files
from linkrank.sources.lines import read_lines
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versions import OutputFolder
from tests.brute_force import Graph
from tests.support import (
    make_adjacency_df,
    assert_same_table,
    collect_by_key,
    close_to,
    make_edges_df,
    make_df,
    make_ids_df,
    make_ranks_df,
    tuples,
)


def march_timestamp(day):
    return datetime(2025, 3, day, tzinfo=UTC)


def make_changes_df(spark, *changes):
    rows = [
        (change_id, src, dst, op, march_timestamp(day), march_timestamp(day))
        for change_id, src, dst, op, day in changes
    ]
    return make_df(spark, SCHEMAS["edge_changes"], rows)


def read_quarantined_rows(spark, output_dir, *columns):
    return tuples(
        OutputFolder(spark, str(output_dir))
        .quarantine.current()
        .table()
        .select(*columns)
    )


@pytest.fixture
def command(spark, capsys):
    def run_cli(*arguments):
        cli.main([str(argument) for argument in arguments])
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_rerun_replaces_previous_output(spark, command, tmp_path):
    command("rank-chains", 3, 1, tmp_path)
    report = command("rank-chains", 2, 0, tmp_path)
    assert (report["k"], report["pages"], report["total_rank"]) == (2, 4, 1.0)
    expected = {0: 0.0, 1: 0.25, 2: 0.25, 3: 0.25, 4: 0.25}
    assert collect_by_key(lr.read_rank_tuples(spark, str(tmp_path))) == expected


def test_failed_write_leaves_previous_output_readable(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.publish(spark.range(2))

    def fail_before_commit(df, path):
        df.write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.publish(spark.range(5), fail_before_commit)
    assert output.current().table().count() == 2
    output.publish(spark.range(3))
    assert [version.report["count"] for version in output.versions()] == [3, 2]


@pytest.mark.parametrize(
    "arguments",
    [
        "rank-chains 0 1 {}",
        "rank-chains 2 -1 {}",
        "export-chains {} 0",
        "rank-edges edges {} --alpha 2",
        "query no_such_query crawl {}",
    ],
)
def test_invalid_arguments_fail_fast(tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.format(tmp_path).split())
    assert exc_info.value.code == 2
    assert list(tmp_path.iterdir()) == []


def test_exported_chains_can_be_ranked_and_resumed(spark, command, tmp_path):
    command("export-chains", tmp_path, 3)
    job_dirs = tmp_path / "steps", tmp_path / "out"
    command(
        "rank-files",
        tmp_path / "chains_k_3",
        *job_dirs,
        "--iterations",
        1,
        "--num-pages",
        9,
    )
    report = command("resume", *job_dirs, "--iterations", 2)
    assert report["total_rank"] == close_to(1.0)
    ranks = collect_by_key(
        lr.read_adjacency(spark, str(tmp_path / "out")).drop("links")
    )
    expected_by_position = [
        0.057067901234567904,
        0.09799382716049383,
        0.1782716049382716,
    ]
    assert ranks == close_to(
        {page: expected_by_position[(page - 1) % 3] for page in range(1, 10)}
    )


def test_rank_files_quarantines_malformed_and_conflicting_records(
    spark, command, tmp_path
):
    (tmp_path / "graph.txt").write_text(
        "1,[2],0.5 01,2,5e-1\n2,[1],0.5\n2,[3],0.5\n4,[1\n"
    )
    output_dir = tmp_path / "out"
    command(
        "rank-files",
        tmp_path / "graph.txt",
        tmp_path / "steps",
        output_dir,
        "--iterations",
        0,
    )
    assert tuples(lr.read_adjacency(spark, str(output_dir))) == [
        (1, [2], 0.5),
        (2, [], 0.0),
    ]
    assert read_quarantined_rows(spark, output_dir, "record", "reason") == [
        ("2,[1],0.5", "conflicting"),
        ("2,[3],0.5", "conflicting"),
        ("4,[1", "malformed"),
    ]


def test_restart_ignores_partial_write_and_skips_completed_iterations(spark, tmp_path):
    steps_dir = tmp_path / "steps"
    records = make_adjacency_df(spark, [(1, [2, 3], 0.6), (2, [1, 0], 0.3)])
    adjacency_files.start_run(records, str(steps_dir), alpha=0.5)
    adjacency_files.resume_run(spark, str(steps_dir), 2)
    mtimes = {path: path.stat().st_mtime_ns for path in steps_dir.rglob("*.parquet")}
    (steps_dir / "v00000004-iteration-3").mkdir()
    (steps_dir / "v00000004-iteration-3" / "part-0.parquet").write_text("cut off")

    written = adjacency_files.finish_run(
        spark, str(steps_dir), str(tmp_path / "out"), 4
    )
    expected = Graph([(1, 2), (1, 3), (2, 1), (2, 0)]).ranks(
        4, {1: 0.6, 2: 0.3}, alpha=0.5
    )
    assert collect_by_key(
        lr.read_adjacency(spark, written.path).drop("links")
    ) == close_to(expected)
    reports = [
        version.report for version in OutputFolder(spark, str(steps_dir)).versions()
    ]
    assert [report["iteration"] for report in reports] == [4, 3, 2, 1, 0]
    assert reports[0]["total_rank"] == close_to(1 - 0.1 * 0.5**4)
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    with pytest.raises(ValueError, match="already at iteration 4"):
        adjacency_files.resume_run(spark, str(steps_dir), 3)


def test_resume_requires_existing_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        adjacency_files.resume_run(spark, str(tmp_path), 3)


def test_edge_list_job_reports_ignored_row_count(spark, command, tmp_path):
    make_edges_df(spark, [(1, 2), (1, None), (0, 1), (2, 0)]).write.parquet(
        str(tmp_path / "edges")
    )
    arguments = "rank-edges", tmp_path / "edges", tmp_path / "out", "--iterations", 1
    report = command(*arguments, "--sentinel", 0)
    assert (report["pages"], report["ignored_rows"], report["total_rank"]) == close_to(
        (2, 2, 1.0)
    )
    report = command(*arguments)
    assert (report["pages"], report["ignored_rows"]) == (3, 1)


def test_csv_job_quarantines_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "nodes.csv").write_text("id\n5\n\n")
    (tmp_path / "edges.csv").write_text("1, 2\r\n1;2\n0,1\n  \n")
    paths = [str(tmp_path / name) for name in ("nodes*", "edges*", "out")]
    ranks = edge_lists.rank_csv_graph(spark, *paths, iterations=1).table()
    assert collect_by_key(ranks) == close_to(Graph([(1, 2)], [5]).ranks(1))
    assert read_quarantined_rows(spark, tmp_path / "out", "line") == [
        ("0,1",),
        ("1;2",),
        ("id",),
    ]


def test_load_rank_runs_partitions_by_run(spark, tmp_path):
    run_lines = [
        (1, "(1,0.5)"),
        (1, "(1,0.25)"),
        (2, "(1,0.75)"),
        (2, "(1,"),
        (2, " "),
        (2, None),
    ]
    rows = [
        (line_id, run, "part", line) for line_id, (run, line) in enumerate(run_lines)
    ]
    loaded = rank_files.load_rank_runs(
        make_df(spark, SCHEMAS["rank_lines"], rows), str(tmp_path)
    )
    assert tuples(loaded.table()) == [(1, 1, 0.25), (2, 1, 0.75)]
    assert sorted(path.name for path in Path(loaded.path).glob("run*")) == [
        "run_no=1",
        "run_no=2",
    ]
    assert read_quarantined_rows(spark, tmp_path, "line_id", "line") == [(3, "(1,")]


def test_adjacency_upsert_is_idempotent(spark, tmp_path):
    (tmp_path / "crawl.txt").write_text(
        "1,[7],0.1\n3,[],0.3 1,[8],0.1 1,[9],0.9\noops\n"
    )
    lines = read_lines(spark, str(tmp_path / "crawl.txt"))
    table_path = str(tmp_path / "table")
    existing = make_adjacency_df(spark, [(1, [2], 0.5), (2, None, None)])
    first = tuples(
        adjacency_files.upsert_adjacency(lines, table_path, existing).table()
    )
    assert first == [
        (1, [9], 0.9, "update"),
        (2, [], 0.0, "keep"),
        (3, [], 0.3, "insert"),
    ]
    second = tuples(
        adjacency_files.upsert_adjacency(lines, table_path).table().drop("action")
    )
    assert second == [row[:3] for row in first]
    assert read_quarantined_rows(spark, table_path, "record") == [("oops",)]


def test_rank_upsert_preserves_sentinel_row(spark, tmp_path):
    existing = make_ranks_df(spark, {0: 0.125, 1: None, 2: 0.5})
    new_ranks = {1: 0.75, 3: 0.25}
    actions = refresh.upsert_ranks(
        make_ranks_df(spark, new_ranks), str(tmp_path), existing
    )
    assert actions.report == {"count": 3, "insert": 1, "update": 1, "delete": 1}
    assert (
        collect_by_key(OutputFolder(spark, str(tmp_path)).current().table())
        == {0: 0.125} | new_ranks
    )


def test_backfill_skips_completed_weeks(spark, tmp_path):
    graph = make_edges_df(spark, [(1, 2)]), make_ids_df(spark, [1])
    changes = (1, 2, 3, "add", 9), (2, 1, 2, "remove", 10)
    refresh.backfill_weekly_ranks(
        *graph, make_changes_df(spark, changes[0]), str(tmp_path), 1
    )
    weekly_ranks = refresh.backfill_weekly_ranks(
        *graph, make_changes_df(spark, *changes), str(tmp_path), 1
    )
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/v*")
    ) == [
        "week_start=2025-03-03/v00000001",
        "week_start=2025-03-10/v00000001",
    ]
    second_week = weekly_ranks.filter(F.col("week_start") == date(2025, 3, 10)).drop(
        "week_start"
    )
    assert collect_by_key(second_week) == close_to(Graph([(2, 3)], [1]).ranks(1))


def test_cli_publishes_query_result(spark, command, crawl_dir, tmp_path):
    report = command("query", "total_rank", crawl_dir, tmp_path)
    assert spark.read.parquet(report["path"]).columns == ["total"]


EDGE_CASE_FILE_NAMES = [
    "p._COPYING_",
    "a b",
    "a_b",
    "x" * 300 + "1",
    "x" * 300 + "2",
    "/.:%+é\n",
]


@pytest.mark.parametrize(
    ("query", "table", "line"),
    [
        (files.adjacency_file_rank_job, "adjacency_lines", "{},[9],0.5"),
        (files.text_id_rank_job, "adjacency_lines", "{},[9],0.5"),
        (files.csv_graph_rank_job, "csv_lines", "{},9"),
    ],
)
def test_archived_lines_preserve_text_and_source_metadata(
    spark, tmp_path, query, table, line
):
    rows = [(0, "edges", "\ufeff" + line.format(7)), (20, "edges a b", "oops:1:2")]
    rows += [
        (n, f"edges{name}", line.format(n))
        for n, name in enumerate(EDGE_CASE_FILE_NAMES, 1)
    ]
    make_df(spark, SCHEMAS[table], rows).coalesce(1).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    shared_dir = Path(get_shared_dir(spark))
    dirs_before = set(shared_dir.glob("*/*/quarantine"))
    pages = {str(row.id) for row in query(spark, str(tmp_path)).collect()}
    (quarantine_dir,) = set(shared_dir.glob("*/*/quarantine")) - dirs_before
    rejected = read_quarantined_rows(
        spark, quarantine_dir.parent, "line_id", "file_name"
    )
    if query is files.text_id_rank_job:
        assert (pages, rejected) == ({*"1234569", "\ufeff7"}, [(20, "edges a b")])
    else:
        assert (pages, rejected) == ({*"1234569"}, [(0, "edges"), (20, "edges a b")])


def read_part_lines(folder):
    assert all(file.name.startswith(("part-", "_", ".")) for file in folder.iterdir())
    return [file.read_text().splitlines() for file in sorted(folder.glob("part-*"))]


def test_rank_phases_writes_each_phase_as_sorted_text(spark, command, tmp_path):
    links = [(page, (page + 1) % 31) for page in range(1, 31)]
    (tmp_path / "in.txt").write_text(
        " ".join(f"{src},[{dst}],0.02" for src, dst in links)
    )
    paths = [tmp_path / name for name in ("in.txt", "phases", "out")]
    phases = command("rank-phases", *paths, "--iterations", 2)["phases"]
    assert [phase["total_rank"] for phase in phases[:2]] == close_to([0.643, 0.66])
    assert phases[-1]["path"] == str(tmp_path / "out")
    for phase in phases:
        for lines in read_part_lines(Path(phase["path"])):
            assert lines == sorted(lines, key=lambda line: line.partition(",")[0])
    expected = Graph(links).ranks(2, dict.fromkeys(range(1, 31), 0.02))
    assert collect_by_key(
        lr.read_adjacency(spark, str(paths[2])).drop("links")
    ) == close_to(expected)
    with pytest.raises(FileExistsError):
        command("rank-phases", *paths)


def test_export_writes_only_current_version_and_never_overwrites(command, tmp_path):
    for k in (3, 1):
        command("rank-chains", k, 0, tmp_path / "ranks")
    assert command("export", tmp_path / "ranks", tmp_path / "plain")["count"] == 2
    with pytest.raises(FileExistsError):
        command("export", tmp_path / "ranks", tmp_path / "plain")
    assert sorted(sum(read_part_lines(tmp_path / "plain"), [])) == [
        "(0,0.0)",
        "(1,1.0)",
    ]


def test_exports_latest_run_and_crawl_records(spark, crawl_dir, duck):
    exported = files.plain_folder_export(spark, crawl_dir)
    assert exported.filter("file_name NOT LIKE 'part-%'").count() == 0
    expected = duck.sql(files.CURRENT_RANKS_AND_RECORDS_SQL).to_arrow_table()
    assert_same_table(exported.drop("file_name").toArrow(), expected)
