"""Tests for the text formats. The malformed lines are synthetic test data."""

import pytest

import linkrank as lr
from linkrank.queries import chains, files
from linkrank.sources.adjacency_text import parse_adjacency
from tests.support import (
    make_adjacency_df,
    collect_by_key,
    make_df,
    make_ranks_df,
    tuples,
)

VALID_LINES = {
    "1,[2],1.0E-4": [(1, [2], 1e-4)],
    "1,[2,3],0.5": [(1, [2, 3], 0.5)],
    "1,2,0.5": [(1, [2], 0.5)],
    "1,[2],0.5 2,[0],0.5": [(1, [2], 0.5), (2, [0], 0.5)],
    " 01,[2, -3],\t5\r": [(1, [2, -3], 5.0)],
    "1,[],0.5": [(1, [], 0.5)],
    "1,0.5": [(1, [], 0.5)],
    "junk 1,0.5": [(1, [], 0.5)],
}
MALFORMED_LINES = [
    "1",
    "1,[2]",
    "1,,0.5",
    "0,[1],0.5",
    "7,null,0.1",
    "1,[2],abc",
    "1,[2],NaN",
    "1,[2],1e999",
    "1,[2],0.5 ",
    "1,[2],\xa00.5",
    "1,[2.0],0.5",
    f"1,[{2**63}],0.5",
    f"{2**63},[1],0.5",
]


def read_part_lines(folder):
    return [path.read_text().splitlines() for path in sorted(folder.glob("part-*"))]


def test_adjacency_grammar(spark):
    lines = make_df(
        spark,
        "line string",
        [(line,) for line in [*VALID_LINES, *MALFORMED_LINES, " ", None]],
    )
    records = parse_adjacency(lines.withColumn("text", lines.line)).collect()
    records_by_line = {row.text: [] for row in records}
    for row in records:
        if row.valid:
            records_by_line[row.text].append((row.id, row.links, row.rank))
    assert records_by_line == VALID_LINES | {line: [] for line in MALFORMED_LINES}


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_parses_long_records_without_truncation(spark, id_type):
    links = ",".join(map(str, range(200_000)))
    lines = make_df(
        spark, "line string", [(f"1,[{links}],0.5 2,{links},0.5 3,[{links},0.5",)]
    )
    sizes = (
        parse_adjacency(lines, id_type)
        .filter("valid")
        .selectExpr("position", "size(links)")
    )
    assert tuples(sizes) == [(1, 200_000), (2, 200_000)]


def test_adjacency_files_are_sorted_lexicographically_and_round_trip(spark, tmp_path):
    records = [
        (-3, [], 5e-324),
        (1, [2, 2, 0], 1 / 9),
        (2, [1], 1e-4),
        (10, [2**63 - 1], 1e300),
    ]
    ordered = lr.order_by_page(make_adjacency_df(spark, records), partitions=1)
    lr.write_adjacency(ordered, str(tmp_path / "graph"))
    assert read_part_lines(tmp_path / "graph") == [
        [
            "-3,[],4.9E-324",
            "1,[2,2,0],0.1111111111111111",
            "10,[9223372036854775807],1.0E300",
            "2,[1],1.0E-4",
        ]
    ]
    assert tuples(lr.read_adjacency(spark, str(tmp_path / "graph"))) == records


@pytest.mark.parametrize(("as_text", "key"), [(True, str), (False, int)])
def test_order_by_page_sorts_within_partitions(spark, as_text, key):
    ordered = lr.order_by_page(spark.range(200), 3, as_text)
    rows = ordered.selectExpr("spark_partition_id()", "id").collect()
    for partition in range(3):
        ids = [page for partition_id, page in rows if partition_id == partition]
        assert len(ids) > 1
        assert ids == sorted(ids, key=key)


def test_rank_tuple_text_format(spark, tmp_path):
    ranks = lr.with_sentinel(
        make_ranks_df(spark, {0: 0.5, 12: 2.5e-6, 3: 1.0, 4: 0.001})
    )
    lr.write_rank_tuples(ranks, str(tmp_path / "ranks"))
    lines = sorted(
        line for file in read_part_lines(tmp_path / "ranks") for line in file
    )
    assert lines == ["(0,0.0)", "(12,2.5E-6)", "(3,1.0)", "(4,0.001)"]


@pytest.mark.parametrize(
    ("read", "text"),
    [
        (lr.read_adjacency, "1,[2],0.5\n1,[2]\n"),
        (lr.read_rank_tuples, "(1,0.5)\n(2,0.\n"),
    ],
)
def test_strict_readers_fail_on_malformed_records(spark, tmp_path, read, text):
    (tmp_path / "damaged.txt").write_text(text)
    with pytest.raises(Exception, match=r"malformed .* in .*damaged\.txt"):
        read(spark, str(tmp_path)).count()


def test_written_adjacency_table_is_complete_and_sorted(spark, crawl_dir, duck):
    written = files.write_adjacency(spark, crawl_dir)
    expected = sorted(duck.sql(files.ORDER_BY_PAGE_SQL).fetchall())
    assert tuples(written.select("id", "links", "rank")) == expected
    positions = tuples(written.select("file_name", "line_no", "id"))
    for name in {name for name, _, _ in positions}:
        lines = [
            (line_no, str(page)) for file, line_no, page in positions if file == name
        ]
        assert lines == list(enumerate(sorted(page for _, page in lines), start=1))


def test_exported_ranks_round_trip_exactly(spark, crawl_dir, crawl_ranks):
    assert (
        collect_by_key(files.write_rank_tuples(spark, crawl_dir).drop("line"))
        == {0: 0.0} | crawl_ranks
    )


def test_exported_chains_round_trip_exactly(spark, crawl_dir, duck):
    expected = duck.sql(chains.CHAIN_ADJACENCY_SQL).fetchall()
    assert collect_by_key(chains.chain_adjacency_export(spark, crawl_dir)) == {
        page: (int(link), rank, f"{page},[{link}],{rank}")
        for page, link, rank in expected
    }
