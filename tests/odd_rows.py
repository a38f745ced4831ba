"""Edge-case rows for every crawl table. All are synthetic, including the malformed text."""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_MONDAY = datetime(2025, 3, 10, tzinfo=UTC)
_FIRST_ID = 10**12

_ADJACENCY_TEXT = [
    f"{LOWEST},[{HIGHEST},-5],0.25",
    f"-5,[{HIGHEST + 1}],0.5 -6,[-0,007],-0.0\x0b-6,0,7,0",
    "-7,[1],0.5 -7,[2],0.5",
    "-8,[1,],0.5 -8,[,1],0.5 -8,[[1]],0.5 -8,1],0.5 -8,[1],[2],0.5",
    "-9,5 -0,[1],0.5 +9,[1],0.5 -9,[1],.5 -9,[1],1e999 -9,[1],1d",
    "página,[園芸,null,00],1E-3",
    "-10,\t [1,\r2], 3e+0\r",
    ",",
    None,
]
_CSV_TEXT = [
    "-5",
    " -6\t",
    "+7",
    "1,2",
    "-5,-6",
    "-5 , 0",
    '"1",2',
    "0,1",
    "1,",
    "1,2,",
    "",
    None,
]
_RANK_TEXT = [
    (7, "(1,0.5)"),
    (7, " (01,0.25)\t"),
    (7, "(-5,-1e-3)"),
    (7, "(2, 0.5)"),
    (7, f"({HIGHEST + 1},0.5)"),
    (5, "(0,0.0)"),
    (5, "(3,1e999)"),
    (4, None),
]
_CHANGES = [
    (-5, -6, "add", timedelta(0)),
    (-5, -6, "remove", timedelta(0)),
    (-5, -6, "add", timedelta(0)),
    (-5, -6, "remove", timedelta(hours=24)),
    (-6, -5, "add", timedelta(microseconds=-1)),
    (-6, -5, "remove", timedelta(hours=24)),
    (-20, -21, "add", timedelta(days=-2)),
    (-20, -21, "remove", timedelta(days=2)),
    (-7, -7, "remove", timedelta(days=1)),
    (0, 1, "add", timedelta(0)),
    *[(-8, dst % 4, "add", timedelta(minutes=30 * dst)) for dst in range(10)],
    (-8, 9, "add", timedelta(minutes=300, microseconds=1)),
]

EDGE_CASE_ROWS = {
    "vertices": [
        (0, "a.test"),
        (-5, "a.test"),
        (-6, "A.test"),
        (-7, "a.test "),
        (-8, ""),
        (-9, "(unknown)"),
        (LOWEST, "a.test"),
        (HIGHEST, None),
    ],
    "edges": [
        (0, -30, 1.0),
        (0, 0, 1.0),
        (-31, None, 1.0),
        (-5, -6, nan),
        (-6, -5, inf),
        (-6, -8, 2.5),
        (-8, -6, None),
        (-7, -7, -1.0),
        (-7, -7, 0.0),
        (-9, 0, 3.0),
        (-9, -7, 1.0),
        (LOWEST, HIGHEST, 1.0),
        (HIGHEST, LOWEST, -inf),
    ],
    "adjacency": [
        (0, [-40], 0.5),
        (-5, [None], inf),
        (-6, [0, 0, -6, None, -41], -0.125),
        (LOWEST, [HIGHEST], None),
    ],
    "saved_ranks": [
        (-5, inf),
        (-6, -0.25),
        (-7, 0.125),
        (-8, 0.12499999999999999),
        (-9, 2.0**-29),
        (LOWEST, 0.125),
    ],
    "adjacency_lines": [
        (_FIRST_ID + index, "odd/ñame=1 %.txt", line)
        for index, line in enumerate(_ADJACENCY_TEXT)
    ]
    + [(-1, "", None)],
    "csv_lines": [
        (_FIRST_ID + 100 * file_index + line_index, name, line)
        for file_index, name in enumerate(["nodes-odd", "edges-odd", "Edges", "other"])
        for line_index, line in enumerate(_CSV_TEXT)
    ],
    "rank_lines": [
        (_FIRST_ID + index, run, "odd", line)
        for index, (run, line) in enumerate(_RANK_TEXT)
    ],
    "edge_changes": 2
    * [
        (
            _FIRST_ID + index,
            src,
            dst,
            op,
            _MONDAY + offset,
            _MONDAY + timedelta(hours=1),
        )
        for index, (src, dst, op, offset) in enumerate(_CHANGES)
    ],
    "topic_pages": [
        (0, "travel"),
        (-99, "no page"),
        (-9, "it's `odd`"),
        (-9, ""),
        (LOWEST, None),
    ],
    "spam_labels": [
        (0, True, False),
        (-5, False, False),
        (-6, None, True),
        (-99, False, True),
    ],
    "part": [],
    "lineitem": [
        (-1, None, 1, 1),
        (-1, -3, 1, 1),
        (-1, -3, 1, 1),
        (-1, 0, 1, 2),
        (-2, -4, 1, 2),
    ],
}


def write_crawl_with_edge_cases(source_dir, target_dir):
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=False)) for row in rows]
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(extended_table, target_dir / f"{name}.parquet")
