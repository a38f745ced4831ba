"""Helpers for building small test DataFrames and comparing results."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_edges_df(spark, links):
    return make_df(spark, "src long, dst long", links)


def make_ids_df(spark, ids):
    return make_df(spark, "id long", [(page,) for page in ids])


def make_ranks_df(spark, ranks):
    return make_df(spark, "id long, rank double", ranks.items())


def make_adjacency_df(spark, records):
    return make_df(spark, "id long, links array<long>, rank double", records)


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(tuple(row) for row in df.collect())


def collect_by_key(df):
    """Collect a DataFrame as a dict keyed by its first column, which must be unique."""
    rows = df.collect()
    values_by_key = {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def close_to(expected):
    return pytest.approx(expected, rel=1e-12, abs=1e-18)


def _to_sorted_rows(table):
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-18)
    return type(left) is type(right) and left == right


def assert_same_table(actual, expected):
    """Assert that two Arrow tables match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
