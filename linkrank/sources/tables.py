"""Explicit schemas and readers for a crawl's Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from linkrank.sources.versions import OutputFolder

SCHEMAS = {
    "vertices": "id bigint, site string",
    "edges": "src bigint, dst bigint, weight double",
    "adjacency": "id bigint, links array<bigint>, rank double",
    "saved_ranks": "id bigint, rank double",
    "adjacency_lines": "line_id bigint, file_name string, line string",
    "csv_lines": "line_id bigint, file_name string, line string",
    "rank_lines": "line_id bigint, run_no int, file_name string, line string",
    "edge_changes": (
        "change_id bigint, src bigint, dst bigint, op string,"
        " changed_at timestamp, logged_at timestamp"
    ),
    "topic_pages": "id bigint, topic string",
    "spam_labels": "id bigint, is_spam boolean, held_out boolean",
    "part": "p_partkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a crawl's data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file, directory or job output using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        OutputFolder(spark, path).readable_path()
    )


def load_crawl_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a crawl's data directory."""
    return read_table(spark, table_path(data_dir, name), name)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame from literals.

    Unlike ``createDataFrame``, this does not require Python on the executors.
    """
    literals = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_literals = literals.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(typed_literals))
