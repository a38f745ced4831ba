"""Rank text format: one ``(id,rank)`` tuple per line, unordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import is_finite
from linkrank.functions.text import DECIMAL, INTEGER
from linkrank.sources.lines import read_lines, write_lines

_TUPLE_PATTERN = rf"\A\s*+\(({INTEGER}),({DECIMAL})\)\s*+\z"


def parse_rank_tuples(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``id``, ``rank`` and ``valid`` columns."""
    fields = {
        "id": F.regexp_extract("line", _TUPLE_PATTERN, 1).try_cast("long"),
        "rank": F.regexp_extract("line", _TUPLE_PATTERN, 2).try_cast("double"),
    }
    is_valid = F.col("id").isNotNull() & is_finite("rank")
    return lines.withColumns(fields).withColumn("valid", is_valid)


def read_rank_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(id, rank)`` from a file or directory, sentinel included. Fail on malformed lines."""
    error_msg = F.format_string("malformed rank line in %s: %s", "file_name", "line")
    validity_check = F.when(F.col("valid"), True).otherwise(F.raise_error(error_msg))
    return (
        parse_rank_tuples(read_lines(spark, path))
        .filter(validity_check)
        .select("id", "rank")
    )


def write_rank_tuples(ranks: DataFrame, path: str) -> None:
    """Write ranks to a new directory, with enough precision to round-trip exactly."""
    page_id = F.col("id").cast("string")
    rank = F.col("rank").cast("string")
    write_lines(
        ranks.select(F.concat(F.lit("("), page_id, F.lit(","), rank, F.lit(")"))), path
    )
