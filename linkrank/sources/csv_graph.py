"""CSV graph format: node files with one ``id`` per line and edge files with ``src,dst``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkrank.functions.text import INTEGER, is_blank
from linkrank.model import SENTINEL
from linkrank.sources.lines import LineReader, read_lines

NODE_SCHEMA = StructType([StructField("id", LongType())])
EDGE_SCHEMA = StructType(
    [StructField("src", LongType()), StructField("dst", LongType())]
)


def read_id_csv(
    spark: SparkSession, path: str, schema: StructType, reader: LineReader = read_lines
) -> DataFrame:
    """Read non-blank CSV lines, adding the fields of ``schema`` and a ``valid`` flag.

    A valid line has exactly those fields, each a plain integer with optional whitespace, and its
    first field is not the sentinel. Spark's CSV reader would also accept quotes and plus signs.
    """
    line_re = r"\A" + ",".join([rf"\s*+({INTEGER})\s*+"] * len(schema)) + r"\z"
    fields = {
        field.name: F.regexp_extract("line", line_re, group_index).try_cast(
            field.dataType
        )
        for group_index, field in enumerate(schema, start=1)
    }
    is_valid = F.col(schema.names[0]) != SENTINEL
    for name in schema.names:
        is_valid &= F.col(name).isNotNull()
    lines = reader(spark, path).filter(~is_blank(F.col("line")))
    return lines.withColumns(fields).withColumn("valid", is_valid)
