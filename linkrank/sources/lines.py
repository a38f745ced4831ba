"""Read and write text files as DataFrames with one row per line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.sources.versions import OutputFolder

MAX_LINES_PER_FILE = 5_000_000

LineReader = Callable[[SparkSession, str], DataFrame]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_id, line)`` from a file, directory tree or versioned job output.

    ``line_id`` sorts by file, then by position within the file.
    """
    raw_lines = spark.read.text(
        OutputFolder(spark, path).readable_path(),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    file_name = F.col("_metadata.file_path")
    line_id = F.struct(
        file_name.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("sequence"),
    )
    return raw_lines.select(
        file_name.alias("file_name"),
        line_id.alias("line_id"),
        F.col("value").alias("line"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file. Intended for files size-capped by :func:`write_lines`."""
    file_window = Window.partitionBy("file_name").orderBy(
        "line_id.split", "line_id.sequence"
    )
    return lines.withColumn("line_no", F.row_number().over(file_window).cast("long"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single text column to a new directory, capping the number of lines per file."""
    lines.write.option("maxRecordsPerFile", MAX_LINES_PER_FILE).text(path)


def unpack_lines(lines: DataFrame, path: str) -> None:
    """Write archived ``(file_name, line_id, line)`` rows as text, prefixed with their source.

    The format is ``name:line_id:text`` with the name URL-encoded, so names are never used as paths
    and the text never starts a file, where a byte-order mark would be dropped. Requires no shuffle.
    """
    text = F.translate(F.coalesce("line", F.lit("")), "\n", " ")
    write_lines(
        lines.select(F.concat_ws(":", F.url_encode("file_name"), "line_id", text)), path
    )


def read_unpacked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`unpack_lines` back into ``(file_name, line_id, line)`` rows."""
    fields = read_lines(spark, path).select(F.split("line", ":", 3).alias("fields"))
    encoded_name, line_id, line = (F.col("fields")[index] for index in range(3))
    decoded = fields.select(F.url_decode(encoded_name), line_id.cast("long"), line)
    return decoded.toDF("file_name", "line_id", "line")
