"""Adjacency list text format: whitespace-separated ``id,[links],rank`` records.

On read, the brackets are optional, the list may be empty or missing, and whitespace may follow a
comma. IDs are 64-bit integers or, with ``id_type="string"``, any text without brackets or commas.
The sentinel is valid as a link target but not as a record ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import is_finite
from linkrank.functions.text import DECIMAL, INTEGER, NAME, join_with_commas
from linkrank.model import SENTINEL
from linkrank.sources.lines import read_lines, write_lines

ID_PATTERNS = {"long": INTEGER, "string": NAME}


def sentinel_for(id_type: str) -> int | str:
    """Return the sentinel value for the given ID type."""
    if id_type not in ID_PATTERNS:
        raise ValueError(
            f"id_type must be one of {sorted(ID_PATTERNS)}, not {id_type!r}"
        )
    return str(SENTINEL) if id_type == "string" else SENTINEL


def parse_adjacency(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Parse the ``line`` column into one row per record, including malformed records.

    Adds ``position`` (1-based within the line), ``record`` (its text), ``id``, ``links``, ``rank``
    and ``valid``. The parsed fields are undefined when ``valid`` is false.
    """
    sentinel = sentinel_for(id_type)
    id_re = ID_PATTERNS[id_type]
    record_re = (
        rf"\A{id_re},(?:\[(?:{id_re}(?:,{id_re})*+)?+\],|(?:{id_re},)*+){DECIMAL}\z"
    )

    tokens = F.array_remove(F.split(F.regexp_replace("line", r",\s+", ","), r"\s+"), "")
    records = lines.select("*", F.posexplode(tokens).alias("position", "record")).drop(
        "line"
    )

    record = F.col("record")
    links_text = F.btrim(
        F.regexp_extract(record, r"(?s)\A[^,]*+,(.*),", 1), F.lit("[]")
    )
    fields = {
        "position": F.col("position") + 1,
        "id": F.substring_index(record, ",", 1).try_cast(id_type),
        "links": F.array_remove(F.split(links_text, ","), "").try_cast(
            f"array<{id_type}>"
        ),
        "rank": F.substring_index(record, ",", -1).try_cast("double"),
    }
    is_valid = (
        record.rlike(record_re)
        & (F.col("id") != sentinel)
        & F.forall("links", lambda link: link.isNotNull())
        & is_finite("rank")
    )
    return records.withColumns(fields).withColumn(
        "valid", F.coalesce(is_valid, F.lit(False))
    )


def read_adjacency(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Read ``(id, links, rank)`` from a file or directory, failing on malformed records.

    To quarantine malformed records instead, use :func:`parse_adjacency`.
    """
    error_msg = F.format_string(
        "malformed adjacency record in %s: %s", "file_name", "record"
    )
    validity_check = F.when(F.col("valid"), True).otherwise(F.raise_error(error_msg))
    records = parse_adjacency(read_lines(spark, path), id_type)
    return records.filter(validity_check).select("id", "links", "rank")


def order_by_page(
    df: DataFrame, partitions: int | None = None, as_text: bool = True
) -> DataFrame:
    """Repartition and sort each partition by ``id``, by default as strings (1, 10, 11, 2)."""
    partitioned = (
        df.repartition(partitions, "id") if partitions else df.repartition("id")
    )
    return partitioned.sortWithinPartitions(
        F.col("id").cast("string") if as_text else "id"
    )


def format_adjacency_line() -> Column:
    """Format the ``id``, ``links`` and ``rank`` columns as an adjacency text record."""
    page_id = F.col("id").cast("string")
    rank = F.col("rank").cast("string")
    return F.concat(page_id, F.lit(",["), join_with_commas("links"), F.lit("],"), rank)


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write one record per line to a new directory. To sort, call :func:`order_by_page` first."""
    write_lines(adjacency.select(format_adjacency_line()), path)
