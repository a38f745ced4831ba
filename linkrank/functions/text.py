"""Field patterns and helpers shared by the text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for ids and ranks. Possessive quantifiers keep matching linear on very long lines.
INTEGER = r"-?[0-9]++"
NAME = r"[^\[\],]++"
DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or contains only ASCII whitespace."""
    return line.isNull() | ~line.rlike(r"\S")


def join_with_commas(values: Column | str) -> Column:
    """Format an array of ids as a comma-separated string, which is empty for an empty array."""
    values = F.col(values) if isinstance(values, str) else values
    return F.array_join(values.cast("array<string>"), ",")
