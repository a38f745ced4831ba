"""Query plan helpers for the operators: lineage truncation, skew handling and join partitioning."""
