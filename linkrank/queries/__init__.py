"""Predefined crawl queries. Each is a function of ``(spark, data_dir)``.

``data_dir`` holds the tables of :mod:`linkrank.sources.tables`, in which id 0 is the sentinel. A
query that runs a job gives it a new directory under ``spark.checkpoint.dir`` and returns the job's
output. Queries that can be expressed in SQL are followed by an equivalent DuckDB statement, and
the tests compare the two.
"""
