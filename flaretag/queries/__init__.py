"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed exactly in SQL, the matching ``*_sql`` module provides a DuckDB reference query, and the
tests compare the two.
"""
