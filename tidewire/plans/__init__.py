"""Preconfigured plans that run each job against a directory of tables.

Each plan takes ``(spark, data_dir)`` and returns its result as a DataFrame. A plan that writes output uses a new
directory under ``spark.checkpoint.dir``, processes all available input, then reads back and returns that output.

The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
