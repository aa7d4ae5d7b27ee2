"""Predefined plans over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input tables are described in ``sources.tables``. Plans that persist output write to a new directory
under ``spark.checkpoint.dir`` and never modify the data directory. Each module has a matching ``_sql``
module with equivalent DuckDB queries, which the tests use to compute expected results.
"""
