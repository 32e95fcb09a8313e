"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new
folder under ``spark.checkpoint.dir``; to set the output path, call the underlying job directly.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant in DuckDB's dialect,
and the tests assert that both return the same result.
"""
