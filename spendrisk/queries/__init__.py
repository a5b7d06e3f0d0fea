"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new directory under ``spark.checkpoint.dir``; call the job directly
to choose the output location. Each module has a ``*_sql`` counterpart with the equivalent DuckDB SQL.
"""
