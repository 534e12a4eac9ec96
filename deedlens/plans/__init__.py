"""Batch jobs on the housing tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write
files take an optional ``work_dir``, which defaults to a session-scoped scratch directory.

Each module has a companion ``<module>_sql.py`` with a reference implementation in DuckDB SQL. The
tests compare their results.
"""
