"""Named queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)``. Queries that can be expressed in SQL have a matching
``*_SQL`` constant in the DuckDB dialect, which the tests use as the reference implementation. Queries
that run a job write its output to the session's scratch directory, then read it back and return it.
"""
