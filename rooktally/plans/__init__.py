"""Predefined queries over a dataset directory (see :mod:`rooktally.sources.dataset`).

Each query is a function of ``(spark, data_dir)`` that applies the library's operators and jobs to
the dataset's tables. Any output is written to a new directory in shared scratch space. Queries that
can be expressed in SQL have an equivalent DuckDB statement, ``<QUERY>_SQL``, in the same module.
The tests use that statement to verify the query's result.
"""
