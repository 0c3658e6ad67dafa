"""Predefined queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write data
also take ``output``, which defaults to a new directory in the session's shared scratch space.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function provides a DuckDB
reference implementation, written for clarity rather than performance. The tests compare the two.
"""
