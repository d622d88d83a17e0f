"""Predefined queries that run the library's jobs on a directory of retail Parquet datasets.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use an
isolated sandbox, so they are safe to run concurrently and repeatedly.
Where the result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB
equivalent, and the tests compare the two results.
"""
