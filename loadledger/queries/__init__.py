"""Predefined queries that run the jobs and reports against a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data use
an isolated sandbox and return the output read back from it. Each function's ``*_SQL`` constant is
the equivalent DuckDB query, and the tests compare the two results.
"""
