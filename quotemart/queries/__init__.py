"""Predefined queries and jobs, each a function taking a SparkSession and a folder of input tables.

The folder contains ``api_responses.parquet`` and the three raw tables. Jobs write to scratch space
and return the data read back from it, so the input is never modified. The ``sql`` folder has
DuckDB reference implementations of most queries, which the tests compare against.
"""
