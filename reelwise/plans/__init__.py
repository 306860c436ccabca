"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write their
result also accept ``output_dir``, which defaults to a path under ``spark.checkpoint.dir``.
Each job module has a matching ``*_sql`` module of DuckDB reference queries, which the tests use
to verify the jobs' results.
"""
