"""Batch jobs.

Each job takes a SparkSession and a data directory and returns its main result as a DataFrame. Jobs
that write tables also accept `output_dir`, which defaults to a new directory on shared storage. The
`*_sql` modules provide DuckDB reference queries that the tests use to verify the exact jobs.
"""
