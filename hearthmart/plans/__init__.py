"""Batch jobs. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Jobs that also write files take ``output_dir``; see :class:`hearthmart.sources.outputs.JobOutput`.
Modules named ``*_sql`` contain independent DuckDB reference queries for the tests.
"""
