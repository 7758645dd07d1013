"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame.
Jobs that write data accept an output path option, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds plain DuckDB reference queries for the
corresponding job module; the tests compare job output against them.
"""
