"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the source tables.

A query that wraps a job runs it in the session's scratch directory and returns the job's output.
"""
