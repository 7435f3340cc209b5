"""Batch jobs and queries, one module per subject area.

Each takes a SparkSession and ``data_dir``, the input table directory, and returns a DataFrame. Jobs
that write tables also take ``out_dir``, which defaults to a new scratch directory.
"""
