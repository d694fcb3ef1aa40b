"""Whole jobs built from the operators.

Each module holds pure plan functions (DataFrames in, DataFrame out) and
``*_job(spark, source_dir)`` entry points that read the landed tables
``<source_dir>/<table>.parquet``, write what the job must write under the
session's shared checkpoint folder, and return the resulting DataFrame.
"""
