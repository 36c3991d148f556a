"""Runnable jobs. Each takes ``(spark, tables_dir)``, reads the feed's tables from that folder,
and returns its result as a DataFrame. Reference SQL sits beside a job where SQL can state
what the job returns; the test suite runs it in DuckDB over the same tables and compares.
"""
