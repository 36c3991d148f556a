"""Readers and writers: project tables, delimited files, Parquet layers, topics, the catalog."""
