"""reviewlake: product-review analytics on Spark.

Reviews arrive as broker messages or as a tab-separated export. The library parses them into a
typed bronze layer, validates and enriches them with customer attributes in a silver layer, and
aggregates them under an event-time watermark into a gold fact, a star schema and BI reports.
Every job is a declarative DataFrame plan, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.

Subpackages:

- ``functions``: column expressions (strict number and date parsing, text cleanup, stable hashing).
- ``sources``: readers and writers for delimited files, Parquet layers, topics and the catalog.
- ``operators``: ``DataFrame -> DataFrame`` transforms, usable on batch and streaming input.
- ``streaming``: Structured Streaming jobs with checkpoints and watermarks.
- ``plans``: runnable jobs, each taking ``(spark, tables_dir)`` and returning its result.
"""

__all__ = ["schemas", "workspace"]
