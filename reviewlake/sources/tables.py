"""Load the feed's tables from a folder holding one Parquet file or folder per table.

``tables_dir`` is always an argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlake import schemas

REVIEW_MESSAGES = "review_messages"
REVIEW_FILE = "review_file"
BRONZE_REVIEWS = "bronze_reviews"
CUSTOMER_FILE = "customer_file"

# Declared schemas of the feed's tables, so batch and stream reads agree without inference.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    REVIEW_MESSAGES: schemas.TOPIC_ENVELOPE,
    REVIEW_FILE: schemas.EXPORT_REVIEW,
    BRONZE_REVIEWS: schemas.BRONZE_REVIEW,
    CUSTOMER_FILE: schemas.CUSTOMER,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Parquet gives predicate pushdown and column pruning."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tail one table as a file stream under its declared schema.

    The path is a pattern that only this table matches, so the stream reads a single file and the
    part files of a folder alike.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
