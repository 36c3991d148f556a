"""A keyed serving table fed by a streaming aggregate in update mode.

Each micro-batch's changed rows are written to their own folder ``changes/batch_id=N``,
replacing that folder if the batch is replayed after a failure, so a restart never counts a
batch twice. The serving view resolves every key to its row from the latest batch. Without a
transactional table format this is the upsert: keys are updated or inserted, never duplicated.

``compact`` folds the changes into a snapshot ``snapshots/upto=N``; the view then reads the
newest snapshot and only the changes after it, so reads stay proportional to the table, not
to the number of batches. Snapshots and changes are never rewritten, only added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources.files import highest_partition_value as _highest


class ChangeLogSink:
    """``foreachBatch`` target that records each batch's changed rows idempotently."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/changes/batch_id={batch_id}")


def serving_view(spark: SparkSession, root: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current row of every key: the one from the highest batch id that changed it."""
    root = root.rstrip("/")
    values = [c for c in columns if c not in keys]
    upto = _highest(spark, f"{root}/snapshots", "upto")
    changes = spark.read.parquet(f"{root}/changes").select(*columns, "batch_id")
    if upto is not None:
        snapshot = spark.read.parquet(f"{root}/snapshots/upto={upto}").select(
            *columns, F.lit(upto).alias("batch_id"))
        changes = snapshot.unionByName(changes.where(F.col("batch_id") > upto))
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    return changes.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in values]
    ).select(*columns)


def compact(spark: SparkSession, root: str, keys: list[str], columns: list[str]) -> int | None:
    """Write the current view as the snapshot at the highest batch id; returns that id."""
    root = root.rstrip("/")
    upto = _highest(spark, f"{root}/changes", "batch_id")
    if upto is None:
        return None
    view = serving_view(spark, root, keys, columns)
    view.write.mode("overwrite").parquet(f"{root}/snapshots/upto={upto}")
    return upto
