"""Maintaining a table by key across runs, without a transactional table format.

Each run writes a complete new snapshot as ``version=N`` under the table's root and never
rewrites an older one, so a failed run leaves the previous snapshot intact and a rerun of the
same version replaces only its own folder. Readers take the highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.marts import merge_latest
from reviewlake.sources import files


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest committed snapshot version under ``root``, or None before the first."""
    return files.highest_partition_value(spark, root, "version")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = current_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root}/version={version}")


def maintain_dimension(
    spark: SparkSession, updates: DataFrame, root: str, key: str, order: list[str] | None = None,
) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` by ``key`` and write the next snapshot.

    Changed keys take the update, new keys are inserted, untouched keys are kept. Returns the
    new snapshot as read back.
    """
    order = order or []
    existing = read_current(spark, root)
    version = current_version(spark, root)
    merged = updates if existing is None else merge_latest(existing.select(*updates.columns),
                                                           updates, key, order)
    next_version = 1 if version is None else version + 1
    path = f"{root}/version={next_version}"
    files.write_table(merged, path, mode="overwrite")
    return spark.read.parquet(path).select(*updates.columns)
