"""Distributed ordering: consecutive positions and per-group top-k.

A window over the whole table (``row_number() OVER (ORDER BY ...)``) moves every row into one
task. ``consecutive_positions`` instead sorts with range partitioning, numbers rows inside each
sorted partition, and adds the row counts of the partitions before it. Only one row per
partition reaches the small offsets table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.workspace import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the row's index
# within its partition below it.
_ROW_BITS = 33


def consecutive_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, consecutive and unique.

    The sorted, numbered rows are checkpointed to the shared checkpoint folder, so the two
    consumers (the per-partition counts and the final projection) read the same sort, and a
    lost executor recomputes from the checkpoint instead of re-sorting differently.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    with_part = numbered.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: a bounded table, so a window over it is cheap.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    out = with_part.join(F.broadcast(offsets), "_part").withColumn(
        name, F.coalesce(F.col("_before"), F.lit(0)) + local + 1
    )
    return out.drop("_id", "_part", "_before")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k (ties never share a rank).

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so each
    task forwards at most k rows per group instead of the whole group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
