"""Approximate and frequency aggregates.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile summary
(``percentile_approx``) keep a fixed-size summary per group in every task and merge summaries
in the shuffle, so memory does not grow with the number of reviewers or votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_reviewers(bronze: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null reviewers per category (relative standard deviation 1%)."""
    return bronze.groupBy("product_category").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("estimated_reviewers")
    )


def vote_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of helpful votes per category.

    With ``accuracy`` a, each returned value's rank is within n / a of the exact rank.
    """
    qs = F.percentile_approx("helpful_votes", [0.5, 0.9, 0.99], accuracy)
    agg = (bronze.where(F.col("helpful_votes").isNotNull())
           .groupBy("product_category").agg(qs.alias("_q")))
    return agg.select(
        "product_category",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def heavy_hitters(bronze: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of the rows with a product id.

    Counts are exact: each task combines its rows per product before the shuffle, so a hot
    product costs one row per task, and the table of counts has one row per product, a size
    set by the catalog rather than by the number of reviews.
    """
    rows = bronze.where(F.col("product_id").isNotNull()).select("product_id")
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.where(F.col("estimated_count") >= total * F.lit(support))
