"""Star schema and BI reports over silver and gold.

Dimensions resolve each key to its latest record with ``max`` over an ordered struct, an
aggregate Spark combines partially in every task before the shuffle, so a customer or product
with many reviews costs no more than one row per task. Reports combine the gold fact's additive
measures, never averages of averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators.layers import verified


def dim_customer(silver: DataFrame) -> DataFrame:
    """One row per customer: attributes of the latest review (greatest ingest time, then
    review id; a customer listed twice keeps the greatest attribute tuple), and review count."""
    latest = F.max(F.struct(
        "review_timestamp", "review_id", *schemas.CUSTOMER_ATTRIBUTES
    )).alias("_latest")
    agg = silver.groupBy("customer_id").agg(latest, F.count(F.lit(1)).alias("review_count"))
    return agg.select(
        "customer_id", *[F.col(f"_latest.{c}").alias(c) for c in schemas.CUSTOMER_ATTRIBUTES],
        "review_count",
    )


def customer_dimension(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """``dim_customer`` of silver with dates, from its two sources: reviews and listings are each combined per
    customer before they meet, so no task holds all reviews of a busy customer.
    """
    latest = F.max(F.struct("review_timestamp", "review_id")).alias("_latest")
    reviews = verified(bronze).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        latest, F.count(F.lit(1)).alias("_reviews"))
    people = customers.groupBy("customer_id").agg(
        F.max(F.struct(*schemas.CUSTOMER_ATTRIBUTES)).alias("_record"), F.count(F.lit(1)).alias("_listed"))
    return reviews.join(people, "customer_id").select(
        "customer_id", *[F.col(f"_record.{c}").alias(c) for c in schemas.CUSTOMER_ATTRIBUTES],
        (F.col("_reviews") * F.col("_listed")).alias("review_count"), "_latest.review_timestamp", "_latest.review_id")


def dim_product(silver: DataFrame) -> DataFrame:
    """One row per product: parent, latest title as written, category, and review count."""
    latest = F.max(F.struct(
        "review_timestamp", "review_id", "product_title", "product_parent", "product_category"
    )).alias("_latest")
    agg = (silver.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(latest, F.count(F.lit(1)).alias("review_count")))
    return agg.select(
        "product_id", "_latest.product_parent", "_latest.product_title",
        "_latest.product_category", "review_count",
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per purchase date with calendar parts; day_of_week is 1 for Sunday to 7."""
    d = F.col("purchase_date")
    return (
        silver.select("purchase_date").where(d.isNotNull()).distinct()
        .select(
            "purchase_date",
            F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
            F.dayofmonth(d).alias("day_of_month"), F.dayofweek(d).alias("day_of_week"),
        )
    )


FACT_KEYS = ["customer_id", "product_id", "purchase_date", "review_timestamp"]


def fact_review(silver: DataFrame) -> DataFrame:
    """The review fact keyed by the dimension keys and ingest time, with additive measures."""
    return silver.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(F.col("star_rating").cast("bigint")).alias("rating_sum"),
        F.count("star_rating").alias("rating_count"),
        F.coalesce(F.sum(F.col("helpful_votes").cast("bigint")), F.lit(0)).alias("helpful_votes_sum"),
    )


def merge_latest(existing: DataFrame, updates: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``key``: a key present in both takes the record
    that is greatest in ``order`` (updates win ties); new keys are inserted.
    """
    cols = existing.columns
    both = (existing.select(*cols, F.lit(0).alias("_src"))
            .unionByName(updates.select(*cols, F.lit(1).alias("_src"))))
    rest = [c for c in cols if c != key]
    first = [F.col(c).alias(f"_order_{c}") for c in order]
    chosen = F.max(F.struct(*first, F.col("_src"), *[F.col(c) for c in rest]))
    return both.groupBy(key).agg(chosen.alias("_m")).select(
        key, *[F.col(f"_m.{c}").alias(c) for c in rest]
    ).select(*cols)


def reviews_by_year(gold: DataFrame) -> DataFrame:
    """Bar-chart data: reviews per purchase year (NULL dates form the NULL year)."""
    return gold.groupBy(F.year("purchase_date").alias("year")).agg(
        F.sum("review_count").cast("bigint").alias("total_reviews")
    )


def reviews_by_gender(gold: DataFrame) -> DataFrame:
    """Pie-chart data: reviews per gender and the share of all reviews.

    The grand total is a scalar subquery over the small aggregate, not a window or a join.
    """
    per = gold.groupBy("gender").agg(F.sum("review_count").cast("bigint").alias("total_reviews"))
    total = per.select(F.sum("total_reviews")).scalar()
    return per.select("gender", "total_reviews", (F.col("total_reviews") / total).alias("share"))


def rating_by_state(gold: DataFrame) -> DataFrame:
    """Map data: average rating per state, coded ``US-`` plus the state as stored."""
    agg = gold.groupBy("state").agg(
        F.sum("review_count").cast("bigint").alias("review_count"),
        F.sum("rating_sum").alias("_sum"), F.sum("rating_count").alias("_n"),
    )
    return agg.select(
        F.concat(F.lit("US-"), F.col("state")).alias("state_code"), "review_count",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).cast("double").alias("average_star_rating"),
    )


def reconcile_gold(finalized_silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: finalized silver rows, gold's total review count, gold groups, and whether the
    first two agree. Gold is read once for both of its figures; the silver count is a scalar
    subquery, so no row reaches the driver.
    """
    silver_n = finalized_silver.select(F.count(F.lit(1))).scalar()
    totals = gold.agg(
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("gold_reviews"),
        F.count(F.lit(1)).alias("gold_groups"),
    )
    return totals.select(
        silver_n.alias("silver_reviews"), "gold_reviews", "gold_groups",
        (silver_n == F.col("gold_reviews")).alias("consistent"),
    )


def star_join(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """The fact joined to its three dimensions: the wide table BI tools query.

    Left joins keep facts whose key is NULL. No hints: the date and product dimensions are
    small and get broadcast by size, the customer dimension grows with the data and is
    joined by shuffle when it is too large to broadcast.
    """
    c = customers.drop("review_count")
    p = products.drop("review_count")
    return (fact.join(c, "customer_id", "left")
            .join(p, "product_id", "left")
            .join(dates, "purchase_date", "left")
            .select(*FACT_KEYS, "review_count", "rating_sum", "rating_count", "helpful_votes_sum",
                    *schemas.CUSTOMER_ATTRIBUTES, "product_parent", "product_title", "product_category",
                    "year", "quarter", "month", "day_of_month", "day_of_week"))
