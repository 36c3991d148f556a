"""Rating analytics over bronze and silver: summaries, distributions, trends, rollups.

Every aggregate is partial-then-final, so hot products or customers are combined inside each
task before the shuffle. Windows run only over pre-aggregated rows whose groups are bounded by
the calendar (dates, months), never over raw reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.parsing import ymd_date
from reviewlake.operators.layers import verified
from reviewlake.operators.ordering import top_k_per_group


def _mean_or_null(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n)).cast("double")


def product_summary(bronze: DataFrame) -> DataFrame:
    """Per product over verified reviews: rows, ratings, average and five-star share."""
    rows = verified(bronze).where(F.col("product_id").isNotNull())
    agg = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("star_rating").alias("rating_count"),
        F.avg("star_rating").alias("average_rating"),
        F.count(F.when(F.col("star_rating") == 5, F.lit(1))).alias("_five"),
    )
    return agg.select(
        "product_id", "review_count", "rating_count", "average_rating",
        _mean_or_null("_five", "rating_count").alias("five_star_share"),
    )


def rating_distribution(bronze: DataFrame) -> DataFrame:
    """Rows per (category, rating) and their share of the category's rows."""
    per = bronze.groupBy("product_category", "star_rating").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    # The window runs over the aggregate: a handful of ratings per category.
    total = F.sum("review_count").over(Window.partitionBy("product_category"))
    return per.withColumn("category_share", F.col("review_count") / total)


def top_products_per_category(bronze: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-reviewed products of each category over verified reviews."""
    counts = (
        verified(bronze)
        .where(F.col("product_category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_category", "product_id").agg(F.count(F.lit(1)).alias("review_count"))
    )
    ranked = top_k_per_group(
        counts, ["product_category"], [F.desc("review_count"), F.asc("product_id")], k
    )
    return ranked.select("product_category", "rank", "product_id", "review_count")


def top_reviewers(bronze: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most rows, with average rating and purchase span."""
    agg = (
        bronze.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("star_rating").alias("average_rating"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )
    return agg.orderBy(F.desc("review_count"), F.asc("customer_id")).limit(k)


def helpfulness_by_rating(bronze: DataFrame) -> DataFrame:
    rows = bronze.where(
        F.col("star_rating").isNotNull() & F.col("helpful_votes").isNotNull()
        & F.col("total_votes").isNotNull()
    )
    agg = rows.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(F.col("helpful_votes").cast("bigint")).alias("helpful_sum"),
        F.sum(F.col("total_votes").cast("bigint")).alias("total_sum"),
    )
    return agg.withColumn(
        "helpful_ratio",
        F.when(F.col("total_sum") != 0, F.col("helpful_sum") / F.col("total_sum")).cast("double"),
    )


def vine_vs_verified(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("vine", "verified_purchase").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("average_rating")
    )


def monthly_trend(bronze: DataFrame) -> DataFrame:
    """Verified reviews per (category, purchase month), with the change from the previous
    month present for that category. The lag runs over at most one row per month.
    """
    rows = verified(bronze).where(
        F.col("product_category").isNotNull() & F.col("purchase_date").isNotNull()
    )
    per = rows.groupBy("product_category", F.trunc("purchase_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("average_rating")
    )
    prev = F.lag("review_count").over(Window.partitionBy("product_category").orderBy("month"))
    return per.withColumn("count_change", F.col("review_count") - prev)


def rolling_rating(bronze: DataFrame, days: int = 30) -> DataFrame:
    """Per (product, purchase date): count and mean of ratings over the trailing ``days`` days.

    Reviews are first summed per product and date, so the range window sees at most one row
    per calendar day of a product, however many reviews a hot product has.
    """
    rows = verified(bronze).where(F.col("product_id").isNotNull() & F.col("purchase_date").isNotNull())
    daily = rows.groupBy("product_id", "purchase_date").agg(
        F.count("star_rating").alias("_n"), F.sum(F.col("star_rating").cast("bigint")).alias("_s")
    )
    w = (Window.partitionBy("product_id").orderBy(F.unix_date("purchase_date"))
         .rangeBetween(-(days - 1), 0))
    out = daily.select(
        "product_id", "purchase_date",
        F.sum("_n").over(w).alias("rolling_count"), F.sum("_s").over(w).alias("_rs"),
    )
    return out.select(
        "product_id", "purchase_date", F.col("rolling_count").cast("bigint").alias("rolling_count"),
        _mean_or_null("_rs", "rolling_count").alias("rolling_average"),
    )


def state_gender_rollup(silver: DataFrame) -> DataFrame:
    """Average rating per (state, gender), per state, and overall, labelled by level."""
    agg = silver.rollup("state", "gender").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("average_rating"),
    )
    level = (F.when(F.col("_g") == 0, F.lit("state_gender"))
             .when(F.col("_g") == 1, F.lit("state")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "state", "gender", "review_count", "average_rating")


# Age bands: the lower bound of each band in whole years and its label.
AGE_BANDS = [(65, "65+"), (55, "55-64"), (45, "45-54"), (35, "35-44"), (25, "25-34"), (18, "18-24"), (0, "<18")]


def age_at(birth, on):
    """Whole years from ``birth`` to ``on``: year difference, less one before the birthday."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def rating_by_age_band(silver: DataFrame) -> DataFrame:
    age = age_at(ymd_date("date_of_birth"), F.col("purchase_date"))
    band = F.lit(None).cast("string")
    for low, label in reversed(AGE_BANDS):
        band = F.when(age >= low, F.lit(label)).otherwise(band)
    return silver.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("average_rating")
    )


def review_length_by_rating(bronze: DataFrame) -> DataFrame:
    """Body length in code points and in words (runs of non-white-space) per rating."""
    from reviewlake.functions.text import word_count

    rows = bronze.where(F.col("star_rating").isNotNull() & F.col("review_body").isNotNull())
    return rows.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(F.length("review_body")).alias("average_chars"),
        F.max(F.length("review_body")).cast("int").alias("max_chars"),
        F.avg(word_count("review_body")).alias("average_words"),
    )


def verified_share(bronze: DataFrame) -> DataFrame:
    """Reviews per (category, purchase month) and the share with a purchase flag of exactly Y."""
    rows = bronze.where(F.col("product_category").isNotNull() & F.col("purchase_date").isNotNull())
    agg = rows.groupBy("product_category", F.trunc("purchase_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(F.when(F.col("verified_purchase") == "Y", F.lit(1))).alias("verified_count"),
    )
    return agg.withColumn("verified_share", F.col("verified_count") / F.col("review_count"))
