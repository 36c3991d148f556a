"""What changed about a product, and what its buyers complain about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import words
from reviewlake.operators.layers import verified
from reviewlake.operators.ordering import top_k_per_group


def _exact_quotient(df: DataFrame, top: Column, bottom: Column) -> tuple[DataFrame, list[str]]:
    """``df`` with columns that order like the fraction ``top / bottom``, without rounding.

    By long division: the whole part and two digits to the base 10 ** 18. Fractions with denominators up to d
    differ by at least 1 / d ** 2 or not at all, so denominators up to 10 ** 18 are told apart.
    """
    df = df.withColumn("_over", top.cast("decimal(38,0)")).withColumn("_under", bottom.cast("decimal(18,0)"))
    names = ["_whole", "_digit1", "_digit2"]
    for name in names:
        df = df.withColumn("_rest", F.col("_over") % F.col("_under"))
        df = df.withColumn(name, ((F.col("_over") - F.col("_rest")) / F.col("_under")).cast("decimal(20,0)"))
        df = df.withColumn("_over", (F.col("_rest").cast("decimal(18,0)") * F.lit(10**18).cast("decimal(19,0)"))
                           .cast("decimal(38,0)"))
    return df.drop("_over", "_under", "_rest"), names


def rating_breaks(bronze: DataFrame) -> DataFrame:
    """Per product the purchase date that parts its verified ratings into the most different halves.

    The split by a date is measured by (s1 * n2 - s2 * n1) ** 2 / (n1 * n2), with the number n and sum s of the
    ratings before it and from it on: the squared difference of the two averages, weighted by how many ratings back
    it. Products whose average never differs have no row; of equal dates the earliest counts. Ratings are summed per
    product and date before anything is ordered, so a popular product brings one row per date into its window.
    """
    rated = verified(bronze).where(
        F.col("product_id").isNotNull() & F.col("purchase_date").isNotNull() & F.col("star_rating").isNotNull())
    days = rated.groupBy("product_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("star_rating").cast("bigint")).alias("s"))
    product = Window.partitionBy("product_id")
    before = product.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "product_id", "purchase_date", F.sum("n").over(before).alias("n1"), F.sum("s").over(before).alias("s1"),
        F.sum("n").over(product).alias("n"), F.sum("s").over(product).alias("s"),
    ).where("n1 IS NOT NULL").select(
        "product_id", "purchase_date", "n1", "s1", (F.col("n") - F.col("n1")).alias("n2"), (F.col("s") - F.col("s1")).alias("s2"))

    def big(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    gap = F.abs(big("s1") * big("n2") - big("s2") * big("n1")).cast("decimal(19,0)")
    parted, measure = _exact_quotient(split.where(gap > 0), gap * gap, big("n1") * big("n2"))
    best = F.max(F.struct(*measure, (-F.unix_date("purchase_date")).alias("early"), "purchase_date", "n1", "s1", "n2", "s2"))
    return parted.groupBy("product_id").agg(best.alias("b")).select(
        "product_id", F.col("b.purchase_date").alias("break_date"), F.col("b.n1").alias("before_count"),
        F.col("b.n2").alias("after_count"), (F.col("b.s1") / F.col("b.n1")).alias("before_average"),
        (F.col("b.s2") / F.col("b.n2")).alias("after_average"))


def complaint_terms(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Per product the ``k`` words that its low reviews (1 or 2 stars) use more often than its high ones (4 or 5).

    low_share and high_share are the parts of the low and high reviews that hold the word; words are ranked by the
    difference of the two, ties by the word. Within a product all differences have the same denominator, so whole
    numbers decide.
    """
    rating = F.col("star_rating")
    low = F.when(rating.isin(1, 2), F.lit(1)).when(rating.isin(4, 5), F.lit(0))
    rows = bronze.where(F.col("product_id").isNotNull() & F.col("review_body").isNotNull() & low.isNotNull()).select(
        "product_id", low.alias("low"), "review_body")
    totals = rows.groupBy("product_id").agg(
        F.sum("low").alias("all_low"), (F.count(F.lit(1)) - F.sum("low")).alias("all_high"))
    found = rows.select("product_id", "low", F.explode(F.array_distinct(words("review_body"))).alias("word"))
    counts = found.groupBy("product_id", "word").agg(
        F.sum("low").alias("low_reviews"), (F.count(F.lit(1)) - F.sum("low")).alias("high_reviews")).where("low_reviews > 0")
    above = (F.col("low_reviews") * F.greatest("all_high", F.lit(1)) - F.col("high_reviews") * F.col("all_low"))
    ranked = top_k_per_group(counts.join(totals, "product_id").withColumn("above", above).where("above > 0"),
                             ["product_id"], [F.desc("above"), F.asc("word")], k)
    return ranked.select(
        "product_id", F.col("rank").cast("int").alias("rank"), "word", "low_reviews", "high_reviews",
        (F.col("low_reviews") / F.col("all_low")).alias("low_share"),
        (F.col("high_reviews") / F.greatest("all_high", F.lit(1))).alias("high_share"))
