"""Recommend products to customers from all ratings, by matrix factorisation.

Alternating least squares gives every customer and product a short vector of tastes whose product is the expected
rating. Customers are then compared with the products in blocks, of which only each customer's best are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.ordering import consecutive_positions, top_k_per_group
from reviewlake.workspace import ensure_checkpoint_dir

#: Share of the customer-product pairs that is held out to measure the error, in percent.
HELD_OUT = 10
#: Customers who have reviewed up to this many times more products than others share one pass.
STEP = 8


@dataclass(frozen=True)
class HeldOutError:
    """Root mean squared error on ratings not learned from, of the model and of the mean rating."""

    pairs: int
    model: float
    mean: float


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """Each distinct id with a whole number for the factorisation."""
    return consecutive_positions(ids.select(name).distinct(), [F.col(name)], f"{name}_no").select(
        name, F.col(f"{name}_no").cast("int").alias(f"{name}_no"))


def _fit(ratings: DataFrame, mean: float, rank: int, reg: float):
    model = ALS(userCol="customer_id_no", itemCol="product_id_no", ratingCol="above", rank=rank, regParam=reg, maxIter=10,
                seed=42, checkpointInterval=5)
    return model.fit(ratings.withColumn("above", (F.col("rating") - F.lit(mean)).cast("float")))


def recommend(
    bronze: DataFrame, k: int = 10, rank: int = 10, reg: float = 0.3,
) -> tuple[DataFrame, HeldOutError | None]:
    """The ``k`` best products for each customer with a rating: customer_id, rank, product_id, score.

    Products that the customer has reviewed, rated or not, are left out; where fewer than ``k`` are left, all of
    them are listed. ``score`` is the expected rating; ties go to the smaller product_id. Several ratings of one
    customer for one product count as their mean. The error comes from a model that has not seen a tenth of the
    ratings; it is None when there are none to hold out.
    """
    ensure_checkpoint_dir(bronze.sparkSession)
    seen = bronze.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "customer_id", "product_id").agg(F.avg("star_rating").alias("rating"))
    rated = seen.where(F.col("rating").isNotNull())
    customers, products = _numbered(rated, "customer_id").checkpoint(), _numbered(rated, "product_id").checkpoint()
    pairs = seen.join(customers, "customer_id").join(products, "product_id").select(
        "customer_id_no", "product_id_no", "rating").checkpoint()
    ratings = pairs.where(F.col("rating").isNotNull())

    apart = F.pmod(F.xxhash64("customer_id_no", "product_id_no"), F.lit(100)) < HELD_OUT
    error, learned = None, ratings.where(~apart)
    mean, some = learned.agg(F.avg("rating"), F.count(F.lit(1))).first()
    if some and not ratings.where(apart).isEmpty():
        guess = F.lit(mean) + F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))

        def root(other: Column) -> Column:
            return F.sqrt(F.avg((F.col("rating") - other) ** 2))

        error = HeldOutError(*_fit(learned, mean, rank, reg).transform(ratings.where(apart)).agg(
            F.count(F.lit(1)), root(guess), root(F.lit(mean))).first())

    empty = bronze.sparkSession.createDataFrame([], "customer_id string, rank int, product_id string, score double")
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return empty, None
    model = _fit(ratings, mean, rank, reg)
    # Who has reviewed n products finds k others among the best n + k.
    sizes = pairs.groupBy("customer_id_no").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    most, best, bound = sizes.agg(F.max("n")).first()[0], [], 1
    while bound < STEP * most:
        group = sizes.where(F.col("n").between(bound // STEP + 1, bound))
        if not group.isEmpty():
            found = model.recommendForUserSubset(group.select("customer_id_no"), bound + k)
            best.append(found.select("customer_id_no", F.inline("recommendations")))
        bound *= STEP
    listed = best[0]
    for more in best[1:]:
        listed = listed.union(more)
    fresh = listed.toDF("customer_id_no", "product_id_no", "above").join(
        pairs, ["customer_id_no", "product_id_no"], "left_anti")
    named = fresh.join(products, "product_id_no").select(
        "customer_id_no", "product_id", (F.col("above").cast("double") + F.lit(mean)).alias("score"))
    ranked = top_k_per_group(named, ["customer_id_no"], [F.desc("score"), F.asc("product_id")], k)
    return ranked.join(customers, "customer_id_no").select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score"), error
