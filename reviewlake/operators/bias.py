"""Customer and product rating offsets around the global mean, fit by alternating updates.

The model is rating ~ mean + b_customer + b_product. Each round solves for every customer's
offset with the product offsets fixed, then for every product's with the customer offsets
fixed (regularized by ``reg``): two joins and two aggregations, each partial before its
shuffle. The product offsets are checkpointed every round to the shared checkpoint folder; the
customer offsets of a round derive from them, so no lineage is longer than one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.workspace import ensure_checkpoint_dir


def fit_offsets(
    bronze: DataFrame, rounds: int | None = None, reg: float = 5.0, tolerance: float = 1e-3,
) -> DataFrame:
    """Rows of (entity, entity_id, bias, rating_count): entity is 'global' (the mean),
    'customer' or 'product'.

    Updates go on until no product's offset moves by more than ``tolerance``, or for exactly
    ``rounds`` rounds if given. Ratings of one customer for one product are summed first.
    """
    ensure_checkpoint_dir(bronze.sparkSession)
    ratings = (bronze.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("star_rating").isNotNull())
               .select(F.col("customer_id").alias("c"), F.col("product_id").alias("p"),
                       F.col("star_rating").cast("double").alias("r"))
               .groupBy("c", "p").agg(F.sum("r").alias("r"), F.count(F.lit(1)).alias("k"))
               .checkpoint())
    stats = ratings.agg(F.sum("r").alias("r"), F.coalesce(F.sum("k"), F.lit(0)).alias("n")).first()
    mu = float(stats["r"]) / stats["n"] if stats["n"] else 0.0
    product_bias = ratings.select("p").distinct().select("p", F.lit(0.0).alias("bp"))
    customer_bias = None
    for turn in count(1):
        before = product_bias.select("p", F.col("bp").alias("old"))
        customer_bias = (ratings.join(product_bias, "p", "left")
                         .groupBy("c").agg(
                             (F.sum(F.col("r") - F.col("k") * (mu + F.coalesce("bp", F.lit(0.0))))
                              / (F.sum("k") + reg)).alias("bc"),
                             F.sum("k").alias("n")))
        product_bias = (ratings.join(customer_bias.select("c", "bc"), "c", "left")
                        .groupBy("p").agg(
                            (F.sum(F.col("r") - F.col("k") * (mu + F.coalesce("bc", F.lit(0.0))))
                             / (F.sum("k") + reg)).alias("bp"),
                            F.sum("k").alias("n"))
                        .checkpoint())
        if turn == rounds or rounds is None and product_bias.join(before, "p").where(
                F.abs(F.col("bp") - F.col("old")) > tolerance).isEmpty():
            break
    spark = bronze.sparkSession
    mean_row = spark.createDataFrame(
        [("global", None, mu, int(stats["n"]))],
        "entity string, entity_id string, bias double, rating_count bigint",
    )
    customers = customer_bias.select(F.lit("customer").alias("entity"), F.col("c").alias("entity_id"),
                                     F.col("bc").alias("bias"), F.col("n").alias("rating_count"))
    products = product_bias.select(F.lit("product").alias("entity"), F.col("p").alias("entity_id"),
                                   F.col("bp").alias("bias"), F.col("n").alias("rating_count"))
    return mean_row.unionByName(customers).unionByName(products)
