"""Text models with Spark ML: TF-IDF features and logistic regression.

Tokenizing, hashing term frequencies and scoring are per-row JVM transforms; IDF and the
regression's optimizer aggregate across partitions, so training scales with the cluster.
Text is tokenized once: the sparse term-frequency vectors are checkpointed to the shared
checkpoint folder and feed the IDF fit, the regression fit and the scoring, instead of each
re-reading and re-tokenizing the bodies. Rows are split into training and held-out sets by a
hash of the review id, so the split is repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.workspace import ensure_checkpoint_dir

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def holdout_flag(key: str = "review_id", percent: int = 20):
    """True for about ``percent`` of rows, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


def _text(bronze: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("review_headline", F.lit("")), F.coalesce("review_body", F.lit("")))
    return bronze.withColumn("_text", F.regexp_replace(text, r"(?i)<br\s*/?>", " "))


def _term_frequencies(rows: DataFrame, keep: list[str], num_features: int) -> DataFrame:
    """Tokenize and hash the text once; checkpoint the sparse vectors with ``keep`` columns."""
    ensure_checkpoint_dir(rows.sparkSession)
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_SPLIT, minTokenLength=1)
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    return hashed.transform(tokens.transform(rows)).select(*keep, "_tf").checkpoint()


def rating_from_text(bronze: DataFrame, num_features: int = 1 << 18, max_iter: int = 50) -> DataFrame:
    """Train a multinomial model of star rating from headline and body; score every review.

    Output: review_id, star_rating, predicted_rating, holdout (true for rows not trained on).
    """
    rows = _text(bronze).withColumn("holdout", holdout_flag())
    tf = _term_frequencies(rows, ["review_id", "star_rating", "holdout"], num_features)
    labeled = tf.where(F.col("star_rating").between(1, 5)).withColumn(
        "_label", (F.col("star_rating") - 1).cast("double")
    )
    training = labeled.where(~F.col("holdout"))
    idf = IDF(inputCol="_tf", outputCol="_features").fit(training)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            maxIter=max_iter, regParam=0.01)
    model = lr.fit(idf.transform(training))
    scored = model.transform(idf.transform(tf))
    return scored.select(
        "review_id", "star_rating", (F.col("prediction") + 1).cast("int").alias("predicted_rating"),
        "holdout",
    )


def helpful_from_text(bronze: DataFrame, num_features: int = 1 << 18, max_iter: int = 50) -> DataFrame:
    """Train a model of whether a review gets any helpful vote, from its text and rating.

    The rating enters as one more term of the text (``starrating5``; ``starrating`` alone when
    unknown), so every feature lives in one sparse vector.

    Output: review_id, helpful (observed, NULL when votes are unknown), probability of a vote,
    predicted, holdout.
    """
    rating_term = F.concat(F.lit("starrating"), F.coalesce(F.col("star_rating").cast("string"), F.lit("")))
    rows = (_text(bronze)
            .withColumn("_text", F.concat_ws(" ", F.col("_text"), rating_term))
            .withColumn("holdout", holdout_flag())
            .withColumn("helpful", F.col("helpful_votes") > 0))
    tf = _term_frequencies(rows, ["review_id", "helpful", "holdout"], num_features)
    labeled = tf.where(F.col("helpful").isNotNull()).withColumn("_label", F.col("helpful").cast("double"))
    training = labeled.where(~F.col("holdout"))
    idf = IDF(inputCol="_tf", outputCol="_features").fit(training)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=0.01)
    model = lr.fit(idf.transform(training))
    scored = model.transform(idf.transform(tf))
    return scored.select(
        "review_id", "helpful",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") > 0.5).alias("predicted"),
        "holdout",
    )
