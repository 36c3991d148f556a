"""Batch analytics jobs over bronze and silver: ratings, sketches, text, graph and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import bias, graph, layers, models, ratings, sketches, textual
from reviewlake.plans import sqltext as q
from reviewlake.plans.layers import silver_rows
from reviewlake.sources import tables


def _bronze(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.BRONZE_REVIEWS)


VERIFIED = "SELECT * FROM bronze_reviews WHERE verified_purchase = 'Y'"


def product_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product over verified reviews: count, average rating and five-star share."""
    return ratings.product_summary(_bronze(spark, tables_dir))


PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT product_id, count(*)::BIGINT AS review_count, count(star_rating)::BIGINT AS rating_count,
       avg(star_rating)::DOUBLE AS average_rating,
       CASE WHEN count(star_rating) > 0
            THEN count(*) FILTER (WHERE star_rating = 5) / count(star_rating) END::DOUBLE AS five_star_share
FROM ({VERIFIED}) WHERE product_id IS NOT NULL GROUP BY product_id
"""


def rating_distribution_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per category and star rating, and their share of the category."""
    return ratings.rating_distribution(_bronze(spark, tables_dir))


RATING_DISTRIBUTION_SQL = """
SELECT product_category, star_rating, count(*)::BIGINT AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY product_category)::DOUBLE AS category_share
FROM bronze_reviews GROUP BY product_category, star_rating
"""


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most-reviewed products of each category."""
    return ratings.top_products_per_category(_bronze(spark, tables_dir), 5)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT product_category, rank, product_id, review_count FROM (
  SELECT product_category, product_id, count(*)::BIGINT AS review_count,
         row_number() OVER (PARTITION BY product_category ORDER BY count(*) DESC, product_id ASC)::INT AS rank
  FROM ({VERIFIED}) WHERE product_category IS NOT NULL AND product_id IS NOT NULL
  GROUP BY product_category, product_id)
WHERE rank <= 5
"""


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the most reviews, with average rating and purchase span."""
    return ratings.top_reviewers(_bronze(spark, tables_dir), 100)


TOP_REVIEWERS_SQL = """
SELECT customer_id, count(*)::BIGINT AS review_count, avg(star_rating)::DOUBLE AS average_rating,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
FROM bronze_reviews WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY review_count DESC, customer_id ASC LIMIT 100
"""


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful and total votes per star rating, and their ratio."""
    return ratings.helpfulness_by_rating(_bronze(spark, tables_dir))


HELPFULNESS_BY_RATING_SQL = """
SELECT star_rating, count(*)::BIGINT AS review_count, sum(helpful_votes)::BIGINT AS helpful_sum,
       sum(total_votes)::BIGINT AS total_sum,
       CASE WHEN sum(total_votes) <> 0 THEN sum(helpful_votes) / sum(total_votes) END::DOUBLE AS helpful_ratio
FROM bronze_reviews
WHERE star_rating IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
GROUP BY star_rating
"""


def vine_vs_verified_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and average rating per vine flag and purchase flag."""
    return ratings.vine_vs_verified(_bronze(spark, tables_dir))


VINE_VS_VERIFIED_SQL = """
SELECT vine, verified_purchase, count(*)::BIGINT AS review_count, avg(star_rating)::DOUBLE AS average_rating
FROM bronze_reviews GROUP BY vine, verified_purchase
"""


def monthly_review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified reviews and average rating per category and purchase month, with the change from the previous month."""
    return ratings.monthly_trend(_bronze(spark, tables_dir))


MONTHLY_TREND_SQL = f"""
SELECT product_category, month, review_count, average_rating,
       (review_count - lag(review_count) OVER (PARTITION BY product_category ORDER BY month))::BIGINT
         AS count_change
FROM (SELECT product_category, date_trunc('month', purchase_date)::DATE AS month,
             count(*)::BIGINT AS review_count, avg(star_rating)::DOUBLE AS average_rating
      FROM ({VERIFIED}) WHERE product_category IS NOT NULL AND purchase_date IS NOT NULL
      GROUP BY 1, 2)
"""


def product_rolling_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and purchase date, the rating count and average over the trailing 30 days."""
    return ratings.rolling_rating(_bronze(spark, tables_dir), 30)


ROLLING_RATING_SQL = f"""
WITH v AS (SELECT * FROM ({VERIFIED}) WHERE product_id IS NOT NULL AND purchase_date IS NOT NULL),
     keys AS (SELECT DISTINCT product_id, purchase_date FROM v)
SELECT k.product_id, k.purchase_date, count(v.star_rating)::BIGINT AS rolling_count,
       avg(v.star_rating)::DOUBLE AS rolling_average
FROM keys k LEFT JOIN v ON v.product_id = k.product_id
  AND v.purchase_date BETWEEN k.purchase_date - INTERVAL 29 DAY AND k.purchase_date
GROUP BY k.product_id, k.purchase_date
"""


def review_length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body length in characters and words per star rating."""
    return ratings.review_length_by_rating(_bronze(spark, tables_dir))


REVIEW_LENGTH_SQL = """
SELECT star_rating, count(*)::BIGINT AS review_count, avg(length(review_body))::DOUBLE AS average_chars,
       max(length(review_body))::INT AS max_chars,
       avg(len(regexp_extract_all(review_body, '[^ \\t\\n\\r\\f\\x0B]+')))::DOUBLE AS average_words
FROM bronze_reviews WHERE star_rating IS NOT NULL AND review_body IS NOT NULL GROUP BY star_rating
"""


def top_review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most frequent words of positive and of negative reviews."""
    return textual.top_words(_bronze(spark, tables_dir), 200)


TOP_REVIEW_WORDS_SQL = """
WITH w AS (
  SELECT CASE WHEN star_rating IN (4, 5) THEN 'positive' WHEN star_rating IN (1, 2) THEN 'negative' END
           AS sentiment,
         unnest(regexp_extract_all(lower(replace(review_body, '<br />', ' ')), '[\\p{L}\\p{N}]+')) AS word
  FROM bronze_reviews WHERE review_body IS NOT NULL AND star_rating IN (1, 2, 4, 5))
SELECT sentiment, rank, word, occurrences FROM (
  SELECT sentiment, word, count(*)::BIGINT AS occurrences,
         row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, word ASC)::INT AS rank
  FROM w GROUP BY sentiment, word)
WHERE rank <= 200
"""


def rating_by_state_gender_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating per state and gender, with state subtotals and a grand total."""
    return ratings.state_gender_rollup(silver_rows(spark, tables_dir))


STATE_GENDER_ROLLUP_SQL = f"""
SELECT CASE grouping(state, gender) WHEN 0 THEN 'state_gender' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, gender, count(*)::BIGINT AS review_count, avg(star_rating)::DOUBLE AS average_rating
FROM ({q.SILVER_ROWS_SQL}) GROUP BY ROLLUP (state, gender)
"""


def rating_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating per customer age band at purchase time."""
    return ratings.rating_by_age_band(silver_rows(spark, tables_dir))


_BIRTH = q.ymd_date("date_of_birth")
RATING_BY_AGE_BAND_SQL = f"""
WITH a AS (
  SELECT star_rating,
         year(purchase_date) - year({_BIRTH})
           - CASE WHEN month(purchase_date) < month({_BIRTH})
                    OR (month(purchase_date) = month({_BIRTH}) AND day(purchase_date) < day({_BIRTH}))
                  THEN 1 ELSE 0 END AS age
  FROM ({q.SILVER_ROWS_SQL}))
SELECT CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(*)::BIGINT AS review_count, avg(star_rating)::DOUBLE AS average_rating
FROM a GROUP BY 1
"""


def approx_reviewers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per category, from a HyperLogLog++ sketch."""
    return sketches.approx_reviewers(_bronze(spark, tables_dir))


def approx_vote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of helpful votes per category."""
    return sketches.vote_quantiles(_bronze(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of the reviews, with their counts."""
    return sketches.heavy_hitters(_bronze(spark, tables_dir), 0.01)


HEAVY_HITTERS_SQL = """
SELECT product_id, count(*)::BIGINT AS estimated_count FROM bronze_reviews
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_reviews WHERE product_id IS NOT NULL)
"""


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review bodies as plain text: break tags as newlines, character references decoded."""
    return textual.clean_bodies(_bronze(spark, tables_dir))


def duplicate_review_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review bodies posted under several review ids, after folding case and spaces."""
    return textual.duplicate_bodies(_bronze(spark, tables_dir))


DUPLICATE_BODIES_SQL = """
WITH n AS (
  SELECT DISTINCT trim(regexp_replace(lower(review_body), '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g')) AS normalized_body,
         review_id
  FROM bronze_reviews WHERE review_body IS NOT NULL AND review_id IS NOT NULL)
SELECT normalized_body, list_sort(list(review_id)) AS review_ids, count(*)::BIGINT AS id_count
FROM n WHERE length(normalized_body) >= 20 GROUP BY normalized_body HAVING count(*) >= 2
"""


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of reviews whose bodies are exact or near copies, with their similarity."""
    return textual.near_duplicates(_bronze(spark, tables_dir))


def co_reviewed_product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of products linked by shared reviewers, with each group's size."""
    return graph.product_components(_bronze(spark, tables_dir))


# Reachability by recursion: every product reaches the products its reviewers also reviewed.
# Quadratic in a component's size, so it suits checks on small tables only.
PRODUCT_COMPONENTS_SQL = """
WITH RECURSIVE cp AS (SELECT DISTINCT customer_id AS c, product_id AS p FROM bronze_reviews
                      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
     nodes AS (SELECT DISTINCT product_id AS p FROM bronze_reviews WHERE product_id IS NOT NULL),
     e AS (SELECT DISTINCT a.p AS x, b.p AS y FROM cp a JOIN cp b ON a.c = b.c AND a.p <> b.p),
     reach(p, r) AS (SELECT p, p FROM nodes
                     UNION SELECT reach.p, e.y FROM reach JOIN e ON reach.r = e.x)
SELECT p AS product_id, min(r) AS component_id, count(DISTINCT r)::BIGINT AS component_size
FROM reach GROUP BY p
"""


def product_pair_co_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs reviewed by at least three of the same customers."""
    return graph.co_reviewed_pairs(_bronze(spark, tables_dir), min_shared=3, max_products=500)


PRODUCT_PAIRS_SQL = """
WITH cp AS (SELECT DISTINCT customer_id, product_id FROM bronze_reviews
            WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
     ok AS (SELECT customer_id FROM cp GROUP BY customer_id HAVING count(*) <= 500),
     k AS (SELECT cp.* FROM cp JOIN ok USING (customer_id))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS shared_customers
FROM k a JOIN k b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def rating_from_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model of star rating from headline and body, with every review scored."""
    return models.rating_from_text(_bronze(spark, tables_dir))


def helpful_review_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model of whether a review gets helpful votes, from its text and rating, with every review scored."""
    return models.helpful_from_text(_bronze(spark, tables_dir))


def customer_product_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer and per-product rating offsets around the mean, fit by alternating updates."""
    return bias.fit_offsets(_bronze(spark, tables_dir))


def verified_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per category and purchase month, and the share of verified purchases."""
    return ratings.verified_share(_bronze(spark, tables_dir))


VERIFIED_SHARE_SQL = """
SELECT product_category, date_trunc('month', purchase_date)::DATE AS month,
       count(*)::BIGINT AS review_count,
       count(*) FILTER (WHERE verified_purchase = 'Y')::BIGINT AS verified_count,
       (count(*) FILTER (WHERE verified_purchase = 'Y') / count(*))::DOUBLE AS verified_share
FROM bronze_reviews WHERE product_category IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY 1, 2
"""


def reviewer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviewers of each starting month come back in later months."""
    bought = layers.verified(_bronze(spark, tables_dir)).where("customer_id IS NOT NULL AND purchase_date IS NOT NULL")
    active = bought.select("customer_id", F.trunc("purchase_date", "month").alias("month")).distinct()
    # One row per customer and month: a hot customer has a few hundred at most.
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = first.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS month FROM bronze_reviews
                WHERE verified_purchase = 'Y' AND customer_id IS NOT NULL AND purchase_date IS NOT NULL),
     first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month, datediff('month', f.cohort_month, a.month)::INT AS months_since,
       count(*)::BIGINT AS active_customers, any_value(s.cohort_size)::BIGINT AS cohort_size,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s USING (cohort_month) GROUP BY 1, 2
"""
