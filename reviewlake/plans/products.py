"""Batch jobs about single products: what changed, what buyers complain about, and who would like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import products, recommend, search
from reviewlake.sources import files, tables
from reviewlake.workspace import ensure_checkpoint_dir, run_folder


def _bronze(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.BRONZE_REVIEWS)


def product_rating_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date at which each product's ratings changed most, to spot a bad update or a repaired product."""
    return products.rating_breaks(_bronze(spark, tables_dir))


# Every pair of split dates of a product is compared, by whole numbers; fit for small tables only.
RATING_BREAKS_SQL = """
WITH r AS (SELECT product_id, purchase_date, star_rating FROM bronze_reviews WHERE verified_purchase = 'Y'
           AND product_id IS NOT NULL AND purchase_date IS NOT NULL AND star_rating IS NOT NULL),
     d AS (SELECT DISTINCT product_id, purchase_date AS d FROM r),
     s AS (SELECT d.product_id, d.d, count(*) FILTER (WHERE purchase_date < d.d) AS n1,
                  sum(star_rating) FILTER (WHERE purchase_date < d.d) AS s1,
                  count(*) FILTER (WHERE purchase_date >= d.d) AS n2,
                  sum(star_rating) FILTER (WHERE purchase_date >= d.d) AS s2
           FROM d JOIN r USING (product_id) GROUP BY 1, 2),
     v AS (SELECT *, ((s1 * n2 - s2 * n1) * (s1 * n2 - s2 * n1))::HUGEINT AS top, (n1 * n2)::HUGEINT AS bottom
           FROM s WHERE n1 > 0)
SELECT product_id, d AS break_date, n1::BIGINT AS before_count, n2::BIGINT AS after_count,
       (s1 / n1)::DOUBLE AS before_average, (s2 / n2)::DOUBLE AS after_average
FROM v WHERE top > 0 AND NOT EXISTS (
  SELECT 1 FROM v o WHERE o.product_id = v.product_id AND (
    o.top * v.bottom > v.top * o.bottom OR o.top * v.bottom = v.top * o.bottom AND o.d < v.d))
"""


def product_complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words per product that set its bad reviews apart from its good ones."""
    return products.complaint_terms(_bronze(spark, tables_dir))


COMPLAINT_TERMS_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, product_id, star_rating <= 2 AS low,
                  lower(replace(review_body, '<br />', ' ')) AS body FROM bronze_reviews
           WHERE product_id IS NOT NULL AND review_body IS NOT NULL AND star_rating IN (1, 2, 4, 5)),
     n AS (SELECT product_id, count(*) FILTER (WHERE low) AS l, count(*) FILTER (WHERE NOT low) AS h FROM r GROUP BY 1),
     w AS (SELECT DISTINCT id, product_id, low, unnest(regexp_extract_all(body, '[\\p{L}\\p{N}]+')) AS word FROM r),
     c AS (SELECT product_id, word, count(*) FILTER (WHERE low) AS lo, count(*) FILTER (WHERE NOT low) AS hi
           FROM w GROUP BY 1, 2),
     a AS (SELECT *, lo * greatest(h, 1) - hi * l AS above FROM c JOIN n USING (product_id)),
     k AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY above DESC, encode(word)) AS place
           FROM a WHERE above > 0)
SELECT product_id, place::INT AS rank, word, lo::BIGINT AS low_reviews, hi::BIGINT AS high_reviews,
       (lo / l)::DOUBLE AS low_share, (hi / greatest(h, 1))::DOUBLE AS high_share
FROM k WHERE place <= 10
"""


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products that each customer would like and has not reviewed; prints the error on held-out ratings."""
    best, error = recommend.recommend(_bronze(spark, tables_dir))
    if error:
        print(f"error on {error.pairs} held-out ratings: {error.model:.3f} stars, of the mean rating {error.mean:.3f}")
    return best


#: What the search job looks for unless told otherwise.
QUERIES = ["never arrived refund", "crashes after update", "kids love this puzzle"]


def search_reviews(
    spark: SparkSession, tables_dir: str, queries: list[str] | None = None, root: str | None = None,
) -> DataFrame:
    """Write the word index of all reviews, then answer each query with its ten best reviews from the index."""
    root = root or run_folder(spark, "search_reviews")
    ensure_checkpoint_dir(spark)
    texts = search.searchable(_bronze(spark, tables_dir)).checkpoint()
    files.write_table(search.postings(texts), f"{root}/postings")
    files.write_table(search.totals(texts), f"{root}/totals")
    return search.search(files.read_table(spark, f"{root}/postings"), files.read_table(spark, f"{root}/totals"),
                         queries or QUERIES)


SEARCH_REVIEWS_SQL = """
WITH r AS (SELECT review_id, coalesce(review_headline, '') || ' ' || coalesce(review_body, '') AS body,
                  row_number() OVER (PARTITION BY review_id ORDER BY review_timestamp DESC, encode(review_headline) DESC
                                     NULLS LAST, encode(review_body) DESC NULLS LAST) AS place
           FROM bronze_reviews WHERE review_id IS NOT NULL),
     d AS (SELECT review_id, regexp_extract_all(lower(replace(body, '<br />', ' ')), '[\\p{L}\\p{N}]+') AS w
           FROM r WHERE place = 1),
     a AS (SELECT count(*) AS docs, avg(len(w)) AS mean FROM d),
     p AS (SELECT review_id, len(w) AS d, unnest(w) AS word FROM d),
     f AS (SELECT word, review_id, d, count(*) AS f FROM p GROUP BY ALL),
     n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
     q AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word
           FROM (VALUES ('never arrived refund'), ('crashes after update'), ('kids love this puzzle')) v(query)),
     s AS (SELECT query, review_id, sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / mean)) AS score
           FROM q JOIN f USING (word) JOIN n USING (word), a GROUP BY 1, 2),
     k AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, review_id) AS place FROM s)
SELECT query, place::INT AS rank, review_id, score::DOUBLE AS score FROM k WHERE place <= 10
"""
