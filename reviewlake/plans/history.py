"""Batch jobs that merge sources over time and keep versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import history, marts
from reviewlake.plans import sqltext as q
from reviewlake.plans.layers import stored_silver
from reviewlake.sources import files, tables
from reviewlake.workspace import run_folder


def unified_review_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the review export and the topic into one table at ``root``, each review once, replacing earlier output."""
    path = (root or run_folder(spark, "unified_review_history")) + "/reviews"
    merged = history.unify_reviews(tables.load(spark, tables_dir, tables.REVIEW_FILE),
                                   tables.load(spark, tables_dir, tables.REVIEW_MESSAGES))
    files.write_table(merged, path, mode="overwrite")
    return files.read_table(spark, path)


def _unified_sql() -> str:
    columns = schemas.REVIEW_COLUMNS
    live = ", ".join(f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(columns))
    past = ", ".join(f"nullif({c}, '') AS {c}" for c in columns)
    texts = ", ".join(f"encode({c}) DESC NULLS LAST" for c in columns)
    typed = ", ".join({"int": f"{q.whole_int(name)} AS {name}", "date": f"{q.ymd_date(name)} AS {name}"}.get(
        kind.simpleString(), name) for name, kind in schemas.REVIEW_FIELDS)
    return f"""
WITH m AS (SELECT "timestamp" AS ts, topic, "partition" AS part, "offset" AS pos, string_split(decode(value), chr(9)) AS f
           FROM review_messages WHERE value IS NOT NULL),
     a AS (SELECT 'topic' AS source, ts, topic, part, pos, {live} FROM m WHERE len(f) = {len(columns)}
           UNION ALL SELECT 'export', NULL, NULL, NULL, NULL, {past} FROM review_file),
     r AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY source DESC, ts DESC, topic DESC, part DESC,
                                        pos DESC, {texts}) AS place FROM a WHERE review_id IS NOT NULL)
SELECT {typed}, source FROM r WHERE place = 1
"""


UNIFIED_REVIEWS_SQL = _unified_sql()


def dim_product_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every version of each product's attributes with its validity, and the review fact with the version
    each row met; returns the versions."""
    root = root or run_folder(spark, "dim_product_history")
    silver = stored_silver(spark, tables_dir, [
        *marts.FACT_KEYS, "star_rating", "helpful_votes", "review_id", *history.STATE])
    states = history.product_states(silver).checkpoint()
    files.write_table(history.product_versions(states), f"{root}/dim_product_history")
    # Versions are made of the very times at which reviews came in, so facts find theirs by equality.
    met = states.select("product_id", "review_timestamp", F.col("valid_from").alias("product_valid_from"))
    files.write_table(marts.fact_review(silver).join(met, ["product_id", "review_timestamp"], "left"), f"{root}/fact_review")
    return files.read_table(spark, f"{root}/dim_product_history")


PRODUCT_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({q.SILVER_ROWS_SQL}) WHERE product_id IS NOT NULL),
     t AS (SELECT product_id, review_timestamp AS ts, product_parent AS p, product_title AS t, product_category AS c,
                  row_number() OVER (PARTITION BY product_id, review_timestamp ORDER BY review_id DESC NULLS LAST,
                    product_title DESC NULLS LAST, product_category DESC NULLS LAST, product_parent DESC NULLS LAST) AS place,
                  count(*) OVER (PARTITION BY product_id, review_timestamp) AS n FROM s),
     o AS (SELECT *, lag(ts) OVER w IS NULL OR p IS DISTINCT FROM lag(p) OVER w OR t IS DISTINCT FROM lag(t) OVER w
                     OR c IS DISTINCT FROM lag(c) OVER w AS starts
           FROM t WHERE place = 1 WINDOW w AS (PARTITION BY product_id ORDER BY ts)),
     v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY ts) AS version FROM o),
     g AS (SELECT product_id, min(ts) AS valid_from, any_value(p) AS p, any_value(t) AS t, any_value(c) AS c, sum(n) AS n
           FROM v GROUP BY product_id, version)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       p AS product_parent, t AS product_title, c AS product_category, n::BIGINT AS review_count
FROM g
"""


def reviewers_by_period(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store one summary of the reviewers of each purchase month, and answer all periods from the summaries."""
    path = (root or run_folder(spark, "reviewers_by_period")) + "/months"
    files.write_table(history.monthly_reviewers(tables.load(spark, tables_dir, tables.BRONZE_REVIEWS)), path)
    return history.reviewers_by_period(files.read_table(spark, path))


REVIEWERS_BY_PERIOD_SQL = """
WITH r AS (SELECT DISTINCT customer_id AS c, date_trunc('month', purchase_date)::DATE AS m FROM bronze_reviews
           WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL),
     k AS (SELECT DISTINCT m AS month FROM r)
SELECT month, count(DISTINCT c) FILTER (WHERE m = month)::DOUBLE AS month_reviewers,
       count(DISTINCT c) FILTER (WHERE year(m) = year(month))::DOUBLE AS year_to_date_reviewers,
       count(DISTINCT c) FILTER (WHERE m > month - INTERVAL 12 MONTH)::DOUBLE AS last_12_months_reviewers,
       count(DISTINCT c)::DOUBLE AS all_time_reviewers
FROM k JOIN r ON m <= month GROUP BY month
"""
