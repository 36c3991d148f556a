"""Jobs over the review export: the exploration queries and one-time conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas
from reviewlake.functions.parsing import decimal_number
from reviewlake.operators import exploration as ex
from reviewlake.plans import sqltext as q
from reviewlake.sources import files, tables
from reviewlake.workspace import run_folder


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.REVIEW_FILE)


def count_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the export, repeated and all-null lines included."""
    return ex.count_rows(_export(spark, tables_dir))


REVIEW_COUNT_SQL = "SELECT count(*)::BIGINT AS review_count FROM review_file"


def preview_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five whole rows as a spot check; which rows is open."""
    return ex.preview(_export(spark, tables_dir), 5)


def most_common_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent product category of the export, and its count."""
    return ex.most_common(_export(spark, tables_dir), "product_category")


MOST_COMMON_CATEGORY_SQL = """
SELECT product_category, count(*)::BIGINT AS review_count FROM review_file
WHERE product_category IS NOT NULL GROUP BY product_category
ORDER BY review_count DESC, product_category ASC LIMIT 1
"""


def most_helpful_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review with the most helpful votes: id, title and votes."""
    return ex.most_helpful(_export(spark, tables_dir))


MOST_HELPFUL_REVIEW_SQL = f"""
SELECT review_id, product_title, {q.whole_int('helpful_votes')} AS helpful_votes
FROM review_file WHERE {q.whole_int('helpful_votes')} IS NOT NULL
ORDER BY helpful_votes DESC, review_id ASC NULLS LAST LIMIT 1
"""

TOP_HELPFUL_SCHEMA = T.StructType(
    schemas.EXPORT_REVIEW.fields + [T.StructField("votes", T.IntegerType(), True)]
)


def top_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most helpful whole rows, written as JSON lines and read back."""
    out = run_folder(spark, "top_helpful_reviews") + "/json"
    files.write_json_lines(ex.top_helpful(_export(spark, tables_dir), 10), out)
    return files.read_json_lines(spark, out, TOP_HELPFUL_SCHEMA)


TOP_HELPFUL_REVIEWS_SQL = f"""
SELECT {q.REVIEW_TEXT_COLUMNS}, {q.whole_int('helpful_votes')} AS votes FROM review_file
ORDER BY votes DESC NULLS LAST, review_id ASC NULLS LAST LIMIT 10
"""


def count_five_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of export rows rated five stars."""
    return ex.count_rating(_export(spark, tables_dir), 5)


FIVE_STAR_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS five_star_reviews FROM review_file
WHERE {q.whole_int('star_rating')} = 5
"""


def numeric_review_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and vote counts of every export row, read as whole numbers."""
    return ex.numeric_columns(_export(spark, tables_dir))


NUMERIC_REVIEW_COLUMNS_SQL = f"""
SELECT {q.whole_int('star_rating')} AS star_rating, {q.whole_int('helpful_votes')} AS helpful_votes,
       {q.whole_int('total_votes')} AS total_votes FROM review_file
"""


def busiest_purchase_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readable purchase date with the most export rows, and its count."""
    return ex.busiest_date(_export(spark, tables_dir))


BUSIEST_PURCHASE_DATE_SQL = f"""
SELECT {q.ymd_date('purchase_date')} AS purchase_date, count(*)::BIGINT AS purchase_count
FROM review_file WHERE {q.ymd_date('purchase_date')} IS NOT NULL
GROUP BY 1 ORDER BY purchase_count DESC, purchase_date ASC LIMIT 1
"""


def count_by_purchase_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows per purchase date, with one group for missing or unreadable dates."""
    return ex.count_by_date(_export(spark, tables_dir))


COUNT_BY_PURCHASE_DATE_SQL = f"""
SELECT {q.ymd_date('purchase_date')} AS purchase_date, count(*)::BIGINT AS review_count
FROM review_file GROUP BY 1
"""


def votes_by_product_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: reviews with readable helpful votes, and the sum of those votes."""
    return ex.votes_by_title(_export(spark, tables_dir))


VOTES_BY_PRODUCT_TITLE_SQL = f"""
SELECT product_title, count({q.whole_int('helpful_votes')})::BIGINT AS rated_reviews,
       sum({q.whole_int('helpful_votes')})::BIGINT AS helpful_votes_total
FROM review_file GROUP BY product_title
"""


def stamp_reviews_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title with the run's clock as dd/MM/yyyy hh:mm AM/PM."""
    return ex.stamp_formatted(_export(spark, tables_dir))


def stamp_and_raise_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported review with the run's date and time, and its rating as a number plus 100."""
    return _export(spark, tables_dir).select(
        "review_id", "star_rating", F.current_date().alias("run_date"), F.current_timestamp().alias("run_time"),
        (decimal_number("star_rating") + 100).alias("star_rating_plus_100"))


def infer_review_file_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type each export column's text supports: int, bigint, double, date or string."""
    return ex.infer_types(_export(spark, tables_dir))


def _inferred_type_sql(c: str) -> str:
    checks = [
        ("int", q.whole_int(c)), ("bigint", q.whole_int(c, "BIGINT")),
        ("double", q.decimal_number(c)), ("date", q.ymd_date(c)),
    ]
    cases = " ".join(
        f"WHEN bool_and({c} IS NULL OR {expr} IS NOT NULL) THEN '{t}'" for t, expr in checks
    )
    return (f"SELECT '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN 'string' {cases} "
            f"ELSE 'string' END AS inferred_type FROM review_file")


INFERRED_EXPORT_TYPES_SQL = "\nUNION ALL\n".join(
    _inferred_type_sql(c) for c in schemas.REVIEW_COLUMNS
)


def review_category_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows in either of two categories."""
    return ex.in_categories(_export(spark, tables_dir), "Digital_Video_Games", "Toys")


CATEGORY_FILTER_SQL = f"""
SELECT {q.REVIEW_TEXT_COLUMNS} FROM review_file
WHERE product_category = 'Digital_Video_Games' OR product_category = 'Toys'
"""


def category_of_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category of each distinct export row; categories repeat by design."""
    return ex.category_of_distinct_rows(_export(spark, tables_dir))


CATEGORY_OF_DISTINCT_ROWS_SQL = (
    f"SELECT product_category FROM (SELECT DISTINCT {q.REVIEW_TEXT_COLUMNS} FROM review_file)"
)


def distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewer id of the export once, with its row count."""
    return ex.distinct_reviewers(_export(spark, tables_dir))


DISTINCT_REVIEWERS_SQL = """
SELECT customer_id, count(*)::BIGINT AS review_count FROM review_file
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def highest_parent_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest product parent compared as text and as a number."""
    return ex.highest_parent(_export(spark, tables_dir))


HIGHEST_PARENT_SQL = f"""
SELECT max(product_parent) AS max_as_text, max({q.whole_int('product_parent', 'BIGINT')}) AS max_as_number
FROM review_file
"""


def review_file_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the export to Parquet once; a second write to the same target fails."""
    target = run_folder(spark, "review_file_to_parquet") + "/reviews"
    files.write_table(_export(spark, tables_dir), target, mode="errorifexists")
    return files.read_table(spark, target).select(*schemas.REVIEW_COLUMNS)


EXPORT_ROWS_SQL = f"SELECT {q.REVIEW_TEXT_COLUMNS} FROM review_file"


def titles_by_purchase_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles numbered in purchase-date order."""
    return ex.titles_by_date(_export(spark, tables_dir))


TITLES_BY_PURCHASE_DATE_SQL = f"""
SELECT row_number() OVER (ORDER BY {q.ymd_date('purchase_date')} ASC NULLS FIRST,
                                   review_id ASC NULLS FIRST, product_title ASC NULLS FIRST)::BIGINT AS position,
       product_title
FROM review_file
"""
