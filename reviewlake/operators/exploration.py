"""Exploration of the review export: counts, top rows, per-key counts, type inference.

The export carries every field as text. Numbers and dates are read with the strict parsers,
and every top-1 query breaks ties on a stated key so results do not depend on partitioning.
Limits sit right after their sort, which Spark plans as a top-k without a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.parsing import decimal_number, whole_int, whole_long, ymd_date


def count_rows(df: DataFrame, name: str = "review_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` whole rows, values untruncated."""
    return df.limit(n)


def most_common(df: DataFrame, column: str, count_name: str = "review_count") -> DataFrame:
    """The most frequent non-null value and its row count; ties go to the smallest value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(column))
        .limit(1)
    )


def most_helpful(export: DataFrame) -> DataFrame:
    """The review with the most helpful votes: id, title, votes; ties to the smallest id."""
    votes = whole_int("helpful_votes")
    return (
        export.select("review_id", "product_title", votes.alias("helpful_votes"))
        .where(F.col("helpful_votes").isNotNull())
        .orderBy(F.desc("helpful_votes"), F.asc_nulls_last("review_id"))
        .limit(1)
    )


def top_helpful(export: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most helpful whole rows plus their parsed ``votes``; NULL votes rank lowest."""
    return (
        export.select(*schemas.REVIEW_COLUMNS, whole_int("helpful_votes").alias("votes"))
        .orderBy(F.desc_nulls_last("votes"), F.asc_nulls_last("review_id"))
        .limit(k)
    )


def count_rating(export: DataFrame, rating: int = 5, name: str = "five_star_reviews") -> DataFrame:
    return export.where(whole_int("star_rating") == F.lit(rating)).agg(
        F.count(F.lit(1)).alias(name)
    )


def numeric_columns(export: DataFrame) -> DataFrame:
    return export.select(*[whole_int(c).alias(c) for c in schemas.NUMERIC_REVIEW_COLUMNS])


def busiest_date(export: DataFrame) -> DataFrame:
    """The readable purchase date with the most rows, ties to the earliest date."""
    return (
        export.select(ymd_date("purchase_date").alias("purchase_date"))
        .where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("purchase_count"))
        .orderBy(F.desc("purchase_count"), F.asc("purchase_date"))
        .limit(1)
    )


def count_by_date(export: DataFrame) -> DataFrame:
    """Rows per purchase date; missing and unreadable dates form the NULL group."""
    return (
        export.select(ymd_date("purchase_date").alias("purchase_date"))
        .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("review_count"))
    )


def votes_by_title(export: DataFrame) -> DataFrame:
    """Per title: reviews with readable helpful votes, and the sum of those votes."""
    votes = whole_int("helpful_votes")
    return export.groupBy("product_title").agg(
        F.count(votes).alias("rated_reviews"),
        F.sum(votes.cast("bigint")).alias("helpful_votes_total"),
    )


def stamp_formatted(export: DataFrame, pattern: str = "dd/MM/yyyy hh:mm a") -> DataFrame:
    """Each title with the query's clock formatted in the session zone; one value per query."""
    return export.select(
        "product_title", F.date_format(F.current_timestamp(), pattern).alias("review_timestamp")
    )


# Candidate types in the order they are tried. Whole numbers in 32-bit range also parse as
# 64-bit numbers and as decimals, so those three form a chain; dates stand apart.
TYPE_RANKS = ["int", "bigint", "double", "date", "string"]


def _value_rank(c: str):
    """The narrowest type a value parses as, as its index in TYPE_RANKS (NULL for NULL).

    ``CASE`` stops at the first match, so most values cost one or two parses.
    """
    v = F.col(c)
    return (F.when(v.isNull(), F.lit(None))
            .when(whole_int(v).isNotNull(), F.lit(0))
            .when(whole_long(v).isNotNull(), F.lit(1))
            .when(decimal_number(v).isNotNull(), F.lit(2))
            .when(ymd_date(v).isNotNull(), F.lit(3))
            .otherwise(F.lit(4)))


def infer_types(export: DataFrame) -> DataFrame:
    """Infer each column's type from its text in one pass over the data.

    A column takes the first of int, bigint, double, date that every non-null value parses as,
    else string; an all-null column is string. Each value is ranked once; per column only the
    lowest and highest rank are kept: if the highest is at most double it names the type
    (int is inside bigint is inside double); a column of dates only is date; anything else is
    string. ``stack`` turns the one aggregate row into one row per column.
    """
    aggs = []
    for c in export.columns:
        rank = _value_rank(c)
        aggs += [F.min(rank).alias(f"{c}__lo"), F.max(rank).alias(f"{c}__hi")]
    verdicts = export.agg(*aggs)
    names = F.array(*[F.lit(t) for t in TYPE_RANKS])
    per_column = []
    for c in export.columns:
        lo, hi = F.col(f"`{c}__lo`"), F.col(f"`{c}__hi`")
        chosen = (F.when(hi.isNull(), F.lit("string"))
                  .when(hi <= 2, F.element_at(names, (hi + 1).cast("int")))
                  .when((lo == 3) & (hi == 3), F.lit("date"))
                  .otherwise(F.lit("string")))
        per_column.append(F.struct(F.lit(c).alias("column_name"), chosen.alias("inferred_type")))
    return verdicts.select(F.inline(F.array(*per_column)))


def in_categories(export: DataFrame, *categories: str) -> DataFrame:
    """Rows whose category equals one of the given values exactly; NULL never matches."""
    return export.where(F.col("product_category").isin(*categories))


def category_of_distinct_rows(export: DataFrame) -> DataFrame:
    """Whole-row duplicates removed first, then only the category kept, so categories repeat."""
    return export.distinct().select("product_category")


def distinct_reviewers(export: DataFrame) -> DataFrame:
    """Each non-null reviewer id once, with its row count."""
    return (
        export.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("review_count"))
    )


def highest_parent(export: DataFrame) -> DataFrame:
    """The greatest product_parent as text (``'9'`` beats ``'10'``) and as a number."""
    return export.agg(
        F.max("product_parent").alias("max_as_text"),
        F.max(whole_long("product_parent")).alias("max_as_number"),
    )


def titles_by_date(export: DataFrame) -> DataFrame:
    """Titles numbered in purchase-date order, a column absent from the output.

    Unreadable and NULL dates come first; ties go by review id, then title.
    """
    from reviewlake.operators.ordering import consecutive_positions

    keyed = export.select(
        ymd_date("purchase_date").alias("_date"), "review_id", "product_title"
    )
    order = [
        F.asc_nulls_first("_date"), F.asc_nulls_first("review_id"),
        F.asc_nulls_first("product_title"),
    ]
    return consecutive_positions(keyed, order).select("position", "product_title")
