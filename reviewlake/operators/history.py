"""One review table from history and live messages, and versions of what changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas
from reviewlake.functions.parsing import to_type, utf8

POSITION = ["timestamp", "topic", "partition", "offset"]


def unify_reviews(export: DataFrame, messages: DataFrame, sep: str = "\t") -> DataFrame:
    """Each review once, typed, from the export (history) and the topic (live), with its ``source``.

    A message beats an export line. Of several messages the latest counts (by timestamp, then topic, partition and
    offset), of several export lines the greatest by its 15 texts in order. Messages without exactly 15 fields are
    left out, and so are reviews without id. Empty texts are null. Fields are parsed only for the rows that stay.

    The winner per review is a maximum, so each task sends one candidate per review into the shuffle.
    """
    def filled(text: Column) -> Column:
        return F.nullif(text, F.lit(""))

    parts = messages.select(*POSITION, F.split(utf8("value"), sep, -1).alias("f")).where(
        F.size("f") == len(schemas.REVIEW_COLUMNS))
    live = parts.select(F.lit(1).alias("live"), *POSITION,
                        *[filled(F.get("f", F.lit(i))).alias(c) for i, c in enumerate(schemas.REVIEW_COLUMNS)])
    kinds = dict(messages.dtypes)
    past = export.select(F.lit(0).alias("live"), *[F.lit(None).cast(kinds[c]).alias(c) for c in POSITION],
                         *[filled(F.col(c)).alias(c) for c in schemas.REVIEW_COLUMNS])
    rows = past.unionByName(live).where(F.col("review_id").isNotNull())
    best = rows.groupBy(F.col("review_id").alias("id")).agg(F.max(F.struct(*rows.columns)).alias("r"))
    return best.select(
        *[to_type(F.col("r")[name], T.StringType(), kind).alias(name) for name, kind in schemas.REVIEW_FIELDS],
        F.when(F.col("r.live") == 1, "topic").otherwise("export").alias("source"))


STATE = ["product_parent", "product_title", "product_category"]


def product_states(silver: DataFrame) -> DataFrame:
    """Per product and ingest time the product's attributes then, the start of the version they belong to, and the
    number of reviews.

    At each time the row with the greatest review_id speaks for the product. A version is a run of equal states, so
    its start is the latest time at which the state changed. Reviews are combined per product and time first: a
    popular product brings one row per ingest time into its window.
    """
    at = silver.where(F.col("product_id").isNotNull()).groupBy("product_id", "review_timestamp").agg(
        F.max(F.struct("review_id", "product_title", "product_category", "product_parent")).alias("s"),
        F.count(F.lit(1)).alias("reviews"))
    state = F.struct(*[F.col(f"s.{c}").alias(c) for c in STATE])
    in_time = Window.partitionBy("product_id").orderBy("review_timestamp")
    known = at.select("product_id", "review_timestamp", state.alias("state"), "reviews").withColumn(
        "before", F.lag("state").over(in_time))
    changed = F.when(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")), F.col("review_timestamp"))
    return known.withColumn("valid_from", F.max(changed).over(in_time)).drop("before")


def product_versions(states: DataFrame) -> DataFrame:
    """One row per version: its attributes, when it was valid (the last one still is) and its number of reviews."""
    versions = states.groupBy("product_id", "valid_from").agg(
        F.any_value("state").alias("state"), F.sum("reviews").alias("review_count"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return versions.select("product_id", "valid_from", following.alias("valid_to"),
                           *[F.col("state")[c].alias(c) for c in STATE], "review_count")


def monthly_reviewers(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """One mergeable summary of the distinct customers per purchase month (a sketch of at most 2 ** ``precision`` bytes)."""
    rows = bronze.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
    return rows.groupBy(F.trunc("purchase_date", "month").alias("month")).agg(
        F.hll_sketch_agg("customer_id", precision).alias("reviewers"))


def reviewers_by_period(months: DataFrame) -> DataFrame:
    """Distinct reviewers in each month, its year to date, the twelve months up to it, and all time up to it.

    Answered from the monthly summaries alone, a table of one row per month; each value is off by less than 5%.
    """
    number = F.year("month") * 12 + F.month("month")
    ordered = Window.orderBy("number")
    periods = {
        "month_reviewers": ordered.rangeBetween(0, 0),
        "year_to_date_reviewers": Window.partitionBy(F.year("month")).orderBy("number").rangeBetween(Window.unboundedPreceding, 0),
        "last_12_months_reviewers": ordered.rangeBetween(-11, 0),
        "all_time_reviewers": ordered.rangeBetween(Window.unboundedPreceding, 0),
    }
    return months.withColumn("number", number).select("month", *[
        F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(frame)).cast("double").alias(name)
        for name, frame in periods.items()])
