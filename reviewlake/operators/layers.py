"""The layer transforms: messages to bronze, bronze to silver, silver to gold.

Each takes and returns a DataFrame and starts no action, so the same function runs on a batch
table and inside a streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas
from reviewlake.functions.parsing import to_type, utf8

FIELDS = "_fields"


def parse_messages(envelopes: DataFrame, sep: str = "\t", keep: list[str] | None = None) -> DataFrame:
    """Turn each message value into the 15 typed review columns by position.

    The value is decoded as UTF-8 and split once on every ``sep`` (empty fields kept); field i
    fills the i-th review column, NULL past the last field, extra fields ignored. Numbers and
    dates parse strictly, so malformed fields become NULL and the row is kept. A NULL value
    gives 15 NULLs. ``keep`` carries envelope columns (such as ``timestamp``) through.
    """
    keep = keep or []
    split = envelopes.select(
        *keep, F.split(utf8("value"), sep, -1).alias(FIELDS)
    )
    cols: list[Column] = []
    for i, (name, dtype) in enumerate(schemas.REVIEW_FIELDS):
        raw = F.get(F.col(FIELDS), i)
        cols.append(to_type(raw, T.StringType(), dtype).alias(name))
    return split.select(*cols, *keep)


def raw_fields(envelopes: DataFrame, sep: str = "\t") -> DataFrame:
    """Cut each message into its 15 fields as text: a missing part is ``''``, a NULL value NULL."""
    value = utf8("value")
    return envelopes.select(*[
        F.split_part(value, F.lit(sep), F.lit(i + 1)).alias(name)
        for i, name in enumerate(schemas.REVIEW_COLUMNS)
    ])


def stamp(df: DataFrame, now: Column | None = None, name: str = "review_timestamp") -> DataFrame:
    """Stamp every row with the ingest time.

    By default the clock, which Spark fixes once per query or micro-batch, so all rows of one
    batch share it exactly. A column (such as the producer time) or a literal may replace it.
    """
    return df.withColumn(name, (now if now is not None else F.current_timestamp()).cast("timestamp"))


def to_bronze(envelopes: DataFrame, now: Column | None = None) -> DataFrame:
    """Messages to bronze: parse by position, then stamp with the ingest time."""
    if now is not None and "timestamp" in envelopes.columns:
        parsed = parse_messages(envelopes, keep=["timestamp"])
        return stamp(parsed, now).select(*schemas.BRONZE_COLUMNS)
    return stamp(parse_messages(envelopes), now).select(*schemas.BRONZE_COLUMNS)


def export_to_bronze(export: DataFrame, now: Column | None = None) -> DataFrame:
    """Export rows (all strings) to the bronze schema: text copied, numbers and dates parsed."""
    typed = schemas.apply_schema(export, schemas.WIRE_REVIEW)
    return stamp(typed, now).select(*schemas.BRONZE_COLUMNS)


def verified(df: DataFrame) -> DataFrame:
    """Business rule: only a purchase flag of exactly ``Y`` passes; ``N``, ``y``, `` Y`` and NULL do not."""
    return df.where(F.col("verified_purchase") == F.lit("Y"))


def to_silver(
    bronze: DataFrame, customers: DataFrame, how: str = "inner", verified_only: bool = True,
) -> DataFrame:
    """Enrich bronze reviews with the five customer attributes.

    ``how='inner'`` keeps reviews of known customers: unknown and NULL ids drop, and a customer
    listed twice yields two rows. ``how='left'`` keeps every review, with NULL attributes when
    the customer is unknown. The key column appears once.

    No strategy hint: the customer table grows with the data, so Spark broadcasts it only when
    its measured size is below the broadcast threshold and otherwise shuffles both sides; with
    adaptive execution, in batches and in stateless micro-batches, a hot customer's partition is split
    at run time.
    """
    reviews = verified(bronze) if verified_only else bronze
    people = customers.select(*schemas.CUSTOMER_COLUMNS)
    return reviews.join(people, on="customer_id", how=how).select(*schemas.SILVER_COLUMNS)


def gold_measures() -> list[Column]:
    """Additive measures of the gold fact, and the average derived from them."""
    return [
        F.count(F.lit(1)).alias("review_count"),
        F.sum(F.col("star_rating").cast("bigint")).alias("rating_sum"),
        F.count("star_rating").alias("rating_count"),
    ]


def gold_aggregate(silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Aggregate silver per group of attributes: review count, rating sum and count, average.

    The rating sum and count are kept beside the average, so reports can combine groups
    correctly instead of averaging averages.
    """
    keys = keys or schemas.GOLD_KEYS
    agg = silver.groupBy(*keys).agg(*gold_measures())
    average = F.when(
        F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count")
    ).cast("double")
    return agg.select(
        *keys, average.alias("average_star_rating"), "review_count", "rating_sum", "rating_count"
    )


def customer_facts(bronze: DataFrame, customers: DataFrame, keys: list[str]) -> DataFrame:
    """Gold's additive measures of silver per ``keys`` (review columns or customer attributes) and ingest time.

    Reviews are combined per customer before the join, so one who writes a large share of them brings a row per key
    and ingest time, and the result has as many rows as there are groups. Reports that sum the measures give the same
    answer over it as over the gold fact.
    """
    attributes = [k for k in keys if k in schemas.CUSTOMER_ATTRIBUTES]
    own = [k for k in keys if k not in attributes]
    combined = verified(bronze).where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", *own, "review_timestamp").agg(*gold_measures())
    joined = combined.join(customers.select("customer_id", *attributes), "customer_id")
    return joined.groupBy(*keys, "review_timestamp").agg(
        *[F.sum(m).alias(m) for m in ("review_count", "rating_sum", "rating_count")])


def finalized(silver: DataFrame, delay_seconds: int = 10, column: str = "review_timestamp") -> DataFrame:
    """The rows an append-mode stream with this watermark delay has emitted.

    A group is final once its time is at most the latest time seen less the delay. The latest
    time is computed as a scalar subquery, so no row travels to the driver.
    """
    latest = silver.select(F.max(column)).scalar()
    cutoff = latest - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return silver.where(F.col(column) <= cutoff)


def helpful_votes_by_gender(silver: DataFrame) -> DataFrame:
    """Total helpful votes per gender and ingest time (NULL when every count is NULL)."""
    return silver.groupBy("gender", "review_timestamp").agg(
        F.sum(F.col("helpful_votes").cast("bigint")).alias("total_helpful_votes")
    )
