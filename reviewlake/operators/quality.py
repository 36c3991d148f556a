"""Data-quality checks across the layers: profiles, quarantine, duplicates, orphans, lateness.

Per-partition running values (the newest create time before each offset) use a two-level
scan: offsets are cut into fixed blocks, a small table of per-block maxima gives the running
maximum up to each block, and a window inside each block finishes the job. A topic partition
holding a third of the topic is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.parsing import utc_text, utf8, whole_int, ymd_date
from reviewlake.operators.layers import verified

# The 50 US state codes (no territories, no DC), in alphabetical order of the code.
US_STATES = [
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD",
    "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE", "NH",
    "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY",
]


def _as_text(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "timestamp":
        return utc_text(column)
    return F.col(column).cast("string")


def profile(df: DataFrame, fields: list[str]) -> DataFrame:
    """Value counts of each field: one row per (field, value as text), NULL its own value.

    The fields are unpivoted into (field, value) pairs and counted with one partial aggregate.
    """
    as_text = df.select(*[_as_text(df, c).alias(c) for c in fields])
    long = as_text.unpivot([], fields, "field", "value")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("row_count"))


BRONZE_PROFILE_FIELDS = ["product_title", "star_rating", "review_timestamp"]
SILVER_PROFILE_FIELDS = BRONZE_PROFILE_FIELDS + ["customer_name", "gender", "city", "state"]


# Quarantine reasons in the order they are tested; a message gets the first that applies.
QUARANTINE_REASONS = ["null_value", "short", "long", "bad_rating", "bad_votes", "bad_date", "bad_flag"]


def classify_messages(envelopes: DataFrame, sep: str = "\t") -> DataFrame:
    """Envelopes with ``reason``: the first rule a message breaks, NULL for a well-formed one.

    The fields the rules test are parsed once, in a projection of their own, so the chain of
    rules reads columns instead of parsing a field again in every branch.
    """
    parts = F.split(utf8("value"), sep, -1)
    fields = envelopes.select(
        "*",
        F.size(parts).alias("_n"),
        whole_int(F.get(parts, 7)).alias("_rating"),
        whole_int(F.get(parts, 8)).alias("_helpful"),
        whole_int(F.get(parts, 9)).alias("_total"),
        ymd_date(F.get(parts, 14)).alias("_date"),
        F.get(parts, 11).alias("_flag"),
    )
    n, rating = F.col("_n"), F.col("_rating")
    helpful, total, flag = F.col("_helpful"), F.col("_total"), F.col("_flag")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(n < 15, F.lit("short"))
        .when(n > 15, F.lit("long"))
        .when(rating.isNull() | (rating < 1) | (rating > 5), F.lit("bad_rating"))
        .when(helpful.isNull() | total.isNull() | (helpful < 0) | (total < 0), F.lit("bad_votes"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(flag.isNull() | ~flag.isin("Y", "N"), F.lit("bad_flag"))
    )
    return fields.withColumn("reason", reason).drop("_n", "_rating", "_helpful", "_total", "_date", "_flag")


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", utf8("value").alias("value")
    )


def well_formed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def first_ingestion(bronze: DataFrame) -> DataFrame:
    """One row per non-null review id: the one with the smallest ingest time.

    ``min_by`` over a struct of the row is a partial aggregate: a review delivered many times
    is reduced inside each task before the shuffle.
    """
    cols = [c for c in schemas.BRONZE_COLUMNS if c != "review_id"]
    first = F.min_by(F.struct(*cols), F.col("review_timestamp")).alias("_r")
    return (bronze.where(F.col("review_id").isNotNull())
            .groupBy("review_id").agg(first)
            .select(*[F.col(f"_r.{c}").alias(c) if c != "review_id" else F.col(c)
                      for c in schemas.BRONZE_COLUMNS]))


def orphans(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Verified reviews with no customer record; a NULL customer id is always an orphan.

    The customers are joined as they are: Spark can then split the partition of a customer with many reviews.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return (verified(bronze).join(known, "customer_id", "left_anti")
            .select("review_id", "customer_id", "review_timestamp"))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids listed more than once, and whether their records disagree."""
    record = F.struct(*schemas.CUSTOMER_ATTRIBUTES)
    agg = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(record).alias("distinct_records"),
    )
    return agg.where(F.col("row_count") > 1).withColumn(
        "conflicting", F.col("distinct_records") > 1
    )


def customer_issues(customers: DataFrame) -> DataFrame:
    """Customer rows with missing or nonstandard fields, issues joined by ',' in a fixed order."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | F.col(c).rlike(r"^\s*$")

    checks = [
        ("gender", ~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False))),
        ("state", ~F.coalesce(F.col("state").isin(*US_STATES), F.lit(False))),
        ("date_of_birth", ymd_date("date_of_birth").isNull()),
        ("name", blank("customer_name")),
        ("city", blank("city")),
    ]
    issues = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return customers.select("customer_id", issues.alias("issues")).where(F.col("issues") != "")


def impossible_votes(bronze: DataFrame) -> DataFrame:
    h, t = F.col("helpful_votes"), F.col("total_votes")
    return bronze.where((h < 0) | (t < 0) | (h > t)).select(
        "review_id", "helpful_votes", "total_votes", "review_timestamp"
    )


def running_max_before(
    df: DataFrame, partition: list[str], order: str, value: str, block: int = 100_000,
) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` among rows of the same partition with a
    smaller ``order`` (NULL for the first). ``order`` must be unique within the partition.

    Two levels: a window over the per-block maxima (one row per block), then a window within
    each block, so no task holds more than one block of a partition.
    """
    blk = F.floor(F.col(order) / F.lit(block)).alias("_blk")
    keyed = df.withColumn("_blk", blk)
    block_max = keyed.groupBy(*partition, "_blk").agg(F.max(value).alias("_bmax"))
    prefix = block_max.select(
        *partition, "_blk",
        F.max("_bmax").over(
            Window.partitionBy(*partition).orderBy("_blk")
            .rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before_block"),
    )
    inner = F.max(value).over(
        Window.partitionBy(*partition, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = keyed.withColumn("_within", inner)
    joined = within.join(prefix, [*partition, "_blk"], "left")
    return joined.withColumn(
        "prior_max", F.greatest(F.col("_within"), F.col("_before_block"))
    ).drop("_blk", "_within", "_before_block")


def late_messages(envelopes: DataFrame, tolerance_seconds: int = 10) -> DataFrame:
    """Messages whose create time is behind an earlier offset of the same partition by more
    than the tolerance, with the lag in seconds."""
    with_prior = running_max_before(
        envelopes.select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition"], "offset", "timestamp",
    )
    lag = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (with_prior
            .where(F.col("timestamp") < F.col("prior_max") - F.expr(f"INTERVAL {tolerance_seconds} SECONDS"))
            .select("topic", "partition", "offset", "timestamp", lag.alias("lag_seconds")))


def redelivered(envelopes: DataFrame, sep: str = "\t") -> DataFrame:
    """Review ids carried by more than one message, with the first and last offsets in
    (partition, offset) order."""
    rid = F.trim(F.get(F.split(utf8("value"), sep, -1), 2))
    rows = envelopes.where(F.col("value").isNotNull()).select(
        rid.alias("review_id"), "partition", "offset"
    ).where(F.col("review_id").isNotNull() & (F.col("review_id") != ""))
    pos = F.struct("partition", "offset")
    agg = rows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(pos).alias("_first"), F.max(pos).alias("_last"),
    )
    return agg.where(F.col("copies") > 1).select(
        "review_id", "copies", F.col("_first.offset").alias("first_offset"),
        F.col("_last.offset").alias("last_offset"),
    )


def layer_counts(envelopes: DataFrame, bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of counts from messages to silver.

    One pass over bronze: reviews are counted per customer, then joined to the number of customer
    rows with the id, which gives the verified rows, the silver rows they become and the verified
    rows that find no customer.
    """
    matches = (customers.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_m")))
    reviews = bronze.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("verified_purchase") == F.lit("Y")).alias("_v"))
    joined = reviews.join(matches, "customer_id", "left")

    def total(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("bigint")

    per_layer = joined.agg(
        total(F.col("_n")).alias("bronze_rows"), total(F.col("_v")).alias("verified_rows"),
        total(F.col("_v") * F.col("_m")).alias("silver_rows"),
        total(F.when(F.col("_m").isNull(), F.col("_v"))).alias("dropped_unknown"),
    )
    messages = envelopes.select(F.count(F.lit(1))).scalar()
    return per_layer.select(messages.alias("messages"), "bronze_rows", "verified_rows",
                            "silver_rows", "dropped_unknown")


def partition_progress(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, newest create time, and missing offsets."""
    agg = envelopes.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_timestamp"),
    )
    return agg.withColumn(
        "gap_count", F.col("max_offset") - F.col("min_offset") + 1 - F.col("message_count")
    )


def title_variants(bronze: DataFrame) -> DataFrame:
    """Per product: distinct titles as written, distinct titles after folding case and
    spaces, and the canonical title (the most frequent as written, ties to the smallest)."""
    from reviewlake.functions.text import normalize_space_lower
    from reviewlake.operators.ordering import top_k_per_group

    per = (bronze.where(F.col("product_id").isNotNull() & F.col("product_title").isNotNull())
           .groupBy("product_id", "product_title").agg(F.count(F.lit(1)).alias("_n")))
    counts = per.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("title_variants"),
        F.count_distinct(normalize_space_lower("product_title")).alias("normalized_variants"),
    )
    canonical = top_k_per_group(per, ["product_id"], [F.desc("_n"), F.asc("product_title")], 1).select(
        "product_id", F.col("product_title").alias("canonical_title"))
    return counts.join(canonical, "product_id")


def reloaded_batches(bronze: DataFrame) -> DataFrame:
    """Per ingest batch (one ``review_timestamp``): rows, and rows that repeat a review id first
    ingested by an earlier batch, the mark of a batch loaded again after a restart.

    The first ingestion per review id is a partial aggregate; joining it back is a join on a
    key with one row per review id.
    """
    first = (bronze.where(F.col("review_id").isNotNull())
             .groupBy("review_id").agg(F.min("review_timestamp").alias("_first")))
    tagged = bronze.select("review_id", "review_timestamp").join(first, "review_id", "left")
    again = F.col("review_timestamp") > F.col("_first")
    agg = tagged.groupBy("review_timestamp").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(again, F.lit(1))).alias("repeated_rows"),
    )
    return agg.withColumn("repeated_share", F.col("repeated_rows") / F.col("row_count"))


def burst_days(bronze: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Purchase dates on which one reviewer posted at least ``min_reviews`` reviews, with the
    reviewer's total and the day's share of it: review bursts from one account.

    Reviews are counted per (reviewer, date) with a partial aggregate first; the per-reviewer
    total is a window over those daily counts, at most one row per calendar day of a reviewer.
    """
    daily = (bronze.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
             .groupBy("customer_id", "purchase_date").agg(F.count(F.lit(1)).alias("review_count")))
    total = F.sum("review_count").over(Window.partitionBy("customer_id"))
    return (daily.withColumn("customer_reviews", total.cast("bigint"))
            .where(F.col("review_count") >= min_reviews)
            .withColumn("share_of_customer", F.col("review_count") / F.col("customer_reviews")))


def golden_records(customers: DataFrame) -> DataFrame:
    """One resolved record per customer id: the row with the most filled fields, ties to the
    greatest (customer_name, gender, date_of_birth, city, state) as byte strings, NULL lowest;
    ``listed`` counts the rows the id had. ``max`` over an ordered struct is a partial aggregate.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in schemas.CUSTOMER_ATTRIBUTES)
    best = F.max(F.struct(filled.alias("_filled"), *schemas.CUSTOMER_ATTRIBUTES)).alias("_best")
    agg = customers.groupBy("customer_id").agg(best, F.count(F.lit(1)).alias("listed"))
    return agg.select("customer_id", *[F.col(f"_best.{c}").alias(c) for c in schemas.CUSTOMER_ATTRIBUTES],
                      "listed")
