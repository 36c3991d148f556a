"""The streaming jobs of the pipeline and of the live reports.

Every job takes its input as a streaming DataFrame or a path, and its output and checkpoint
paths as arguments; one checkpoint belongs to one query. Stateful jobs declare a watermark,
so state is bounded: groups are emitted and dropped once the watermark passes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake import schemas
from reviewlake.functions.parsing import utf8
from reviewlake.operators import layers, quality
from reviewlake.streaming.runner import run_available
from reviewlake.streaming.upsert import ChangeLogSink


def bronze_from_topic(
    envelopes: DataFrame, bronze_path: str, checkpoint: str, now: Column | None = None,
) -> StreamingQuery:
    """Parse each message by position, stamp it with the batch time (or ``now``), append Parquet."""
    return run_available(layers.to_bronze(envelopes, now), checkpoint, path=bronze_path)


def read_layer_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tail a layer folder written by an upstream stream, under its declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def silver_from_bronze(
    bronze: DataFrame, customers: DataFrame, silver_path: str, checkpoint: str, how: str = "inner",
) -> StreamingQuery:
    """Join streamed bronze with the static customer table (listed once per query start) and
    append silver. A stream-static join keeps no state; reviews whose customer arrives later
    are not revisited, so restart the query after replacing the customer table. Adaptive execution
    splits the partition of a customer who sends a large share of the reviews.
    """
    silver = layers.to_silver(bronze, customers, how=how, verified_only=(how == "inner"))
    return run_available(silver, checkpoint, path=silver_path)


# Silver as SQL over two named views; over a streaming bronze view the result is a stream.
SILVER_VIEW_SQL = """
SELECT r.marketplace, r.customer_id, r.review_id, r.product_id, r.product_parent, r.product_title,
       r.product_category, r.star_rating, r.helpful_votes, r.total_votes, r.vine, r.verified_purchase,
       r.review_headline, r.review_body, r.purchase_date, r.review_timestamp,
       c.customer_name, c.gender, c.date_of_birth, c.city, c.state
FROM bronze_reviews_stream r INNER JOIN customers c ON r.customer_id = c.customer_id
WHERE r.verified_purchase = 'Y'
"""


def silver_sql(spark: SparkSession, bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver written as SQL over temporary views of the bronze stream and the customers."""
    bronze.createOrReplaceTempView("bronze_reviews_stream")
    customers.createOrReplaceTempView("customers")
    return spark.sql(SILVER_VIEW_SQL)


def gold_from_silver(
    silver: DataFrame, gold_path: str, checkpoint: str, fmt: str, delay: str = "10 seconds",
) -> StreamingQuery:
    """Aggregate silver under a watermark and append each group once it is final.

    The grouping keys include the watermarked ingest time, so append mode emits a group once
    ``review_timestamp <= max(review_timestamp) - delay`` and then drops its state.
    """
    if not fmt:
        raise ValueError("the gold table format is required (for example 'parquet' or 'delta')")
    gold = layers.gold_aggregate(silver.withWatermark("review_timestamp", delay))
    return run_available(gold, checkpoint, path=gold_path, fmt=fmt)


def helpful_votes_by_gender(
    silver: DataFrame, out_path: str, checkpoint: str, delay: str = "10 seconds",
) -> StreamingQuery:
    agg = layers.helpful_votes_by_gender(silver.withWatermark("review_timestamp", delay))
    return run_available(agg, checkpoint, path=out_path)


def message_counts_per_minute(
    envelopes: DataFrame, out_path: str, checkpoint: str, delay: str = "10 minutes",
) -> StreamingQuery:
    """Messages and keyed messages per one-minute window of producer time."""
    agg = (envelopes.withWatermark("timestamp", delay)
           .groupBy(F.window("timestamp", "1 minute").alias("w"))
           .agg(F.count(F.lit(1)).alias("message_count"), F.count("key").alias("keyed_count")))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "message_count", "keyed_count")
    return run_available(out, checkpoint, path=out_path)


def category_counts_sliding(
    bronze: DataFrame, out_path: str, checkpoint: str, length: str = "10 minutes",
    slide: str = "5 minutes", delay: str = "10 seconds",
) -> StreamingQuery:
    """Reviews per category over sliding windows of ingest time; each row counts in
    length / slide windows."""
    agg = (bronze.withWatermark("review_timestamp", delay)
           .groupBy(F.window("review_timestamp", length, slide).alias("w"), "product_category")
           .agg(F.count(F.lit(1)).alias("review_count")))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "product_category", "review_count")
    return run_available(out, checkpoint, path=out_path)


def live_ratings_by_state(
    envelopes: DataFrame, customers: DataFrame, out_path: str, checkpoint: str, length: str = "1 hour",
    delay: str = "10 seconds",
) -> StreamingQuery:
    """Verified reviews and their average rating per state and window of producer time, appended once the
    watermark passes the window's end.

    Reviews of unknown customers, or of customers without a state, count in a group of their own (null code); a
    customer listed twice counts twice. The customer table is static and joined without state; only the open
    windows' sums are kept.
    """
    reviews = layers.verified(layers.parse_messages(envelopes, keep=["timestamp"]))
    placed = reviews.withWatermark("timestamp", delay).select("timestamp", "customer_id", "star_rating").join(
        customers.select("customer_id", "state"), "customer_id", "left")
    code = F.concat(F.lit("US-"), F.col("state"))
    agg = placed.groupBy(F.window("timestamp", length).alias("w"), code.alias("state_code")).agg(
        F.count(F.lit(1)).alias("review_count"), F.count("star_rating").alias("rating_count"),
        F.avg("star_rating").alias("average_rating"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "state_code",
                     "review_count", "rating_count", "average_rating")
    return run_available(out, checkpoint, path=out_path)


def landing_delays(
    envelopes: DataFrame, landed: DataFrame, out_path: str, checkpoint: str, within: str = "1 hour",
    delay: str = "10 seconds",
) -> StreamingQuery:
    """How long each message took to reach a layer, and which did not within the given time.

    ``landed`` is a stream of the messages' positions (topic, partition, offset) with their ``landed_at``. Both
    sides are kept only as long as a partner may still come: a message is reported without one when the watermarks
    of both streams are past its time to land.
    """
    sent = envelopes.withWatermark("timestamp", delay).select("topic", "partition", "offset", "timestamp")
    came = landed.withWatermark("landed_at", delay).select(
        F.col("topic").alias("to_topic"), F.col("partition").alias("to_partition"), F.col("offset").alias("to_offset"),
        "landed_at")
    same = F.expr(f"""topic = to_topic AND partition = to_partition AND offset = to_offset
                      AND landed_at >= timestamp AND landed_at <= timestamp + INTERVAL {within}""")
    took = (F.unix_micros("landed_at") - F.unix_micros("timestamp")) / 1e6
    out = sent.join(came, same, "left_outer").select(
        "topic", "partition", "offset", "timestamp", "landed_at", took.alias("delay_seconds"))
    return run_available(out, checkpoint, path=out_path)


# Merge sessions inside each partition before the shuffle: a pre-aggregation, so a key that
# sends a large share of the messages reaches its task as a few partial sessions, not as rows.
LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def reviewer_sessions(
    envelopes: DataFrame, out_path: str, checkpoint: str, gap: str = "30 minutes",
    delay: str = "1 hour",
) -> StreamingQuery:
    """Activity sessions per message key: messages less than ``gap`` apart in producer time share a
    session, which ends ``gap`` after its last message. State holds one open session per key,
    not the key's messages. Sessions are merged within each partition before the shuffle (the
    setting is captured when the query starts and restored afterwards)."""
    keyed = envelopes.where(F.col("key").isNotNull()).select(
        utf8("key").alias("customer_id"), "timestamp"
    )
    agg = (keyed.withWatermark("timestamp", delay)
           .groupBy("customer_id", F.session_window("timestamp", f"{gap} -1 microseconds").alias("s"))
           .agg(F.count(F.lit(1)).alias("message_count")))
    out = agg.select("customer_id", F.col("s.start").alias("session_start"),
                     (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "message_count")
    spark = envelopes.sparkSession
    previous = spark.conf.get(LOCAL_SESSION_MERGE, None)
    spark.conf.set(LOCAL_SESSION_MERGE, "true")
    try:
        return run_available(out, checkpoint, path=out_path)
    finally:
        if previous is None:
            spark.conf.unset(LOCAL_SESSION_MERGE)
        else:
            spark.conf.set(LOCAL_SESSION_MERGE, previous)


def dedup_reviews(
    envelopes: DataFrame, out_path: str, checkpoint: str, delay: str = "2 hours", sep: str = "\t",
) -> StreamingQuery:
    """Parsed reviews with redelivered copies of a review id dropped. A review id's state lives
    until the watermark passes its first copy by ``delay``."""
    parts = F.split(utf8("value"), sep, -1)
    rows = envelopes.where(F.col("value").isNotNull()).select(
        F.get(parts, 2).alias("review_id"), F.get(parts, 1).alias("customer_id"),
        F.get(parts, 3).alias("product_id"), "partition", "offset", "timestamp",
    ).where(F.col("review_id").isNotNull() & (F.col("review_id") != ""))
    unique = rows.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["review_id"])
    out = unique.select("review_id", "customer_id", "product_id", "partition", "offset")
    return run_available(out, checkpoint, path=out_path)


def running_product_ratings(bronze: DataFrame, serving_root: str, checkpoint: str) -> StreamingQuery:
    """Running review count and average rating per product, emitted in update mode each batch
    and upserted into the serving table by product id."""
    rows = layers.verified(bronze).where(F.col("product_id").isNotNull())
    agg = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.count("star_rating").alias("rating_count"),
        F.sum(F.col("star_rating").cast("bigint")).alias("rating_sum"),
    )
    out = agg.select(
        "product_id", "review_count", "rating_count",
        F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count"))
        .cast("double").alias("average_rating"),
    )
    return run_available(out, checkpoint, output_mode="update",
                         foreach_batch=ChangeLogSink(serving_root))


def partition_progress(envelopes: DataFrame, serving_root: str, checkpoint: str) -> StreamingQuery:
    """Per topic partition consumer progress, upserted into a serving table each batch."""
    return run_available(quality.partition_progress(envelopes), checkpoint, output_mode="update",
                         foreach_batch=ChangeLogSink(serving_root))


RUNNING_RATING_COLUMNS = ["product_id", "review_count", "rating_count", "average_rating"]
PARTITION_PROGRESS_COLUMNS = [
    "topic", "partition", "message_count", "min_offset", "max_offset", "max_timestamp", "gap_count",
]
SILVER_SCHEMA = schemas.SILVER_REVIEW
BRONZE_SCHEMA = schemas.BRONZE_REVIEW
