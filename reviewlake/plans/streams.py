"""Streaming jobs run over the feed's tables, each to the end of its available input.

The topic is read from the folder of envelope files that stands in for the broker (the same
frame ``sources.topic.read_topic_stream`` yields from a broker, where ``maxOffsetsPerTrigger``
bounds each micro-batch at 1,000 records). Every layer gets its own output folder and its own
checkpoint under a fresh run folder; results are the sink's contents read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.plans.sqltext import whole_int
from reviewlake.sources import tables, topic
from reviewlake.streaming import alerts, jobs
from reviewlake.streaming.upsert import serving_view
from reviewlake.workspace import run_folder


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_stream(spark, tables_dir, tables.REVIEW_MESSAGES)


def _bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_stream(spark, tables_dir, tables.BRONZE_REVIEWS)


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.CUSTOMER_FILE)


def bronze_reviews_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to bronze: parse by position, stamp with the ingest batch time, append Parquet."""
    root = run_folder(spark, "bronze_from_topic")
    jobs.bronze_from_topic(_topic_stream(spark, tables_dir), f"{root}/bronze", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/bronze").select(*schemas.BRONZE_COLUMNS)


def run_silver(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Stream the bronze table into silver under ``root``; returns the silver folder."""
    path = f"{root}/silver"
    jobs.silver_from_bronze(_bronze_stream(spark, tables_dir), _customers(spark, tables_dir),
                            path, f"{root}/_checkpoints/silver")
    return path


def silver_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to silver as a stream: verified purchases of known customers, enriched."""
    root = run_folder(spark, "silver_reviews")
    return spark.read.parquet(run_silver(spark, tables_dir, root)).select(*schemas.SILVER_COLUMNS)


def run_gold(spark: SparkSession, silver_path: str, root: str, fmt: str = "parquet",
             max_files_per_trigger: int | None = None):
    """Stream a silver folder into the gold fact under ``root``; returns (gold folder, query)."""
    path = f"{root}/gold"
    silver = jobs.read_layer_stream(spark, silver_path, schemas.SILVER_REVIEW, max_files_per_trigger)
    query = jobs.gold_from_silver(silver, path, f"{root}/_checkpoints/gold", fmt)
    return path, query


def gold_fact_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to silver to gold, both as streams; gold holds the groups the watermark finalized."""
    root = run_folder(spark, "gold_fact_review")
    gold_path, _ = run_gold(spark, run_silver(spark, tables_dir, root), root)
    return spark.read.schema(schemas.GOLD_FACT).parquet(gold_path)


def gold_helpful_votes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total helpful votes per gender and ingest time, emitted once the watermark passes, as a stream."""
    root = run_folder(spark, "gold_votes_by_gender")
    silver_path = run_silver(spark, tables_dir, root)
    silver = jobs.read_layer_stream(spark, silver_path, schemas.SILVER_REVIEW)
    jobs.helpful_votes_by_gender(silver, f"{root}/gold", f"{root}/_checkpoints/gold")
    return spark.read.parquet(f"{root}/gold").select("gender", "review_timestamp", "total_helpful_votes")


def topic_to_gold_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to bronze to silver to gold, three streams chained by folders, with the producer
    time as the event time."""
    root = run_folder(spark, "topic_to_gold")
    jobs.bronze_from_topic(_topic_stream(spark, tables_dir), f"{root}/bronze",
                           f"{root}/_checkpoints/bronze", now=F.col("timestamp"))
    bronze = jobs.read_layer_stream(spark, f"{root}/bronze", schemas.BRONZE_REVIEW)
    jobs.silver_from_bronze(bronze, _customers(spark, tables_dir), f"{root}/silver",
                            f"{root}/_checkpoints/silver")
    gold_path, _ = run_gold(spark, f"{root}/silver", root)
    return spark.read.schema(schemas.GOLD_FACT).parquet(gold_path)


def message_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per minute of producer time, emitted once a 10-minute watermark closes the minute."""
    root = run_folder(spark, "message_counts_per_minute")
    jobs.message_counts_per_minute(_topic_stream(spark, tables_dir), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "window_start", "window_end", "message_count", "keyed_count")


def category_counts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per category over 10-minute windows of ingest time sliding every 5 minutes, as a stream."""
    root = run_folder(spark, "category_counts_sliding")
    jobs.category_counts_sliding(_bronze_stream(spark, tables_dir), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "window_start", "window_end", "product_category", "review_count")


def reviewer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per message key, split by gaps of 30 minutes, as a stream."""
    root = run_folder(spark, "reviewer_sessions")
    jobs.reviewer_sessions(_topic_stream(spark, tables_dir), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "customer_id", "session_start", "session_end", "message_count")


def stream_dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed topic reviews with redelivered copies of a review id dropped, as a stream."""
    root = run_folder(spark, "stream_dedup_reviews")
    jobs.dedup_reviews(_topic_stream(spark, tables_dir), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "review_id", "customer_id", "product_id", "partition", "offset")


def product_running_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running review count and average rating per product, upserted each micro-batch."""
    root = run_folder(spark, "product_running_ratings")
    jobs.running_product_ratings(_bronze_stream(spark, tables_dir), f"{root}/serving", f"{root}/_checkpoint")
    return serving_view(spark, f"{root}/serving", ["product_id"], jobs.RUNNING_RATING_COLUMNS)


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages read, offset range, newest create time and missing offsets."""
    root = run_folder(spark, "partition_progress")
    jobs.partition_progress(_topic_stream(spark, tables_dir), f"{root}/serving", f"{root}/_checkpoint")
    return serving_view(spark, f"{root}/serving", ["topic", "partition"], jobs.PARTITION_PROGRESS_COLUMNS)


def live_ratings_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ratings by state from the topic, unknown customers included, as a stream."""
    root = run_folder(spark, "live_ratings_by_state")
    jobs.live_ratings_by_state(_topic_stream(spark, tables_dir), _customers(spark, tables_dir), f"{root}/out",
                               f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def low_rating_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for each product that got three low ratings in a row, as a stream."""
    root = run_folder(spark, "low_rating_alerts")
    alerts.low_rating_alerts(_topic_stream(spark, tables_dir), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def _parsed_topic_sql(event_time: str | None) -> str:
    from reviewlake.plans import sqltext as q

    f = "string_split(decode(value), chr(9))"
    cols = []
    for i, (name, dtype) in enumerate(schemas.REVIEW_FIELDS):
        raw = f"{f}[{i + 1}]"
        if dtype.simpleString() == "int":
            cols.append(f"{q.whole_int(raw)} AS {name}")
        elif dtype.simpleString() == "date":
            cols.append(f"{q.ymd_date(raw)} AS {name}")
        else:
            cols.append(f"{raw} AS {name}")
    stamp = f", {event_time} AS review_timestamp" if event_time else ""
    return f"SELECT {', '.join(cols)}{stamp} FROM review_messages"


# The 15 parsed fields of every message, in table order.
PARSED_TOPIC_SQL = _parsed_topic_sql(None)

_TOPIC_SILVER = f"""
SELECT b.*, c.customer_name, c.gender, c.date_of_birth, c.city, c.state
FROM ({_parsed_topic_sql('"timestamp"')}) b JOIN customer_file c ON b.customer_id = c.customer_id
WHERE b.verified_purchase = 'Y'
"""

TOPIC_GOLD_SQL = f"""
SELECT city, state, review_timestamp, date_of_birth, gender, helpful_votes, purchase_date,
       CASE WHEN count(star_rating) > 0 THEN sum(star_rating) / count(star_rating) END::DOUBLE
         AS average_star_rating,
       count(*)::BIGINT AS review_count, sum(star_rating)::BIGINT AS rating_sum,
       count(star_rating)::BIGINT AS rating_count
FROM ({_TOPIC_SILVER}) s
WHERE review_timestamp <= (SELECT max(review_timestamp) FROM ({_TOPIC_SILVER})) - INTERVAL 10 SECOND
GROUP BY city, state, review_timestamp, date_of_birth, gender, helpful_votes, purchase_date
"""


def _finalized_sql() -> str:
    from reviewlake.plans import sqltext as q

    return q.FINALIZED_SILVER_SQL


HELPFUL_VOTES_BY_GENDER_SQL = f"""
SELECT gender, review_timestamp, sum(helpful_votes)::BIGINT AS total_helpful_votes
FROM ({_finalized_sql()}) GROUP BY gender, review_timestamp
"""

MESSAGE_COUNTS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS message_count, count(key)::BIGINT AS keyed_count
FROM review_messages GROUP BY 1, 2
HAVING time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE
       <= (SELECT max("timestamp") FROM review_messages) - INTERVAL 10 MINUTE
"""

CATEGORY_COUNTS_SLIDING_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, review_timestamp) - INTERVAL 5 MINUTE * k AS window_start,
         product_category
  FROM bronze_reviews, (VALUES (0), (1)) AS shifts(k))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, product_category,
       count(*)::BIGINT AS review_count
FROM w GROUP BY window_start, product_category
HAVING window_start + INTERVAL 10 MINUTE
       <= (SELECT max(review_timestamp) FROM bronze_reviews) - INTERVAL 10 SECOND
"""

REVIEWER_SESSIONS_SQL = """
WITH m AS (SELECT decode(key) AS customer_id, "timestamp" AS ts FROM review_messages WHERE key IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) IS NULL
                          OR ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) >= INTERVAL 30 MINUTE
                          THEN 1 ELSE 0 END AS starts FROM m),
     s AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY ts
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT customer_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS message_count
FROM s GROUP BY customer_id, session
HAVING max(ts) + INTERVAL 30 MINUTE <= (SELECT max("timestamp") FROM review_messages) - INTERVAL 1 HOUR
"""

RUNNING_PRODUCT_RATINGS_SQL = """
SELECT product_id, count(*)::BIGINT AS review_count, count(star_rating)::BIGINT AS rating_count,
       avg(star_rating)::DOUBLE AS average_rating
FROM bronze_reviews WHERE verified_purchase = 'Y' AND product_id IS NOT NULL GROUP BY product_id
"""

LIVE_RATINGS_BY_STATE_SQL = f"""
WITH r AS (SELECT * FROM ({_parsed_topic_sql('"timestamp"')}) WHERE verified_purchase = 'Y')
SELECT time_bucket(INTERVAL 1 HOUR, review_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, review_timestamp) + INTERVAL 1 HOUR AS window_end, 'US-' || state AS state_code,
       count(*)::BIGINT AS review_count, count(star_rating)::BIGINT AS rating_count, avg(star_rating)::DOUBLE AS average_rating
FROM r LEFT JOIN customer_file c ON r.customer_id = c.customer_id GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL 1 HOUR, review_timestamp) + INTERVAL 1 HOUR
       <= (SELECT max(review_timestamp) FROM r) - INTERVAL 10 SECOND
"""

PARTITION_PROGRESS_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS message_count, min("offset") AS min_offset,
       max("offset") AS max_offset, max("timestamp") AS max_timestamp,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS gap_count
FROM review_messages GROUP BY topic, "partition"
"""

DEDUPED_REVIEW_IDS_SQL = """
SELECT DISTINCT string_split(decode(value), chr(9))[3] AS review_id FROM review_messages
WHERE value IS NOT NULL AND coalesce(string_split(decode(value), chr(9))[3], '') <> ''
"""


# Runs by islands: a message that is not low starts a new one. Gaps without low ratings count none.
LOW_RATING_ALERTS_SQL = f"""
WITH p AS (SELECT string_split(decode(value), chr(9)) AS f, topic, "partition" AS part, "offset" AS pos, "timestamp" AS ts
           FROM review_messages WHERE value IS NOT NULL),
     m AS (SELECT f[3] AS review_id, f[4] AS product_id, {whole_int('f[8]')} AS rating, topic, part, pos, ts FROM p
           WHERE ts <= (SELECT max("timestamp") FROM review_messages) - INTERVAL 10 SECOND),
     k AS (SELECT *, sum((rating NOT IN (1, 2))::INT) OVER (PARTITION BY product_id ORDER BY ts, topic, part, pos) AS run
           FROM m WHERE coalesce(review_id, '') <> '' AND coalesce(product_id, '') <> '' AND rating IS NOT NULL),
     l AS (SELECT *, min(ts) OVER (PARTITION BY product_id, run) AS started_at,
                  row_number() OVER (PARTITION BY product_id, run, review_id ORDER BY ts, topic, part, pos) AS copy
           FROM k WHERE rating IN (1, 2)),
     n AS (SELECT *, row_number() OVER w AS place, list(review_id) OVER w AS ids FROM l WHERE copy = 1
           WINDOW w AS (PARTITION BY product_id, run ORDER BY ts, topic, part, pos
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic, part AS "partition", pos AS "offset", product_id, started_at, ts AS alerted_at, ids AS review_ids
FROM n WHERE place = 3
"""


def gold_in_bounded_batches(
    spark: SparkSession, silver_folder: str, root: str, max_files_per_trigger: int = 1,
):
    """Run the gold stream over a silver folder, admitting at most ``max_files_per_trigger``
    files per micro-batch, so the watermark advances between batches and emits groups as it
    goes. Returns (gold folder, finished query)."""
    return run_gold(spark, silver_folder, root, max_files_per_trigger=max_files_per_trigger)


def late_row_report(spark: SparkSession, silver_folder: str, root: str,
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Run gold in bounded micro-batches over ``silver_folder`` and account for every silver row.

    A row is emitted (inside a finalized group), held (its group is newer than the final
    watermark, so still in state), or dropped as late (it arrived after the watermark had
    passed its time). Held rows are exactly those newer than the final watermark, since the
    watermark never moves back; the dropped count is what remains.
    """
    gold_path, query = gold_in_bounded_batches(spark, silver_folder, root, max_files_per_trigger)
    progress = query.lastProgress or {}
    batches = int(progress.get("batchId", -1)) + 1
    watermark = (progress.get("eventTime") or {}).get("watermark")
    silver = spark.read.schema(schemas.SILVER_REVIEW).parquet(silver_folder)
    gold = spark.read.schema(schemas.GOLD_FACT).parquet(gold_path)
    wm = F.lit(watermark).cast("timestamp")
    silver_rows = silver.select(F.count(F.lit(1))).scalar()
    held = silver.where(F.col("review_timestamp") > wm).select(F.count(F.lit(1))).scalar()
    emitted = gold.select(F.coalesce(F.sum("review_count"), F.lit(0))).scalar()
    groups = gold.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        silver_rows.alias("silver_rows"), F.lit(batches).alias("micro_batches"),
        wm.alias("final_watermark"), groups.alias("emitted_groups"),
        emitted.cast("bigint").alias("emitted_reviews"), held.alias("held_reviews"),
        (silver_rows - emitted - held).cast("bigint").alias("dropped_late"),
    )


def restart_silver(spark: SparkSession, bronze_folder: str, customers: DataFrame,
                   silver_path: str, checkpoint: str) -> DataFrame:
    """(Re)start the silver stream over a bronze folder with the customer table as it is now.

    The static side is listed when the query starts, so after the customer table is replaced
    a restart on the same checkpoint joins the bronze rows that arrive from then on with the
    new customers, while rows already in silver stay as they were.
    """
    bronze = jobs.read_layer_stream(spark, bronze_folder, schemas.BRONZE_REVIEW)
    jobs.silver_from_bronze(bronze, customers, silver_path, checkpoint)
    return spark.read.parquet(silver_path).select(*schemas.SILVER_COLUMNS)
