"""Batch jobs that build and maintain the layers, the star schema and the BI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.operators import layers, marts
from reviewlake.plans import sqltext as q
from reviewlake.sources import catalog, files, tables, topic
from reviewlake.workspace import ensure_checkpoint_dir, run_folder


def _bronze(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.BRONZE_REVIEWS)


def _customers(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.CUSTOMER_FILE)


def silver_rows(spark: SparkSession, d: str) -> DataFrame:
    """Silver in batch: verified bronze reviews of known customers, with their attributes."""
    return layers.to_silver(_bronze(spark, d), _customers(spark, d))


def finalized_gold(spark: SparkSession, d: str) -> DataFrame:
    """The gold fact over the silver rows a 10-second watermark has finalized."""
    return layers.gold_aggregate(layers.finalized(silver_rows(spark, d)))


def finalized_facts(spark: SparkSession, d: str, keys: list[str]) -> DataFrame:
    """Finalized reviews with additive measures per ``keys`` and ingest time, the input of the BI reports when the
    gold table is not at hand. They are written once, then read for the latest ingest time and for the report."""
    ensure_checkpoint_dir(spark)
    return layers.finalized(layers.customer_facts(_bronze(spark, d), _customers(spark, d), keys).checkpoint())


def stored_silver(spark: SparkSession, d: str, columns: list[str]) -> DataFrame:
    """Some columns of silver, joined and written once for a job that reads them several times."""
    ensure_checkpoint_dir(spark)
    return silver_rows(spark, d).select(*columns).checkpoint()


#: What the star schema's fact and dimensions are made of.
STAR_COLUMNS = [*marts.FACT_KEYS, "review_id", "star_rating", "helpful_votes", "product_title", "product_parent",
                "product_category", *schemas.CUSTOMER_ATTRIBUTES]


def bronze_reviews_from_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export into static bronze, stamped with one run time; a rerun replaces it."""
    out = run_folder(spark, "bronze_reviews_from_file") + "/bronze/reviews_static"
    bronze = layers.export_to_bronze(tables.load(spark, tables_dir, tables.REVIEW_FILE))
    files.write_table(bronze, out, mode="overwrite")
    return files.read_table(spark, out).select(*schemas.BRONZE_COLUMNS)


BRONZE_FROM_EXPORT_SQL = f"""
SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title,
       product_category, {q.whole_int('star_rating')} AS star_rating,
       {q.whole_int('helpful_votes')} AS helpful_votes, {q.whole_int('total_votes')} AS total_votes,
       vine, verified_purchase, review_headline, review_body,
       {q.ymd_date('purchase_date')} AS purchase_date
FROM review_file
"""


def bronze_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the customer export as strings into bronze customers, replacing earlier output.

    The layer is bucketed by customer id (one bucket per shuffle partition of the session), so
    the silver join reads it without shuffling it.
    """
    out = run_folder(spark, "bronze_customers") + "/bronze/customers"
    people = schemas.apply_schema(_customers(spark, tables_dir), schemas.CUSTOMER)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = catalog.write_bucketed(people, "bronze.customers_by_id", out, "customer_id", buckets)
    return table.select(*schemas.CUSTOMER_COLUMNS)


CUSTOMER_ROWS_SQL = (
    "SELECT customer_id, customer_name, gender, date_of_birth, city, state FROM customer_file"
)


def silver_reviews_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze review with its customer attributes, NULL where the customer is unknown."""
    return layers.to_silver(_bronze(spark, tables_dir), _customers(spark, tables_dir),
                            how="left", verified_only=False)


SILVER_LEFT_SQL = """
SELECT b.*, c.customer_name, c.gender, c.date_of_birth, c.city, c.state
FROM bronze_reviews b LEFT JOIN customer_file c ON b.customer_id = c.customer_id
"""

SILVER_ROWS_SQL = q.SILVER_ROWS_SQL


def dim_customer(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the customer dimension, or update the one at ``root``: merge silver's latest records by
    customer id."""
    from reviewlake.plans.maintain import maintain_dimension

    root = root or run_folder(spark, "dim_customer")
    updates = marts.customer_dimension(_bronze(spark, tables_dir), _customers(spark, tables_dir))
    merged = maintain_dimension(spark, updates, root, key="customer_id", order=["review_timestamp", "review_id"])
    return merged.drop("review_timestamp", "review_id")


DIM_CUSTOMER_SQL = f"""
SELECT customer_id, customer_name, gender, date_of_birth, city, state, review_count
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY review_timestamp DESC NULLS LAST,
                 review_id DESC NULLS LAST, customer_name DESC NULLS LAST, gender DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY customer_id)::BIGINT AS review_count
      FROM ({q.SILVER_ROWS_SQL}))
WHERE rn = 1
"""


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension: parent, latest title and category of each product in silver."""
    return marts.dim_product(silver_rows(spark, tables_dir))


DIM_PRODUCT_SQL = f"""
SELECT product_id, product_parent, product_title, product_category, review_count
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY review_timestamp DESC NULLS LAST,
                 review_id DESC NULLS LAST, product_title DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY product_id)::BIGINT AS review_count
      FROM ({q.SILVER_ROWS_SQL}) WHERE product_id IS NOT NULL)
WHERE rn = 1
"""


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase-date dimension: each date in silver with its calendar parts."""
    return marts.dim_date(silver_rows(spark, tables_dir))


DIM_DATE_SQL = f"""
SELECT DISTINCT purchase_date, year(purchase_date)::INT AS year, quarter(purchase_date)::INT AS quarter,
       month(purchase_date)::INT AS month, day(purchase_date)::INT AS day_of_month,
       (dayofweek(purchase_date) + 1)::INT AS day_of_week
FROM ({q.SILVER_ROWS_SQL}) WHERE purchase_date IS NOT NULL
"""


def fact_review_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema: the fact and its three dimensions, written side by side as tables
    joinable on customer_id, product_id and purchase_date; returns the fact."""
    silver = stored_silver(spark, tables_dir, STAR_COLUMNS)
    root = run_folder(spark, "star_schema")
    for name, df in [
        ("dim_customer", marts.dim_customer(silver)), ("dim_product", marts.dim_product(silver)),
        ("dim_date", marts.dim_date(silver)), ("fact_review", marts.fact_review(silver)),
    ]:
        files.write_table(df, f"{root}/{name}", mode="overwrite")
    return files.read_table(spark, f"{root}/fact_review")


def star_joined_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review fact joined to its customer, product and date dimensions."""
    silver = stored_silver(spark, tables_dir, STAR_COLUMNS)
    return marts.star_join(marts.fact_review(silver), marts.dim_customer(silver),
                           marts.dim_product(silver), marts.dim_date(silver))


FACT_REVIEW_SQL = f"""
SELECT customer_id, product_id, purchase_date, review_timestamp, count(*)::BIGINT AS review_count,
       sum(star_rating)::BIGINT AS rating_sum, count(star_rating)::BIGINT AS rating_count,
       coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes_sum
FROM ({q.SILVER_ROWS_SQL}) GROUP BY customer_id, product_id, purchase_date, review_timestamp
"""


GOLD_FACT_SQL = f"""
SELECT city, state, review_timestamp, date_of_birth, gender, helpful_votes, purchase_date,
       CASE WHEN count(star_rating) > 0 THEN sum(star_rating) / count(star_rating) END::DOUBLE
         AS average_star_rating,
       count(*)::BIGINT AS review_count, sum(star_rating)::BIGINT AS rating_sum,
       count(star_rating)::BIGINT AS rating_count
FROM ({q.FINALIZED_SILVER_SQL})
GROUP BY city, state, review_timestamp, date_of_birth, gender, helpful_votes, purchase_date
"""


def report_reviews_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar-chart data: finalized reviews per purchase year."""
    return marts.reviews_by_year(finalized_facts(spark, tables_dir, ["purchase_date"]))


REVIEWS_BY_YEAR_SQL = f"""
SELECT year(purchase_date)::INT AS year, count(*)::BIGINT AS total_reviews
FROM ({q.FINALIZED_SILVER_SQL}) GROUP BY 1
"""


def report_reviews_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pie-chart data: finalized reviews per gender and their share."""
    return marts.reviews_by_gender(finalized_facts(spark, tables_dir, ["gender"]))


REVIEWS_BY_GENDER_SQL = f"""
SELECT gender, count(*)::BIGINT AS total_reviews,
       count(*) / (SELECT count(*) FROM ({q.FINALIZED_SILVER_SQL}))::DOUBLE AS share
FROM ({q.FINALIZED_SILVER_SQL}) GROUP BY gender
"""


def report_rating_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map data: average rating of finalized reviews per state, coded US- plus the state."""
    return marts.rating_by_state(finalized_facts(spark, tables_dir, ["state"]))


RATING_BY_STATE_SQL = f"""
SELECT 'US-' || state AS state_code, count(*)::BIGINT AS review_count,
       avg(star_rating)::DOUBLE AS average_star_rating
FROM ({q.FINALIZED_SILVER_SQL}) GROUP BY state
"""


def validate_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile gold with silver: finalized silver rows against gold's total review count."""
    fin = layers.finalized(stored_silver(spark, tables_dir, [*schemas.GOLD_KEYS, "star_rating"]))
    return marts.reconcile_gold(fin, layers.gold_aggregate(fin))


VALIDATE_GOLD_SQL = f"""
WITH fin AS ({q.FINALIZED_SILVER_SQL}),
     gold AS (SELECT count(*) AS n FROM fin
              GROUP BY city, state, review_timestamp, date_of_birth, gender, helpful_votes, purchase_date)
SELECT (SELECT count(*) FROM fin)::BIGINT AS silver_reviews,
       (SELECT coalesce(sum(n), 0) FROM gold)::BIGINT AS gold_reviews,
       (SELECT count(*) FROM gold)::BIGINT AS gold_groups,
       (SELECT count(*) FROM fin) = (SELECT coalesce(sum(n), 0) FROM gold) AS consistent
"""


def register_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the ``bronze`` and ``silver`` namespaces and external tables over the layer files:
    bronze reviews and customers where they already are, silver where this job writes it.
    Then list each table's columns."""
    root = run_folder(spark, "layers")
    files.write_table(silver_rows(spark, tables_dir), f"{root}/silver/reviews")
    names = catalog.register_layers(spark, root, locations={
        "bronze.reviews": tables.table_path(tables_dir, tables.BRONZE_REVIEWS),
        "bronze.customers": tables.table_path(tables_dir, tables.CUSTOMER_FILE),
    })
    return catalog.table_columns(spark, names)


def relocate_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the bronze layer to a new path, check and print both row counts, keep the source."""
    source, target = tables.table_path(tables_dir, tables.BRONZE_REVIEWS), run_folder(spark, "relocate_layer") + "/reviews"
    moved = files.relocate(spark, source, target)
    print(f"{source}: {moved.source_rows} rows; {target}: {moved.copy_rows} rows")
    return moved.copy


BRONZE_ROWS_SQL = "SELECT * FROM bronze_reviews"


def raw_topic_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare a table over the unsplit topic dump and cut each value into 15 text fields in SQL."""
    root = run_folder(spark, "raw_topic")
    catalog.create_namespace(spark, "raw", f"{root}/_catalog/raw.db")
    catalog.declare_external_table(spark, "raw.review_messages", schemas.TOPIC_ENVELOPE,
                                   tables.table_path(tables_dir, tables.REVIEW_MESSAGES))
    fields = ", ".join(
        f"split_part(CAST(value AS STRING), '\\t', {i + 1}) AS {c}"
        for i, c in enumerate(schemas.REVIEW_COLUMNS)
    )
    return spark.sql(f"SELECT {fields} FROM raw.review_messages")


RAW_TOPIC_FIELDS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN value IS NULL THEN NULL ELSE coalesce(string_split(decode(value), chr(9))[{i + 1}], '') END AS {c}"
    for i, c in enumerate(schemas.REVIEW_COLUMNS)
) + " FROM review_messages"


def topic_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic with its key and value as text."""
    return topic.inspect(tables.load(spark, tables_dir, tables.REVIEW_MESSAGES))


TOPIC_INSPECT_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM review_messages
"""


def publish_reviews_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode export rows as messages and publish them to the topic stand-in folder (no broker
    is configured here; ``topic.publish`` sends the same frame to a broker)."""
    messages = topic.encode_messages(tables.load(spark, tables_dir, tables.REVIEW_FILE))
    folder = run_folder(spark, "publish_reviews") + "/topic"
    topic.publish_to_folder(messages, folder, "reviews")
    return spark.read.parquet(folder).select("key", "value")


PUBLISHED_MESSAGES_SQL = "SELECT NULL::BLOB AS key, encode(concat_ws(chr(9), " + ", ".join(
    f"coalesce({c}, '')" for c in schemas.REVIEW_COLUMNS
) + ")) AS value FROM review_file"


def synthesize_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invent one customer per reviewer, write gzip TSV with a header, and read it back."""
    from reviewlake.operators.synthesis import synthesize_customers as synth

    out = run_folder(spark, "synthesize_customers") + "/customers"
    files.write_delimited(synth(tables.load(spark, tables_dir, tables.REVIEW_FILE), seed=42), out)
    return files.read_delimited(spark, out, schema=schemas.CUSTOMER, compression="gzip", empty=files.EMPTY)


def layer_row_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message, bronze, verified and silver counts, and verified reviews with no customer."""
    from reviewlake.operators.quality import layer_counts

    return layer_counts(tables.load(spark, tables_dir, tables.REVIEW_MESSAGES),
                        _bronze(spark, tables_dir), _customers(spark, tables_dir))


LAYER_COUNTS_SQL = """
SELECT (SELECT count(*) FROM review_messages)::BIGINT AS messages,
       (SELECT count(*) FROM bronze_reviews)::BIGINT AS bronze_rows,
       (SELECT count(*) FROM bronze_reviews WHERE verified_purchase = 'Y')::BIGINT AS verified_rows,
       (SELECT count(*) FROM bronze_reviews b JOIN customer_file c ON b.customer_id = c.customer_id
         WHERE b.verified_purchase = 'Y')::BIGINT AS silver_rows,
       (SELECT count(*) FROM bronze_reviews b WHERE b.verified_purchase = 'Y' AND NOT EXISTS
         (SELECT 1 FROM customer_file c WHERE c.customer_id = b.customer_id))::BIGINT AS dropped_unknown
"""


STAR_JOINED_REVIEWS_SQL = f"""
SELECT f.customer_id, f.product_id, f.purchase_date, f.review_timestamp, f.review_count, f.rating_sum,
       f.rating_count, f.helpful_votes_sum, c.customer_name, c.gender, c.date_of_birth, c.city, c.state,
       p.product_parent, p.product_title, p.product_category,
       d.year, d.quarter, d.month, d.day_of_month, d.day_of_week
FROM ({FACT_REVIEW_SQL}) f
LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON f.customer_id = c.customer_id
LEFT JOIN ({DIM_PRODUCT_SQL}) p ON f.product_id = p.product_id
LEFT JOIN ({DIM_DATE_SQL}) d ON f.purchase_date = d.purchase_date
"""
