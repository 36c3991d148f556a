"""Restart, routing and session-setting guarantees of the jobs."""

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.plans import layers as ly
from reviewlake.plans import streams as st
from reviewlake.sources import tables
from reviewlake.streaming import jobs
from reviewlake.streaming.upsert import serving_view
from tests.compare import assert_matches_sql


def test_silver_and_gold_restarts_add_nothing(spark, sf001, scratch):
    for _ in range(2):
        st.run_silver(spark, sf001, scratch)
        gold_path, _ = st.run_gold(spark, f"{scratch}/silver", scratch)
    assert_matches_sql(spark.read.parquet(f"{scratch}/silver"), sf001, ly.SILVER_ROWS_SQL)
    assert_matches_sql(spark.read.schema(schemas.GOLD_FACT).parquet(gold_path), sf001, ly.GOLD_FACT_SQL)


def test_chain_restart_of_every_layer_adds_nothing(spark, odd, scratch):
    from reviewlake.sources import topic

    def chain():
        envelopes = topic.read_topic_folder_stream(spark, odd, "review_messages.parquet")
        jobs.bronze_from_topic(envelopes, f"{scratch}/bronze", f"{scratch}/ck/bronze", now=F.col("timestamp"))
        bronze = jobs.read_layer_stream(spark, f"{scratch}/bronze", schemas.BRONZE_REVIEW)
        jobs.silver_from_bronze(bronze, tables.load(spark, odd, tables.CUSTOMER_FILE),
                                f"{scratch}/silver", f"{scratch}/ck/silver")
        return st.run_gold(spark, f"{scratch}/silver", scratch)[0]

    chain()
    gold_path = chain()
    assert spark.read.parquet(f"{scratch}/bronze").count() == 3873
    assert_matches_sql(spark.read.schema(schemas.GOLD_FACT).parquet(gold_path), odd, st.TOPIC_GOLD_SQL)


def test_running_ratings_over_two_arrivals_and_a_restart(spark, sf001, scratch):
    bronze = tables.load(spark, sf001, tables.BRONZE_REVIEWS)
    halves = bronze.randomSplit([0.5, 0.5], seed=3)
    for i, half in enumerate(halves):
        half.write.mode("append").parquet(f"{scratch}/bronze")
        stream = jobs.read_layer_stream(spark, f"{scratch}/bronze", schemas.BRONZE_REVIEW)
        jobs.running_product_ratings(stream, f"{scratch}/serving", f"{scratch}/ck")
    stream = jobs.read_layer_stream(spark, f"{scratch}/bronze", schemas.BRONZE_REVIEW)
    jobs.running_product_ratings(stream, f"{scratch}/serving", f"{scratch}/ck")
    got = serving_view(spark, f"{scratch}/serving", ["product_id"], jobs.RUNNING_RATING_COLUMNS)
    assert spark.read.parquet(f"{scratch}/serving/changes").select("batch_id").distinct().count() == 2
    assert_matches_sql(got, sf001, st.RUNNING_PRODUCT_RATINGS_SQL)


def test_synthesized_file_is_gzip_tsv_with_header(spark, sf001):
    got = ly.synthesize_customers(spark, sf001)
    paths = got.inputFiles()
    assert paths and all(p.endswith(".csv.gz") for p in paths)
    first_line = spark.read.text(paths[0]).first()[0]
    assert first_line == "\t".join(schemas.CUSTOMER_COLUMNS)


@pytest.fixture()
def lenient_zone(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous[0])
    spark.conf.set("spark.sql.session.timeZone", previous[1])


def test_compaction_keeps_the_view(spark, sf001, scratch):
    from reviewlake.streaming.upsert import compact

    bronze = tables.load(spark, sf001, tables.BRONZE_REVIEWS)
    first, second = bronze.randomSplit([0.5, 0.5], seed=5)
    first.write.mode("append").parquet(f"{scratch}/bronze")
    stream = jobs.read_layer_stream(spark, f"{scratch}/bronze", schemas.BRONZE_REVIEW)
    jobs.running_product_ratings(stream, f"{scratch}/serving", f"{scratch}/ck")
    assert compact(spark, f"{scratch}/serving", ["product_id"], jobs.RUNNING_RATING_COLUMNS) == 0
    second.write.mode("append").parquet(f"{scratch}/bronze")
    stream = jobs.read_layer_stream(spark, f"{scratch}/bronze", schemas.BRONZE_REVIEW)
    jobs.running_product_ratings(stream, f"{scratch}/serving", f"{scratch}/ck")
    got = serving_view(spark, f"{scratch}/serving", ["product_id"], jobs.RUNNING_RATING_COLUMNS)
    assert_matches_sql(got, sf001, st.RUNNING_PRODUCT_RATINGS_SQL)
