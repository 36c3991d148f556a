import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.plans import layers as ly
from reviewlake.plans import streams as st
from tests.compare import assert_matches_sql, rows_of, sql_rows

CASES = [
    (st.silver_reviews, ly.SILVER_ROWS_SQL),
    (st.gold_fact_review, ly.GOLD_FACT_SQL),
    (st.gold_helpful_votes_by_gender, st.HELPFUL_VOTES_BY_GENDER_SQL),
    (st.topic_to_gold_end_to_end, st.TOPIC_GOLD_SQL),
    (st.message_counts_per_minute, st.MESSAGE_COUNTS_PER_MINUTE_SQL),
    (st.category_counts_sliding, st.CATEGORY_COUNTS_SLIDING_SQL),
    (st.reviewer_sessions, st.REVIEWER_SESSIONS_SQL),
    (st.product_running_ratings, st.RUNNING_PRODUCT_RATINGS_SQL),
    (st.partition_progress, st.PARTITION_PROGRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bronze_from_topic_parses_by_position(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = st.bronze_reviews_from_topic(spark, tables_dir)
    stamps = got.select("review_timestamp").distinct().collect()
    assert stamps and all(r[0] is not None for r in stamps)
    assert_matches_sql(got.select(*schemas.REVIEW_COLUMNS), tables_dir, st.PARSED_TOPIC_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_dedup_keeps_each_review_once(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = st.stream_dedup_reviews(spark, tables_dir)
    _, expected = sql_rows(tables_dir, st.DEDUPED_REVIEW_IDS_SQL)
    assert rows_of(got.select("review_id")) == expected
    messages = spark.read.parquet(f"{tables_dir}/review_messages.parquet")
    copies = got.join(messages, ["partition", "offset"], "left_anti")
    assert copies.count() == 0


def test_restart_adds_no_rows(spark, sf001, scratch):
    from reviewlake.sources import topic
    from reviewlake.streaming import jobs

    def stream():
        return topic.read_topic_folder_stream(spark, sf001, "review_messages.parquet")

    jobs.bronze_from_topic(stream(), f"{scratch}/bronze", f"{scratch}/ckpt")
    first = spark.read.parquet(f"{scratch}/bronze").count()
    jobs.bronze_from_topic(stream(), f"{scratch}/bronze", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/bronze").count() == first == 3873


def test_watermark_timeline(spark, scratch):
    """Count by timestamp with a 10-second delay, three runs on one checkpoint."""
    from reviewlake.streaming.runner import run_available

    src = f"{scratch}/in"

    def add(seconds, name):
        rows = [(s,) for s in seconds]
        (spark.createDataFrame(rows, "s int")
         .select(F.timestamp_seconds(F.col("s") + F.lit(1_700_000_000)).alias("ts"))
         .coalesce(1).write.mode("append").parquet(f"{src}/{name}"))

    def run():
        s = spark.readStream.schema("ts timestamp").option("recursiveFileLookup", "true").parquet(src)
        agg = s.withWatermark("ts", "10 seconds").groupBy("ts").agg(F.count(F.lit(1)).alias("n"))
        run_available(agg, f"{scratch}/ckpt", path=f"{scratch}/out")
        out = spark.read.parquet(f"{scratch}/out")
        return sorted((int(r.ts.timestamp()) - 1_700_000_000, r.n) for r in out.collect())

    add([0, 5, 10, 11, 20], "a")
    assert run() == [(0, 1), (5, 1), (10, 1)]
    add([5, 10, 11, 40], "b")
    assert run() == [(0, 1), (5, 1), (10, 1), (11, 2), (20, 1)]
    assert run() == [(0, 1), (5, 1), (10, 1), (11, 2), (20, 1)]


def test_gold_requires_a_format(spark, scratch):
    from reviewlake.streaming import jobs

    silver = jobs.read_layer_stream(spark, scratch, schemas.SILVER_REVIEW)
    with pytest.raises(ValueError):
        jobs.gold_from_silver(silver, f"{scratch}/gold", f"{scratch}/ckpt", fmt=None)


def test_silver_sql_on_stream_view_equals_dataframe_form(spark, odd, scratch):
    from reviewlake.sources import tables
    from reviewlake.streaming import jobs
    from reviewlake.streaming.runner import run_available

    stream = tables.load_stream(spark, odd, tables.BRONZE_REVIEWS)
    customers = tables.load(spark, odd, tables.CUSTOMER_FILE)
    sql_stream = jobs.silver_sql(spark, stream, customers)
    assert sql_stream.isStreaming
    run_available(sql_stream, f"{scratch}/ckpt", path=f"{scratch}/silver")
    assert_matches_sql(spark.read.parquet(f"{scratch}/silver"), odd, ly.SILVER_ROWS_SQL)


def test_gold_table_declaration(spark, sf001):
    from reviewlake.sources import catalog

    gold = st.gold_fact_review(spark, sf001)
    path = gold.inputFiles()[0].rsplit("/", 1)[0]
    name = catalog.register_gold(spark, path)
    assert spark.table(name).count() == gold.count()


def test_bucketed_customers_are_not_shuffled_by_the_silver_join(spark, sf001, scratch, capsys):
    from reviewlake.operators import layers
    from reviewlake.sources import catalog, tables

    customers = tables.load(spark, sf001, tables.CUSTOMER_FILE)
    table = catalog.write_bucketed(customers, "bronze.customers_test", f"{scratch}/c", "customer_id", 8)
    bronze = tables.load(spark, sf001, tables.BRONZE_REVIEWS)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        layers.to_silver(bronze, table).explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in plan
        assert_matches_sql(layers.to_silver(bronze, table), sf001, ly.SILVER_ROWS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_dedup_with_rocksdb_state(spark, odd, scratch):
    from reviewlake.sources import topic
    from reviewlake.streaming import jobs
    from reviewlake.streaming.runner import use_rocksdb_state

    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    use_rocksdb_state(spark)
    try:
        stream = topic.read_topic_folder_stream(spark, odd, "review_messages.parquet")
        jobs.dedup_reviews(stream, f"{scratch}/out", f"{scratch}/ck")
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
    _, expected = sql_rows(odd, st.DEDUPED_REVIEW_IDS_SQL)
    assert rows_of(spark.read.parquet(f"{scratch}/out").select("review_id")) == expected
