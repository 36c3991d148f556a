"""Values that must come back exactly: text files, time stamps, references, sessions, folders as tables."""

import os

import pytest

from reviewlake.functions.parsing import utc_text
from reviewlake.plans import analytics, exploration, layers, streams
from reviewlake.streaming import jobs
from tests.compare import assert_matches_sql


def test_instants_differ_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1446354000,), (1446357600,)], "s long").selectExpr("timestamp_seconds(s) AS t")
        assert sorted(r[0] for r in times.select(utc_text("t")).collect()) == ["2015-11-01 05:00:00", "2015-11-01 06:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_gap_of_thirty_minutes_starts_a_session(spark, scratch):
    rows = [("k", 0), ("k", 1799), ("k", 1799 + 1800)]
    messages = spark.createDataFrame(rows, "k string, s long").selectExpr("CAST(k AS BINARY) AS key", "timestamp_seconds(s) AS timestamp")
    late = spark.createDataFrame([("z", 10**6)], "k string, s long").selectExpr("CAST(k AS BINARY) AS key", "timestamp_seconds(s) AS timestamp")
    for part in (messages, late):
        part.coalesce(1).write.mode("append").parquet(scratch + "/in")
    stream = spark.readStream.schema(messages.schema).parquet(scratch + "/in")
    jobs.reviewer_sessions(stream, scratch + "/out", scratch + "/cp")
    got = spark.read.parquet(scratch + "/out").selectExpr("message_count", "unix_seconds(session_start)", "unix_seconds(session_end)")
    assert sorted(map(tuple, got.collect())) == [(1, 3599, 5399), (2, 0, 3599)]


@pytest.mark.parametrize("job", [streams.bronze_reviews_from_topic, streams.silver_reviews, streams.gold_fact_review])
def test_streams_read_tables_that_are_folders(spark, sf001, scratch, job):
    for name in ("review_messages", "bronze_reviews", "customer_file"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert job(spark, scratch).count() == job(spark, sf001).count() > 0


def test_relocation_reports_both_counts(spark, sf001, capsys):
    layers.relocate_layer(spark, sf001)
    assert "rows" in capsys.readouterr().out


def test_customer_dimension_merges_and_keeps_newer_attributes(spark, sf001, scratch):
    reviews = spark.read.parquet(f"{sf001}/bronze_reviews.parquet").where("verified_purchase = 'Y'")
    people = spark.read.parquet(f"{sf001}/customer_file.parquet").dropDuplicates(["customer_id"])
    a, b, c = [r[0] for r in reviews.join(people, "customer_id").select("customer_id").distinct().orderBy("customer_id").take(3)]

    def run(ids, city, days):
        folder = f"{scratch}/{city}"
        reviews.where(reviews.customer_id.isin(ids)).selectExpr(
            "* EXCEPT (review_timestamp)", f"review_timestamp + INTERVAL {days} DAYS AS review_timestamp").select(
            *reviews.columns).write.parquet(f"{folder}/bronze_reviews.parquet")
        people.selectExpr("* EXCEPT (city)", f"'{city}' AS city").select(*people.columns).write.parquet(
            f"{folder}/customer_file.parquet")
        return {r.customer_id: r.city for r in layers.dim_customer(spark, folder, f"{scratch}/dim").collect()}

    assert run([a, b], "first", 0) == {a: "first", b: "first"}
    assert run([b, c], "newer", 9) == {a: "first", b: "newer", c: "newer"}
    assert run([b], "older", 3) == {a: "first", b: "newer", c: "newer"}


def test_stamped_and_raised_ratings(spark, scratch):
    ratings = ["5", " 5", "4.5", "1e1", None, "", "five"]
    rows = [(f"R{k}", r) for k, r in enumerate(ratings)]
    spark.createDataFrame(rows, "review_id string, star_rating string").write.parquet(f"{scratch}/review_file.parquet")
    got = exploration.stamp_and_raise_ratings(spark, scratch).orderBy("review_id").collect()
    assert [r.star_rating_plus_100 for r in got] == [105.0, 105.0, 104.5, 110.0, None, None, None]
    assert len({(r.run_date, r.run_time) for r in got}) == 1 and got[0].run_date == got[0].run_time.date()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cohort_retention_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(analytics.reviewer_cohort_retention(spark, folder), folder, analytics.COHORT_RETENTION_SQL)
