"""Readers and writers over small files the tests write themselves."""

from pyspark.sql import functions as F
from reviewlake.sources import topic
from reviewlake.streaming.runner import run_available, start


def _write_text(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_keyed_messages_by_parity(spark):
    rows = spark.range(10).select(F.col("id"), F.repeat(F.col("id").cast("string"), 3).alias("payload"))
    msgs = topic.encode_messages(rows, key=topic.parity_key(F.col("id")), fields=["payload"])
    got = sorted((r.key.decode(), r.value.decode()) for r in msgs.collect())
    assert got[0] == ("even", "000") and ("odd", "999") in got


def test_broker_options_carry_the_login(spark):
    conn = topic.broker_options("broker:9096", username="u", password="p")
    opts = topic.subscribe_options(conn, "reviews")
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "1000"
    assert 'username="u"' in opts["kafka.sasl.jaas.config"]


def test_debug_sink_shows_each_batch(spark, scratch, odd):
    stream = topic.read_topic_folder_stream(spark, odd, "review_messages.parquet")
    q = run_available(topic.inspect(stream), f"{scratch}/ck", fmt="memory", query_name="topic_preview")
    assert spark.table("topic_preview").count() == 3873
    assert q.lastProgress["numInputRows"] >= 0


def test_missing_sink_format_fails(spark, scratch, odd):
    import pytest

    stream = topic.read_topic_folder_stream(spark, odd, "review_messages.parquet")
    with pytest.raises(ValueError):
        start(stream, f"{scratch}/ck", fmt=None)


def test_command_line_lists_and_runs_jobs(spark, sf001, scratch, capsys):
    from reviewlake.__main__ import jobs, main

    registry = jobs()
    assert {"report_rating_by_state", "silver_reviews", "top_reviewers"} <= set(registry)
    assert main(["run", "count_reviews", sf001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").first().review_count == 2611
