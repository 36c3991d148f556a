"""Jobs about products, merged histories, versions, search and alerts."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import history, products, recommend, search
from reviewlake.plans import history as hp
from reviewlake.plans import products as pp
from reviewlake.plans import streams as st
from reviewlake.sources import tables
from reviewlake.streaming import alerts, jobs
from tests.compare import assert_matches_sql, rows_of, sql_rows

CASES = [
    (pp.product_rating_breaks, pp.RATING_BREAKS_SQL),
    (pp.product_complaint_terms, pp.COMPLAINT_TERMS_SQL),
    (pp.search_reviews, pp.SEARCH_REVIEWS_SQL),
    (hp.unified_review_history, hp.UNIFIED_REVIEWS_SQL),
    (hp.dim_product_history, hp.PRODUCT_HISTORY_SQL),
    (st.live_ratings_by_state, st.LIVE_RATINGS_BY_STATE_SQL),
    (st.low_rating_alerts, st.LOW_RATING_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    result = job(spark, tables_dir)
    assert result.count() > 0
    assert_matches_sql(result, tables_dir, sql)


def reviews(spark, rows, columns):
    """Bronze rows made up for a test, other columns null."""
    return schemas.apply_schema(spark.createDataFrame(rows, columns), schemas.BRONZE_REVIEW)


def test_fractions_are_ordered_without_rounding(spark):
    """Ratios of neighbouring Fibonacci numbers are as close together as fractions of their size can be."""
    numbers = [1, 2]
    while len(numbers) < 86:
        numbers.append(numbers[-1] + numbers[-2])
    pairs = list(zip(numbers[1:], numbers))
    random.Random(5).shuffle(pairs)
    table, names = products._exact_quotient(spark.createDataFrame(pairs, "a long, b long"), F.col("a"), F.col("b"))
    got = [Fraction(r.a, r.b) for r in table.orderBy(*names).collect()]
    assert got == sorted(got) and len({float(f) for f in got}) < len(set(got)) == len(pairs)


def test_break_ties_go_to_the_earliest_date(spark):
    rows = [("P", "Y", dt.date(2014, 1, d), s) for d, s in [(1, 5), (2, 1), (3, 5)]] + [("Q", "Y", dt.date(2014, 1, 1), 4)] * 2
    table = reviews(spark, rows, "product_id string, verified_purchase string, purchase_date date, star_rating int")
    assert [tuple(r) for r in products.rating_breaks(table).collect()] == [("P", dt.date(2014, 1, 2), 1, 2, 5.0, 3.0)]


def test_complaints_of_products_without_good_reviews(spark):
    rows = [("P", 1, "Broken broken<br />box"), ("P", 2, "BROKEN"), ("P", 3, "skipped"), ("P", 1, ""), ("Q", 5, "fine")]
    got = products.complaint_terms(reviews(spark, rows, "product_id string, star_rating int, review_body string"))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        ("P", 1, "broken", 2, 0, 2 / 3, 0.0), ("P", 2, "box", 1, 0, 1 / 3, 0.0)]


def test_recommendations_follow_taste(spark):
    """Made-up customers of two tastes: each likes one half of the products and dislikes the other."""
    r = random.Random(2)
    rows = [(f"C{c}", f"P{p:02}", 5 if (c + p) % 2 else 1) for c in range(60) for p in r.sample(range(40), 22)]
    rows += [("C0", f"P{p:02}", None) for p in range(0, 34)] + [("new", "P01", None), (None, "P01", 3), ("C1", "PX", None)]
    best, error = recommend.recommend(reviews(spark, rows, "customer_id string, product_id string, star_rating int"))
    assert error.model < 0.5 < 1.5 < error.mean
    got = {}
    for row in best.orderBy("customer_id", "rank").collect():
        got.setdefault(row.customer_id, []).append(row)
    seen = {(c, p) for c, p, _ in rows}
    assert set(got) == {f"C{c}" for c in range(60)}
    for customer, own in got.items():
        left = {f"P{p:02}" for p in range(40)} - {p for c, p in seen if c == customer}
        assert [x["rank"] for x in own] == list(range(1, min(10, len(left)) + 1))
        assert {x.product_id for x in own} <= left and all(math.isfinite(x.score) for x in own)
        assert [(-x.score, x.product_id) for x in own] == sorted((-x.score, x.product_id) for x in own)
        liked = [p for p in left if (int(customer[1:]) + int(p[1:])) % 2]
        assert {x.product_id for x in own[: len(liked)]} <= set(liked)


def test_recommending_without_ratings_gives_no_rows(spark):
    table = reviews(spark, [("C", "P", None)], "customer_id string, product_id string, star_rating int")
    best, error = recommend.recommend(table)
    assert best.count() == 0 and error is None


def test_merging_again_changes_nothing(spark, odd, scratch):
    first = rows_of(hp.unified_review_history(spark, odd, scratch))
    assert rows_of(hp.unified_review_history(spark, odd, scratch)) == first


def test_latest_message_and_greatest_line_win(spark):
    def line(review_id, title, rating="5"):
        return ["US", "1", review_id, "B1", "7", title, "", rating, " 3 ", "x", "N", "Y", "", "text", "2014-7-9"]

    export = spark.createDataFrame([line("R1", "a"), line("R2", "a"), line("R2", "b"), line("", "none")], schemas.EXPORT_REVIEW)
    at = dt.datetime(2024, 5, 6)
    sent = [("\t".join(line("R1", t, "4.5")).encode(), "t", p, o, at) for t, p, o in [("old", 0, 9), ("new", 1, 2)]]
    sent += [(b"too\tshort\tR2", "t", 0, 10, at), (None, "t", 0, 11, at)]
    messages = spark.createDataFrame(sent, "value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r.review_id: r for r in history.unify_reviews(export, messages).collect()}
    assert set(got) == {"R1", "R2"}
    assert (got["R1"].product_title, got["R1"].star_rating, got["R1"].source) == ("new", None, "topic")
    assert (got["R2"].product_title, got["R2"].helpful_votes, got["R2"].source) == ("b", 3, "export")
    assert got["R2"].product_category is None and got["R2"].purchase_date == dt.date(2014, 7, 9)


def test_every_fact_meets_one_version(spark, odd, scratch):
    versions = hp.dim_product_history(spark, odd, scratch)
    facts = spark.read.parquet(f"{scratch}/fact_review").where("product_id IS NOT NULL")
    on = (facts.product_id == versions.product_id) & (facts.review_timestamp >= versions.valid_from) & (
        versions.valid_to.isNull() | (facts.review_timestamp < versions.valid_to))
    met = facts.join(versions.drop("review_count"), on)
    assert met.count() == facts.count() > 0
    assert met.where("product_valid_from <> valid_from").count() == 0
    assert facts.agg(F.sum("review_count")).first()[0] == versions.agg(F.sum("review_count")).first()[0]


def test_a_returning_state_is_a_new_version(spark):
    at = [dt.datetime(2024, 5, 6, hour) for hour in range(5)]
    rows = [("P", "R1", at[0], "a"), ("P", "R0", at[0], "z"), ("P", "R2", at[1], "a"), ("P", "R3", at[2], None),
            ("P", "R4", at[3], None), ("P", "R5", at[4], "a"), (None, "R6", at[4], "a")]
    silver = reviews(spark, rows, "product_id string, review_id string, review_timestamp timestamp, product_title string")
    got = history.product_versions(history.product_states(silver)).orderBy("valid_from").collect()
    assert [(r.product_title, r.valid_from, r.valid_to, r.review_count) for r in got] == [
        ("a", at[0], at[2], 3), (None, at[2], at[4], 2), ("a", at[4], None, 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reviewers_by_period_are_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    columns, exact = sql_rows(tables_dir, hp.REVIEWERS_BY_PERIOD_SQL)
    got = hp.reviewers_by_period(spark, tables_dir)
    assert got.columns == columns
    found = {r.month: tuple(r)[1:] for r in got.collect()}
    assert set(found) == {row[0] for row in exact}
    assert all(abs(a - b) <= 0.05 * b for row in exact for a, b in zip(found[row[0]], row[1:]))


def test_sketches_of_many_reviewers(spark):
    rows = spark.range(300_000).selectExpr("CAST(id % 120000 AS STRING) AS customer_id",
                                           "add_months(DATE '2013-01-15', CAST(id % 30 AS INT)) AS purchase_date")
    got = history.reviewers_by_period(history.monthly_reviewers(rows)).orderBy("month").collect()
    assert len(got) == 30 and abs(got[-1].all_time_reviewers - 120_000) < 6_000
    assert abs(got[-1].month_reviewers - 4_000) < 200 and abs(got[-1].last_12_months_reviewers - 48_000) < 2_400


def test_search_finds_rare_words_first(spark):
    rows = [(f"R{k}", "nice game", "fun for the kids") for k in range(8)] + [("R8", "Refund!", None), ("R9", None, None)]
    table = reviews(spark, rows, "review_id string, review_headline string, review_body string")
    texts = search.searchable(table)
    got = search.search(search.postings(texts), search.totals(texts), ["REFUND game", "unknown", ""], k=3)
    assert [(r.query, r["rank"], r.review_id) for r in got.orderBy("rank").collect()] == [
        ("REFUND game", 1, "R8"), ("REFUND game", 2, "R0"), ("REFUND game", 3, "R1")]


def test_words_are_counted_within_their_review(spark, capsys):
    texts = spark.createDataFrame([("R1", ["b", "a", "b"]), ("R2", ["b"]), ("R3", [])], "review_id string, words array<string>")
    got = search.postings(texts)
    assert [tuple(r) for r in got.collect()] == [("a", "R1", 3, 1), ("b", "R1", 3, 2), ("b", "R2", 1, 1)]
    got.explain()
    assert "Aggregate" not in capsys.readouterr().out  # a task's table of words would grow with the input


def topic_in_two_arrivals(spark, tables_dir, scratch):
    """The topic by time in two folders: the earlier half is there at once, the other after ``arrive``."""
    messages = tables.load(spark, tables_dir, tables.REVIEW_MESSAGES)
    middle = messages.selectExpr("timestamp_micros(percentile_approx(unix_micros(timestamp), 0.5))").first()[0]
    messages.where(F.col("timestamp") <= middle).write.parquet(f"{scratch}/topic/a")

    def arrive():
        messages.where(F.col("timestamp") > middle).write.parquet(f"{scratch}/topic/b")

    def stream():
        return spark.readStream.schema(schemas.TOPIC_ENVELOPE).option("recursiveFileLookup", "true").parquet(f"{scratch}/topic")

    return stream, arrive


def test_restarts_emit_no_window_and_no_alert_twice(spark, sf001, scratch):
    stream, arrive = topic_in_two_arrivals(spark, sf001, scratch)
    customers = tables.load(spark, sf001, tables.CUSTOMER_FILE)

    def run():
        jobs.live_ratings_by_state(stream(), customers, f"{scratch}/map", f"{scratch}/ck/map")
        alerts.low_rating_alerts(stream(), f"{scratch}/alerts", f"{scratch}/ck/alerts")
        return spark.read.parquet(f"{scratch}/map").count(), spark.read.parquet(f"{scratch}/alerts").count()

    first = run()
    assert run() == first and min(first) > 0
    arrive()
    assert all(a > b for a, b in zip(run(), first))
    run()
    assert_matches_sql(spark.read.parquet(f"{scratch}/map"), sf001, st.LIVE_RATINGS_BY_STATE_SQL)
    assert_matches_sql(spark.read.parquet(f"{scratch}/alerts"), sf001, st.LOW_RATING_ALERTS_SQL)


def test_one_alert_per_run():
    def row(k, review_id, rating):
        return (k, "t", 0, k, review_id, rating)

    ratings = [("a", 1), ("a", 1), ("b", 2), ("c", 1), ("d", 1), ("e", 3), ("f", 1), ("f", 2), ("g", 1)]
    rows = [row(k, *r) for k, r in enumerate(ratings)]
    found, started, ids = alerts.judge(rows, None, [], 3)
    assert found == [("t", 0, 3, 0, 3, ["a", "b", "c"])] and (started, ids) == (6, ["f", "g"])
    for cut in range(len(rows)):  # the run goes on across batches
        first, *run = alerts.judge(rows[:cut], None, [], 3)
        then, *rest = alerts.judge(rows[cut:], *run, 3)
        assert first + then == found and rest == [started, ids]
