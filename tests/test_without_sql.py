"""Queries whose result SQL cannot state: checked against brute force, bounds or round trips."""

import html
import html.entities
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.plans import analytics as an
from reviewlake.plans import layers as ly
from tests.compare import assert_matches_sql, rows_of, sql_rows


def _bronze_rows(tables_dir, columns):
    path = os.path.join(tables_dir, "bronze_reviews.parquet")
    return duckdb.sql(f"SELECT {', '.join(columns)} FROM read_parquet('{path}')").fetchall()


_REF = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


def _decode(m):
    ref = m.group(0)
    if ref.startswith("&#"):
        return html.unescape(ref)
    return html.entities.html5.get(ref[1:], ref)


def _plain(body):
    if body is None:
        return None
    text = re.sub(r"(?i)<br\s*/?>", "\n", body)
    text = _REF.sub(_decode, text)
    text = re.sub(r"\n+", "\n", text)
    return text.strip()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_text_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = sorted(((r.review_id, r.body_text) for r in an.clean_review_text(spark, tables_dir).collect()),
                 key=repr)
    want = sorted(((rid, _plain(b)) for rid, b in _bronze_rows(tables_dir, ["review_id", "review_body"])),
                  key=repr)
    assert got == want


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_customer = {}
    for c, p in edges:
        by_customer.setdefault(c, []).append(p)
    for ps in by_customer.values():
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        smallest = min(group)
        for n in group:
            out[n] = (smallest, len(group))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = _bronze_rows(tables_dir, ["customer_id", "product_id"])
    nodes = {p for _, p in rows if p is not None}
    edges = [(c, p) for c, p in rows if c is not None and p is not None]
    want = _components(edges, nodes)
    got = {r.product_id: (r.component_id, r.component_size)
           for r in an.co_reviewed_product_groups(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_reviewers_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, exact = sql_rows(tables_dir, "SELECT product_category, count(DISTINCT customer_id) FROM bronze_reviews GROUP BY 1")
    got = {r.product_category: r.estimated_reviewers for r in an.approx_reviewers_by_category(spark, tables_dir).collect()}
    assert len(got) == len(exact)
    for category, n in exact:
        assert abs(got[category] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vote_quantiles_within_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    values = {}
    for cat, v in _bronze_rows(tables_dir, ["product_category", "helpful_votes"]):
        if v is not None:
            values.setdefault(cat, []).append(v)
    got = {r.product_category: r for r in an.approx_vote_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = getattr(got[cat], name)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_synthesized_customers_are_valid_and_repeatable(spark, sf001):
    from reviewlake.operators.quality import US_STATES
    from reviewlake.operators.synthesis import GIVEN_NAMES_F, GIVEN_NAMES_M, synthesize_customers

    got = ly.synthesize_customers(spark, sf001)
    rows = got.collect()
    _, ids = sql_rows(sf001, "SELECT DISTINCT customer_id FROM review_file WHERE customer_id IS NOT NULL")
    assert sorted(r.customer_id for r in rows) == sorted(i for (i,) in ids)
    for r in rows:
        assert r.gender in ("M", "F") and r.state in US_STATES and r.city
        given = r.customer_name.split(" ")[0]
        assert given in (GIVEN_NAMES_F if r.gender == "F" else GIVEN_NAMES_M)
        assert "1912-01-01" <= r.date_of_birth <= "2026-12-31"
    export = spark.read.parquet(f"{sf001}/review_file.parquet")
    again = synthesize_customers(export.repartition(5), seed=42)
    assert rows_of(again) == rows_of(got)
    assert rows_of(synthesize_customers(export, seed=7)) != rows_of(got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicates_pairs_are_true(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = an.near_duplicate_reviews(spark, tables_dir).collect()
    bodies = {}
    for rid, body in _bronze_rows(tables_dir, ["review_id", "review_body"]):
        if rid is not None and body is not None:
            bodies.setdefault(rid, set()).add(" ".join(body.lower().split()))

    def grams(t):
        w = t.split(" ")
        return {" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))}

    for r in got:
        shares = [len(grams(a) & grams(b)) / len(grams(a) | grams(b))
                  for a in bodies[r.review_id_a] for b in bodies[r.review_id_b]]
        assert min(abs(s - r.similarity) for s in shares) < 1e-9 and r.similarity >= 0.8


def test_rating_model_learns_from_text(spark):
    from reviewlake.operators.models import rating_from_text

    good = ["great fun loved it", "excellent game superb", "wonderful best ever"]
    bad = ["awful broken refund", "terrible crash waste", "worst boring junk"]
    # Made-up reviews whose words determine the rating.
    rows = []
    for i in range(400):
        words, rating = (good, 5) if i % 2 else (bad, 1)
        rows.append((f"R{i:05d}", "headline", f"{words[i % 3]} item {i}", rating))
    df = spark.createDataFrame(rows, "review_id string, review_headline string, review_body string, star_rating int")
    scored = rating_from_text(df, num_features=1 << 12, max_iter=30)
    held = scored.where("holdout").collect()
    assert len(held) > 40
    accuracy = sum(r.predicted_rating == r.star_rating for r in held) / len(held)
    assert accuracy >= 0.95


def test_helpful_model_scores_every_row(spark, sf001):
    got = an.helpful_review_model(spark, sf001)
    bronze = spark.read.parquet(f"{sf001}/bronze_reviews.parquet")
    assert got.count() == bronze.count()
    stats = got.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0


def test_bias_matches_numpy_alternation(spark):
    import numpy as np

    from reviewlake.operators.bias import fit_offsets

    # Made-up ratings of four customers over three products.
    rows = [("a", "x", 5), ("a", "y", 4), ("b", "x", 2), ("b", "z", 1), ("c", "y", 3), ("c", "z", 4),
            ("d", "x", 5), ("d", "y", 5), ("d", "z", 4)]
    df = spark.createDataFrame(rows, "customer_id string, product_id string, star_rating int")
    got = {(r.entity, r.entity_id): r.bias for r in fit_offsets(df, rounds=6, reg=1.0).collect()}
    mu = np.mean([r for _, _, r in rows])
    bc = {c: 0.0 for c, _, _ in rows}
    bp = {p: 0.0 for _, p, _ in rows}
    for _ in range(6):
        bc = {c: sum(r - mu - bp[p] for cc, p, r in rows if cc == c) / (sum(1 for cc, _, _ in rows if cc == c) + 1.0) for c in bc}
        bp = {p: sum(r - mu - bc[c] for c, pp, r in rows if pp == p) / (sum(1 for _, pp, _ in rows if pp == p) + 1.0) for p in bp}
    assert abs(got[("global", None)] - mu) < 1e-9
    for c, v in bc.items():
        assert abs(got[("customer", c)] - v) < 1e-9
    for p, v in bp.items():
        assert abs(got[("product", p)] - v) < 1e-9


def test_register_layer_tables(spark, sf001):
    from reviewlake.sources import catalog

    got = ly.register_layer_tables(spark, sf001)
    again = ly.register_layer_tables(spark, sf001)
    assert rows_of(got) == rows_of(again)
    rows = rows_of(got)
    assert len(rows) == 16 + 6 + 21
    assert ("bronze.reviews", 16, "review_timestamp", "timestamp") in rows
    assert ("silver.reviews", 21, "state", "string") in rows
    assert "USING parquet" in catalog.show_ddl(spark, "silver.reviews")
    location = spark.sql("DESCRIBE TABLE EXTENDED bronze.customers").where("col_name = 'Location'").first()[1]
    catalog.drop_table(spark, "bronze.customers")
    assert spark.read.parquet(location).count() == spark.read.parquet(f"{sf001}/customer_file.parquet").count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bronze_from_file(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = ly.bronze_reviews_from_file(spark, tables_dir)
    assert got.columns == schemas.BRONZE_COLUMNS
    assert got.select("review_timestamp").distinct().count() == 1
    assert_matches_sql(got.drop("review_timestamp"), tables_dir, ly.BRONZE_FROM_EXPORT_SQL)


def test_published_messages_parse_back(spark, odd):
    from reviewlake.operators.layers import raw_fields
    from reviewlake.sources.topic import encode_messages

    export = spark.read.parquet(f"{odd}/review_file.parquet")
    back = raw_fields(encode_messages(export))
    want = export.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.REVIEW_COLUMNS])
    assert rows_of(back) == rows_of(want)


def test_dimension_merge_updates_and_inserts(spark, scratch):
    from reviewlake.plans.maintain import maintain_dimension

    cols = "customer_id string, city string, review_count long"
    first = spark.createDataFrame([("1", "Oakton", 2), ("2", "Elmford", 1)], cols)
    maintain_dimension(spark, first, f"{scratch}/dim", "customer_id")
    second = spark.createDataFrame([("2", "Pineview", 3), ("3", "Ashdale", 1)], cols)
    got = maintain_dimension(spark, second, f"{scratch}/dim", "customer_id")
    assert rows_of(got) == [("1", "Oakton", 2), ("2", "Pineview", 3), ("3", "Ashdale", 1)]


def test_average_is_not_an_average_of_averages(spark):
    from reviewlake.operators import layers, marts

    ts = "2024-05-06 00:00:00"
    # Made-up silver rows: one state with groups rated {5} and {1, 1, 1}.
    rows = [("CA", ts, "1", 5), ("CA", ts, "2", 1), ("CA", ts, "2", 1), ("CA", ts, "2", 1), ("CA", ts, "3", None)]
    silver = spark.createDataFrame(rows, "state string, ts string, gender string, star_rating int").select(
        F.lit("c").alias("city"), "state", F.col("ts").cast("timestamp").alias("review_timestamp"),
        F.lit("1990-01-01").alias("date_of_birth"), "gender", F.lit(0).alias("helpful_votes"),
        F.lit(None).cast("date").alias("purchase_date"), "star_rating")
    report = marts.rating_by_state(layers.gold_aggregate(silver)).first()
    assert report.average_star_rating == 2.0 and report.review_count == 5
