"""Edge cases of parsing and enrichment, on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import layers


def _message(fields):
    return None if fields is None else "\t".join(fields).encode("utf-8")


VALID = ["US", "101", "R1", "B1", "9", "Title", "Toys", "5", "3", "4", "N", "Y", "Head", "Body", "2014-07-09"]


def _parse(spark, values):
    rows = [(None, v, "reviews", 0, i, dt.datetime(2024, 5, 6), 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.TOPIC_ENVELOPE)
    return [r.asDict() for r in layers.parse_messages(df).orderBy(F.monotonically_increasing_id()).collect()]


def test_message_shapes(spark):
    # Made-up messages: valid, short, long, malformed numbers and dates, empty fields, NULL,
    # an unclosed quote and non-ASCII text.
    bad_numbers = VALID[:7] + ["x", " 7 ", "4.5"] + VALID[10:14] + ["soon"]
    empties = VALID[:5] + [""] + VALID[6:7] + [""] + VALID[8:]
    quoted = VALID[:13] + ['"unclosed, café'] + VALID[14:]
    got = _parse(spark, [_message(VALID), _message(VALID[:3]), _message(VALID + ["extra"]),
                         _message(bad_numbers), _message(empties), None, _message(quoted)])
    assert got[0]["star_rating"] == 5 and got[0]["purchase_date"] == dt.date(2014, 7, 9)
    assert got[1]["review_id"] == "R1" and all(got[1][c] is None for c in schemas.REVIEW_COLUMNS[3:])
    assert got[2] == got[0]
    assert got[3]["star_rating"] is None and got[3]["helpful_votes"] == 7
    assert got[3]["total_votes"] is None and got[3]["purchase_date"] is None
    assert got[3]["product_title"] == "Title"
    assert got[4]["product_title"] == "" and got[4]["star_rating"] is None
    assert all(v is None for v in got[5].values())
    assert got[6]["review_body"] == '"unclosed, café'


def _bronze(spark, rows):
    cols = ["review_id", "customer_id", "verified_purchase", "star_rating"]
    df = spark.createDataFrame(rows, "review_id string, customer_id string, verified_purchase string, star_rating int")
    return schemas.apply_schema(df.select(*cols, F.lit(dt.datetime(2024, 5, 6)).alias("review_timestamp")),
                                schemas.BRONZE_REVIEW)


def test_silver_rules(spark):
    # Made-up reviews and customers: customer 2 is listed twice, 9 is unknown.
    bronze = _bronze(spark, [("R1", "1", "Y", 5), ("R2", "1", "N", 4), ("R3", "1", "y", 4), ("R4", "1", None, 3),
                             ("R5", "9", "Y", 2), ("R6", None, "Y", 1), ("R7", "2", "Y", 5), ("R7", "2", "Y", 5)])
    people = spark.createDataFrame([("1", "Ann", "F", "1990-01-01", "Oakton", "CA"),
                                    ("2", "Bo", "M", "1980-01-01", "Elmford", "NY"),
                                    ("2", "Bo", "M", "1980-01-01", "Pineview", "NJ")], schemas.CUSTOMER)
    inner = layers.to_silver(bronze, people)
    assert inner.columns == schemas.SILVER_COLUMNS
    assert sorted(r.review_id for r in inner.collect()) == ["R1", "R7", "R7", "R7", "R7"]
    left = layers.to_silver(bronze, people, how="left", verified_only=False)
    assert left.count() == 8 - 2 + 4
    unknown = {r.review_id: r.city for r in left.where(F.col("review_id").isin("R5", "R6")).collect()}
    assert unknown == {"R5": None, "R6": None}


def test_gold_counts_null_ratings(spark):
    bronze = _bronze(spark, [("R1", "1", "Y", 4), ("R2", "1", "Y", None)])
    people = spark.createDataFrame([("1", "Ann", "F", "1990-01-01", "Oakton", "CA")], schemas.CUSTOMER)
    gold = layers.gold_aggregate(layers.to_silver(bronze, people)).first()
    assert (gold.average_star_rating, gold.review_count, gold.rating_count) == (4.0, 2, 1)


def test_apply_schema_from_a_spec(spark):
    # Made-up export rows: one clean, one malformed.
    rows = [("R1", " 5", "2014-07-09", "x"), ("R2", "4.0", "2015-02-30", "y")]
    df = spark.createDataFrame(rows, "review_id string, star_rating string, purchase_date string, extra string")
    got = schemas.apply_schema(df, "review_id string, star_rating int, purchase_date date, vine string")
    assert got.columns == ["review_id", "star_rating", "purchase_date", "vine"]
    assert [tuple(r) for r in got.orderBy("review_id").collect()] == [
        ("R1", 5, dt.date(2014, 7, 9), None), ("R2", None, None, None)]


def test_table_definition_text_follows_the_schema():
    text = schemas.ddl(schemas.BRONZE_REVIEW)
    assert text.startswith("`marketplace` string, `customer_id` string")
    assert "`star_rating` int" in text and text.endswith("`review_timestamp` timestamp")
