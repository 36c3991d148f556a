import pytest
from pyspark.sql import functions as F

from reviewlake.plans import exploration as ex
from tests.compare import assert_matches_sql, rows_of

CASES = [
    (ex.count_reviews, ex.REVIEW_COUNT_SQL),
    (ex.most_common_category, ex.MOST_COMMON_CATEGORY_SQL),
    (ex.most_helpful_review, ex.MOST_HELPFUL_REVIEW_SQL),
    (ex.top_helpful_reviews, ex.TOP_HELPFUL_REVIEWS_SQL),
    (ex.count_five_star, ex.FIVE_STAR_COUNT_SQL),
    (ex.numeric_review_columns, ex.NUMERIC_REVIEW_COLUMNS_SQL),
    (ex.busiest_purchase_date, ex.BUSIEST_PURCHASE_DATE_SQL),
    (ex.count_by_purchase_date, ex.COUNT_BY_PURCHASE_DATE_SQL),
    (ex.votes_by_product_title, ex.VOTES_BY_PRODUCT_TITLE_SQL),
    (ex.infer_review_file_types, ex.INFERRED_EXPORT_TYPES_SQL),
    (ex.review_category_filter, ex.CATEGORY_FILTER_SQL),
    (ex.category_of_distinct_rows, ex.CATEGORY_OF_DISTINCT_ROWS_SQL),
    (ex.distinct_reviewers, ex.DISTINCT_REVIEWERS_SQL),
    (ex.highest_parent_as_text, ex.HIGHEST_PARENT_SQL),
    (ex.review_file_to_parquet, ex.EXPORT_ROWS_SQL),
    (ex.titles_by_purchase_date, ex.TITLES_BY_PURCHASE_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_preview_returns_whole_rows(spark, odd):
    got = ex.preview_reviews(spark, odd)
    export = spark.read.parquet(f"{odd}/review_file.parquet")
    rows = rows_of(got)
    assert len(rows) == 5
    assert got.join(export, got.columns, "left_anti").count() == 0


def test_stamp_is_one_formatted_value(spark, sf001):
    got = ex.stamp_reviews_formatted(spark, sf001)
    values = got.select("review_timestamp").distinct().collect()
    assert len(values) == 1
    assert values[0][0][2] == "/" and values[0][0][-2:] in ("AM", "PM")
    assert got.count() == spark.read.parquet(f"{sf001}/review_file.parquet").count()


def test_strict_parsers_on_odd_values(spark):
    from reviewlake.functions.parsing import whole_int, ymd_date

    # Made-up field values covering the malformed shapes the feed is known to carry.
    rows = [(" 5",), ("05",), ("4.0",), ("five",), ("",), (None,), ("+3",), ("99999999999",)]
    df = spark.createDataFrame(rows, "v string").select(whole_int("v").alias("n"))
    assert [r.n for r in df.collect()] == [5, 5, None, None, None, None, 3, None]
    dates = [("2014-7-9",), ("2015-02-30",), ("2014/07/09",), ("soon",), ("2014",), (" 2014-07-09 ",)]
    got = spark.createDataFrame(dates, "v string").select(ymd_date("v").cast("string").alias("d"))
    assert [r.d for r in got.collect()] == ["2014-07-09", None, None, None, None, "2014-07-09"]


def test_highest_parent_text_versus_number(spark):
    from reviewlake.operators.exploration import highest_parent

    df = spark.createDataFrame([("9",), ("10",), (None,), ("1x",)], "product_parent string")
    row = highest_parent(df).first()
    assert row.max_as_text == "9" and row.max_as_number == 10


def test_titles_positions_are_consecutive_across_partitions(spark):
    from reviewlake.operators.ordering import consecutive_positions

    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = consecutive_positions(df, [F.col("k")]).collect()
    assert sorted((r.position, r.k) for r in got) == [(i + 1, i) for i in range(5000)]
