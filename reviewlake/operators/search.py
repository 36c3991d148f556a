"""Full-text search over reviews: a stored word index and BM25 ranking.

The index holds a row per word and review, in order of the words, so a query reads only the parts of the files that
hold its words. Totals over all reviews are stored beside it; reviews themselves are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import words
from reviewlake.operators.ordering import top_k_per_group

#: How soon repeated words stop counting, and how much long texts are held back.
K1, B = 1.2, 0.75


def searchable(bronze: DataFrame) -> DataFrame:
    """One text per review id, headline and body of its latest row, as words."""
    latest = bronze.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        F.max(F.struct("review_timestamp", "review_headline", "review_body")).alias("r"))
    text = F.concat_ws(" ", F.coalesce("r.review_headline", F.lit("")), F.coalesce("r.review_body", F.lit("")))
    return latest.select("review_id", words(text).alias("words"))


def postings(texts: DataFrame) -> DataFrame:
    """Per word and review how often the review has the word, and how many words it has, in order of the words.

    A common word's rows are spread over files by review id. Words are counted within their review's row, where
    equal ones are side by side once sorted, so no task holds a table of all words it meets.
    """
    ordered = texts.select("review_id", F.size("words").alias("length"), F.sort_array("words").alias("words"))
    first = F.transform("words", lambda word, at: F.when((at == 0) | (F.get("words", at - 1) != word), at))
    runs = ordered.select("*", F.array_compact(first).alias("starts"))
    found = F.transform("starts", lambda start, place: F.struct(
        F.get("words", start).alias("word"),
        (F.coalesce(F.get("starts", place + 1), "length") - start).cast("long").alias("times")))
    counts = runs.select("review_id", "length", F.explode(found).alias("found"))
    return counts.select("found.word", "review_id", "length", "found.times").orderBy("word", "review_id")


def totals(texts: DataFrame) -> DataFrame:
    """One row: the number of reviews and of all their words."""
    return texts.agg(F.count(F.lit(1)).alias("reviews"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("all_words"))


def search(index: DataFrame, sums: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best reviews for each query: query, rank, review_id, score.

    A review scores for each of the query's words that it has, more for rare words. Scores that agree in 9 decimals
    are ties, which go to the smaller review id. Queries without a known word have no rows.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(words("query"))).alias("word"))
    wanted = sorted({r.word for r in asked.select("word").collect()})  # the queries' own words
    # All words of a review meet in one task; tables of reviews made before that would only take memory.
    hits = index.where(F.col("word").isin(wanted)).repartition("review_id")
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    reviews, mean = sums.select("reviews").scalar(), sums.select(F.col("all_words") / F.col("reviews")).scalar()
    rarity = F.log(1 + (reviews - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = F.col("times") * (K1 + 1) / (F.col("times") + K1 * (1 - B) + K1 * B * F.col("length") / mean)
    weighed = hits.join(F.broadcast(asked.join(spread, "word")), "word")  # a row per word of the queries
    scores = weighed.groupBy("query", "review_id").agg(F.sum(rarity * weight).alias("score"))
    ranked = top_k_per_group(scores, ["query"], [F.desc(F.round("score", 9)), F.asc("review_id")], k)
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "review_id", "score")
