"""Mix sources to target weights by systematic sampling.

Every source gets a number of words to contribute. Its documents stand in a line, ordered by
length; each is expected to appear target / source size times. One random offset is added to the
running sum of these expectations, and a document is emitted once for every whole number that the
sum crosses at its place. The draw is therefore exact to one document per source, and documents of
every length are drawn alike.

The line is a range-partitioned sort, so a source that holds a third of all rows spreads over many
tasks. Sources are never grouped into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.storage import numbered, stored, with_results

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """Words that each source contributes: source, source_size, target.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources take ``weights`` in turn,
    by code point, null last. Together they contribute ``share`` times all words, in proportion to
    their weights, but none more than ``most`` times its own size: what is over goes to the others by
    weight until no source is above its limit. ``share`` must not exceed ``most``.
    """
    if share > most:
        raise ValueError("share must not exceed the limit of a source")
    ordered = numbered(sizes, [F.col("source").asc_nulls_last()], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ordered.select(
        "source", "source_size", F.get(turn, F.pmod(F.col("place") - 1, F.lit(len(weights)))).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("limit"))
    total = float(weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]) * share
    level, full = 0.0, -1
    while True:  # each turn fills one more source at least
        over = F.col("weight") * F.lit(level) > F.col("limit")
        used, left, count = weighed.agg(
            F.coalesce(F.sum(F.when(over, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(over, F.lit(1)))).first()
        if count == full or not left:
            break
        level, full = (total - used) / left, count
    return weighed.select("source", "source_size",
                          F.least(F.col("limit"), F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 7,
    size: Column | None = None,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    Needs doc_id, text and source; other columns pass through, and columns named like a result are
    replaced. With ``size``, each row's number of words, no text is needed, so none has to move. A null source is a source of its own. Null and empty texts have size 0 and are drawn at
    their source's rate, adding no words. Repeated rows count one by one. An empty table gives an
    empty result. The same rows and ``seed`` give the same mix.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("source"),
                       F.col("doc_id").alias("doc_id"), (word_count(F.col("text")) if size is None else size).alias("size"))
    placed = numbered(
        rows, [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id")], "place")
    sources = stored(placed.groupBy("source").agg(
        F.sum("size").alias("source_size"), (F.min("place") - 1).alias("before")), "mix-sources")
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    rates = sources.select(F.col("source").alias("named"), "before").join(
        targets, F.col("named").eqNullSafe(F.col("source"))).select(
        "named", "before", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64("named", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("offset"))
    drawn = placed.join(rates, F.col("source").eqNullSafe(F.col("named")))
    place = F.col("place") - F.col("before")
    crossed = (F.floor(F.col("rate") * place + F.col("offset"))
               - F.floor(F.col("rate") * (place - 1) + F.col("offset")))
    return with_results(drawn, "row", {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "copies": F.least(crossed, F.ceil("rate")).cast("long")})


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every row as often as ``copies`` says, with ``columns``."""
    return (mixed.where(F.col("copies") > 0)
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*columns))
