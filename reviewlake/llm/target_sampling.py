"""Draw the documents that are most like a target corpus, with chance (importance resampling).

Word runs are hashed into a fixed number of buckets. A bucket's gain tells how much more of the target falls into it
than of the documents; a document's weight is the sum of the gains of its features. Random noise of the Gumbel
distribution on top turns the highest scores into a draw without replacement, in proportion to the weights.

The lowest score that is drawn is not found by sorting all scores: a quantile sketch brackets it, exact counts
outside the bracket prove or widen it, and only the rows inside are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewlake.llm.spans import pieces
from reviewlake.llm.storage import numbered, stored, with_results

BUCKETS = 10_000
#: The sketch's accuracy: a quantile is off by one in so many rows at most.
ACCURACY = 10_000
#: Words whose bucket a task remembers, and the longest of them in bytes.
KNOWN, LONGEST = 1_000_000, 100
#: A-Z in lower case; bytes that are not a digit, a letter or part of a character beyond ASCII part words.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


class _Buckets(dict[bytes, int]):
    """The bucket of each word run."""

    def __init__(self, count: int) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, run: bytes) -> int:
        bucket = zlib.crc32(run) % self.count
        if len(run) <= LONGEST:
            if len(self) > KNOWN:
                self.clear()
            self[run] = bucket
        return bucket

    def features(self, text: str | None, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """The buckets of all runs of 1 to ``longest`` words, a piece of the text at a time, after its number of words."""
        before: list[bytes] = []
        for piece in pieces((text or "").encode("utf-8", "replace").translate(_WORDS)):
            words = piece.split()
            near, found = before + words, list(map(self.__getitem__, words))
            for size in range(2, longest + 1):
                found += [self[b" ".join(near[i : i + size])]
                          for i in range(max(0, len(before) - size + 1), len(near) - size + 1)]
            before = near[len(near) - longest + 1 :] if longest > 1 else []
            yield len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in known.features(text.as_py(), longest):
                    times += np.bincount(found, minlength=buckets)
        own = np.flatnonzero(times)
        yield pa.record_batch([pa.array(own), pa.array(times[own])], names=["bucket", "times"])

    rows = texts.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, times in rows:
        out[bucket] = times
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in the target and in the documents, floored."""
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
        for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """The rows of ``docs`` without ``text``, with n_words, n_features and ``weight`` (long).

    The higher the weight, the more a document's words are like those of ``target``, which has a ``text`` column as
    well. Words are runs of digits, letters (A-Z read as a-z) and characters beyond ASCII; features are all runs of 1
    to ``longest`` of them, repeats counted. Without words, as for null texts, all three are 0. Columns of the same
    names give way. Repeated rows count again; either table may be empty.
    """
    values = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(buckets)
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for i, text in enumerate(batch.column(1)):
                for words, found in known.features(text.as_py(), longest):
                    out[:, i] += words, len(found), values[found].sum()
            yield pa.record_batch([batch.column(0), *map(pa.array, out)], names=["row", *names])

    names = ["n_words", "n_features", "weight"]
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns if c.lower() != "text"]).alias("row"), "text")
    out = packed.mapInArrow(weigh, StructType([packed.schema["row"], *[StructField(c, LongType()) for c in names]]))
    return with_results(out, "row", {name: F.col(name) for name in names})


def noisy(weight: Column, key: Column, seed: int) -> Column:
    """``weight`` plus a thousand times Gumbel noise, floored; the noise depends on ``seed`` and ``key`` alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return weight + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _bracket(scores: DataFrame, rows: int, wanted: int) -> tuple[int, int, int]:
    """Scores between which the ``wanted``-th highest lies, and how many rows are above them."""
    margin = 2 / ACCURACY
    while True:
        place = 1 - wanted / rows
        ends = [max(0.0, place - margin), min(1.0, place + margin)]
        low, high, least, most = scores.agg(
            *[F.percentile_approx("score", end, ACCURACY) for end in ends], F.min("score"), F.max("score")).first()
        low, high = low if ends[0] > 0 else least, high if ends[1] < 1 else most
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        margin *= 8


def drawn(weights: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """The rows of ``weights`` (doc_id, n_words, weight and more) with ``score`` and ``rank`` (long).

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred (rounded down) get a rank from 1: those
    with the highest scores, ties by the smaller doc_id, null first. All others have a null rank. Equal rows are
    told apart at random. The same seed gives the same draw.
    """
    scores = stored(with_results(weights.select(F.struct("*").alias("row")), "row", {
        "score": noisy(F.col("row.weight"), F.col("row.doc_id"), seed)}), "sample-scores")
    able = F.col("n_words") >= least_words
    rows = scores.where(able).count()
    wanted = rows * percent // 100
    if not wanted:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    low, high, above = _bracket(scores.where(able).select("score"), rows, wanted)
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    inside = numbered(scores.where(able & F.col("score").between(low, high)).select("score", "doc_id"), order, "place")
    last = inside.where(F.col("place") == wanted - above).first()
    up_to = (F.col("score") == last.score) & (
        F.col("doc_id").isNull() | F.coalesce(F.col("doc_id") <= F.lit(last.doc_id), F.lit(False)))
    high_enough = able & ((F.col("score") > last.score) | up_to)
    ranked = numbered(scores.where(high_enough), order, "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long")).unionByName(
        scores.where(~high_enough).withColumn("rank", F.lit(None).cast("long")))


def like_target(docs: DataFrame, target: DataFrame, percent: int = 10) -> DataFrame:
    """The whole documents that a draw towards ``target`` takes; ``doc_id`` tells them apart."""
    chosen = drawn(weighed(docs.select("doc_id", "text"), target), percent).where("rank IS NOT NULL")
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi")
