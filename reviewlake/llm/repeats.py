"""Remove long byte strings that a corpus already holds, by bucket-pointer refinement of its suffixes.

A suffix belongs to the bucket of its first few bytes, its q-gram. A bucket is refined by the buckets that
its suffixes have at later offsets: the q-gram after the first makes buckets of twice the length, and these,
reused at their own offsets, make longer ones, until a bucket stands for one whole string of the wanted
length. A bucket's identifier is a hash of its string, so a pointer to a later offset needs no lookup.

Sorting every suffix of a corpus would move many times its size. Suffixes that start close together
therefore share one entry, filed under the smallest q-gram bucket within their reach. Equal strings always
meet under the same bucket. Entries alone in theirs are done; equal entries repeat as a whole; only entries
that differ, at the edges of repeated passages, are refined to longer buckets, and what still meets there to
single suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.hashing import BASE, mix, rolling
from reviewlake.llm.storage import released, stored

#: Bytes worked on at a time; the working arrays take about 80 bytes for each.
PIECE = 1 << 20
_SPANS = "array<struct<start:int,size:int>>"


def _pieces(texts: Sequence[str | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts end to end, where each begins, and (text index, offset) of each.

    A long text comes in pieces that overlap by ``length`` - 1 bytes, so each of its strings is in one.
    """
    held, names, size = [], [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(1, len(data) - length + 1), PIECE):
            part = data[at : at + PIECE + length - 1]
            if len(part) < length:
                continue
            if size + len(part) > PIECE + length and held:
                yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]), np.array(names)
                held, names, size = [], [], 0
            held.append(part)
            names.append((i, at))
            size += len(part)
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]), np.array(names)


def refined(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket of every ``length``-byte string: q-gram buckets, doubled by pointers to later offsets."""
    q = -(-length // 4)
    buckets = mix(rolling(data, q))
    while q < length:
        step = min(q, length - q)  # the last pointer may overlap, so that any length is reached
        buckets = mix(buckets[: len(buckets) - step] * np.uint64(BASE) + buckets[step:])
        q += step
    return buckets


def _lowest(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each value and the ``reach`` - 1 after it."""
    n = len(values) - reach + 1
    rows = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, reach)
    forth = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], forth[reach - 1 : reach - 1 + n])


def _entries(docs: DataFrame, length: int) -> DataFrame:
    """Runs of neighbouring suffixes: their bucket, a hash of all they hold, document, start and number."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = -(-length // 4)
        for batch in batches:
            for data, begins, names in _pieces(batch.column(1).to_pylist(), length):
                low = _lowest(mix(rolling(data, q)), length - q + 1)
                cut = np.ones(len(low), bool)
                cut[1:] = low[1:] != low[:-1]
                last = np.minimum(begins[1:] - length + 1, len(low))  # suffixes too close to a text's end
                cut[begins[:-1]] = True
                cut[last[last < len(low)]] = True
                start = np.flatnonzero(cut)
                size = np.diff(np.append(start, len(low)))
                text = np.searchsorted(begins, start, side="right") - 1
                real = start < last[text]
                start, size, text = start[real], size[real], text[real]
                whole = mix(rolling(data, size + length - 1, start) + size.astype(np.uint64))
                yield pa.record_batch(
                    [pa.array(low[start].view(np.int64)), pa.array(whole.view(np.int64)),
                     batch.column(0).take(pa.array(names[text, 0])),
                     pa.array((start - begins[text] + names[text, 1]).astype(np.int32)), pa.array(size.astype(np.int32))],
                    names=["bucket", "whole", "doc_id", "start", "size"])

    return docs.select("doc_id", "text").mapInArrow(
        entries, "bucket long, whole long, doc_id long, start int, size int")


def _halves(low: np.ndarray, start: int, size: int, length: int, q: int) -> Iterator[tuple[int, int, int, int]]:
    """Parts of a run whose strings all hold one stretch: first place, number, and the stretch's ends.

    Each string holds its run's smallest q-gram, so it also holds either the bytes behind that q-gram or
    those before it, about half of its length in both cases. ``low`` has the document's q-grams.
    """
    reach, done = length - q, start
    own = low[start : start + size + reach]
    half = (reach + 1) // 2
    for at in np.flatnonzero(own == own.min()) + start:
        first, last = max(done, at - reach), min(at, start + size - 1)
        near = max(first, at - half + 1)
        if near <= last:
            yield near, last - near + 1, at, at - half + 1 + length
        if first < near and first <= last:
            yield first, min(near, last + 1) - first, at - half, at + q
        done = max(done, at + 1)


def _refined_runs(docs: DataFrame, length: int) -> DataFrame:
    """Parts of the runs in ``runs`` under buckets of longer strings, with the bytes they hold."""
    q = -(-length // 4)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buckets, starts, held = [], [], [], []
            for i, runs in enumerate(batch.column(2).to_pylist()):
                text = batch.column(1)[i].as_py().encode("utf-8", "surrogatepass")
                data = np.frombuffer(text, np.uint8)
                low = mix(rolling(data, q))
                parts = np.array([x for run in runs for x in _halves(low, run["start"], run["size"], length, q)])
                buckets.append(mix(rolling(data, parts[:, 3] - parts[:, 2], parts[:, 2])))
                rows.append(np.full(len(parts), i))
                starts.append(parts[:, 0])
                held += [text[a : a + n + length - 1] for a, n in parts[:, :2].tolist()]
            if rows:
                yield pa.record_batch(
                    [pa.array(np.concatenate(buckets).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(starts).astype(np.int32)), pa.array(held, pa.binary())],
                    names=["bucket", "doc_id", "start", "held"])

    return docs.select("doc_id", "text", "runs").mapInArrow(
        refine, "bucket long, doc_id long, start int, held binary")


def _suffixes(parts: DataFrame, length: int) -> DataFrame:
    """The single suffixes of ``parts``: their bucket once refined to whole strings, document and start."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                held = batch.column(2).to_pylist()
                sizes = np.array([len(h) - length + 1 for h in held])
                begins = np.cumsum([0, *map(len, held)])[:-1]
                rows = np.repeat(np.arange(len(held)), sizes)
                nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found = refined(np.frombuffer(b"".join(held), np.uint8), length)[begins[rows] + nth]
                starts = batch.column(1).to_numpy()[rows] + nth
                yield pa.record_batch([pa.array(found.view(np.int64)), batch.column(0).take(pa.array(rows)),
                                       pa.array(starts.astype(np.int32))], names=["bucket", "doc_id", "start"])

    return parts.select("doc_id", "start", "held").mapInArrow(suffixes, "bucket long, doc_id long, start int")


def _repeated(docs: DataFrame, length: int) -> DataFrame:
    """Runs of suffixes whose first ``length`` bytes an earlier document, or place, has: doc_id, start, size."""
    entries = stored(_entries(docs, length), "repeats-entries")
    shared = stored(entries.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"),
    ).where("n > 1").select("bucket", "mixed"), "repeats-shared")
    hits = stored(entries.join(shared, "bucket"), "repeats-hits")
    released(entries)
    place = F.struct("doc_id", "start")
    strings = stored(hits.groupBy("bucket", "whole").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.first("size").alias("size"),
        F.first("mixed").alias("mixed")), "repeats-strings")
    again = strings.where("n > 1").select("bucket", "whole", "first")
    copies = hits.join(again, ["bucket", "whole"]).where(place != F.col("first")).select("doc_id", "start", "size")
    edges = strings.where("mixed").select("first.doc_id", F.struct("first.start", "size").alias("run")).groupBy(
        "doc_id").agg(F.collect_list("run").alias("runs"))
    parts = stored(_refined_runs(docs.join(edges, "doc_id"), length), "repeats-parts")
    met = stored(parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"), "repeats-met")
    single = stored(_suffixes(parts.join(met, "bucket"), length), "repeats-suffixes")
    released(parts)
    first = stored(single.groupBy("bucket").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("bucket", "first"), "repeats-first")
    found = stored(copies.union(single.join(first, "bucket").where(place != F.col("first"))
                                .select("doc_id", "start", F.lit(1).alias("size"))), "repeats-found")
    released(shared, hits, strings, met, single, first)
    return found


def _own_repeats(buckets: np.ndarray) -> np.ndarray:
    """Places whose string stands earlier in the same text."""
    ordered = np.sort(buckets)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.zeros(0, np.int64)
    order = np.argsort(buckets, kind="stable")
    return order[1:][buckets[order[1:]] == buckets[order[:-1]]]


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, ``removed`` spans (start, size) and the ``kept`` bytes.

    Texts count as UTF-8. Every byte goes that lies in a string of ``length`` bytes which starts earlier too:
    in a document with a smaller doc_id, or before it in the same one. Strings are judged on the input and
    never cross documents. Null and empty texts have no bytes. A row repeated with its doc_id is one
    document, reported per row. A row without doc_id, or whose doc_id names several texts, is compared with
    itself only. An empty table gives an empty result. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    torn = stored(docs.groupBy("doc_id").agg(
        F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"), F.count(F.lit(1)).alias("n"),
    ).where("low <> high OR n > 1").select("doc_id", (F.col("low") != F.col("high")).alias("torn")), "repeats-torn")
    one = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    if not torn.isEmpty():
        again = torn.where("NOT torn").select("doc_id")
        one = one.join(torn, "doc_id", "left_anti").union(
            one.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    marks = _repeated(one, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("marks"))
    if not torn.isEmpty():
        marks = marks.join(torn.where("torn"), "doc_id", "left_anti")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for i in range(len(batch)):
                data = np.frombuffer((batch.column(1)[i].as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if len(data) >= length:
                    own = _own_repeats(refined(data, length))
                    np.add.at(change, own, 1)
                    np.add.at(change, own + length, -1)
                marks = batch.column(2)[i].values
                if marks is not None and len(marks):
                    start, size = (marks.field(k).to_numpy() for k in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                sizes.append(len(data))
                removed.append([{"start": int(a), "size": int(b - a)} for a, b in edge.reshape(-1, 2)])
                kept.append(data[~gone].tobytes())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(marks, "doc_id", "left").mapInArrow(
        cut, f"doc_id long, n_bytes long, removed {_SPANS}, kept binary")
