"""Compress vectors into short codes (product quantisation).

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in a codebook of its
position. The codebooks are fitted by Lloyd's rounds over members that stay where they are: every task owns the
members of some (position, entry, salt), adds them up for the entry's next value and looks for nearer entries, and
only parts that change their entry move to another owner. The salt spreads an entry with very many members over all
tasks. This keeps members in place between rounds, which DataFrames can't express, so the rounds run on an RDD whose
records are packed blocks of members.

Components are whole numbers, so sums and distances are exact and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reviewlake.llm.storage import with_results

#: A component of 1 becomes this number; components beyond plus or minus LIMIT / SCALE count as that.
SCALE, LIMIT = 1024, 1 << 22
#: Parts compared with a codebook at once.
BLOCK = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def _whole(column: pa.Array) -> np.ndarray:
    """Usable vectors of one length as rows of whole numbers."""
    cells = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(cells * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(column), -1)


def _nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and the squared distance."""
    entry, far = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    turned, own = book.T.astype(np.float64), (book**2).sum(1).astype(np.float64)
    for first in range(0, len(parts), BLOCK):
        some = slice(first, first + BLOCK)
        apart = own - 2 * (parts[some].astype(np.float64) @ turned)  # whole numbers below 2 ** 53, so exact
        entry[some] = apart.argmin(1)
        far[some] = apart.min(1).astype(np.int64) + (parts[some].astype(np.int64) ** 2).sum(1)
    return entry, far


def _home(owner: int) -> int:
    """The task of an owner's number."""
    return owner


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks fitted on all usable vectors: whole numbers by part, entry and position within the part.

    An entry starts as the part of one of the vectors with the smallest vec_ids and becomes, in each round, the mean
    of its members, rounded down; without members it stays. Fewer vectors than ``entries``, 256 at most, give fewer
    entries, none give none. Vectors must have a multiple of ``parts`` components; those of another length than most
    are left out. Repeated rows count again, null vec_ids come last. What goes through the driver are codebooks and
    sums of their size.
    """
    ready = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    size = F.size("embedding")
    length = ready.groupBy(size.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return np.zeros((parts, 0, 0), np.int64)
    ready = ready.where(size == length[0])
    start = ready.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    books = np.stack(np.split(_whole(start), parts, axis=1), axis=0)
    count, width = books.shape[1:]
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = np.dtype([("position", "i4"), ("entry", "i4"), ("salt", "i4"), ("part", "i4", (width,))])

    def packed(members: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Members by owner."""
        owner = (members["position"] * entries + members["entry"] + members["salt"]) % tasks
        order = np.argsort(owner, kind="stable")
        found, first = np.unique(owner[order], return_index=True)
        for number, block in zip(found.tolist(), np.split(members[order], first[1:])):
            yield number, block.tobytes()

    def placed(members: np.ndarray, books: np.ndarray) -> np.ndarray:
        """The entry that each member belongs to."""
        out = np.empty(len(members), np.int32)
        for position in range(parts):
            own = np.flatnonzero(members["position"] == position)
            out[own] = _nearest(members["part"][own], books[position])[0]
        return out

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column(1))
            members = np.zeros(parts * len(whole), kind)
            members["part"] = np.concatenate(np.split(whole, parts, axis=1))
            members["position"] = np.repeat(np.arange(parts), len(whole))
            members["salt"] = np.tile(batch.column(0).to_numpy(), parts)
            members["entry"] = placed(members, books)
            owners, blocks = zip(*packed(members)) if len(members) else ((), ())
            yield pa.record_batch([pa.array(owners, pa.int32()), pa.array(blocks, pa.binary())], names=["owner", "block"])

    def totals(blocks: Iterable[tuple[int, bytes]]) -> Iterator[np.ndarray]:
        """Sums and numbers of the members that live in one task."""
        out = np.zeros((parts, count, width + 1), np.int64)
        for _, block in blocks:
            members = np.frombuffer(block, kind)
            at = members["position"], members["entry"]
            np.add.at(out[..., 0], at, 1)
            np.add.at(out[..., 1:], at, members["part"])
        yield out

    def stepped(books: np.ndarray):
        def step(blocks: Iterable[tuple[int, bytes]]) -> Iterator[tuple[int, bytes, bool]]:
            """Each block's members that stay, and those that go to another entry's owner."""
            for owner, block in blocks:
                members = np.frombuffer(block, kind).copy()
                entry = placed(members, books)
                going = entry != members["entry"]
                members["entry"] = entry
                if not going.all():
                    yield owner, members[~going].tobytes(), False
                for other, moved in packed(members[going]):
                    yield other, moved, True
        return step

    salted = ready.select(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(tasks)).cast("int").alias("salt"), "embedding")
    blocks = salted.mapInArrow(first, "owner int, block binary").rdd.map(lambda r: (r[0], bytes(r[1])))
    members, kept = blocks.partitionBy(tasks, _home), []
    for turn in range(rounds):
        if turn:
            step = members.mapPartitions(stepped(books), preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)
            kept.append(step)
            stay = step.filter(lambda r: not r[2]).mapPartitions(lambda rows: (r[:2] for r in rows), True)
            members = stay.union(step.filter(lambda r: r[2]).map(lambda r: r[:2]).partitionBy(tasks, _home))
        sums = members.mapPartitions(totals).treeReduce(np.add)
        number = sums[..., :1]
        books = np.where(number > 0, sums[..., 1:] // np.maximum(number, 1), books)
    for step in kept:
        step.unpersist()
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The usable rows of ``vectors`` without ``embedding``, with ``code`` (a byte for each part) and ``error`` (long).

    ``error`` is the squared distance between the vector, in whole numbers, and what its code stands for. Vectors of
    another length than the codebooks have no code and are left out. Columns named like the new ones give way.
    """
    ready = vectors.where(usable(F.col("embedding")) & (F.size("embedding") == books.shape[0] * books.shape[2]))
    rest = [ready[c] for c in ready.columns if c.lower() != "embedding"]
    packed = ready.select(F.struct(*rest).alias("row"), "embedding")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_nearest(part, book) for part, book in zip(np.split(_whole(batch.column(1)), len(books), 1), books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()),
                                   pa.array(sum(far for _, far in found))], names=["row", "code", "error"])

    kind = StructType([packed.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())])
    return with_results(packed.mapInArrow(encode, kind), "row", {"code": F.col("code"), "error": F.col("error")})
