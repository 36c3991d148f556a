"""Group documents whose sets of word sequences are near equal (Jaccard), without missing a link.

Documents are sets of n-word shingles. In one order of all shingles, rare ones first, two sets that are
similar enough share one of their first few shingles, their prefixes. Documents with the same prefix and
size form one group, so copies are compared once. Groups that share a prefix shingle give candidate
pairs; pairs are expanded to the groups' different sets and verified on whole sets.

Only which documents hang together is asked for, so a pair already known to be connected needs no
check. Every shared shingle first has its documents compared with one of them, a star, in several rounds
with another centre each time. What is then still apart under one shingle is compared pair by pair. A
family of thousands of near copies costs a few comparisons per document instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.components import components
from reviewlake.llm.hashing import mix, shingles
from reviewlake.llm.storage import released, small_batches, stored

#: Shingles whose frequency steers the order. It affects the cost, never the result.
COMMON = 100_000
#: Up to so many pairs travel to all tasks (16 bytes each); more are joined by a shuffle.
FEW = 1_000_000
#: Bytes of text whose sets a task holds at once; a single text may be longer.
PART = 1 << 22
_NONE = np.zeros(0, np.uint64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches cut into runs of rows with about ``PART`` bytes of text in their last column."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // PART)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most repeated shingles, at most ``COMMON``, sorted by hash, and their places from rare to common."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [np.unique(s) for _, s in shingles(batch.column(0).to_pylist(), words)]
            if sets:
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                often = times > 1
                yield pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(times[often])],
                                      names=["shingle", "times"])

    rows = (docs.select("text").mapInArrow(repeated, "shingle long, times long")
            .groupBy("shingle").agg(F.sum("times").alias("times"))
            .orderBy(F.desc("times"), "shingle").limit(COMMON).toPandas())
    hashes = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], (len(hashes) - order).astype(np.uint64)


def _name(own: np.ndarray, size: int = 0) -> np.uint64:
    """A hash of a set of shingles, whatever its order."""
    return mix(mix(own).sum(keepdims=True) + np.uint64(len(own) + (size << 32)))[0]


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([_NONE, *rows]).view(np.int64)))


def _need(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap with which a set of this size can still be similar to another."""
    return -(-size * percent // 100)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: n shingles, ``node`` (hash of the set), ``grp`` (hash of size and prefix), ``prefix``
    and ``last``, the place of the prefix's last shingle in the order of all shingles."""
    common, places = _common_shingles(docs, words)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows = len(batch)
            n, last = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            node, group = np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
            prefixes = [_NONE] * rows
            for i, found in shingles(batch.column(1).to_pylist(), words):
                own = np.unique(found)
                n[i] = len(own)
                node[i] = _name(own)
                order = own >> np.uint64(2)
                if len(common):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    order = np.where(common[at] == own, np.uint64(1 << 62) + places[at], order)
                    sort = np.argsort(order, kind="stable")
                    own, order = own[sort], order[sort]
                prefixes[i] = own[: len(own) - _need(len(own), percent) + 1]
                last[i] = order[len(prefixes[i]) - 1]
                group[i] = _name(prefixes[i], len(own))
            yield pa.record_batch(
                [batch.column(0), pa.array(n), pa.array(node.view(np.int64), mask=n == 0),
                 pa.array(group.view(np.int64)), pa.array(last), _lists(prefixes)],
                names=["doc_id", "n", "node", "grp", "last", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n long, node long, grp long, last long, prefix array<long>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of every text that has words."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = [np.unique(s) for _, s in shingles(batch.column(0).to_pylist(), words)]
            yield pa.record_batch(
                [pa.array([_name(s) for s in found], pa.uint64()).view(pa.int64()), _lists(found)],
                names=["node", "shingles"])

    return texts.select("text").mapInArrow(sets, "node long, shingles array<long>")


def _shared_needed(a: Column, b: Column, percent: int) -> Column:
    """How many shingles the prefixes of two similar sets share at least.

    Sets of sizes x and y overlap in (x + y) * percent / (100 + percent) or more. Of that, what the prefixes
    don't share lies behind the prefix that ends first, where ``_need`` - 1 shingles are left.
    """
    overlap = F.ceil((a["n"] + b["n"]) * F.lit(percent) / F.lit(100 + percent) - F.lit(1e-9))
    ending = F.when(a["last"] <= b["last"], a["n"]).otherwise(b["n"])
    return F.greatest(F.lit(1), overlap - F.ceil(ending * F.lit(percent) / 100) + 1)


def _worth(a: Column, b: Column, percent: int) -> Column:
    """Whether a shingle at these ranks can be the rarest that two similar sets share.

    If prefixes must share s shingles, the rarest of them has s - 1 others behind it in both.
    """
    later = _shared_needed(a, b, percent) - 1
    return ((F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent)
            & (a["behind"] >= later) & (b["behind"] >= later))


def _verified(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar. Only sets in a pair are made and moved."""
    sets = sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    pairs = F.broadcast(pairs) if pairs.count() <= FEW else pairs
    # The first set of a pair travels to the second. Where very many go to one centre, Spark splits its partition.
    going = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")).join(pairs, "a")
    both = F.size(F.array_intersect("x", "y"))
    found = stored(going.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").where(
        both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b"), "jaccard-links")
    released(sets)
    return found


def _named(hits: DataFrame, known: DataFrame | None) -> DataFrame:
    """``hits`` with the component that each set belongs to so far."""
    if known is None:
        return hits.withColumn("component", F.col("set.node"))
    return hits.join(known, F.col("set.node") == F.col("node"), "left").select(
        "shingle", "set", F.coalesce("component", "set.node").alias("component"))


def _connected(hits: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """(node, component) of all linked sets; ``hits`` has the shared prefix shingles of each set."""
    links = known = None
    for turn in count():
        named = stored(_named(hits, known), "jaccard-named")
        # The first centre is the set that has most in common with others, as an original has with its copies.
        draw = F.col("set.own") if turn == 0 else F.xxhash64("set.node", F.lit(turn))
        # Shingles whose sets are all connected already have nothing left to find.
        centres = stored(named.groupBy("shingle").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(draw.alias("draw"), "set", "component")).alias("centre"),
        ).where("low <> high").select("shingle", "centre"), "jaccard-centres")
        a, b = F.col("set"), F.col("centre.set")
        tried = stored(
            named.join(centres, "shingle").where((F.col("component") != F.col("centre.component")))
            .groupBy(a["node"].alias("a"), b["node"].alias("b"))
            .agg(F.count(F.lit(1)).alias("shared"), F.first(_shared_needed(a, b, percent)).alias("needed"))
            .where("shared >= needed").groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best"))
            .select("a", "best.b"), "jaccard-tried")
        released(named, centres)
        found = _verified(tried, sets_of, percent)
        new, of = found.count(), tried.count()
        released(tried)
        if new:
            links = found if links is None else links.union(found)
            known = components(links)
        if new * 10 <= of:
            break
    # What one shingle still holds apart: every pair that is not connected.
    named = stored(_named(hits, known), "jaccard-named")
    apart = stored(named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low <> high").select("shingle"), "jaccard-apart")
    left = stored(named.join(apart, "shingle"), "jaccard-left")
    other = left.select("shingle", F.col("set").alias("other"), F.col("component").alias("apart"))
    a, b = F.col("set"), F.col("other")
    pairs = stored(
        left.join(other, "shingle").where(
            (a["node"] < b["node"]) & (F.col("component") != F.col("apart")) & _worth(a, b, percent))
        .select(a["node"].alias("a"), b["node"].alias("b")).distinct(), "jaccard-pairs")
    released(named, apart, left)
    found = _verified(pairs, sets_of, percent)
    if not found.isEmpty():
        known = components(found if links is None else links.union(found))
    return known


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two documents link when their sets of different ``words``-word shingles overlap in ``percent`` of
    their union or more; component_id is the smallest doc_id reachable by links, itself included. A
    text with fewer words has its whole sequence as its only shingle. Null, empty and blank texts have
    an empty set and link with nothing. Repeated rows link like other copies. A row without doc_id
    takes part and names no component; only when nothing else is in it is the result null. An empty
    table gives an empty result. Other columns are ignored. Sets and shingles are told apart by 64-bit
    hashes.
    """
    with small_batches(docs.sparkSession):
        return _grouped(docs, words, percent)


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    profiles = stored(_profiles(docs, words, percent), "jaccard-profiles")
    rows = stored(profiles.select("doc_id", "n", "node", "grp", "last"), "jaccard-rows")
    nodes = stored(rows.where("n > 0").groupBy("node", "n", "grp", "last").agg(F.min("doc_id").alias("first_id")),
                   "jaccard-sets")
    groups = stored(profiles.where("n > 0").groupBy("grp").agg(
        F.first("prefix").alias("prefix"), (F.min("node") != F.max("node")).alias("several")), "jaccard-groups")
    released(profiles)
    entries = groups.select("grp", "several", F.explode("prefix").alias("shingle"))
    shared = stored(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.max("several").alias("several"))
                    .where("times > 1 OR several").select("shingle", "times"), "jaccard-shared")
    found = entries.select("grp", "shingle").join(shared, "shingle").join(nodes.drop("first_id"), "grp")
    # From the rarest on: ``behind`` counts the shared shingles after each one in its prefix.
    rare_last = Window.partitionBy("node").orderBy(F.desc("times"), "shingle")
    whole = Window.partitionBy("node")
    prefix = F.col("n") - F.ceil(F.col("n") * F.lit(percent) / 100) + 1
    hits = stored(found.select("shingle", "node", "n", "last", (F.row_number().over(rare_last) - 1).alias("behind"),
                               (prefix - F.count(F.lit(1)).over(whole)).alias("own"))
                  .select("shingle", F.struct("node", "n", "last", "behind", "own").alias("set")), "jaccard-hits")
    released(groups, shared)

    def sets_of(wanted: DataFrame) -> DataFrame:
        ids = stored(nodes.join(wanted, "node", "left_semi").select("first_id").distinct(), "jaccard-wanted")
        ids = F.broadcast(ids) if ids.count() <= FEW else ids
        return stored(_sets(docs.join(ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"), words),
                      "jaccard-compared")

    known = _connected(hits, sets_of, percent)
    released(hits)
    if known is None:
        named = nodes.select("node", F.col("first_id").alias("component_id"))
    else:
        placed = nodes.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
        named = placed.select("node", "component").join(
            placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    named = stored(named.select("node", "component_id"), "jaccard-components")
    return rows.join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs``, all of its columns, with the smallest doc_id of each group of ``similar_groups`` only.

    Rows are known by their doc_id: those that share one stay or go together, and rows without one stay.
    """
    copies = stored(similar_groups(docs.select("doc_id", "text"), words, percent)
                    .where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "jaccard-removed")
    removed = (F.broadcast(copies) if copies.count() <= FEW else copies).withColumnRenamed("doc_id", "removed_id")
    return docs.join(removed, docs["doc_id"] == removed["removed_id"], "left_anti")
