"""Find passages of test items in training text, also edited ones.

A document that shares any word n-gram with a test item is aligned with it by Smith-Waterman wherever enough
of the item's words stand together, so replaced, added and missing words lower the score instead of hiding
the passage.

Test items are few beside the corpus. They are taken in blocks of bounded size; each block travels to
the tasks that read the documents, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reviewlake.llm.hashing import sequences, words

#: Characters of test items sent to a task at once.
BLOCK_CHARS = 8_000_000


@dataclass
class Items:
    """A block of test items, their words as numbers in ``vocabulary``, and their n-grams sorted by hash."""

    ids: list
    vocabulary: np.ndarray
    words: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    n: int


def _items(rows: Sequence[tuple], n: int) -> Items:
    found = dict(words([text for _, text in rows]))
    texts = [found.get(i, np.zeros(0, np.uint64)) for i in range(len(rows))]
    own = [np.unique(sequences(t, n)) for t in texts]
    grams = np.concatenate([np.zeros(0, np.uint64), *own])
    item = np.repeat(np.arange(len(rows)), [len(g) for g in own])
    order = np.argsort(grams, kind="stable")
    vocabulary, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]), return_inverse=True)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    return Items([i for i, _ in rows], vocabulary, numbers, begins, sizes, grams[order], item[order], n)


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment: its score, and the last word in ``text`` and in ``item``.

    An equal word scores 1; a replaced, added or missing word costs 1.
    """
    steps = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), (0, -1, -1)
    for j, word in enumerate(item):
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words that only the text has
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), at - 1, j)
    return best


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, end to end."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def _candidates(own: np.ndarray, text: np.ndarray, items: Items, least: float) -> np.ndarray:
    """Items that share an n-gram with the document and have enough words that it holds anywhere."""
    grams = np.unique(sequences(own, items.n))
    low = np.searchsorted(items.grams, grams)
    some = np.unique(items.item[_ranges(low, np.searchsorted(items.grams, grams, side="right") - low)])
    if not len(some):
        return some
    held = np.zeros(len(items.vocabulary) + 1, bool)
    held[text] = True
    sizes = items.sizes[some]
    known = held[items.words[_ranges(items.begins[some], sizes)]]
    shared = np.add.reduceat(known, np.cumsum(sizes) - sizes, dtype=np.int64)
    return some[shared >= least * sizes]


def _matches(own: np.ndarray, items: Items, least: float) -> Iterator[tuple[int, float, int, int]]:
    """Items found in one document: item, share of its best score, first and last word in the document.

    A word that the item lacks costs 1 in any alignment, and any other gains 1 at most. Only where the sum of
    these can reach the least score are the texts aligned, so nothing that scores enough is passed over.
    """
    unknown = len(items.vocabulary)
    text = np.minimum(np.searchsorted(items.vocabulary, own), unknown - 1)
    text[items.vocabulary[text] != own] = unknown
    shared = np.zeros(unknown + 1, bool)
    for k in _candidates(own, text, items, least).tolist():
        item, best = items.words[items.begins[k] : items.begins[k] + items.sizes[k]], (0.0, 0, 0)
        shared[item] = True
        total = np.append(0, np.cumsum(np.where(shared[text], 1, -1)))
        shared[item] = False
        ends = np.flatnonzero(total[1:] - np.minimum.accumulate(total)[:-1] >= least * len(item))
        reach = int((2 - least) * len(item)) + 1  # words that a passage with enough score spans at most
        for run in np.split(ends, np.flatnonzero(np.diff(ends) > reach) + 1) if len(ends) else ():
            a = max(0, int(run[0]) - reach)
            window = text[a : int(run[-1]) + 1]
            score, end, j = align(window, item)
            if score >= least * len(item) and score / len(item) > best[0]:
                back = align(window[end::-1], item[j::-1])[1]
                best = (score / len(item), a + end - back, a + end)
        if best[0]:
            yield k, *best


def _blocks(benchmark: DataFrame, n: int) -> Iterator[Items]:
    tests = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    chars = tests.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS)
    for k in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        items = _items([tuple(r) for r in part.orderBy("item_id", "text").collect()], n)
        if len(items.grams):
            yield items


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, n: int = 3) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, score, first_word, last_word.

    ``score`` is the best alignment's score divided by the item's number of words: 1 for an exact copy;
    an item counts as found from ``least``, if the document has ``n`` of its words in a row. The words are
    counted from 0 in the document. Case of A-Z is ignored. An item of fewer than ``n`` words is found only
    where it is the whole text. Null and empty texts match nothing; repeated rows are reported one by one,
    repeated items once; rows without an id are reported with a null id. Where either table is empty, so is
    the result. Other columns are ignored.
    """
    out = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}"
    kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    out += ", score double, first_word long, last_word long"
    found = docs.sparkSession.createDataFrame([], out)
    for items in _blocks(benchmark, n):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *match) for i, own in words(batch.column(1).to_pylist())
                        for match in _matches(own, items, least)]
                if rows:
                    doc, item, score, first, last = zip(*rows)
                    yield pa.record_batch(
                        [batch.column(0).take(pa.array(doc)), pa.array([items.ids[k] for k in item], kind),
                         pa.array(score), pa.array(first), pa.array(last)],
                        names=["doc_id", "item_id", "score", "first_word", "last_word"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, out))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, n: int = 3) -> DataFrame:
    """``docs``, all of its columns, without the rows that hold a test item as ``leaked_items`` finds them."""
    at = docs.columns.index("text")
    for items in _blocks(benchmark, n):

        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(len(batch), bool)
                for i, own in words(batch.column(at).to_pylist()):
                    kept[i] = next(_matches(own, items, least), None) is None
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
