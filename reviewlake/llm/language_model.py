"""Score texts with a language model, beside the log probability of their words alone.

The model is the small attention network of ``attention``, over the ids of a public subword vocabulary. Word
and subword counts, the classes of subwords, what follows each class and the network's weights are all learned
from every text of the training corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import attention
from reviewlake.llm.hashing import Run, runs
from reviewlake.llm.storage import released, small_batches, stored

#: Training documents that the network's weights are first fitted to, before all of them are gone through.
SAMPLE = 3000
#: Tokens whose weights are averaged together.
TOGETHER = 128
#: The most common subwords, whose company tells the classes of all subwords, and the numbers that sum it up.
COMPANY, SUMMARY = 128, 48
#: Words that make up a larger share of the corpus than one in so many have their counts sent to every task (16
#: bytes each). No more than so many words can. The counts of all others are joined.
COMMON = 4_000_000
#: Distinct words that a task holds at once.
HELD = 1_000_000

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """A byte-pair vocabulary: one token in base64 and its rank per line. ``path`` is read on the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Subwords:
    """Subword ids of words, each with a space before it; words are remembered by their hash."""

    def __init__(self, ranks: Ranks) -> None:
        # Pieces of bounded length keep the time for a word of any length in proportion.
        self.encode = tiktoken.Encoding("subwords", pat_str=r" [^ ]{0,199}|[^ ]{1,200}", mergeable_ranks=ranks,
                                        special_tokens={}).encode_to_numpy
        self.lengths = np.zeros(len(ranks), np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins = self.sizes = np.zeros(0, np.int64)

    def __call__(self, run: Run, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words end to end, and where those of each of ``words`` begin and how many it has.

        ``words`` are distinct hashes in order, and ``first`` has a place in the run for each one."""
        if len(self.known) > HELD:
            self._forget()
        at = np.searchsorted(self.known, words)
        new = np.append(self.known, np.uint64(0))[at] != words
        new |= at == len(self.known)
        if new.any():
            ids, sizes = self._split(run, first[new])
            known = np.concatenate([self.known, words[new]])
            order = np.argsort(known, kind="stable")
            self.known = known[order]
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.known, words)
        return self.ids, self.begins[at], self.sizes[at]

    def _split(self, run: Run, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``first`` end to end, and how many each one has."""
        sizes = run.ends[first] - run.starts[first] + 1
        begins = np.cumsum(sizes) - sizes
        data = run.data[np.arange(sizes.sum()) + np.repeat(run.starts[first] - 1 - begins, sizes)]
        data[begins] = 0x20
        text = data.tobytes().decode("utf-8", "replace")
        ids = self.encode(text).astype(np.int32)
        lengths = self.lengths[ids]
        spaces = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 0x20)
        return ids, np.diff(np.searchsorted(np.cumsum(lengths) - lengths, spaces), append=len(ids))


def _sequences(run: Run, subwords: Subwords) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Subword ids of each text, the run's distinct words, and which of them each word is."""
    found, first, of = np.unique(run.words, return_index=True, return_inverse=True)
    ids, begins, sizes = subwords(run, found, first)
    each = sizes[of]
    ends = np.cumsum(each)
    flat = ids[np.arange(each.sum()) + np.repeat(begins[of] - ends + each, each)]
    bounds = np.searchsorted(run.text, np.arange(run.first + 1, run.first + run.count))
    return np.split(flat, np.append(0, ends)[bounds]), found, of


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts, and how often each one occurs."""
    keys, times = map(np.concatenate, zip(*parts))
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, times, len(keys)).astype(np.int64)


def _encoded(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Rows with each text's subword ids (draw, ids), and rows that count words (by their hash) and subwords in a
    part of the texts (subword, key, times)."""
    kind = _id_type(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, pieces = Subwords(ranks), np.zeros(len(ranks), np.int64)
        held, waiting = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0

        def counted(subword: bool, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            none = pa.nulls(len(keys))
            return pa.record_batch(
                [none.cast(pa.int64()), none.cast(pa.binary()), pa.array(np.full(len(keys), subword)),
                 pa.array(keys.view(np.int64)), pa.array(times)], names=["draw", "ids", "subword", "key", "times"])

        for batch in batches:
            for run in runs(batch.column(1).to_pylist()):
                ids, found, of = _sequences(run, subwords)
                none = pa.nulls(run.count)
                yield pa.record_batch(
                    [batch.column(0).slice(run.first, run.count),
                     pa.array([own.astype(kind).tobytes() for own in ids], pa.binary()), none.cast(pa.bool_()),
                     none.cast(pa.int64()), none.cast(pa.int64())], names=["draw", "ids", "subword", "key", "times"])
                pieces += np.bincount(np.concatenate(ids), minlength=len(ranks))
                held.append((found, np.bincount(of, minlength=len(found))))
                waiting += len(found)
                if waiting > HELD:
                    held, waiting = [_summed(held)], 0
                    if len(held[0][0]) > HELD:
                        yield counted(False, *held.pop())
        if held:
            yield counted(False, *_summed(held))
        yield counted(True, np.flatnonzero(pieces), pieces[pieces > 0])

    return docs.select(F.xxhash64("doc_id"), "text").mapInArrow(
        encode, "draw long, ids binary, subword boolean, key long, times long")


def _id_type(ranks: Ranks) -> np.dtype:
    """The smallest type for the ids of all subwords and of a text's end."""
    return np.min_scalar_type(len(ranks))


def _read(ids: Sequence[bytes], ranks: Ranks) -> list[np.ndarray]:
    return [np.frombuffer(own, _id_type(ranks)) for own in ids]


def _neighbours(texts: DataFrame, ranks: Ranks, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """How often each subword follows or precedes a group of subwords: grp, token, times.

    ``before`` and ``after`` have the group that each subword counts for where it stands before or after
    another, or -1. A text starts after the last subword, its end, and ends with it.
    """
    size, groups = len(before), int(max(before.max(), after.max())) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, end = np.zeros(groups * size, np.int32), np.array([size - 1], _id_type(ranks))
        for batch in batches:
            flat = np.concatenate([end, *chain.from_iterable((ids, end) for ids in _read(batch.column(0).to_pylist(), ranks))])
            for group, near, token in ((before, flat[:-1], flat[1:]), (after, flat[1:], flat[:-1])):
                cells = np.where(group < 0, -size, group * size).astype(np.int32)[near] + token
                cells = np.sort(cells[cells >= 0])  # much faster than counting in place, one by one
                first = np.flatnonzero(np.diff(cells, prepend=-1))
                times[cells[first]] += np.diff(first, append=len(cells))
        found = np.flatnonzero(times)
        yield pa.record_batch([pa.array((found // size).astype(np.int32)), pa.array((found % size).astype(np.int32)),
                               pa.array(times[found].astype(np.int64))], names=["grp", "token", "times"])

    return texts.select("ids").mapInArrow(count, "grp int, token int, times long").groupBy(
        "grp", "token").agg(F.sum("times").alias("times"))


def _company(texts: DataFrame, ranks: Ranks, frequency: np.ndarray) -> np.ndarray:
    """A row of ``SUMMARY`` numbers for each subword, alike for those with the same neighbours."""
    common = np.argsort(-frequency, kind="stable")[:COMPANY]
    before = np.full(len(frequency), -1)
    before[common] = np.arange(len(common))
    after = np.where(before < 0, -1, before + COMPANY)
    mixed = np.random.default_rng(11).normal(0, 1, (2 * COMPANY, SUMMARY)).astype(np.float32)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(1)
            near = np.zeros((len(batch), 2 * COMPANY), np.float32)
            row = np.repeat(np.arange(len(batch)), cells.value_lengths().to_numpy())
            group, times = (part.to_numpy() for part in cells.flatten().flatten())
            near[row, group] = np.sqrt(times)
            yield pa.record_batch([batch.column(0), pa.array([r.tobytes() for r in near @ mixed], pa.binary())],
                                  names=["token", "near"])

    rows = (_neighbours(texts, ranks, before, after).groupBy("token")
            .agg(F.collect_list(F.struct("grp", "times")).alias("cells"))
            .mapInArrow(summed, "token int, near binary").toPandas())
    out = np.zeros((len(frequency), SUMMARY), np.float32)
    if len(rows):
        out[rows["token"]] = np.frombuffer(b"".join(rows["near"]), np.float32).reshape(-1, SUMMARY)
    return out


def _fitted(model: attention.Model, texts: DataFrame, ranks: Ranks) -> attention.Model:
    """``model`` after every text: each task goes on from it over its own texts, and the results are averaged."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, rest = attention.fit_part(
            model, (_read(batch.column(0).to_pylist(), ranks) for batch in batches), len(ranks))
        parts = {k: token[k : k + TOGETHER] for k in range(0, len(token), TOGETHER)} | {-1: rest}
        parts = {k: part.tobytes() for k, part in parts.items() if part.any()}
        yield pa.record_batch([pa.array(list(parts), pa.int32()), pa.array(list(parts.values()), pa.binary())],
                              names=["part", "weights"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(w.as_py(), np.float32).astype(np.float64) for w in table.column("weights"))
        return pa.table({"part": table.column("part")[:1], "weights": pa.array([total.tobytes()], pa.binary())})

    kind = "part int, weights binary"
    rows = texts.select("ids").mapInArrow(fit, kind).groupBy("part").applyInArrow(add, kind).toPandas()
    sums = {part: np.frombuffer(weights, np.float64) for part, weights in zip(rows["part"], rows["weights"])}
    if -1 not in sums:
        return model
    token = np.zeros(model.weights["token"].shape)
    for part, weights in sums.items():
        if part >= 0:
            token[part : part + TOGETHER] = weights.reshape(-1, token.shape[1])
    return attention.merged(model, token, sums[-1])


def score_texts(docs: DataFrame, training: DataFrame, ranks: Ranks, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Both models learn from ``training``. Texts are read with A-Z in lower case; a token is a word between
    ASCII white space, or a text's end. ``base_score`` adds up the log10 shares of a text's tokens among all
    training tokens, each count raised by a half, with room for one unseen token; n_known tokens occur in
    training. ``score`` is the network's log10 probability of the text's subwords and its end. Null and empty
    texts have the end alone. Repeated rows are scored one by one, null doc_ids stay null, and empty tables
    give empty results or, as ``training``, a network that has learned nothing. Other columns are ignored.
    The network is first fitted to ``sample`` training texts, and goes on from there over all of them.
    """
    with small_batches(docs.sparkSession):
        return _scored(docs, training, ranks, sample)


def _scored(docs: DataFrame, training: DataFrame, ranks: Ranks, sample: int) -> DataFrame:
    encoded = stored(_encoded(training, ranks), "words-encoded")
    counts = stored(encoded.where("ids IS NULL").groupBy("subword", "key").agg(F.sum("times").alias("times")),
                    "words-counts")
    words, learned = counts.where("NOT subword"), encoded.where("ids IS NOT NULL").select("draw", "ids")
    documents = learned.count()
    known, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    n, v = total + documents, known + (documents > 0)
    pieces = counts.where("subword").toPandas()
    end = len(ranks)
    frequency = np.zeros(end + 1)
    frequency[pieces["key"]] = pieces["times"]
    frequency[end] = documents
    kind = attention.classes(_company(learned, ranks, frequency), frequency)
    follows = _neighbours(learned, ranks, kind[:-1], np.full(end + 1, -1)).toPandas()
    pairs = np.zeros((attention.CLASSES, end + 1))
    pairs[follows["grp"], follows["token"]] = follows["times"]
    del follows
    first = learned.orderBy("draw", "ids").limit(sample).toPandas()["ids"]
    model = _fitted(attention.train(_read(first, ranks), frequency, kind, pairs, end), learned, ranks)
    released(encoded)
    common = words.where(F.col("times") > total / COMMON).select("key", "times").toPandas().sort_values("key")
    keys, times = common["key"].to_numpy(np.int64), common["times"].to_numpy(np.int64)
    scale = np.log10(n + 0.5 * (v + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, row = Subwords(ranks), TaskContext.get().partitionId() << 33
        for batch in batches:
            for run in runs(batch.column(1).to_pylist()):
                ids, found, of = _sequences(run, subwords)
                text = run.text - run.first
                at = np.minimum(np.searchsorted(keys, found.view(np.int64)), max(0, len(keys) - 1))
                own = np.where(keys[at] == found.view(np.int64), times[at], 0) if len(keys) else np.zeros(len(found))
                rare = own[of] == 0
                base = np.bincount(text, np.where(rare, 0, np.log10(own + 0.5)[of] - scale), run.count)
                bounds = np.searchsorted(text[rare], np.arange(run.count + 1)).astype(np.int32)
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + run.count)), batch.column(0).slice(run.first, run.count),
                     pa.array(np.bincount(text, minlength=run.count) + 1),
                     pa.array(np.bincount(text, ~rare, run.count).astype(np.int64)), pa.array(base),
                     pa.array(list(attention.score(model, ids, end)), pa.float64()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(run.words[rare].view(np.int64)))],
                    names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare"])
                row += run.count

    id_type = dict(docs.dtypes)["doc_id"]
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, f"row long, doc_id {id_type}, n_tokens long, n_known long, base double, score double, rare array<long>"),
        "words-scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "times"), "key", "left")
    more = rare.groupBy("row").agg(
        F.count("times").alias("known"),
        F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5) - F.lit(float(scale))).alias("rest"))
    of_end = float(np.log10(documents + 0.5) - scale)
    return scored.drop("rare").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(documents > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) + of_end).alias("base_score"), "score")
