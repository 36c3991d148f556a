"""Score texts for toxicity with a bidirectional gated recurrent network, trained with numpy.

Each word enters as a vector of its own and the mean of its 4-byte pieces' vectors, so a stem is known
under endings never seen. The network reads overlapping windows in both directions; attention pools each
window's states into one, and a document scores as its most toxic window. Training follows the same rule:
a document's label teaches the window that scored highest.

The model is fitted on a bounded sample of labelled documents; every text is scored whole, in the task
that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reviewlake.llm.hashing import Run, mix, runs, words

WINDOW, STEP = 64, 32
#: Hashed vectors for pieces, the width of a vector, and the states of each direction.
PIECES, WIDTH, STATES = 1 << 17, 8, 8
#: Words get a vector of their own from so many training texts on; others count by their pieces alone.
SEEN = 4
#: Labelled documents of each label that training reads at most.
SAMPLE = 2500

Model = dict[str, np.ndarray]


def _start(known: np.ndarray, seed: int) -> Model:
    r = np.random.default_rng(seed)

    def s(*shape: int) -> np.ndarray:
        return r.normal(0, 1, shape).astype(np.float32)

    return {"word": np.zeros((len(known) + 1, WIDTH), np.float32), "piece": 0.3 * s(PIECES, WIDTH),
            "in": 0.3 * s(2, 2 * WIDTH, 3 * STATES), "bias": np.zeros((2, 1, 3 * STATES), np.float32),
            "state": 0.3 * s(2, STATES, 3 * STATES), "look": 0.3 * s(2 * STATES),
            "out": 0.3 * s(2 * STATES), "base": np.full(1, -1, np.float32)}


class Words:
    """The distinct words of a run: for each its row in the word table and its pieces' rows."""

    def __init__(self, run: Run, known: np.ndarray) -> None:
        found, first, self.of = np.unique(run.words, return_index=True, return_inverse=True)
        data = np.where(run.data < 33, 32, run.data).astype(np.uint32)
        pieces = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
        starts = np.minimum(run.starts[first] - 1, max(0, len(pieces) - 1))
        sizes = np.maximum(1, run.ends[first] - starts - 2)
        sizes = np.minimum(sizes, len(pieces) - starts)
        self.begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - self.begins, sizes)
        self.pieces = (mix(pieces[at].astype(np.uint64)) % np.uint64(PIECES)).astype(np.int64)
        at = np.searchsorted(known, found)
        self.words = np.where(np.append(known, 0)[at] == found, at, len(known))
        self.sizes = sizes

    def vectors(self, m: Model) -> np.ndarray:
        mean = np.add.reduceat(m["piece"][self.pieces], self.begins) / self.sizes[:, None] if len(self.words) else \
            np.zeros((0, WIDTH), np.float32)
        return np.concatenate([m["word"][self.words], mean], 1, dtype=np.float32)


def windows(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over each text: text index, first word and number of words.

    The last window ends with the text; a text without words gives one empty window.
    """
    bounds = np.searchsorted(run.text, np.arange(run.first, run.first + run.count + 1))
    size = np.diff(bounds)
    number = 1 + np.maximum(0, -(-(size - WINDOW) // STEP))
    text = np.repeat(np.arange(run.count), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = np.minimum(nth * STEP, np.maximum(0, size[text] - WINDOW))
    return text, bounds[text] + start, np.minimum(size[text], WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(m: Model, inputs: np.ndarray, ids: np.ndarray, keep: bool) -> tuple[np.ndarray, dict]:
    """Scores of windows ``ids`` (windows, words); ``inputs`` has each word's gates for both directions.

    The last row of ``inputs`` stands for no word: it leaves the state as it is.
    """
    n, length = ids.shape
    states = np.zeros((length + 1, 2, n, STATES), np.float32)
    gates = np.zeros((length, 2, n, 4 * STATES), np.float32) if keep else None
    h = states[0]
    for t in range(length):
        x = np.stack([inputs[0][ids[:, t]], inputs[1][ids[:, length - 1 - t]]])
        u = h @ m["state"]
        rz = _sigmoid(x[..., : 2 * STATES] + u[..., : 2 * STATES])
        r, z = rz[..., :STATES], rz[..., STATES:]
        new = np.tanh(x[..., 2 * STATES :] + r * u[..., 2 * STATES :])
        if keep:
            gates[t] = np.concatenate([rz, new, u[..., 2 * STATES :]], -1)
        h = states[t + 1] = new + z * (h - new)
    both = np.concatenate([states[1:, 0], states[:0:-1, 1]], -1).transpose(1, 0, 2)
    look = both @ m["look"] - 1e4 * (ids == inputs.shape[1] - 1)
    weight = np.exp(look - look.max(1, keepdims=True))
    weight /= weight.sum(1, keepdims=True)
    pooled = (weight[:, None, :] @ both)[:, 0]
    return pooled @ m["out"] + m["base"][0], {"states": states, "gates": gates, "both": both, "weight": weight,
                                             "pooled": pooled}


def _gates(m: Model, vectors: np.ndarray) -> np.ndarray:
    """Each word's contribution to the gates, and a last row that keeps the state."""
    x = vectors @ m["in"] + m["bias"]
    none = np.zeros((2, 1, 3 * STATES), np.float32)
    none[..., STATES : 2 * STATES] = 40
    return np.concatenate([x, none], 1)


def _ids(own: Words, start: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    at = start[:, None] + np.arange(length)
    inside = np.arange(length) < size[:, None]
    row = np.append(own.of, 0)[np.minimum(at, len(own.of))]
    return np.where(inside, row, len(own.words))


def _step(m: Model, known: np.ndarray, run: Run, labels: np.ndarray, weights: np.ndarray) -> tuple[Model, float]:
    """Gradients for one batch of documents, and its loss."""
    own = Words(run, known)
    text, start, size = windows(run)
    vectors = own.vectors(m)
    inputs = _gates(m, vectors)
    ids = _ids(own, start, size, WINDOW)
    score, _ = _forward(m, inputs, ids, False)
    best = np.lexsort((score, text))[np.cumsum(np.bincount(text)) - 1]  # each document's highest window
    ids = ids[best]
    score, c = _forward(m, inputs, ids, True)
    p = _sigmoid(score)
    loss = -np.mean(weights * np.log(np.where(labels == 1, p, 1 - p) + 1e-7))
    d = ((p - labels) * weights / len(labels)).astype(np.float32)
    g: Model = {"out": d @ c["pooled"], "base": d.sum(keepdims=True)}
    d_pooled = d[:, None] * m["out"]
    d_weight = (c["both"] @ d_pooled[:, :, None])[:, :, 0]
    d_look = c["weight"] * (d_weight - (c["weight"] * d_weight).sum(1, keepdims=True))
    g["look"] = np.einsum("nt,nth->h", d_look, c["both"])
    d_both = c["weight"][:, :, None] * d_pooled[:, None] + d_look[:, :, None] * m["look"]
    d_h = np.zeros((2, len(ids), STATES), np.float32)
    g["state"] = np.zeros_like(m["state"])
    length = ids.shape[1]
    d_x = np.zeros((2, length, len(ids), 3 * STATES), np.float32)
    for t in range(length - 1, -1, -1):
        d_h += np.stack([d_both[:, t, :STATES], d_both[:, length - 1 - t, STATES:]])
        r, z, new, u = np.split(c["gates"][t], 4, -1)
        h = c["states"][t]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (h - new) * z * (1 - z)
        d_r = d_new * u * r * (1 - r)
        d_u = np.concatenate([d_r, d_z, d_new * r], -1)
        g["state"] += h.transpose(0, 2, 1) @ d_u
        d_x[0, t], d_x[1, length - 1 - t] = x = np.concatenate([d_r, d_z, d_new], -1)
        d_h = d_h * z + d_u @ m["state"].transpose(0, 2, 1)
    flat = ids.T.ravel()
    used, place = np.unique(flat, return_inverse=True)
    order = np.argsort(place, kind="stable")
    begins = np.searchsorted(place[order], np.arange(len(used)))
    d_gates = np.add.reduceat(d_x.reshape(2, -1, 3 * STATES)[:, order], begins, axis=1)
    real = used < len(own.words)
    used, d_gates = used[real], d_gates[:, real]
    g["in"], g["bias"] = vectors[used].T @ d_gates, d_gates.sum(1, keepdims=True)
    d_vectors = (d_gates @ m["in"].transpose(0, 2, 1)).sum(0)
    g["word"], g["piece"] = np.zeros_like(m["word"]), np.zeros_like(m["piece"])
    np.add.at(g["word"], own.words[used], d_vectors[:, :WIDTH])
    g["word"][-1] = 0
    share = np.zeros((len(own.words), WIDTH), np.float32)
    share[used] = d_vectors[:, WIDTH:] / own.sizes[used, None]
    np.add.at(g["piece"], own.pieces, np.repeat(share, own.sizes, 0))
    return g, float(loss)


def train(texts: Sequence[str], labels: np.ndarray, steps: int = 400, batch: int = 64, seed: int = 3) -> Model:
    """Fit the network to labelled texts (1: toxic) with Adam; both labels weigh the same together."""
    found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.unique(w) for _, w in words(texts)]]),
                             return_counts=True)
    known = found[times >= SEEN]
    m, r = _start(known, seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in m.items()}
    second = {k: np.zeros_like(v) for k, v in m.items()}
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    turn, rounds = 0, -(-steps // -(-len(texts) // batch)) if len(texts) else 0
    total = rounds * -(-len(texts) // batch)
    for _ in range(rounds):
        order = r.permutation(len(texts))
        for k in range(0, len(order), batch):
            chosen = order[k : k + batch]
            run, = runs([texts[i] for i in chosen], None)
            y = labels[chosen].astype(np.float32)
            g, _ = _step(m, known, run, y, np.where(y == 1, 0.5 / share, 0.5 / (1 - share)))
            turn += 1
            rate = 0.01 * (1 - turn / (total + 1))
            for name, d in g.items():
                first[name] += 0.1 * (d - first[name])
                second[name] += 0.01 * (d * d - second[name])
                m[name] -= rate * (first[name] / (1 - 0.9**turn)) / (np.sqrt(second[name] / (1 - 0.99**turn)) + 1e-6)
    return m | {"known": known}


def score_texts(m: Model, texts: Sequence[str | None]) -> np.ndarray:
    """Probability that each text is toxic; null and empty texts get that of no words."""
    out = np.zeros(len(texts))
    for run in runs(texts):
        own = Words(run, m["known"])
        inputs = _gates(m, own.vectors(m))
        text, start, size = windows(run)
        best = np.full(run.count, -np.inf)
        short = size <= WINDOW // 4  # padding a few words to a whole window would be wasted work
        for part, length in ((np.flatnonzero(short), WINDOW // 4), (np.flatnonzero(~short), WINDOW)):
            for k in range(0, len(part), 2048):
                some = part[k : k + 2048]
                score, _ = _forward(m, inputs, _ids(own, start[some], size[some], length), False)
                np.maximum.at(best, text[some], score)
        out[run.first : run.first + run.count] = _sigmoid(best)
    return out


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model of ``labels.toxic`` (0 or 1), from at most ``sample`` documents of each label.

    The sample is drawn by a hash of doc_id, so it is the same in every run. Labels other than 0 and 1
    and documents without text are left out. Without any label the model is untrained.
    """
    from_labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = None
    for label in (0, 1):
        part = from_labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        drawn = part if drawn is None else drawn.union(part)
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").select("text", "toxic").toPandas())
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs``, all of its columns, with ``toxicity`` (0 to 1).

    A column of that name is replaced. Null, empty and blank texts get the score of no words; repeated
    rows score alike; an empty table stays empty. Other columns never influence the score.
    """
    rows = docs.drop("toxicity")
    at = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(score_texts(model, batch.column(at).to_pylist()))
            yield pa.record_batch([*batch.columns, found], names=[*batch.schema.names, "toxicity"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("toxicity", DoubleType())]))
