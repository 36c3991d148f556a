"""Judge text quality from trusted good texts and unlabelled web text alone (positive-unlabelled learning).

Nobody labels all the ways in which a text can be bad. The classifier therefore sees good texts and a mix
of everything, and an estimate of how much of the mix is good. From these three the risk of calling bad text
good follows without one bad example; it is kept from going below zero, which it could only do by
overfitting (the non-negative risk estimator of Kiryo and others, 2017).

Texts are described by their bytes and by how much they repeat themselves. The fit uses bounded samples;
every text is scored whole, in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reviewlake.llm.hashing import sequences, words

#: Trusted and unlabelled documents that the fit reads at most.
TRUSTED, UNLABELLED = 6000, 18000
HIDDEN = 24


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d


def describe(texts: Sequence[str | None]) -> np.ndarray:
    """One row of features per text: square roots of its byte shares, then lengths and repetition."""
    out = np.zeros((len(texts), 256 + 8), np.float32)
    own = dict(words(texts))
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        if i not in own:
            continue
        found, lines = own[i], [x for x in text.split("\n") if x]
        times = np.unique(found, return_counts=True)[1]
        runs = sequences(found, 5)
        out[i, :256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
        out[i, 256:] = (np.log1p(len(found)), np.log1p(len(data) / len(found)), len(times) / len(found),
                        times.max() / len(found), np.mean(found[1:] == found[:-1]) if len(found) > 1 else 0,
                        len(np.unique(runs)) / len(runs), len(set(lines)) / len(lines),
                        np.log1p(len(found) / len(lines)))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def train(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500, seed: int = 5) -> Model:
    """Minimise the non-negative risk over features of good and of unlabelled texts.

    ``prior`` is the share of good texts among the unlabelled ones.
    """
    r = np.random.default_rng(seed)
    both = np.concatenate([good, mixed]) if len(mixed) else good
    mean = both.mean(0) if len(both) else np.zeros(264, np.float32)
    scale = both.std(0) + 0.02 if len(both) else np.ones(264, np.float32)
    w = [r.normal(0, 0.05, (264, HIDDEN)), np.zeros(HIDDEN), r.normal(0, 0.3, HIDDEN), np.zeros(1)]
    model = Model(mean, scale, w)
    if not len(good) or not len(mixed):
        w[2][:] = 0
        w[3][:] = np.log(prior / (1 - prior))
        return model
    good, mixed = (good - mean) / scale, (mixed - mean) / scale
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        x = np.concatenate([good[r.integers(0, len(good), 256)], mixed[r.integers(0, len(mixed), 768)]])
        hidden = np.tanh(x @ w[0] + w[1])
        p = _sigmoid(hidden @ w[2] + w[3])
        slope = p * (1 - p)  # of the loss of calling a text good: p for bad texts, 1 - p for good ones
        bad_risk = p[256:].mean() - prior * p[:256].mean()
        d = np.concatenate([-prior * slope[:256] / 256, np.zeros(768)])
        away = np.concatenate([-prior * slope[:256] / 256, slope[256:] / 768])
        d = d + away if bad_risk >= 0 else -away  # below zero, step back from the overfit
        back = d[:, None] * w[2] * (1 - hidden * hidden)
        for k, g in enumerate((x.T @ back + 1e-5 * w[0], back.sum(0), hidden.T @ d, d.sum(keepdims=True))):
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            w[k] -= 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, trusted: int = TRUSTED, unlabelled: int = UNLABELLED) -> Model:
    """Fit to the documents with ``labels.quality`` = 1 and to documents of any kind.

    Both samples are drawn by a hash of doc_id, at most ``trusted`` and ``unlabelled`` documents. The share
    of good text is estimated as the share of ones among the labels, smoothed; labels of other documents
    serve for nothing else. Without labels every text scores near one half.
    """
    known = labels.where(F.col("quality").isin(0, 1))
    good, every = known.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count(F.lit(1))).first()
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("quality = 1").select("doc_id").orderBy(*by_hash).limit(trusted).withColumn("good", F.lit(True))
    mixed = docs.select("doc_id").orderBy(*by_hash).limit(unlabelled).withColumn("good", F.lit(False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = describe(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array([x.tobytes() for x in rows], pa.binary()), batch.column(1)],
                                  names=["features", "good"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen.union(mixed)), "doc_id")
            .select("text", "good").mapInArrow(features, "features binary, good boolean")
            .orderBy("good", "features").toPandas())
    x = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, 264)
    is_good = rows["good"].to_numpy(bool)
    return train(x[is_good], x[~is_good], (good + 1) / (every + 2))


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs``, all of its columns, with ``quality_score`` (0 to 1, higher is better).

    A column of that name is replaced. Null, empty and blank texts are described by zeros and score like
    one another; repeated rows score alike; an empty table stays empty. Other columns never influence
    the score.
    """
    rows = docs.drop("quality_score")
    at = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _sigmoid(model.logits(describe(batch.column(at).to_pylist())))
            yield pa.record_batch([*batch.columns, pa.array(found, pa.float64())],
                                  names=[*batch.schema.names, "quality_score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("quality_score", DoubleType())]))
