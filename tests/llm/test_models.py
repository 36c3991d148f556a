"""Trained operators: held-out accuracy on made-up texts, and defined results for odd rows."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from reviewlake.llm import attention, language_model, quality, toxicity
from reviewlake.llm.hashing import runs
from tests.llm.rows import documents, odd_texts, prose


def test_toxicity_finds_unseen_endings(spark):
    # "grumf" stands for an insult; it is an invented stem with changing endings.
    texts = [prose(40, k) + (f" grumf{prose(1, 5000 + k)} " * 3 + prose(20, 9000 + k) if k % 3 == 0 else "") for k in range(1500)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(1200)] + [(None, 1), (5000, None)],
                                   "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs.withColumnRenamed("node", "toxicity"), toxicity.fit(docs, labels))
    held_out = [r for r in scored.collect() if r.doc_id >= 1200]
    assert sum((r.toxicity >= 0.3) == (r.doc_id % 3 == 0) for r in held_out) >= 285


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, odd_texts())
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(scores) == len(odd_texts()) and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] == scores[3] and scores[0] == pytest.approx(scores[5])
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_quality_is_learned_without_bad_examples(spark):
    def text(k):
        return prose(80, k) if k % 4 else " ".join(w.upper() + "!!" for w in prose(80, k).split())

    docs = documents(spark, [text(k) for k in range(600)] + odd_texts())
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in quality.quality_scores(docs, quality.fit(docs, labels)).collect()}
    assert len(scores) == 600 + len(odd_texts()) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.5) == (k % 4 > 0) for k in range(400, 600)) >= 190


def test_language_model_scores_and_word_counts(spark, tmp_path):
    # A vocabulary of single bytes and a few pairs is enough here.
    ranks = {bytes([b]): b for b in range(256)} | {b" k": 256, b"lo": 257, b"re": 258}
    texts = [prose(60, k) for k in range(60)] + odd_texts()[:7]
    docs = documents(spark, texts)
    training = docs.where("doc_id < 50 OR doc_id >= 60")
    got = {r.doc_id: r for r in language_model.score_texts(docs, training, ranks).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for k, own in enumerate(tokens) if not 50 <= k < 60 for w in own)
    total, words = sum(counts.values()), len(counts)
    for k, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (words + 1))) for w in own)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[k].base_score == pytest.approx(base)
    uniform = sum(-math.log10(260) * len(texts[k]) for k in range(50, 60))
    assert sum(got[k].score for k in range(50, 60)) > 0.6 * uniform
    assert language_model.score_texts(docs.limit(0), docs.limit(0), ranks).count() == 0


def test_language_model_knows_words_outside_the_sample(spark, monkeypatch):
    # Made-up texts: each of four marks is followed by a word of its kind. The sample lacks most of the words.
    r = random.Random(5)
    kinds = [[f"{kind}{k}" for k in range(500)] for kind in "abcd"]
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {f" {word}".encode(): 256 + k for k, word in enumerate(itertools.chain("wxyz", *kinds))}
    texts = [" ".join(f"{'wxyz'[k]} {r.choice(kinds[k])}" for k in r.choices(range(4), k=50)) for _ in range(1000)]
    models, train = [], attention.train
    monkeypatch.setattr(attention, "train", lambda *given: models.append(train(*given, steps=5)) or models[-1])
    docs = documents(spark, texts)
    assert language_model.score_texts(docs.limit(5), docs, ranks, sample=20).count() == 5
    kind, share = models[0].kind, models[0].share.astype(float)
    words = range(260, 2260)
    found = Counter((kind[w], (w - 260) // 500) for w in words)
    assert sum(max(found[c, k] for k in range(4)) for c in set(kind[260:2260])) >= 0.95 * len(words)
    # After its own mark, a word is as likely within its class as the whole corpus has it.
    counts = Counter(itertools.chain(*map(str.split, texts)))
    names = list(itertools.chain(*kinds))
    in_class = Counter()
    for w in words:
        in_class[kind[w]] += counts[names[w - 260]]
    for w in words:
        own = math.log(counts[names[w - 260]] / in_class[kind[w]])
        assert share[kind[256 + (w - 260) // 500], w] == pytest.approx(own, abs=0.3)


def test_language_model_learns_from_every_text(spark):
    # Made-up texts: two words take turns, which only the network can tell, and its first fit is left out.
    ranks = {bytes([b]): b for b in range(256)} | {b" x": 256, b" y": 257}
    docs = documents(spark, ["x y " * 200] * 3000).repartition(3, "doc_id")
    test = language_model.score_texts(docs.limit(1), docs, ranks, sample=0).first()
    assert test.score > 0.5 * 400 * math.log10(0.5)


def test_subwords_are_those_of_each_word_and_come_from_one_call():
    ranks = {bytes([b]): b for b in range(256)} | {b" k": 256, b"lo": 257, b"re": 258, b"xx": 259, b"xxxx": 260}
    plain = tiktoken.Encoding("plain", pat_str=r"[\s\S]{1,200}", mergeable_ranks=ranks, special_tokens={})
    # Made-up texts, some with broken characters, words longer than a piece, and spaces that part no words.
    texts = [prose(60, 1), None, "", "\ud800lo re\ud800 \udfff", "x" * 1003 + " kre\tkre", "é" * 401 + "\n日本 a\x85b　c\x1cd"]
    subwords, calls = language_model.Subwords(ranks), []
    encode = subwords.encode
    subwords.encode = lambda text: calls.append(text) or encode(text)
    for _ in range(2):  # the second time, all words are known
        for run in runs(texts):
            found = language_model._sequences(run, subwords)[0]
            for text, ids in zip(texts, found, strict=True):
                words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode("utf-8", "surrogatepass").lower())
                assert ids.tolist() == [i for w in words for i in plain.encode_ordinary(" " + w.decode("utf-8", "replace"))]
    assert len(calls) == 1


def test_attention_gradients_follow_the_loss():
    r, end, none = np.random.default_rng(3), 40, 41
    texts = [r.integers(0, end, size) for size in (5, 70, 2000, 0, 130)]
    counts = np.bincount(np.concatenate(texts), minlength=none).astype(float)
    kind = attention.classes(r.normal(0, 1, (none, 8)), counts)
    model = attention.train(texts, counts, kind, np.zeros((attention.CLASSES, none)), end, steps=20)
    model.share[:] = 0
    inputs, targets = attention.blocks(texts, end, none)
    kinds = np.where(targets == none, -1, kind[targets])
    found, tokens = attention._gradients(model.weights, inputs, kinds, none)

    def loss(name, step):
        w = dict(model.weights)
        w[name] = w[name].copy()
        w[name][tokens if name == "token" else ...] += step.astype(np.float32)
        return -attention.log_shares(attention.Model(w, kind, model.share), inputs, targets, none).sum(
            dtype=float) / np.count_nonzero(kinds >= 0)

    for name, gradient in found.items():
        steep = np.linalg.norm(gradient)
        step = gradient * (0.02 / steep)
        assert (loss(name, step) - loss(name, -step)) / 0.04 == pytest.approx(steep, rel=0.03), name
