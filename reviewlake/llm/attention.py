"""A small causal self-attention language model over subword ids, trained and run with numpy.

Each token looks back over the last ``SPAN`` tokens. What it finds, with the token itself, predicts the class
of the next token; within its class a token is as likely as in the corpus after the same class. Classes are
learned from the company that tokens keep. They, the counts within them and the network's weights cover the whole
training corpus: tasks go on from one first fit, each over its own texts, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Tokens that each token looks back on, itself included.
SPAN = 32
WIDTH, LOOK, CLASSES = 24, 8, 96
#: Windows gone through at a time, so that what is worked out for them stays in a core's cache.
CACHED = 48
#: Weight of the corpus-wide counts beside those after one class, in tokens.
SMOOTH = 20

Weights = dict[str, np.ndarray]


@dataclass
class Model:
    """``kind`` is each token's class, and ``share`` its natural log probability within that class after each
    class of the token before."""

    weights: Weights
    kind: np.ndarray
    share: np.ndarray


def blocks(texts: Sequence[np.ndarray], end: int, none: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows over token sequences: 2 * SPAN inputs each, and the SPAN tokens that follow the later half.

    Windows overlap by half, so each token is predicted once, from ``SPAN`` tokens before it. A text starts
    after ``end`` and ends with it; ``none`` fills what lies outside.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    padded = -(-sizes // SPAN) * SPAN
    begins = np.cumsum(padded) - padded
    inputs = np.full(padded.sum(), none, np.int32)
    targets = inputs.copy()
    flat = np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int32)
    at = np.arange(len(flat)) + np.repeat(begins - np.cumsum(sizes - 1) + sizes - 1, sizes - 1)
    targets[at] = flat
    targets[begins + sizes - 1] = end
    inputs[at + 1] = flat
    inputs[begins] = end
    later = inputs.reshape(-1, SPAN)
    before = np.full_like(later, none)
    before[1:] = later[:-1]
    before[begins // SPAN] = none
    return np.concatenate([before, later], 1), targets.reshape(-1, SPAN)


def _band(bias: np.ndarray) -> np.ndarray:
    """Weight of each distance; 0 for later tokens and for those too far back."""
    back = np.arange(SPAN)[:, None] + SPAN - np.arange(2 * SPAN)
    return np.where((back >= 0) & (back < SPAN), np.exp(bias[np.clip(back, 0, SPAN - 1)]), 0).astype(np.float32)


def _exp(x: np.ndarray) -> None:
    """Powers of e in place, none of them infinite."""
    if x.size and x.max() > 60:
        np.minimum(x, 60, out=x)
    np.exp(x, out=x)


def _to_classes(w: Weights) -> np.ndarray:
    """Weights of the classes for a token, what it finds, and 1."""
    return np.concatenate([w["out"], w["base"][None]]).T.copy()


@dataclass
class _View:
    """What the tokens of the later halves find. ``x`` has a row for each token of each window, ``weight`` what those
    count for; the others have a column for each token of the later halves. ``both`` is a token, the mean of what
    it finds, and 1; ``ask`` is what it looks for, and ``over`` one over the sum of its weights."""

    x: np.ndarray
    ask: np.ndarray
    weight: np.ndarray
    over: np.ndarray
    both: np.ndarray


def _by_window(columns: np.ndarray) -> np.ndarray:
    """The columns of each window's tokens."""
    return columns.reshape(len(columns), -1, SPAN).transpose(1, 0, 2)


def _attend(table: np.ndarray, link: np.ndarray, inputs: np.ndarray, band: np.ndarray) -> _View:
    """Look back within windows of rows of ``table``. Its last column is 1, and 0 for no token, whose row is all zeros:
    it adds up the weights."""
    x, both = table.take(inputs, 0), np.empty((2 * WIDTH + 1, len(inputs) * SPAN), np.float32)
    both[:WIDTH] = x[:, SPAN:, :WIDTH].reshape(-1, WIDTH).T
    ask = link.T @ both[:WIDTH]
    weight = _by_window(ask).transpose(0, 2, 1) @ x[..., :WIDTH].transpose(0, 2, 1)
    _exp(weight)
    weight *= band
    found = np.empty((WIDTH + 1, both.shape[1]), np.float32)
    np.matmul(x.transpose(0, 2, 1), weight.transpose(0, 2, 1), out=_by_window(found))
    over = 1 / (found[WIDTH] + np.float32(1e-20))
    np.multiply(found[:WIDTH], over, out=both[WIDTH:-1])
    both[-1] = 1
    return _View(x, ask, weight, over, both)


def log_shares(model: Model, inputs: np.ndarray, targets: np.ndarray, none: int) -> np.ndarray:
    """Natural log probability of every target, 0 where there is none."""
    w, out = model.weights, np.zeros(targets.shape, np.float32)
    link, to_classes, band, ones = w["ask"] @ w["key"].T, _to_classes(w), _band(w["near"]), np.ones(CLASSES, np.float32)
    for k in range(0, len(inputs), CACHED):
        own, some = inputs[k : k + CACHED], targets[k : k + CACHED].ravel()
        logits = to_classes @ _attend(w["token"], link, own, band).both
        picked = np.minimum(logits[model.kind[some], np.arange(len(some))], 60)
        _exp(logits)
        share = model.share[model.kind[own[:, SPAN:].ravel()], some]
        out[k : k + CACHED] = np.where(some == none, 0, picked - np.log(ones @ logits) + share).reshape(-1, SPAN)
    return out


def classes(near: np.ndarray, counts: np.ndarray, seed: int = 11) -> np.ndarray:
    """Tokens that keep the same neighbours get the same class; those that never occur share the last.

    ``near`` has a row for each token that sums up its neighbours, and ``counts`` how often it occurs.
    """
    r, seen = np.random.default_rng(seed), np.flatnonzero(counts)
    out = np.full(len(counts) + 1, CLASSES - 1)
    if not len(seen):
        return out
    near = near[seen] / (np.linalg.norm(near[seen], axis=1, keepdims=True) + 1e-6)
    weight = np.sqrt(counts[seen]).astype(np.float32)
    share = weight.astype(np.float64) / weight.sum(dtype=np.float64)
    centre = near[r.choice(len(seen), CLASSES - 1, p=share / share.sum(), replace=np.count_nonzero(share) < CLASSES)]
    for _ in range(12):
        kind = (near @ centre.T).argmax(1)
        for c in np.unique(kind):
            total = weight[kind == c] @ near[kind == c]
            centre[c] = total / (np.linalg.norm(total) + 1e-6)
    out[seen] = kind
    return out


def _shares(pairs: np.ndarray, counts: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Log probability of each token within its class, after each class (classes, tokens)."""
    alone = (counts + 0.5) / np.bincount(kind[:-1], counts + 0.5, CLASSES)[kind[:-1]]
    out = np.zeros((CLASSES, len(counts) + 1), np.float16)
    for before, seen in enumerate(pairs):
        total = np.bincount(kind[:-1], seen, CLASSES)[kind[:-1]]
        out[before, :-1] = np.log((seen + SMOOTH * alone) / (total + SMOOTH))
    return out


def _gradients(w: Weights, inputs: np.ndarray, kinds: np.ndarray, none: int) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean log loss over targets of class 0 and up; those of ``token`` for the returned tokens only."""
    place = np.zeros(none + 1, np.int64)
    place[inputs] = 1
    tokens = np.flatnonzero(place)
    place[tokens] = np.arange(len(tokens))
    inputs, table = place[inputs], w["token"][tokens]
    link, to_classes, band, ones = w["ask"] @ w["key"].T, _to_classes(w), _band(w["near"]), np.ones(CLASSES, np.float32)
    targets = np.float32(max(1, np.count_nonzero(kinds >= 0)))
    d_classes, d_link, d_near = np.zeros_like(to_classes), np.zeros_like(link), np.zeros_like(band)
    d_x = np.empty((WIDTH, *inputs.shape), np.float32)
    for k in range(0, len(inputs), CACHED):
        own = kinds[k : k + CACHED].ravel()
        v = _attend(table, link, inputs[k : k + CACHED], band)
        p = to_classes @ v.both
        _exp(p)
        total, real = ones @ p, np.flatnonzero(own >= 0)
        p[own[real], real] -= total[real]
        scale = (own >= 0) / (total * targets)
        d_both = w["out"] @ p
        d_both *= scale
        # The last row takes the mean of what is found from what each token adds to it.
        d_found = np.empty((WIDTH + 1, len(own)), np.float32)
        np.multiply(d_both[WIDTH:], v.over, out=d_found[:WIDTH])
        d_found[WIDTH] = -ones[:WIDTH] @ (d_found[:WIDTH] * v.both[WIDTH:-1])
        d_scores = _by_window(d_found).transpose(0, 2, 1) @ v.x.transpose(0, 2, 1)
        d_scores *= v.weight
        d_near += d_scores.sum(0)
        d_ask = np.empty_like(v.ask)
        np.matmul(v.x[..., :WIDTH].transpose(0, 2, 1), d_scores.transpose(0, 2, 1), out=_by_window(d_ask))
        d_link += v.both[:WIDTH] @ d_ask.T
        part = d_x[:, k : k + CACHED]
        np.matmul(_by_window(d_found[:WIDTH]), v.weight, out=part.transpose(1, 0, 2))
        more = np.empty(part.shape, np.float32)
        part += np.matmul(_by_window(v.ask), d_scores, out=more.transpose(1, 0, 2)).transpose(1, 0, 2)
        d_both[:WIDTH] += link @ d_ask
        part[..., SPAN:] += d_both[:WIDTH].reshape(WIDTH, -1, SPAN)
        v.both *= scale
        d_classes += p @ v.both.T
    d_token, at = np.zeros_like(table), inputs.ravel()
    for column, d in enumerate(d_x):
        d_token[:, column] = np.bincount(at, d.ravel(), len(tokens))
    d_token[tokens == none] = 0
    near = np.array([np.trace(d_near, SPAN - back) for back in range(SPAN)], np.float32)
    return {"token": d_token, "ask": d_link @ w["key"], "key": d_link.T @ w["ask"], "near": near,
            "out": d_classes[:, :-1].T, "base": d_classes[:, -1]}, tokens


def _descend(w: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray, float]], none: int) -> None:
    """Change weights in place along the gradients of (inputs, classes of targets, rate), with Adam's moments.

    Only the tokens in a batch move."""
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step, (inputs, kinds, rate) in enumerate(batches, 1):
        g, tokens = _gradients(w, inputs, kinds, none)
        for name, d in g.items():
            at = tokens if name == "token" else ...
            one = first[name][at] * np.float32(0.9) + np.float32(0.1) * d
            two = second[name][at] * np.float32(0.99) + np.float32(0.01) * d * d
            first[name][at], second[name][at] = one, two
            w[name][at] -= np.float32(rate / (1 - 0.9**step)) * one / (np.sqrt(two / np.float32(1 - 0.99**step)) + 1e-7)


def train(
    texts: Sequence[np.ndarray], counts: np.ndarray, kind: np.ndarray, pairs: np.ndarray, end: int,
    steps: int = 1200, seed: int = 11,
) -> Model:
    """A first fit to some token sequences, for ``fit_part`` to go on from. From the whole training corpus are each
    token's number in ``counts``, its class in ``kind``, and in ``pairs`` how often it follows each class (classes,
    tokens)."""
    size, none, r = len(counts) + 1, len(counts), np.random.default_rng(seed)
    share = _shares(pairs, counts, kind)

    def s(scale: float, *shape: int) -> np.ndarray:
        return r.normal(0, scale, shape).astype(np.float32)

    w = {"token": s(0.3, size, WIDTH), "ask": s(0.3, WIDTH, LOOK), "key": s(0.3, WIDTH, LOOK),
         "near": np.linspace(0, -2, SPAN, dtype=np.float32), "out": s(0.1, 2 * WIDTH, CLASSES),
         "base": np.log(np.bincount(kind[:-1], counts, CLASSES) / max(1, counts.sum()) + 1e-6).astype(np.float32)}
    w["token"] = np.append(w["token"], np.ones((size, 1), np.float32), 1)
    w["token"][none] = 0
    inputs, targets = blocks(texts, end, none)
    kinds = np.where(targets == none, -1, kind[targets])
    drawn = (r.integers(0, len(inputs), 128) for _ in range(steps if len(inputs) else 0))
    _descend(w, ((inputs[some], kinds[some], 0.01 * (1 - step / (steps + 1))) for step, some in enumerate(drawn, 1)), none)
    _fill(w["token"], inputs, kind)
    return Model(w, kind, share)


def fit_part(
    model: Model, parts: Iterable[Sequence[np.ndarray]], end: int, seed: int = 11,
) -> tuple[np.ndarray, np.ndarray]:
    """Go on from ``model`` over all of a task's token sequences, each once.

    Returns what ``merged`` needs of the task: the ``token`` weights times each token's number, whose last column
    is that number, and all other weights end to end, times the number of all tokens, which comes last.
    """
    none, r = len(model.kind) - 1, np.random.default_rng(seed)
    w, seen = {k: v.copy() for k, v in model.weights.items()}, np.zeros(none + 1, np.int64)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        done = 0
        for texts in parts:
            inputs, targets = blocks(texts, end, none)
            seen[:] += np.bincount(targets.ravel(), minlength=none + 1)
            kinds = np.where(targets == none, -1, model.kind[targets])
            order = r.permutation(len(inputs))
            for k in range(0, len(order), 256):
                done += 1
                yield inputs[order[k : k + 256]], kinds[order[k : k + 256]], 0.003 / (1 + done / 100) ** 0.5

    _descend(w, batches(), none)
    seen[none] = 0
    rest = np.concatenate([w[k].ravel() for k in sorted(w) if k != "token"] + [np.ones(1, np.float32)])
    return w["token"] * seen[:, None].astype(np.float32), rest * np.float32(seen.sum())


def merged(model: Model, token: np.ndarray, rest: np.ndarray) -> Model:
    """``model`` with the mean weights of all tasks, from the sums of what ``fit_part`` returned. Tokens that no task
    has seen keep their weights."""
    w = dict(model.weights)
    seen = token[:, WIDTH] > 0
    w["token"] = w["token"].copy()
    w["token"][seen] = token[seen] / token[seen, WIDTH:]
    at = 0
    for name in sorted(w) if rest[-1] else ():
        if name != "token":
            w[name] = (rest[at : at + w[name].size] / rest[-1]).reshape(w[name].shape).astype(np.float32)
            at += w[name].size
    return Model(w, model.kind, model.share)


def _fill(token: np.ndarray, inputs: np.ndarray, kind: np.ndarray) -> None:
    """Give tokens that the sequences lack the mean vector of those in their class."""
    fitted = np.zeros(len(token), bool)
    fitted[inputs] = True
    fitted[-1] = True  # the row of no token stays as it is
    own = np.flatnonzero(fitted[:-1])
    mean = np.zeros((CLASSES, WIDTH), np.float32)
    np.add.at(mean, kind[own], token[own, :WIDTH])
    mean /= np.maximum(1, np.bincount(kind[own], minlength=CLASSES))[:, None]
    token[~fitted, :WIDTH] = mean[kind[~fitted]]


def score(model: Model, texts: Sequence[np.ndarray], end: int) -> Iterator[float]:
    """Log10 probability of each token sequence and its end."""
    none = len(model.kind) - 1
    inputs, targets = blocks(texts, end, none)
    found = log_shares(model, inputs, targets, none).sum(1, dtype=np.float64)
    begins = np.cumsum([0, *[-(-(len(t) + 1) // SPAN) for t in texts]])[:-1]
    yield from np.add.reduceat(found, begins.astype(np.int64)) / np.log(10) if len(texts) else ()
