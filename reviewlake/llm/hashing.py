"""Hash the words and word sequences of many texts at once with numpy.

Texts are read as UTF-8 with A-Z in lower case; a word is a run of bytes other than ASCII white
space. Hashes have 64 bits and depend on the text alone, so they agree between tasks and runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of texts in a run, and bytes hashed at a time; the working arrays take about 40 bytes for each of those.
BLOCK, HASHED = 1 << 20, 1 << 18
BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_GAP = re.compile(rb"[\x20\x09-\x0d]")
_VALUES = np.random.default_rng(20240506).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 ** 64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def rolling(data: np.ndarray, size: int | np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ``size`` bytes from every place on, or from ``starts`` on; pass them through ``mix``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(BASE, len(data)), out=sums[1:])
    back = _power(pow(BASE, -1, 1 << 64), len(data))
    if starts is None:
        n = max(0, len(data) - size + 1)
        return (sums[size : size + n] - sums[:n]) * back[:n]
    return (sums[starts + size] - sums[starts]) * back[starts]


@dataclass
class Run:
    """The words of several texts: text index, hash, and first and last byte + 1 in ``data``.

    ``data`` holds the texts in lower case with a space before, between and after them.
    """

    first: int
    count: int
    text: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _block(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and last bytes + 1 of the words of one block."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return mix(rolling(raw, ends - starts, starts) + (ends - starts).astype(np.uint64)), starts, ends


def runs(texts: Sequence[str | None], size: int | None = BLOCK) -> Iterator[Run]:
    """The words of all texts, in runs of about ``size`` bytes (None: in one); no text is split.

    A long text is hashed in blocks that are cut at white space.
    """
    first, held, taken = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if held and size and taken + len(data) > size:
            yield _run(first, held)
            first, held, taken = i, [], 0
        held.append(data)
        taken += len(data) + 1
    if held:
        yield _run(first, held)


def _run(first: int, texts: list[bytes]) -> Run:
    data = b" ".join([b"", *texts, b""])
    raw, found, start = np.frombuffer(data, np.uint8), [], 0
    while start < len(data):
        cut = _GAP.search(data, start + HASHED) if start + HASHED < len(data) else None
        end = cut.start() if cut else len(data)
        hashes, starts, ends = _block(raw[start:end])
        found.append((hashes, starts + start, ends + start))
        start = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    bounds = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return Run(first, len(texts), np.searchsorted(bounds, starts, side="right") - 1 + first, hashes, starts, ends, raw)


def words(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text that has words: its index and their hashes in order."""
    for run in runs(texts):
        bounds = np.searchsorted(run.text, np.arange(run.first, run.first + run.count + 1))
        for i in range(run.count):
            if bounds[i] < bounds[i + 1]:
                yield run.first + i, run.words[bounds[i] : bounds[i + 1]]


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each window of ``n`` words; the whole sequence's where there are fewer.

    Sequences of different length never share a seed.
    """
    n = min(n, len(words))
    out = np.full(len(words) - n + 1 if n else 0, n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(BASE) + words[k : len(words) - n + 1 + k])
    return out


def shingles(texts: Sequence[str | None], n: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text that has words its index and the hashes of its ``n``-word sequences, in order."""
    for i, found in words(texts):
        yield i, sequences(found, n)
