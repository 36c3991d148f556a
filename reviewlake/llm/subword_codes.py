"""Encode texts into the ids of a byte-pair vocabulary, and decode them.

Byte-pair encoding merges neighbouring symbols, the earliest learned pair first. Two tokens can stand side by side
in its result exactly if no earlier merge would have crossed the seam between them. So every prefix of a word has
one possible row of tokens. The longest token that an automaton finds is tried first, then shorter ones, and a place
from which no token leads on is not tried again. The time is in proportion to the word's length, also for words of
millions of letters.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from reviewlake.llm.spans import pieces
from reviewlake.llm.storage import with_results

#: Ids in one batch of rows that goes back to Spark; a single text may have more.
BATCH = 1 << 19
#: Words whose ids a task remembers, and the longest of them in bytes.
KNOWN, LONGEST = 300_000, 200
#: A word's last symbol is another one than the same letter inside a word. Symbols are below this number.
FINAL = 0x400
_SPACES = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256))


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file in the tokenizers library's format, read on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Merges:
    """The merges of a vocabulary: which tokens can stand side by side, and the tokens of a word."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str) -> None:
        def symbols(token: str) -> str:
            if suffix and token.endswith(suffix) and token != suffix:
                token = token[: -len(suffix)]
                return token[:-1] + chr(ord(token[-1]) + FINAL)
            return token

        self.made: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.turn = dict.fromkeys(vocabulary.values(), -1)
        for turn, (left, right) in enumerate(merges):
            joined = vocabulary[left + right if not suffix else left.removesuffix(suffix) + right]
            if joined in self.parts:
                raise ValueError("two merges make the same token")
            pair = vocabulary[left], vocabulary[right]
            self.made[pair], self.parts[joined], self.turn[joined] = joined, pair, turn
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.tokens = ahocorasick.Automaton()
        found: dict[str, tuple[int, int]] = {}
        for token, number in vocabulary.items():
            # A token that its own text is not encoded as never occurs.
            if number not in self.parts or self.compatible(*self.parts[number], self.turn[number]):
                text = symbols(token)
                if len(text) == 1 or number in self.parts:
                    found[text] = number, len(text)
                    self.tokens.add_word(text, found[text])
        self.tokens.make_automaton()
        self.longest = max(map(len, found), default=0)
        #: The longest token that each one begins with, itself aside.
        self.shorter = {number: next((found[text[:k]] for k in range(size - 1, 0, -1) if text[:k] in found), None)
                        for text, (number, size) in found.items()}

    def compatible(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge before turn ``until`` crosses the seam between two neighbouring tokens.

        Merges are undone from the last one back, and each pair that met at the seam is looked up.
        """
        turn, parts, made = self.turn, self.parts, self.made
        while True:
            crossing = made.get((left, right))
            if crossing is not None and turn[crossing] < until:
                return False
            if turn[left] > turn[right]:
                until, left = turn[left], parts[left][1]
            elif turn[right] >= 0:  # of equal merges the left one comes first
                until, right = turn[right] + 1, parts[right][0]
            else:
                return True

    def encode(self, word: str) -> bytes:
        """Ids of a word given in the vocabulary's letters, as 32-bit integers."""
        ids = self.known.get(word)
        if ids is None:
            ids = array("i", self._tokens(word[:-1] + chr(ord(word[-1]) + FINAL))).tobytes()
            if max(len(self.known), len(self.fits)) > KNOWN:
                self.known, self.fits = {}, {}
            if len(word) <= LONGEST:
                self.known[word] = ids
        return ids

    def _tokens(self, text: str) -> list[int]:
        find, longest, fits, shorter = self.tokens.iter_long, self.longest, self.fits, self.shorter
        ids: list[int] = []
        begins, end, dead = [0], 0, set()
        while end < len(text):
            _, token = next(find(text[end : end + longest]))
            while True:
                while token is None:  # nothing leads on from here: the token before must be a shorter one
                    dead.add(begins.pop())
                    token = shorter[ids.pop()]
                number, size = token
                end = begins[-1] + size
                if end not in dead:
                    if not ids:
                        break
                    pair = ids[-1], number
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.compatible(*pair)
                    if fit:
                        break
                token = shorter[number]
            ids.append(number)
            begins.append(end)
        return ids


class Encoder:
    """Ids of texts. The vocabulary file's own rules say how letters are folded and words are told apart."""

    def __init__(self, vocabulary: str) -> None:
        rules, described = tokenizers.Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        model = described["model"]
        self.fold = rules.normalizer.normalize_str if rules.normalizer else str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in described["added_tokens"]}
        self.known: dict[bytes, bytes] = {b"": b""}

    def _words(self, text: str) -> bytes:
        """Ids of a text, cut at the special tokens written out in it."""
        ids: list[bytes] = []
        while text:
            found = [(at, -len(name), name) for name in self.special if (at := text.find(name)) >= 0]
            at, _, name = min(found, default=(len(text), 0, ""))
            ids += [self.merges.encode(w) for w, _ in self.split(self.fold(text[:at]))]
            ids += [self.special[name]] if name else []
            text = text[at + len(name) :]
        return b"".join(ids)

    def _learn(self, fresh: list[bytes], ids: dict[bytes, bytes]) -> None:
        """Add the ids of words between spaces to ``ids``; folding and splitting go over all words at once."""
        joined = b" ".join(fresh).decode("utf-8", "replace")
        texts = joined.split(" ")
        if joined.split() != texts or any(name in joined for name in self.special):
            # Words with other white space in them or special tokens go one by one.
            alone = [w.split() != [w] or any(name in w for name in self.special) for w in texts]
            ids.update((word, self._words(text)) for word, text, odd in zip(fresh, texts, alone) if odd)
            fresh = [word for word, odd in zip(fresh, alone) if not odd]
            joined = " ".join(text for text, odd in zip(texts, alone) if not odd)
        folded = self.fold(joined)
        encode, words, word, end = self.merges.encode, iter(fresh), b"", -1
        for part, (start, _) in self.split(folded):
            while start > end:
                word = next(words)
                ids[word] = b""
                end = folded.find(" ", end + 1)
                end = len(folded) if end < 0 else end
            ids[word] += encode(part)
        ids.update((word, b"") for word in words)

    def __call__(self, text: str) -> np.ndarray:
        out = []
        for piece in pieces(text.encode("utf-8", "replace").translate(_SPACES)):
            if len(self.known) > KNOWN:
                self.known = {b"": b""}
            words = piece.split(b" ")
            fresh = [word for word in set(words) if word not in self.known]
            if fresh:
                self._learn(fresh, self.known)
            out.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32))
            for word in fresh:
                if len(word) > LONGEST:
                    del self.known[word]
        return np.concatenate(out) if out else np.zeros(0, np.int32)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary. Tasks that run one after another in a process share it and the words it knows."""
    return Encoder(vocabulary)


def _replaced(df: DataFrame, old: str, new: str, function: Any, kind: Any) -> DataFrame:
    """``df`` with column ``old`` turned into ``new`` by a function over record batches of (row, old)."""
    rest = [df[name] for name in df.columns if name.lower() != old.lower()]
    packed = df.select(F.struct(*rest).alias("row"), F.col(old).alias("value"))
    out = packed.mapInArrow(function, StructType([packed.schema["row"], StructField("value", kind)]))
    return with_results(out, "row", {new: F.col("value")})


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` with ``ids`` (array of int) in place of ``text``.

    ``vocabulary`` is what ``read_vocabulary`` returns: byte-level BPE, each token made by one merge. Special tokens
    written out in a text get their ids; none are added. Null and empty texts have no ids. Rows are encoded one by
    one, so repeated rows and ids, null columns and empty tables change nothing. A column named ``ids`` gives way.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary)
        for batch in batches:
            first, held, size = 0, [], 0
            for i, text in enumerate(batch.column(1), 1):
                held.append(ids_of(text.as_py() or ""))
                size += len(held[-1])
                if size >= BATCH or i == len(batch):
                    bounds = np.cumsum([0, *map(len, held)]).astype(np.int32)
                    yield pa.record_batch(
                        [batch.column(0).slice(first, i - first), pa.ListArray.from_arrays(bounds, np.concatenate(held))],
                        names=["row", "value"])
                    first, held, size = i, [], 0

    return _replaced(docs, "text", "ids", encode, ArrayType(IntegerType()))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encoded`` with ``text`` in place of ``ids``: the tokens as the vocabulary writes them, spaced.

    Ids that the vocabulary lacks, and null ones, are passed over. Null ids give a null text, none an empty one. A
    column named ``text`` gives way.
    """
    described = json.loads(vocabulary)
    if described["decoder"]:
        raise ValueError("only vocabularies without a decoder are written out as plain tokens")
    words = described["model"]["vocab"] | {t["content"]: t["id"] for t in described["added_tokens"]}
    names: list[str | None] = [None] * (max(words.values()) + 1)
    for name, number in words.items():
        names[number] = name

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(names, pa.large_string())
        for batch in batches:
            first, sizes = 0, pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
            while first < len(batch):
                # As many rows as stay below the bound together, one at least.
                count = max(1, int(np.searchsorted(np.cumsum(sizes[first:]), BATCH)))
                rows = batch.slice(first, count)
                ids = pc.fill_null(rows.column(1).flatten(), -1).to_numpy()
                real = (ids >= 0) & (ids < len(names))
                found = tokens.take(pa.array(np.where(real, ids, 0)))
                real &= found.is_valid().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(rows)), sizes[first : first + count])[real]
                bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found.filter(pa.array(real)))
                text = pc.if_else(rows.column(1).is_valid(), pc.binary_join(lists, pa.scalar(" ", pa.large_string())), None)
                yield pa.record_batch([rows.column(0), text.cast(pa.string())], names=["row", "value"])
                first += count

    return _replaced(encoded, "ids", "text", decode, StringType())
