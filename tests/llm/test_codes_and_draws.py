"""Subword codes, product codes and target sampling against a library and brute force."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers

from reviewlake.llm import product_codes, spans, subword_codes, target_sampling
from tests.llm.rows import documents, odd_texts, prose


@pytest.fixture(scope="module")
def vocabulary():
    return subword_codes.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_subword_codes_equal_the_library(spark, vocabulary):
    r = random.Random(4)  # texts of random letters, spaces and marks, made up to meet unusual cases
    signs = [*"aabceehinorstt  '’.,!12\t\n\xa0　\x1c\x85éÉİßΣς漢かが゙é\U0001f600", "<|endoftext|>", "ing", "tion"]
    texts = odd_texts() + ["".join(r.choices(signs, k=r.randint(0, 40))) for _ in range(2000)] + ["haha" * 20_000]
    docs = documents(spark, texts).withColumnRenamed("size", "ids")
    library = tokenizers.Tokenizer.from_str(vocabulary)
    encoded = subword_codes.encode_texts(docs, vocabulary)
    assert encoded.columns == ["doc_id", "source", "node", "ids"]
    ids_of = {row.doc_id: row.ids for row in encoded.collect()}
    text_of = {row.doc_id: row.text for row in subword_codes.decode_ids(encoded, vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert ids_of[i] == ids and text_of[i] == library.decode(ids, skip_special_tokens=False)
    assert subword_codes.decode_ids(subword_codes.encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_tasks_share_the_words_they_know(vocabulary):
    first = subword_codes.encoder(vocabulary)
    ids = first("some words").tolist()
    assert subword_codes.encoder(vocabulary) is first and b"words" in first.known
    assert first("some words").tolist() == ids


def test_decoding_passes_over_unknown_ids(spark, vocabulary):
    rows = spark.createDataFrame([([320, 99_999, -4, None, 320],), (None,), ([],)], "ids array<int>")
    rows = rows.selectExpr("1 AS doc_id", "ids")
    word = tokenizers.Tokenizer.from_str(vocabulary).id_to_token(320)
    assert [r.text for r in subword_codes.decode_ids(rows, vocabulary).collect()] == [f"{word} {word}", None, ""]


def test_long_texts_are_cut_at_spaces():
    data = b" one two  three four" + b"x" * 50 + b" end "
    cut = list(spans.pieces(data, 6))
    assert b"".join(cut) == data and len(cut) > 3 and b" ".join(cut).split() == data.split()


def brute_codes(rows, parts, entries, rounds):
    rows = sorted((k, v) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    books, codes = [], []
    for own in np.split(whole, parts, axis=1):
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            far = ((own[:, None] - book[None]) ** 2).sum(2)
            near = far.argmin(1)
            for j in set(near.tolist()) if turn < rounds else ():
                book[j] = own[near == j].sum(0) // (near == j).sum()
        books.append(book)
        codes.append((near, far.min(1)))
    return np.stack(books), {k: (bytes(int(c[0][i]) for c in codes), int(sum(c[1][i] for c in codes)))
                             for i, (k, _) in enumerate(rows)}


def test_codebooks_equal_brute_force(spark):
    r = np.random.default_rng(3)
    x = np.concatenate([r.normal(0, 0.3, (400, 8)), np.tile(r.normal(0, 0.3, 8), (300, 1))]).astype(np.float32)
    rows = [(int(k), v.tolist()) for k, v in zip(r.permutation(900)[:700], x)]
    rows += [(901, None), (902, [None] * 8), (903, [math.nan] * 8), (904, [math.inf] + [0.0] * 7)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, code string")
    table = table.repartition(5)
    for parts, entries in ((4, 20), (2, 256)):
        books = product_codes.fit_codebooks(table, parts, entries)
        true, codes = brute_codes(rows, parts, entries, 4)
        assert (books == true).all()
        assert {v.vec_id: (bytes(v.code), v.error) for v in product_codes.encode_vectors(table, books).collect()} == codes


def test_codes_of_few_and_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0]), (2, [1.0]), (3, [])], kind)
    books = product_codes.fit_codebooks(table, 2)
    assert books.tolist() == [[[1024], [1024], [3072]], [[2048], [2048], [4096]]]
    found = product_codes.encode_vectors(table, books).collect()
    assert sorted((bytes(v.code), v.error) for v in found) == [(b"\0\0", 0), (b"\0\0", 0), (b"\2\2", 0)]
    none = product_codes.fit_codebooks(table.limit(0))
    assert none.size == 0 and product_codes.encode_vectors(table, none).count() == 0


def brute_features(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def brute_draw(texts, target, buckets, longest, percent, least):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    own = [brute_features(t, longest) for t in texts]
    s, t = [0] * buckets, [0] * buckets
    for counts, all_features in ((s, [f for f, _ in own]), (t, [brute_features(x, longest)[0] for x in target])):
        for features in all_features:
            for f in features:
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = {}
    for i, (features, words) in enumerate(own):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features)
        rows[i] = (words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    place = {i: k + 1 for k, i in enumerate(able[: len(able) * percent // 100])}
    return {i: (*row, place.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 55), (1, 100), (1, 0)])
def test_draw_equals_brute_force(spark, longest, percent):
    target = [prose(40, 500 + k) for k in range(20)] + [None, ""]
    texts = odd_texts() + [prose(5 + k % 60, k) for k in range(400)] + [target[0] + " X-9"] * 9
    items = spark.createDataFrame([(t,) for t in target], "text string")
    weights = target_sampling.weighed(documents(spark, texts).withColumnRenamed("size", "score"), items, 500, longest)
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"])
           for r in target_sampling.drawn(weights, percent).collect()}
    assert got == brute_draw(texts, target, 500, longest, percent, 20)


def test_draw_of_odd_rows(spark):
    docs = spark.createDataFrame([(None if k % 2 else 7, "same words " * 20) for k in range(40)], "doc_id long, text string")
    items = docs.select("text").limit(3)
    ranks = [r["rank"] for r in target_sampling.drawn(target_sampling.weighed(docs, items), 25).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 11)) and len(ranks) == 40
    assert target_sampling.drawn(target_sampling.weighed(docs.limit(0), items)).count() == 0
    assert target_sampling.drawn(target_sampling.weighed(docs, items.limit(0)), 25).count() == 40
    whole = target_sampling.like_target(docs.where("doc_id = 7").limit(1), items, 100)
    assert whole.columns == ["doc_id", "text"] and whole.count() == 1
