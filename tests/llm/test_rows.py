"""Mixing, personal data, preference pairs and similar vectors."""

import math

import numpy as np
import pytest

from reviewlake.llm import mixing, personal_data, preferences
from tests.llm.rows import documents, odd_texts, prose


def test_mix_comes_near_its_targets(spark):
    rows = [(k, prose(5 + k % 40, k), ["a", "b", "c", None][k % 8 % 4 if k % 2 else 0], 1) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 45
    assert max(r["copies"] for r in mixed) <= 2


def test_mix_of_odd_rows(spark):
    docs = documents(spark, odd_texts())
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == len(odd_texts())
    assert mixing.repeat_rows(mixed, docs.columns).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert {r["copies"] for r in mixing.mix_sources(docs.where("text IS NULL")).collect()} == {0}


# Invented addresses, numbers from ranges kept for examples, and a card number that only passes the check sum.
PERSONAL = ("mail a.b@mail.example.com or x@y, call +1 (555) 010-9999, host 10.0.0.255 not 10.0.0.256, "
            "card 4111 1111 1111 1111 not 4111 1111 1111 1112")


def test_personal_data_by_form(spark):
    texts = [PERSONAL, "ä漢 " + PERSONAL, *odd_texts(), "a@b.c@d.e", "1" * 5000, "@" * 5000]
    found = {r.doc_id: r for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    for k, shift in ((0, 0), (1, 3)):
        spans = [(personal_data.KINDS[s.kind], texts[k][s.start : s.end]) for s in found[k].base]
        assert spans == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (555) 010-9999")]
        assert found[k].base[0].start == 5 + shift
    assert all(not found[k].base for k in range(2, 2 + len(odd_texts())))
    masked = personal_data.masked(documents(spark, texts)).collect()
    by_id = {r.doc_id: r.text for r in masked}
    assert by_id[0].startswith("mail <email> or x@y, call <phone>, host <ip> not") and by_id[3] is None


def test_personal_data_by_surroundings(spark):
    texts = [f"{prose(9, k)} my number is +1 555 01{k:02d} 000 thanks {prose(9, 99 - k)}" for k in range(40)]
    texts += [f"{prose(9, 200)} my number is 5550-7788 thanks", f"{prose(9, 201)} in the year 20180101 alone"]
    found = {r.doc_id: r.added for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    assert [texts[40][s.start : s.end] for s in found[40]] == ["5550-7788"] and not found[41]


def test_preference_pairs(spark):
    turns = [("p", s, *t) for s in ("chosen", "rejected") for t in [(0, "system", "be kind"), (1, "user", "hello")]]
    turns += [("p", "chosen", 2, "assistant", "hi"), ("p", "chosen", 3, "user", None), ("p", "rejected", 2, "assistant", "no")]
    turns += [("same", s, 0, None, None) for s in ("chosen", "rejected")] + [("one", "chosen", 0, "user", "x")]
    turns += [turns[0], (None, "chosen", 0, "user", "x"), ("other", "unknown", 0, "user", "x")]
    table = spark.createDataFrame(turns, "pair_id string, side string, turn int, role string, text string")
    got = {r.pair_id: r for r in preferences.preference_pairs(table).collect()}
    assert set(got) == {"p", "same", "one"}
    assert got["p"].prompt == "<|system|>\nbe kind<|end|>\n<|user|>\nhello<|end|>\n"
    assert [tuple(t) for t in got["p"].chosen] == [("<|assistant|>\nhi<|end|>\n", True), ("<|user|>\n<|end|>\n", False)]
    assert [tuple(t) for t in got["p"].rejected] == [("<|assistant|>\nno<|end|>\n", True)]
    assert (got["same"].prompt_turns, got["same"].chosen, got["same"].rejected) == (1, [], [])
    assert (got["one"].prompt, len(got["one"].chosen)) == ("", 1)
    assert preferences.preference_pairs(table.limit(0)).count() == 0
