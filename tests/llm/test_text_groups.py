"""Near copies, repeated passages and benchmark leaks against brute force on small tables."""

import hashlib
import itertools
import re

from reviewlake.llm import decontamination, jaccard_join, repeats
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_similar_groups_equal_brute_force(spark):
    base = prose(200, 5).split()
    near = []
    for k in range(30):  # a family of different near copies, each with a few words replaced
        copy = list(base)
        for j in range(k % 7):
            copy[(k * 31 + j * 53) % 200] = f"new{k}x{j}"
        near.append(" ".join(copy))
    texts = odd_texts() + near + [prose(80, 100 + k) + " " + " ".join(base[:60]) for k in range(12)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents(spark, texts)).collect()}
    assert got == brute_groups(texts)


def test_similar_groups_of_no_rows_and_of_rows_without_id(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f"])
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0
    anonymous = docs.selectExpr("IF(doc_id = 0, NULL, doc_id) AS doc_id", "text")
    assert sorted(jaccard_join.similar_groups(anonymous).collect(), key=str) == [(1, 2, 1), (None, 2, 1)]


def test_one_of_each_group_keeps_clean_rows_and_columns(spark):
    docs = documents(spark, odd_texts())
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 7, 8, 10]


def brute_repeats(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            string = data[k : k + length]
            if string in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(string)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_equal_brute_force(spark):
    shared = prose(50, 9)
    texts = [t if t is None or len(t) < 50_000 else t[:3000] for t in odd_texts()]
    texts += [prose(30, 20 + k) + shared[k : 150 + 3 * k] + prose(20, 40 + k) for k in range(12)]
    texts += ["tick tock " * 60, "x" + "tick tock " * 40, prose(10, 3) * 4]
    for length in (100, 37):
        found = repeats.without_repeats(documents(spark, texts), length).collect()
        got = {r.doc_id: (r.n_bytes, sum(s["size"] for s in r.removed), hashlib.sha256(r.kept).hexdigest()) for r in found}
        assert got == brute_repeats(texts, length)


def test_repeats_of_odd_ids(spark):
    text = prose(60, 1)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, text), (3, prose(60, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), len(r.kept) == r.n_bytes) for r in repeats.without_repeats(docs).collect())
    # A repeated row is one document; a row without an id, or with another text's, is compared with itself only.
    assert got == [("1", True), ("1", True), ("2", False), ("3", True), ("3", True), ("None", True)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_leaks_are_found_exact_and_edited(spark):
    items = [prose(30, 70), prose(25, 71), prose(40, 72), None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = items[1].split()
    edited[5], edited[12] = "changed", "words"
    del edited[18]
    texts = [prose(50, 1) + " " + items[0].upper() + " " + prose(50, 2), prose(9, 3) + " " + " ".join(edited), prose(400, 4),
             items[2], *odd_texts()]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (3, 2)}
    assert (found[0, 0].score, found[0, 0].first_word, found[0, 0].last_word) == (1.0, 50, 79)
    assert 0.5 < found[1, 1].score < 1
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i in range(len(texts)) if i not in (0, 1, 3)]
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.leaked_items(docs.limit(0), benchmark).count() == 0


def test_leaks_are_found_with_one_word_in_five_replaced_and_in_part(spark):
    items = [prose(40, 80 + k) for k in range(6)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = []
    for k, item in enumerate(items):  # edited copies made up for this test
        edited = [f"new{j}" if j % 5 == k % 5 else word for j, word in enumerate(item.split())]
        texts.append(f"{prose(60, 90 + k)} {' '.join(edited)} {prose(60, 100 + k)}")
        texts.append(f"{prose(30, 110 + k)} {' '.join(item.split()[:24])}")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaked_items(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(d, d // 2) for d in range(12)}
    assert all(abs(r.score - 0.6) < 0.06 for r in found.values())
    assert decontamination.without_leaks(documents(spark, texts), benchmark).count() == 0
