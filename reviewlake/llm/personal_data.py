"""Find personal data: by its form, and by the words that usually stand around it.

E-mail addresses, IP addresses, card numbers and phone numbers have forms of their own. Each one found is a
seed: the words before and after it are lexical patterns, nodes of a graph whose other nodes are the
identifiers seen there. A pattern is as good as the share of known identifiers of one kind among all
identifiers that it surrounds; an unknown identifier is as good as its patterns. Accepted ones become seeds
themselves, and the scores are taken again until nothing new is accepted. So "account no. 88-1204" can be
found although no form describes it.

Texts are read whole, once, in the task that holds them; only identifiers and patterns are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.llm.storage import stored, with_results

KINDS = ("email", "ip", "card", "phone")
#: A pattern counts from so many different identifiers on, and patterns and identifiers from this score on.
#: With ten identifiers, chance company of one kind alone is not mistaken for a pattern.
LEAST_SEEN, LEAST_SCORE = 10, 0.8
#: Up to so many found spans travel to all tasks; more are joined by a shuffle.
SMALL = 100_000

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Words with a digit or an at sign.
_IDENTIFIER = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_EDGES = ".,;:!?()[]{}<>\"'|*&%$#"


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Looking back from each at sign keeps long texts linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if local else None
        if found:
            yield at - local, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data known by its form, by kind, then start."""
    out = [(0, a, b) for a, b in _emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


def _around(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns of a span: two words before it, and one on each side."""
    before = text[max(0, start - 60) : start].lower().split()[-2:]
    after = text[end : end + 30].lower().split()[:1]
    both = [f"{before[-1]} _ {after[0]}"] if before and after else []
    return [" ".join(before) + " _", *both] if len(before) == 2 else both


_SPAN = "struct<kind:int,start:int,end:int>"
_READ = (f"doc_id %s, text_key long, base array<{_SPAN}>, "
         "identifiers array<struct<kind:int,start:int,end:int,name:string,patterns:array<string>>>")


def _read(docs: DataFrame) -> DataFrame:
    """Per document its base spans, and its identifiers with their patterns; kind is null where unknown."""
    out = _READ % dict(docs.dtypes)["doc_id"]
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    known = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                ("name", pa.string()), ("patterns", pa.list_(pa.string()))]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, identifiers = [], []
            for text in batch.column(2).to_pylist():
                text = text or ""
                spans = base_spans(text)
                seen = [(k, a, b, text[a:b].lower(), _around(text, a, b)) for k, a, b in spans]
                taken = sorted((a, b) for _, a, b in spans)
                turn = 0
                for m in _IDENTIFIER.finditer(text):
                    a = m.end() - len(m[0].lstrip(_EDGES))
                    b = a + len(m[0].strip(_EDGES))
                    while turn < len(taken) and taken[turn][1] <= a:
                        turn += 1
                    if b - a >= 4 and not (turn < len(taken) and taken[turn][0] < b):
                        seen.append((None, a, b, text[a:b].lower(), _around(text, a, b)))
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                identifiers.append([dict(zip(("kind", "start", "end", "name", "patterns"), s)) for s in seen])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(base, kind), pa.array(identifiers, known)],
                                  names=["doc_id", "text_key", "base", "identifiers"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(read, out)


def _discovered(read: DataFrame) -> DataFrame | None:
    """(name, kind) of identifiers accepted by their patterns; None if there are none."""
    seen = read.select(F.explode("identifiers").alias("i")).select("i.name", "i.kind", "i.patterns")
    edges = stored(seen.select("name", F.explode("patterns").alias("pattern")).distinct(), "personal-patterns")
    seeds = stored(seen.where("kind IS NOT NULL").groupBy("name").agg(F.min("kind").alias("kind")), "personal-seeds")
    sizes = stored(edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
                   .where(F.col("size") >= LEAST_SEEN), "personal-sizes")
    known, found = seeds, None
    while True:
        good = (edges.join(known, "name").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("hits"))
                .join(sizes, "pattern").withColumn("trust", F.col("hits") / (F.col("size") + 1))
                .where(F.col("trust") >= LEAST_SCORE))
        doubt = F.exp(F.sum(F.log1p(-F.col("trust"))))  # that every pattern is wrong about it
        scored = (edges.join(good, "pattern").groupBy("name", "kind").agg((1 - doubt).alias("score"))
                  .where(F.col("score") >= LEAST_SCORE).join(known, "name", "left_anti"))
        new = stored(scored.groupBy("name").agg(F.max_by("kind", "score").alias("kind")), "personal-found")
        if new.isEmpty():
            return found
        found = new if found is None else found.union(new)
        known = known.union(new)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``text_key`` (a hash of its text), ``base`` and ``added`` spans.

    A span has the position of its kind in ``KINDS``, and start and end in code points, end exclusive.
    ``base`` spans are known by their form, ``added`` ones by their surroundings. Null and empty texts have
    none; repeated rows are reported one by one; a null doc_id stays null; an empty table gives an empty
    result. Other columns are ignored.
    """
    read = stored(_read(docs), "personal-read")
    found = _discovered(read)
    none = F.array().cast(f"array<{_SPAN}>")
    if found is None:
        return read.select("doc_id", "text_key", "base", none.alias("added"))
    spans = (read.select("text_key", F.explode("identifiers").alias("i"))
             .where("i.kind IS NULL").select("text_key", "i.start", "i.end", "i.name").distinct().join(found, "name")
             .groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added")))
    return read.select("doc_id", "text_key", "base").join(spans, "text_key", "left").select(
        "doc_id", "text_key", "base", F.coalesce(F.col("added").cast(f"array<{_SPAN}>"), none).alias("added"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs``, all of its columns, with personal data in ``text`` replaced by its kind, as in ``<email>``.

    Null texts stay null, and texts without personal data stay as they are.
    """
    added = stored(personal_spans(docs.select("doc_id", "text")).where(F.size("added") > 0)
                   .select("text_key", "added").dropDuplicates(["text_key"]), "personal-added")
    few = added.select(F.coalesce(F.sum(F.size("added")), F.lit(0))).first()[0] <= SMALL
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("key"), "text").join(
        F.broadcast(added) if few else added, F.col("key") == F.col("text_key"), "left")
    schema = StructType([rows.schema["row"], rows.schema["text"]])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, more in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                spans = base_spans(text or "") + [(s["kind"], s["start"], s["end"]) for s in more or ()]
                parts, done = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b in spans):
                    if start >= done:
                        parts += [text[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if spans else text)
            yield pa.record_batch([batch.column(0), pa.array(out, pa.string())], names=["row", "text"])

    done = rows.select("row", "text", "added").mapInArrow(mask, schema)
    return with_results(done, "row", {"text": F.col("text")}).select(*docs.columns)
