"""Small document tables for the tests. All texts, names and numbers are made up."""

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "sto", "ve", "dur", "pa", "nil", "tor"]


def prose(words: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 5))) for _ in range(words))


def documents(spark, texts):
    """One row per text, with columns that clash with names the operators use."""
    rows = [(i, t, "s" if i % 3 else None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, node string")


def odd_texts():
    """Nulls, blanks, a text of one word, repeated texts, and long ones with and without white space."""
    base = prose(60, 1)
    return [base, None, "", "  \n", "one", base, base + " more", prose(40_000, 2), "a" * 300_000, "one", "ÄÖ é ñ 漢字 " * 20]
