"""Format preference pairs: what two conversations share is the prompt, what differs is to be learned.

Everything is one aggregation and array expressions; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """One turn as training text."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, prompt_turns, ``prompt``, and the completions ``chosen`` and ``rejected``.

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and text. The longest run of equal
    turns from the start, whatever their numbers, is rendered once as the prompt. Each completion lists its
    remaining turns as (text, learned): only the assistant's are learned, the others are masked. A pair that
    does not differ has two empty completions; one with a single side has an empty prompt. A turn given twice
    counts once, and turns with the same number stand by role, then text. Null roles render as "unknown",
    null texts as empty. Rows without a pair_id or a known side belong to no pair and are left out; other
    columns are ignored. A pair is one training example and has to fit into a row.
    """
    turn = F.struct("turn", "role", "text")
    sides = turns.where(F.col("pair_id").isNotNull()).groupBy("pair_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side) for side in ("chosen", "rejected")
    ]).where(F.size("chosen") + F.size("rejected") > 0)
    # zip_with pads the shorter side with nulls, which differ from any turn.
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first = F.array_position(same, F.lit(False)).cast("int")
    counted = sides.withColumn("prompt_turns", F.when(first == 0, F.size("chosen")).otherwise(first - 1))

    def completion(side: str) -> Column:
        rest = F.slice(F.col(side), F.col("prompt_turns") + 1, F.size(side))
        return F.transform(rest, lambda t: F.struct(
            render(t).alias("text"), t["role"].eqNullSafe(F.lit("assistant")).alias("learned"))).alias(side)

    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), render), "")
    return counted.select("pair_id", "prompt_turns", prompt.alias("prompt"), completion("chosen"), completion("rejected"))
