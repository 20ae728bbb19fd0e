"""Preference formatting: one shared prompt and two masked completions per pair.

A pair holds a chosen and a rejected conversation. Their longest common prefix of
turns is rendered once as the prompt. What follows is rendered as two completions,
each with the character ranges of its assistant text, the only part to train on.

Defined results: a null role or text counts as empty. Turns go by number, then role
and text, so ties have one order. If one conversation is missing or is a prefix of
the other, its completion is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE = "\n"


def _heading(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_heading(t["role"]), t["text"], F.lit(CLOSE))), "")


def _mask(turns: Column) -> Column:
    """(start, end) of each assistant text, in characters of the rendered turns."""
    spans = "array<struct<start:int,end:int>>"

    def place(s: Column, t: Column) -> Column:
        begin = s["at"] + F.length(_heading(t["role"]))
        end = begin + F.length(t["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(CLOSE)).alias("at"), F.when(t["role"] == "assistant", F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), place, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """pair_id, n_shared_turns, prompt, chosen, rejected, chosen_mask, rejected_mask.

    turns has a row per turn: pair_id, side ('chosen' or 'rejected'), turn, role, text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.transform(F.array_sort(F.collect_list(F.when(F.col("side") == name, turn))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = turns.groupBy("pair_id").agg(side("chosen").alias("a"), side("rejected").alias("b"))
    # The first place where the two differ; a missing turn differs from any turn.
    differs = F.transform(F.arrays_zip("a", "b"), lambda t: ~t["a"].eqNullSafe(t["b"]))
    place = F.array_position(differs, F.lit(True))
    shared = F.when(place > 0, place - 1).otherwise(F.size("a")).cast("int")
    rest = lambda c: F.slice(c, F.col("shared") + 1, F.greatest(F.size(c), F.lit(1)))
    return (
        pairs.withColumn("shared", shared)
        .select("pair_id", "shared", F.slice("a", F.lit(1), F.col("shared")).alias("prompt"), rest("a").alias("a"), rest("b").alias("b"))
        .select(
            "pair_id", F.col("shared").alias("n_shared_turns"), _render(F.col("prompt")).alias("prompt"), _render(F.col("a")).alias("chosen"),
            _render(F.col("b")).alias("rejected"), _mask(F.col("a")).alias("chosen_mask"), _mask(F.col("b")).alias("rejected_mask"),
        )
    )
