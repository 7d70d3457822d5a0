"""Chat training rows from dialogues, seen from every participant.

For each speaker the dialogue is rendered once with that speaker as the assistant
and all others as users with their names.  Spans mark what the model learns: the
assistant's turns with their end marker.  System turns stay instructions.

A long dialogue is cut into rows of consecutive turns.  Each later row starts with the
dialogue's opening instructions and the turns just before it, which it doesn't learn from.
A speaker gets no row where they say nothing.  Repeated turns count once.
A null text is an empty turn; a null role speaks as "unknown" and is never the
assistant; turns without a number come first.  Markers that occur within a text
are broken up with a space, so no text can pose as a turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns in a row, and turns before them that are repeated.
TURNS = 64
REPEATED = 8
INSTRUCTIONS = "system"
END = "<|end|>\n"


def _segment(turn: Column, speaker: Column) -> Column:
    """Header and body of a turn, and whether it is learned."""
    learned = F.coalesce(turn["own"] & (turn["role"] == speaker), F.lit(False))
    name = F.regexp_replace(F.coalesce(turn["role"], F.lit("unknown")), r"[<>|\n]", " ")
    header = (F.when(learned, "<|assistant|>\n").when(turn["role"] == INSTRUCTIONS, "<|system|>\n")
              .otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n"))))
    return F.struct(header.alias("header"), F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(END)).alias("body"),
                    learned.alias("learned"))


def perspectives(turns: DataFrame) -> DataFrame:
    """Rows for every speaker of every dialogue (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``speaker``, ``text``, ``spans`` (character
    ranges to learn, end excluded), ``n_turns`` and ``n_learned``."""
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    part, last = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(0)), F.coalesce(F.pmod("turn", F.lit(TURNS)) >= TURNS - REPEATED, F.lit(False))
    places = F.when(last, F.array(F.struct(part.alias("part"), F.lit(True).alias("own")), F.struct((part + 1).alias("part"), F.lit(False).alias("own")))
                    ).otherwise(F.array(F.struct(part.alias("part"), F.lit(True).alias("own"))))
    parts = turns.select("conv_id", "turn", "role", "text", F.inline(places)).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "own"))).alias("turns"), F.count_if("own").alias("n_turns")).where("n_turns > 0")
    system = F.col("role") == INSTRUCTIONS
    speakers = turns.where(~system).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    opening = turns.where(system).groupBy(F.col("conv_id").alias("in")).agg(F.min(F.struct("turn", "role", "text", F.lit(False).alias("own"))).alias("opening"))
    speakers = speakers.join(opening, F.col("of").eqNullSafe(F.col("in")), "left")
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    # The instructions are repeated unless they are among the turns anyway.
    missing = (F.col("part") > 0) & F.col("opening").isNotNull() & (F.col("opening.turn") < F.col("turns")[0]["turn"])
    seen = seen.withColumn("turns", F.when(missing, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns")))
    seen = seen.withColumn("segments", F.transform("turns", lambda turn: _segment(turn, F.col("speaker"))))
    # Where each segment starts: the lengths of those before it (a row has few).
    start = lambda i: F.aggregate(F.slice("segments", F.lit(1), i), F.lit(0), lambda sum_, x: sum_ + F.length(x["header"]) + F.length(x["body"]))
    ranges = F.transform("segments", lambda x, i: F.when(x["learned"], F.struct(
        (start(i) + F.length(x["header"])).alias("start"), (start(i) + F.length(x["header"]) + F.length(x["body"])).alias("end"))))
    return seen.select("conv_id", "part", "speaker", F.array_join(F.transform("segments", lambda x: F.concat(x["header"], x["body"])), "").alias("text"),
                       F.filter(ranges, lambda x: x.isNotNull()).alias("spans"), "n_turns").withColumn("n_learned", F.size("spans")).where("n_learned > 0")
