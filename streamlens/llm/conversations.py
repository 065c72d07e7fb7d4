"""Logged conversations without their earlier snapshots, as training text.

A chat service often logs a conversation again after each turn, so the log
holds every snapshot up to the last. Each conversation gets a rolling hash over
its turns. One whose whole hash occurs as a shorter prefix of another is a
snapshot of it and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"
PART_TURNS = 1000


def render(role: Column, text: Column) -> Column:
    """One turn in the chat template."""
    return F.format_string(TURN.format(role="%s", text="%s"), F.coalesce(role, F.lit("unknown")), F.coalesce(text, F.lit("")))


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation and the hash of all turns up to it.

    Every turn is hashed with its place, and the hashes are combined by
    exclusive or, in two independent halves of 64 bits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.distinct().withColumn("place", F.row_number().over(order))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    return (placed.withColumn("one", F.xxhash64("place", *parts)).withColumn("two", F.xxhash64(F.lit("second"), *parts, "place"))
            .withColumn("one", F.bit_xor("one").over(upto)).withColumn("two", F.bit_xor("two").over(upto)))


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """Render the conversations that are no snapshot of a longer one.

    ``conversations`` has ``(conv_id, turn, role, text)``. Returns ``(conv_id,
    part, n_turns, text)``: the text of a conversation comes in parts of
    ``PART_TURNS`` turns, numbered from 0, so that a row stays small.

    Of equal conversations the one with the smallest id stays. Repeated rows
    count once, and turns that share a number are ordered by role and text. A
    null role is ``unknown``, a null text empty. Rows without a conversation id
    belong to no conversation and are left out. Other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    prefixes = rolling_prefixes(turns)
    key = ["place", "one", "two"]
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    # The hash of a whole conversation, once for each distinct content.
    whole = ends.groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    following = Window.partitionBy("conv_id").orderBy("place")
    inner = prefixes.withColumn("next", F.lead("place").over(following)).where("next IS NOT NULL").select(*key).distinct()
    kept = whole.join(inner, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"))
    lines = prefixes.join(kept, "conv_id").select(
        "conv_id", F.floor((F.col("place") - 1) / PART_TURNS).cast("int").alias("part"), "n_turns", "place",
        render(F.col("role"), F.col("text")).alias("line"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "line")))
    return lines.groupBy("conv_id", "part", "n_turns").agg(F.concat_ws("", ordered["line"]).alias("text"))
