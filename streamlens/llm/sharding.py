"""Shards of nearly equal bytes, as ranges of a key.

The key is a hash of the text, so equal texts are neighbours and share a
shard wherever one can hold them. Splitters come from a sample in which a row
appears in proportion to its size; they cut the key into many more ranges than
shards. The exact bytes of each range then decide: a range that came out
overfull, such as a text with very many copies, is subdivided by id, and runs
of ranges are joined to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.mixing import uniform
from streamlens.llm.scratch import Scratch

# Bytes that a row takes in a shard besides its text.
ROW_BYTES = 16
# Ranges for each shard, and sampled rows for each range.
RANGES_PER_SHARD, ROWS_PER_RANGE = 64, 32


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all rows to ``shards`` shards of nearly equal bytes.

    Returns ``(id_col, size, text_crc32, shard, slot)``, one row for each row of
    ``docs``. ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; null texts
    count as empty. ``slot`` numbers a shard's rows from 0 without gaps, in the
    order of the key, then the id, then the size. Rows that agree in all of
    these are interchangeable. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    with Scratch(docs.sparkSession, "shards") as scratch:
        rows = scratch.keep(docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "rows")
        total = rows.agg(F.sum("size")).first()[0] or 0
        ranges = shards * RANGES_PER_SHARD
        # A row larger than the sampling step enters the sample once for each step that it covers.
        step = max(total / (ranges * ROWS_PER_RANGE), 1.0)
        times = F.floor(F.col("size") / step + uniform(F.lit("sample"), "id", "key")).cast("int")
        sample = rows.select("key", F.explode(F.array_repeat(F.lit(0), times)))
        places = [i / ranges for i in range(1, ranges)]
        splitters = sample.agg(F.percentile_approx("key", places, 100 * ranges)).first()[0] or []
        # Binary search in the sorted splitters: the number of splitters not above the key.
        depth = len(splitters).bit_length()
        bounds = F.lit(splitters + [(1 << 63) - 1] * ((1 << depth) - 1 - len(splitters)) if splitters else [(1 << 63) - 1])
        jumps = F.lit([1 << i for i in reversed(range(depth))] or [1])
        found = F.aggregate(jumps, F.lit(0), lambda n, jump: F.when(
            F.get(bounds, n + jump - 1) <= F.col("key"), n + jump).otherwise(n))
        ranged = rows.withColumn("range", found)
        fair = max(total / ranges, 1.0)
        parts = ranged.groupBy("range").agg(F.greatest(F.ceil(F.sum("size") / (2 * fair)), F.lit(1)).alias("parts"))
        # One row for each range, so its size is bounded by the number of ranges.
        parted = ranged.join(F.broadcast(parts), "range").withColumn(
            "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id", "size"), F.col("parts"))).otherwise(F.lit(0)))
        sizes = parted.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        ahead = Window.partitionBy(F.lit(0)).orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
        middle = F.coalesce(F.sum("bytes").over(ahead), F.lit(0)) + F.col("bytes") / 2
        placed = sizes.select("range", "part", "n", F.least(
            F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"))
        inside = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.select("range", "part", "shard", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("before"))
        order = Window.partitionBy("range", "part").orderBy("key", "id", "size")
        return scratch.result(parted.withColumn("own", F.row_number().over(order)).join(F.broadcast(placed), ["range", "part"]).select(
            F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("own") - 1).alias("slot")))
