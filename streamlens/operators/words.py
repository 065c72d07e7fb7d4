"""Word counts over lines of text.

Tokens are split on single spaces (U+0020) only, after removing trailing
spaces: leading and doubled spaces give empty tokens, an empty line gives
one empty token and a line of spaces gives none. Tabs, no-break spaces and
ideographic spaces do not split; case, punctuation and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import scan
from streamlens.session import checkpointed

# Line order: file in binary string order, then line number.
LINE_ORDER = ("file", "line_no")


def tokenize(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row per token: ``(file, line_no, position, token)``.

    ``position`` is the 1-based index among the line's tokens before any
    dropping. With ``drop_empty`` empty tokens are left out.
    """
    trimmed = F.rtrim(F.col("line"))
    tokens = (
        lines.where((F.col("line") == "") | (trimmed != ""))
        .select("file", "line_no", F.posexplode(F.split(trimmed, " ", -1)).alias("_pos", "token"))
        .select("file", "line_no", (F.col("_pos") + 1).cast("int").alias("position"), "token")
    )
    return tokens.where(F.col("token") != "") if drop_empty else tokens


def count_tokens(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token, with partial aggregation before the shuffle."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token, the empty token included."""
    return count_tokens(tokenize(lines))


def running_word_count(lines: DataFrame, ranges: int | None = None) -> DataFrame:
    """For each non-empty token occurrence in line order, the count so far.

    Tokens are range-partitioned on ``(word, file, line_no, position)``:
    Spark samples the keys and picks bounds so that ranges hold similar
    numbers of tokens, which splits a frequent word over many ranges. Each
    range is a contiguous stretch of one or more words' occurrences, so
    counts are taken within ``(word, range)`` and carried over a word's
    earlier ranges, one row per range it spans. ``ranges`` defaults to the
    session's shuffle partitions.
    """
    order = ["file", "line_no", "position"]
    tokens = tokenize(lines, drop_empty=True).withColumnRenamed("token", "word")
    n = ranges or int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sampled bounds can differ each time the shuffle runs: it runs once, and the range becomes a stored column.
    ranged = checkpointed(tokens.repartitionByRange(n, "word", *order).withColumn(scan.CHUNK, F.spark_partition_id()))
    local = ranged.withColumn("_in_range", F.row_number().over(scan.chunk_window(["word"], order)))
    carried = scan.carry_from_earlier_chunks(
        local, ["word"],
        chunk_totals={"_range_count": F.count(F.lit(1))},
        carries={"_before": F.sum("_range_count").over(scan.earlier(["word"]))},
    )
    return carried.select(
        "file", "line_no", "position", "word",
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_in_range")).alias("count"),
    )


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that set it apart most from the others.

    A word scores its occurrences in the file times ``ln((all files + 1) / (files with
    the word + 0.5))``; equal scores are in binary order of the words. Words that
    most files have meet in the join; adaptive execution splits them there.
    """
    counts = tokenize(lines, drop_empty=True).groupBy("file", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select("file").distinct().count()
    score = F.col("occurrences") * F.log((F.lit(all_files) + 1) / (F.col("files") + 0.5))
    by_score = Window.partitionBy("file").orderBy(F.desc("score"), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(by_score))
    return ranked.where(F.col("rank") <= k).select("file", "rank", "word", "occurrences", "files", "score")
