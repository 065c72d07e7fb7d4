"""Text scans and word counts over a table of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens import catalog
from streamlens.operators import words
from streamlens.session import checkpointed, new_run_folder
from streamlens.sinks.writers import print_partitions
from streamlens.sources.text import read_text_folder, write_text_folder


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.text_lines(spark, folder)


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines as a folder of text files, then read that folder back.

    The folder is a fresh one under the session's checkpoint root.
    """
    target = new_run_folder(spark, "text-files")
    write_text_folder(_lines(spark, folder), target)
    return read_text_folder(spark, target)


def tokenize(spark: SparkSession, folder: str, drop_empty: bool = False) -> DataFrame:
    """Tokens of every line, split on single spaces."""
    return words.tokenize(_lines(spark, folder), drop_empty)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token, the empty token included."""
    return words.word_count(_lines(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count so far of each non-empty token occurrence, in line order."""
    return words.running_word_count(_lines(spark, folder))


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The words that set each text file apart from the others."""
    return words.file_keywords(_lines(spark, folder), k)


def batch_word_count_job(spark: SparkSession, folder: str, print_counts: bool = True) -> DataFrame:
    """The batch word count: read text files line by line, count, print.

    The lines are written as text files and read back as files, the way the
    job meets its input; the counts are printed on the executors and
    returned.
    """
    counts = checkpointed(words.word_count(text_scan(spark, folder)))
    if print_counts:
        print_partitions(counts, ["word", "count"])
    return counts


# Reference SQL (DuckDB) ---------------------------------------------------------

TOKENIZE_SQL = """
WITH split_lines AS (
    SELECT file, line_no, string_split(rtrim(line, ' '), ' ') AS tokens
    FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT file, line_no, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, unnest(tokens) AS token
FROM split_lines
"""

WORD_COUNT_SQL = f"""SELECT token AS word, count(*) AS count FROM ({TOKENIZE_SQL}) GROUP BY token"""

NON_EMPTY_WORD_COUNT_SQL = f"""SELECT * FROM ({WORD_COUNT_SQL}) WHERE word <> ''"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT file, line_no, position, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY file, line_no, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({TOKENIZE_SQL}) WHERE token <> ''
"""

TEXT_LINES_SQL = "SELECT file, line_no, line FROM text_lines"
