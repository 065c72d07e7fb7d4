"""Tokens, word counts and text folders against row-by-row references."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import brute
import pytest
from helpers import data_dir, rows_of

from streamlens.operators import words
from streamlens.plans import word_tables
from streamlens.session import new_run_folder
from streamlens.sources.text import read_text_folder, write_text_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = str(data_dir() / request.param)
    lines = rows_of(spark.read.parquet(f"{folder}/text_lines.parquet"))
    return folder, lines


def expected_tokens(lines):
    out = {}
    for r in lines:
        for i, tok in enumerate(brute.tokens(r["line"]), start=1):
            out[(r["file"], r["line_no"], i)] = tok
    return out


def test_tokenize(spark, case):
    folder, lines = case
    got = {(r["file"], r["line_no"], r["position"]): r["token"] for r in rows_of(word_tables.tokenize(spark, folder))}
    want = expected_tokens(lines)
    assert got == want
    kept = {(r["file"], r["line_no"], r["position"]) for r in rows_of(word_tables.tokenize(spark, folder, True))}
    assert kept == {k for k, t in want.items() if t != ""}


def test_word_count(spark, case):
    folder, lines = case
    got = {r["word"]: r["count"] for r in rows_of(word_tables.word_count(spark, folder))}
    assert got == dict(Counter(expected_tokens(lines).values()))


@pytest.mark.parametrize("ranges", [None, 37])
def test_running_word_count(spark, case, ranges):
    folder, lines = case
    table = spark.read.parquet(f"{folder}/text_lines.parquet")
    got = {(r["file"], r["line_no"], r["position"]): (r["word"], r["count"])
           for r in rows_of(words.running_word_count(table, ranges))}
    tokens = expected_tokens(lines)
    seen, want = Counter(), {}
    for key in sorted(tokens, key=lambda k: (k[0].encode(), k[1], k[2])):
        tok = tokens[key]
        if tok:
            seen[tok] += 1
            want[key] = (tok, seen[tok])
    assert got == want


def test_text_folder_round_trip(spark, case):
    folder, lines = case
    got = {(r["file"], r["line_no"]): r["line"] for r in rows_of(word_tables.text_scan(spark, folder))}
    assert got == {(r["file"], r["line_no"]): r["line"] for r in lines}


def test_text_folder_round_trip_over_many_splits(spark):
    # Made-up files: one spanning many splits, one with empty and odd lines.
    rows = [("big/one.txt", i + 1, f"line {i} " + "x" * (i % 70)) for i in range(4000)]
    rows += [("small.txt", 1, ""), ("small.txt", 2, "\r carriage"), ("small.txt", 3, "  "), ("small.txt", 4, "")]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    folder = new_run_folder(spark, "split-test")
    write_text_folder(lines, folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_text_folder(spark, folder)
        assert back.rdd.getNumPartitions() >= 1
        got = {(r["file"], r["line_no"]): r["line"] for r in rows_of(back)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {(f, n): line for f, n, line in rows}


def test_batch_job_equals_word_count(spark, case):
    folder, _ = case
    job = {r["word"]: r["count"] for r in rows_of(word_tables.batch_word_count_job(spark, folder, print_counts=False))}
    assert job == {r["word"]: r["count"] for r in rows_of(word_tables.word_count(spark, folder))}


def test_sample_text(spark):
    # Lines made up for the test: plain ones, then some with odd white space.
    sample = ["red kite", "red barn", "red hill", "see the kite", "fly that kite", "old mill"]
    extra = [" a  b  ", "", "  ", "tab\tsplit", "no break", "中文　文"]
    rows = [("f", i + 1, line) for i, line in enumerate(sample + extra)]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    counts = {r["word"]: r["count"] for r in rows_of(words.word_count(lines))}
    base = {w: c for w, c in counts.items() if w in {t for s in sample for t in s.split(" ")}}
    assert sum(base.values()) == 14 and len(base) == 10
    assert base["red"] == 3 and base["kite"] == 3
    assert counts[""] == 3 and counts["a"] == 1 and counts["b"] == 1
    assert counts["tab\tsplit"] == 1 and counts["no break"] == 1
    tokens = rows_of(words.tokenize(lines.where("line_no = 7")))
    assert [t["token"] for t in sorted(tokens, key=lambda t: t["position"])] == ["", "a", "", "b"]


def test_running_count_without_exchange_reuse(spark):
    """Counts do not depend on Spark planning the range shuffle only once."""
    lines = spark.range(3000).selectExpr("'f' AS file", "cast(id AS int) AS line_no", "concat('a b', id % 7, ' a') AS line")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = words.running_word_count(lines, ranges=9).where("word = 'a'").select("count").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(r["count"] for r in found) == list(range(1, 6001))


def test_a_large_file_is_written_in_parts(spark):
    """Lines made up for the test; one file holds nearly all of them."""
    rows = [("big", i, f"line {i}" if i % 7 else "") for i in range(1, 4001)] + [("small", 1, "x"), ("007", 1, "\t"), ("007", 2, "")]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string").repartition(6)
    folder = new_run_folder(spark, "large-file")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_text_folder(lines, folder)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    written = spark.read.text(f"{folder}/file=big").select("_metadata.file_name").distinct().count()
    assert written > 1
    assert sorted(tuple(r) for r in read_text_folder(spark, folder).collect()) == sorted(rows)


def test_many_small_files_cost_little(spark):
    """One file on disk for each source file, listed by a few tasks; the lines are made up for the test."""
    rows = [(f"notes/{i}.txt", 1, f"line {i}") for i in range(200)]
    folder = new_run_folder(spark, "small-files")
    write_text_folder(spark.createDataFrame(rows, "file string, line_no int, line string"), folder)
    path = Path(folder.removeprefix("file:"))
    assert sum(1 for found in path.rglob("*") if found.is_file()) == len(rows)
    spark.sparkContext.setJobGroup("listing", "list small files")
    try:
        back = read_text_folder(spark, folder)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_reading_takes_no_more_tasks_for_more_small_files(spark):
    """The files are made up for the test."""
    tasks = {}
    for files in (10, 1200):
        folder = new_run_folder(spark, "small-files")
        write_text_folder(spark.range(files).selectExpr("concat('notes/', id) AS file", "1 AS line_no", "'red kite' AS line"), folder)
        spark.sparkContext.setJobGroup(f"read-{files}", "read small files")
        try:
            assert len(read_text_folder(spark, folder).collect()) == files
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        tracker = spark.sparkContext.statusTracker()
        stages = {stage for job in tracker.getJobIdsForGroup(f"read-{files}") for stage in tracker.getJobInfo(job).stageIds}
        tasks[files] = sum(tracker.getStageInfo(stage).numTasks for stage in stages)
    assert 0 < tasks[1200] <= tasks[10]


def test_lines_are_numbered_on_over_the_parts_of_a_file(spark, tmp_path):
    """A folder made up for the test; the last line of a part may lack its newline."""
    parts = {
        "file=a%2Fb.txt/part-00000.txt": b"one\n\ntwo\r\n", "file=a%2Fb.txt/part-00001.txt": b"three",
        "file=a%2Fb.txt/part-00002.txt": "\u00e9 \u2028\n".encode(), "file=a%2Fb.txt/.part-00003.txt.7": b"unfinished\n",
        "file=007/part-00002.txt": b"\n", "_SUCCESS": b"",
    }
    for name, content in parts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert sorted(tuple(r) for r in read_text_folder(spark, str(tmp_path)).collect()) == [
        ("007", 1, ""), ("a/b.txt", 1, "one"), ("a/b.txt", 2, ""), ("a/b.txt", 3, "two\r"), ("a/b.txt", 4, "three"), ("a/b.txt", 5, "\u00e9 \u2028"),
    ]


def test_text_folders_are_laid_out_as_spark_does(spark):
    """File names made up for the test, with characters that folder names cannot hold as they are."""
    names = ["a b/c.txt", "x:1%2F=[y]{z}^#?*", "q'\"\\\x7f\t\n~!}+&", "__x", ".", "", None]
    rows = [(name, 1, "x") for name in names]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    ours, theirs = new_run_folder(spark, "names"), new_run_folder(spark, "names")
    write_text_folder(lines, ours)
    lines.select("file", "line").write.partitionBy("file").text(theirs)
    folders = [{found.name for found in Path(folder.removeprefix("file:")).glob("file=*")} for folder in (ours, theirs)]
    assert folders[0] == folders[1]
    with pytest.raises(FileExistsError):
        write_text_folder(lines, ours)
    found = {r["file"] for r in read_text_folder(spark, ours).select("file").collect()}
    assert found == {name for name in names if name}


def test_batch_job_meets_its_lines_as_one_file_each(spark, tmp_path):
    """Many small source files, made up for the test."""
    rows = [(f"notes/{i}.txt", 1, f"red kite{i % 2}") for i in range(60)]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    lines.write.parquet(f"{tmp_path}/text_lines.parquet")
    runs = Path(new_run_folder(spark, "text-files").removeprefix("file:")).parent
    before = set(runs.glob("text-files-*"))
    counts = word_tables.batch_word_count_job(spark, str(tmp_path), print_counts=False)
    (written,) = set(runs.glob("text-files-*")) - before
    assert sum(1 for found in written.rglob("*") if found.is_file()) == len(rows)
    assert {r["word"]: r["count"] for r in rows_of(counts)} == {"red": 60, "kite0": 30, "kite1": 30}
