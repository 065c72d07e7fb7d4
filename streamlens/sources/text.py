"""Folders of text files, one row per line.

Each source file has a folder of its own (``file=<path>``) with one or more
parts, which are read back with line numbers restored from each line's
position in its file.
"""

from __future__ import annotations

import os
import re
import sys
from itertools import batched, groupby
from urllib.parse import unquote
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import checkpointed

# Functions here run on executors; ship them by value so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Characters that Spark escapes in the names of partition folders, and its name for no value.
_ESCAPED = "[\x01-\x1f\x7f\"#%'*/:=?\\\\{\\[\\]^]"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

_PARTS = pa.schema([("file", pa.string()), ("part", pa.string()), ("followed", pa.bool_())])
_LINES = pa.schema([("file", pa.string()), ("line_no", pa.int32()), ("line", pa.binary())])
_BATCH_BYTES = 4 << 20


def write_text_folder(lines: DataFrame, folder: str) -> None:
    """Write ``(file, line_no, line)`` rows as UTF-8 text files into a new folder.

    Lines are dealt by ranges of ``(file, line_no)``, so a large file is written
    by several tasks, as parts whose names follow the order of their lines. Each
    line is followed by a newline.

    In a mounted folder, tasks create the files themselves: Hadoop's local file
    system starts a process for every file and folder to set its permissions,
    which takes far longer than writing a small file. Any other store gets the
    same layout from Spark's text writer.
    """
    dealt = (
        lines.select("file", "line_no", "line")
        .repartitionByRange("file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
    )
    mounted = _mounted_path(lines.sparkSession, folder)
    if mounted is None:
        dealt.write.mode("errorifexists").partitionBy("file").text(folder)
        return
    os.makedirs(mounted)

    def _write(batches):
        _write_files(batches, mounted)
        yield from ()

    dealt.mapInArrow(_write, dealt.schema).write.format("noop").mode("overwrite").save()


def _mounted_path(spark: SparkSession, folder: str) -> str | None:
    """The plain path of a folder in a mounted file system, None for other stores."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().getPath() if system.getUri().getScheme() == "file" else None


def _write_files(batches, root: str) -> None:
    """Write one task's sorted ``(file, line)`` rows, one part for each file.

    A part gets its name once it is whole, so a repeated task replaces it.
    """
    task = TaskContext.get()
    part = f"part-{task.partitionId():05d}.txt"
    rows = (
        row for batch in batches
        for row in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)
    )
    for file, group in groupby(rows, key=lambda row: row[0] or _NO_VALUE):
        escaped = re.sub(_ESCAPED, lambda found: f"%{ord(found[0]):02X}", file)
        target = f"{root}/file={escaped}".encode()
        os.makedirs(target, exist_ok=True)
        unfinished = target + f"/.{part}.{task.taskAttemptId()}".encode()
        with open(unfinished, "wb") as out:
            out.writelines((line or b"") + b"\n" for _, line in group)
        os.replace(unfinished, target + f"/{part}".encode())


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by :func:`write_text_folder` as ``(file, line_no, line)``.

    Lines end at ``\\n`` only, so carriage returns and other characters stay
    in the text. The files are those that the folder holds at the call; lines
    that were written without a file name are left out.

    In a mounted folder, tasks list and open the files themselves, each file
    once, which is far quicker for small files than Spark's text reader. Any
    other store is read by Spark's text reader.
    """
    mounted = _mounted_path(spark, folder)
    return _read_by_splits(spark, folder) if mounted is None else _read_mounted(spark, mounted)


def _read_mounted(spark: SparkSession, root: str) -> DataFrame:
    """The lines of a mounted folder, whose parts are dealt to tasks one by one.

    A line's number is its position within its part plus the lines in the
    file's earlier parts. Only parts that others follow are counted for that,
    so a file of one part is opened once.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks = max(4 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = spark.range(0, cores, 1, cores)
    parts = checkpointed(
        shares.mapInArrow(lambda batches: _list_parts(batches, root, cores), "file string, part string, followed boolean")
    )
    followed = parts.where("followed").repartition(tasks, "file", "part")
    counted = followed.mapInArrow(_count_lines, "file string, part string, lines long")
    lines = parts.where("NOT followed").selectExpr("file", "part", "0L AS lines").unionByName(counted)
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.select("file", "part", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    read = placed.repartition(tasks, "file", "part").mapInArrow(_read_parts, "file string, line_no int, line binary")
    return read.withColumn("line", F.col("line").cast("string"))


def _list_parts(batches, root: str, shares: int):
    """The parts of the files in each given share of a folder, and whether others of the same file follow."""
    def _parts(share):
        with os.scandir(root.encode()) as folders:
            for folder in folders:
                if not folder.name.startswith(b"file=") or crc32(folder.name) % shares != share:
                    continue
                file = folder.name.decode().removeprefix("file=")
                if file == _NO_VALUE:
                    continue
                # Spark, too, takes names that start so for files that are no data.
                names = sorted(name for name in os.listdir(folder.path) if not name.startswith((b".", b"_")))
                for name in names:
                    yield unquote(file), os.path.join(folder.path, name).decode(), name != names[-1]

    for batch in batches:
        for share in batch.column(0).to_pylist():
            for rows in batched(_parts(share), 10_000):
                yield pa.record_batch([*zip(*rows, strict=True)], schema=_PARTS)


def _count_lines(batches):
    """The number of lines in each part."""
    for batch in batches:
        counts = []
        for path in batch.column("part").to_pylist():
            with open(path.encode(), "rb") as part:
                counts.append(sum(1 for _ in part))
        yield pa.record_batch([batch.column("file"), batch.column("part"), pa.array(counts, pa.int64())], ["file", "part", "lines"])


def _read_parts(batches):
    """The lines of each part, numbered on from the lines ``before`` it."""
    files, numbers, lines, held = [], [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            number = row["before"] + 1
            with open(row["part"].encode(), "rb") as part:
                while found := part.readlines(_BATCH_BYTES):
                    files += [row["file"]] * len(found)
                    numbers += range(number, number + len(found))
                    lines += [line.removesuffix(b"\n") for line in found]
                    number += len(found)
                    held += sum(map(len, found))
                    if held >= _BATCH_BYTES:
                        yield pa.record_batch([files, numbers, lines], schema=_LINES)
                        files, numbers, lines, held = [], [], [], 0
    if lines:
        yield pa.record_batch([files, numbers, lines], schema=_LINES)


def _read_by_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder in any store, read by Spark's text reader.

    Large files are read in splits, and a line's number is its position within
    its split plus the lines in the file's earlier splits: a window per split
    (bounded by the split size), then a running total over a file's splits
    (one row per split).
    """
    raw = _open_text_folder(spark, folder).select(
        "file",
        F.col("value").alias("line"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("_split"),
        # Rows of a split are read in file order; this id keeps that order.
        F.monotonically_increasing_id().alias("_read_order"),
    )
    in_split = raw.withColumn(
        "_in_split", F.row_number().over(Window.partitionBy("file", "_split").orderBy("_read_order"))
    )
    per_split = in_split.groupBy("file", "_split").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = per_split.select("file", "_split", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return in_split.join(before, on=["file", "_split"]).select(
        "file", (F.col("_before") + F.col("_in_split")).cast("int").alias("line_no"), "line"
    )


def _open_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder with one subfolder for each file, listed by a few tasks for each core.

    Spark would start a task for each subfolder, up to thousands, which takes longer than the listing.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        # The schema keeps file names such as 007 as they are.
        return spark.read.schema("value string, file string").text(folder, lineSep="\n")
    finally:
        spark.conf.set(LISTING_TASKS, before)
