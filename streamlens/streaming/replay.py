"""Replaying a landed feed as a stream.

A live topic delivers each record once, in offset order. A landed table
holds the same records, possibly with copies. To run a streaming job over
it, the records are de-duplicated, cut into *slices*, contiguous stretches of
their order, and each slice is written as the same number of files by as many
tasks. Slices are written one after another, so that file times follow the
order. A file stream that takes a slice's files per trigger then sees one
slice per micro-batch, and reads it with many tasks.

A file that would hold no rows would not be written, and the files of later
slices would move up into the batch before. So every file starts with a blank
row, which :func:`stream_folder` leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.schemas import ARRIVAL_ORDER, TOPIC_RECORD
from streamlens.session import scratch_folder
from streamlens.sources.topics import distinct_records

ROWS_PER_SLICE = 20_000_000
FILES_PER_SLICE = 16


def _blanks(rows: DataFrame, files: int) -> DataFrame:
    """A row without values for each file of a slice."""
    return rows.sparkSession.range(files).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], F.col("id").cast("int").alias("_file"))


def write_slice(rows: DataFrame, folder: str, files: int = FILES_PER_SLICE) -> None:
    """Write ``rows`` as the files of one slice, in a folder of its own that is replaced."""
    placed = rows.withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.lit(files)).cast("int"))
    placed.unionByName(_blanks(rows, files)).repartitionById(files, F.col("_file")).drop("_file").write.mode("overwrite").parquet(folder)


def _land(rows: DataFrame, order: tuple[str, ...], folder: str, slices: int, files: int) -> None:
    """Write ``rows`` into ``folder`` as ``slices`` stretches of ``order``, ``files`` files each."""
    spark = rows.sparkSession
    place = F.spark_partition_id()
    placed = rows.repartitionByRange(slices * files, *order).select(
        "*", F.floor(place / files).cast("int").alias("_slice"), (place % files).alias("_file"))
    blanks = _blanks(rows, files)
    with scratch_folder(spark, "slices") as staging:
        placed.write.partitionBy("_slice").parquet(staging)
        staged = spark.read.schema(placed.schema).parquet(staging)
        for k in range(slices):
            part = staged.where(F.col("_slice") == k).drop("_slice").unionByName(blanks)
            part = part.repartitionById(files, F.col("_file")).sortWithinPartitions(*order)
            part.drop("_file").write.mode("append").parquet(folder)


def land_records(records: DataFrame, folder: str, slices: int = 4, rows_per_slice: int = ROWS_PER_SLICE,
                 files: int = FILES_PER_SLICE) -> int:
    """Write distinct topic records into ``folder`` as slices in arrival order.

    At least ``slices`` slices, more when one would exceed about
    ``rows_per_slice`` rows, which bounds what a micro-batch holds. Returns
    the number of slices.
    """
    slices = max(slices, -(-records.count() // rows_per_slice))
    distinct = distinct_records(records).select(*TOPIC_RECORD.fieldNames())
    _land(distinct, ARRIVAL_ORDER, folder, slices, files)
    return slices


def land_lines(lines: DataFrame, folder: str, slices: int = 4, rows_per_slice: int = ROWS_PER_SLICE,
               files: int = FILES_PER_SLICE) -> int:
    """Write text lines into ``folder`` as slices in line order; see :func:`land_records`."""
    slices = max(slices, -(-lines.count() // rows_per_slice))
    _land(lines.select("file", "line_no", "line"), ("file", "line_no"), folder, slices, files)
    return slices


def stream_folder(spark: SparkSession, folder: str, schema: StructType,
                  files_per_trigger: int = FILES_PER_SLICE) -> DataFrame:
    """A file stream over a landing folder, one slice per micro-batch.

    ``files_per_trigger`` is the number of files per slice of the landing.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    return rows.where(F.col(schema.fieldNames()[0]).isNotNull())


def run_available(query_builder, checkpoint: str, name: str | None = None):
    """Start a query that processes everything available, then stops; wait for it.

    ``query_builder`` is a ``DataStreamWriter``. The checkpoint keeps source
    offsets and state, so a later run with the same checkpoint resumes
    where this one stopped, without losing or repeating output.
    """
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
