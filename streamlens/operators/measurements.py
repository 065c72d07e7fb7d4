"""Sensor measurements: readings with corrected stamps, each counted once.

Some senders stamp readings in milliseconds, and some send a reading twice. Both
distort statistics over the raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import scan, windows
from streamlens.schemas import ARRIVAL_ORDER

# Stamps from here on are milliseconds: as seconds they lie beyond the year 5000.
LEAST_MILLISECONDS = 100_000_000_000
HOUR_MICROS = 3_600_000_000
MEASUREMENT = "partition int, offset bigint, id string, event_time timestamp, temperature double, copies bigint"
# What :func:`merged` gives and takes.
PARTS = ("id string, event_time timestamp, "
         "first struct<ingest_time: timestamp, partition: int, offset: bigint, temperature: double>, copies bigint")


def corrected_time(stamp: Column) -> Column:
    """The moment of a stamp in seconds or milliseconds; null outside the range of TIMESTAMP."""
    unit = F.when(stamp >= LEAST_MILLISECONDS, F.lit(1_000)).otherwise(F.lit(1_000_000)).cast("bigint")
    return F.timestamp_micros(F.try_multiply(stamp, unit))


def observed(readings: DataFrame) -> DataFrame:
    """Each reading as a measurement of its own, for :func:`merged`."""
    return readings.select(
        "id", corrected_time(F.col("timestamp")).alias("event_time"),
        F.struct(*ARRIVAL_ORDER, "temperature").alias("first"), F.lit(1).cast("bigint").alias("copies"))


def merged(measurements: DataFrame) -> DataFrame:
    """Measurements that are equal in id, time and temperature as one, under their first record.

    The result can be merged again with later measurements. Those without a time
    are never equal.
    """
    apart = F.when(F.col("event_time").isNull(), F.struct("first.partition", "first.offset"))
    # Grouping takes NaN as equal to NaN and 0.0 to -0.0.
    return measurements.groupBy("id", "event_time", F.col("first.temperature").alias("_same"), apart.alias("_apart")).agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")).drop("_same", "_apart")


def measurements(readings: DataFrame) -> DataFrame:
    """One row per measurement, named by the record that brought it first.

    ``readings`` holds each record once. Columns: partition, offset, id, event_time,
    temperature, copies.
    """
    return as_table(merged(observed(readings)))


def as_table(found: DataFrame) -> DataFrame:
    """The columns of :func:`measurements` from those of :func:`merged`."""
    return found.select("first.partition", "first.offset", "id", "event_time", "first.temperature", "copies")


def hourly(found: DataFrame) -> DataFrame:
    """Temperatures of each sensor per UTC hour, from measurements.

    ``measurements`` counts all of an hour; the other columns leave out NaN and
    infinite temperatures and are null where no other is left. The median is exact:
    equal temperatures are counted first, and the counts are then read in order, so
    a busy sensor brings its different temperatures together and not its readings.
    """
    at = F.unix_micros("event_time")
    start = F.try_subtract(at, F.pmod(at, F.lit(HOUR_MICROS)))
    finite = ~F.isnan("temperature") & (F.abs("temperature") != float("inf"))
    counted = found.select("id", F.timestamp_micros(start).alias("hour"), "temperature", finite.alias("_finite")).where(
        "hour IS NOT NULL").groupBy("id", "hour", "_finite", "temperature").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("id", "hour", "_finite")
    ranked = counted.select(
        "*", F.sum("_n").over(group).alias("_all"),
        F.sum("_n").over(group.orderBy("temperature").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"))

    def of_finite(value: Column, condition: Column = F.lit(True)) -> Column:
        return F.when(F.col("_finite") & condition, value)

    t = F.col("temperature")
    summary = ranked.groupBy("id", "hour").agg(
        F.sum("_n").alias("measurements"), F.min(of_finite(t)).alias("min_temperature"), F.max(of_finite(t)).alias("max_temperature"),
        # Shares of the whole, since a sum of large temperatures could leave the range.
        F.sum(of_finite(t * (F.col("_n") / F.col("_all")))).alias("mean_temperature"),
        F.min(of_finite(t, F.col("_upto") * 2 >= F.col("_all"))).alias("_low"),
        F.min(of_finite(t, F.col("_upto") * 2 > F.col("_all"))).alias("_high"))
    middle = (F.col("_low") + F.col("_high")) / 2
    median = F.when(F.abs(middle) == float("inf"), F.col("_low") / 2 + F.col("_high") / 2).otherwise(middle)
    return summary.withColumn("median_temperature", median).drop("_low", "_high")


def disorder(readings: DataFrame, rows_per_chunk: int = scan.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """How many readings arrive how late, in whole seconds, after the newest one before them.

    ``later`` is the number of readings that a disorder bound of ``lateness`` seconds
    would not cover. Stamps are corrected first; copies of a record are dropped.
    """
    timed = readings.withColumn("event_time", corrected_time(F.col("timestamp"))).where("event_time IS NOT NULL")
    marked = windows.with_watermark_column(timed, 0, rows_per_chunk)
    behind = F.unix_micros("watermark").cast("decimal(20,0)") - F.unix_micros("event_time")
    lateness = F.greatest(F.ceil(behind / F.lit(1_000_000)), F.lit(0)).cast("bigint")
    counted = marked.groupBy(F.coalesce(lateness, F.lit(0)).alias("lateness")).agg(F.count(F.lit(1)).alias("readings"))
    # From the latest down, an hour of lateness at a time.
    placed = counted.withColumn(scan.CHUNK, -scan.stretch_of(F.col("lateness"), 3600))
    down = scan.chunk_window([], [F.desc("lateness")]).rowsBetween(Window.unboundedPreceding, -1)
    carried = scan.carry_from_earlier_chunks(
        placed.withColumn("_later", F.sum("readings").over(down)), [],
        chunk_totals={"_total": F.sum("readings")}, carries={"_before": F.sum("_total").over(scan.earlier([]))})
    later = F.coalesce("_later", F.lit(0)) + F.coalesce("_before", F.lit(0))
    return carried.select("lateness", "readings", later.alias("later"))
