"""Warning episodes: unbroken runs of hot readings of one sensor.

A busy sensor's readings are not brought together. Runs are found within
stretches of time; those that reach neither end of their stretch are finished.
Only the first and the last run of a stretch can go on in its neighbours, so a
sensor has at most a few rows for each stretch where those are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import scan
from streamlens.schemas import ARRIVAL_ORDER

# Readings of one sensor within this time are sorted by one task.
SPAN_SECONDS = 3600


def warning_episodes(tagged: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row for each longest run of consecutive ``high`` readings of an id.

    Readings are in order of their timestamp, equal ones in order of arrival.
    Only a low reading ends an episode, however much time passes. ``tagged``
    holds each record once. Columns: id, start_partition, start_offset (of the
    first reading), start_timestamp, end_timestamp, readings, peak_temperature.
    """
    order = ["timestamp", *ARRIVAL_ORDER]
    placed = tagged.select(
        "id", *order, "temperature", (F.col("tag") == "high").alias("high"),
        scan.stretch_of(F.col("timestamp"), span_seconds).alias(scan.CHUNK))
    in_order = scan.chunk_window(["id"], order)
    before, after = F.lag("high").over(in_order), F.lead("high").over(in_order)
    # A run is numbered by the changes of tag before it.
    runs = (
        placed.withColumns({"_changes": F.coalesce(before != F.col("high"), F.lit(False)).cast("int"),
                            "_first": before.isNull(), "_last": after.isNull()})
        .withColumn("_run", F.sum("_changes").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("id", scan.CHUNK, "_run", "high")
        .agg(F.min(F.struct(*order)).alias("start"), F.max("timestamp").alias("end_timestamp"), F.count(F.lit(1)).alias("readings"),
             F.max("temperature").alias("peak_temperature"), F.bool_or("_first").alias("_first"), F.bool_or("_last").alias("_last"))
    )
    # A finished run stands apart. Of the low runs, those at an end keep their neighbours from joining.
    at_end = F.col("_first") | F.col("_last")
    open_ended = runs.where("high OR _first OR _last").withColumn("_apart", F.when(~at_end, F.struct(scan.CHUNK, "_run")))
    by_sensor = Window.partitionBy("id", "_apart").orderBy(scan.CHUNK, "_run")
    starts = ~F.coalesce(F.col("high") & F.col("_first") & F.lag(F.col("high") & F.col("_last")).over(by_sensor), F.lit(False))
    numbered = open_ended.withColumn("_starts", starts.cast("int")).withColumn("_episode", F.sum("_starts").over(by_sensor))
    episodes = numbered.where("high").groupBy("id", "_apart", "_episode").agg(
        F.min("start").alias("start"), F.max("end_timestamp").alias("end_timestamp"), F.sum("readings").alias("readings"),
        F.max("peak_temperature").alias("peak_temperature"))
    return episodes.select(
        "id", F.col("start.partition").alias("start_partition"), F.col("start.offset").alias("start_offset"),
        F.col("start.timestamp").alias("start_timestamp"), "end_timestamp", "readings", "peak_temperature")
