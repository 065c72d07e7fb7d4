"""Topic sources.

A topic arrives either live, through Spark's Kafka source, or landed: a
table of consumed records ``(partition, offset, ingest_time, value)``. A
landed table can hold copies of a record (a consumer that restarts lands a
stretch twice); ``(partition, offset)`` names a record, so copies are
dropped by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.schemas import RECORD_KEY


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic table (Parquet) as-is, copies included."""
    return spark.read.parquet(path)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``.

    Copies of a record are identical, so any one of them can stand for it.
    This is a hash shuffle on the record key, which spreads evenly whatever
    the skew in the payload; partial aggregation collapses copies that share
    a map task before the shuffle.
    """
    return records.dropDuplicates(list(RECORD_KEY))


def topic_records(records: DataFrame, start: str = "earliest") -> DataFrame:
    """Records of a landed topic, once each, from a starting point.

    ``start`` is ``"earliest"`` or a timestamp (anything Spark casts to a
    timestamp); records ingested before it are skipped. The time filter is
    applied before de-duplication so that it reaches the Parquet scan.
    """
    if start != "earliest":
        records = records.where(F.col("ingest_time") >= F.lit(start).cast("timestamp"))
    return distinct_records(records).select("partition", "offset", "ingest_time", "value")


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", streaming: bool = True,
               options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic and decode it as topic records.

    Needs the Spark Kafka connector on the classpath. The result has the
    landed-table columns, so every operator accepts either form.
    """
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )
    return df.select(
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("ingest_time"),
        F.col("value").cast("string").alias("value"),
    )
