"""Sensors that fall silent, reported while they are silent and when they return.

Silence is measured by the time at which records arrive. Each micro-batch keeps one
row for every sensor, the time of its last reading, and the next one goes on from them. A batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import scan, sensors

SILENCE_SECONDS = 600
# The row without an id holds the time of the last rejected record.
SEEN = "id string, last_seen timestamp, alerted boolean"
OUTAGE = "id string, last_seen timestamp, back_at timestamp"


def _longer(start: Column, end: Column, seconds: float) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > round(seconds * 1_000_000)


def write_outages(records: DataFrame, folder: str, batch_id: int, silence_seconds: float = SILENCE_SECONDS) -> None:
    """Write the outages that began to show or ended with one micro-batch, and the sensors' last readings.

    ``alerts`` has a row for each sensor found silent that was not reported before;
    ``ended`` each outage that a reading of this micro-batch ended.
    """
    spark = records.sparkSession
    span = max(round(silence_seconds * 1_000_000), 1)
    attempts = sensors.parse_attempts(records, ("ingest_time",))
    at = F.unix_micros("ingest_time")
    # Readings within one stretch of the silence have no outage between them, so a
    # busy sensor is reduced to a row for each stretch before its rows meet. A rejected
    # record counts for the topic's newest time alone.
    spans = attempts.select("ingest_time", F.when(F.col("ok"), F.col("id")).alias("id")).groupBy(
        "id", scan.stretch_of(at, span).alias("_stretch")).agg(
        F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last")).select(
        "id", "first", "last", F.lit(False).alias("alerted"))
    if batch_id > 0:
        before = spark.read.schema(SEEN).parquet(f"{folder}/seen/batch={batch_id - 1}")
        spans = spans.unionByName(before.select("id", F.col("last_seen").alias("first"), F.col("last_seen").alias("last"), "alerted"))
    spans = spans.persist()
    newest = spans.agg(F.max(F.unix_micros("last"))).first()[0]

    previous = F.max("last").over(Window.partitionBy("id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    returned = spans.where("id IS NOT NULL").select("id", previous.alias("last_seen"), F.col("first").alias("back_at")).where(
        _longer(F.col("last_seen"), F.col("back_at"), silence_seconds))
    returned.write.mode("overwrite").parquet(f"{folder}/ended/batch={batch_id}")

    silent = F.col("id").isNotNull() & _longer(F.col("seen.last"), F.timestamp_micros(F.lit(newest)), silence_seconds)
    seen = spans.groupBy("id").agg(F.max(F.struct("last", "alerted")).alias("seen")).select(
        "id", F.col("seen.last").alias("last_seen"), silent.alias("alerted"), F.col("seen.alerted").alias("_before")).persist()
    alerts = seen.where("alerted AND NOT _before").select("id", "last_seen")
    alerts.write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")
    seen.drop("_before").write.mode("overwrite").parquet(f"{folder}/seen/batch={batch_id}")
    seen.unpersist()
    spans.unpersist()
