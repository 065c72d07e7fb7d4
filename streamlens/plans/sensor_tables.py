"""Sensor queries over a landed sensor feed.

Each function reads the tables in ``folder`` and returns a DataFrame; none
collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens import catalog
from streamlens.operators import episodes, measurements, scan, sensors, stateful, windows
from streamlens.session import checkpointed, new_run_folder
from streamlens.sinks import payloads, writers


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sensor_feed(spark, folder)


def _in_chunks(spark: SparkSession, folder: str, rows_per_chunk: int = scan.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    # Dealing the records spreads them, however few splits the table has.
    return sensors.chunked_readings(spark.read.parquet(catalog.table_path(folder, "sensor_feed")), rows_per_chunk)


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings with event time, one per parsable record."""
    return sensors.parse_readings(_feed(spark, folder))


def reading_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose message does not parse, raw text kept."""
    return sensors.reading_rejects(_feed(spark, folder))


def threshold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged high (above 30) or low."""
    return sensors.threshold_split(_feed(spark, folder))


def select_tags(spark: SparkSession, folder: str, tags: tuple[str, ...] = ("high",)) -> DataFrame:
    """Tagged readings whose tag is among ``tags``."""
    return sensors.select_tags(sensors.threshold_split(_feed(spark, folder)), *tags)


def project_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor id and temperature per reading."""
    return sensors.project_readings(sensors.parse_readings(_feed(spark, folder)))


def render_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound ``SensorReading(...)`` text per reading."""
    return sensors.render_readings(sensors.parse_readings(_feed(spark, folder)))


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """High, low, all and high readings again, as one bag."""
    return sensors.union_streams(sensors.threshold_split(_feed(spark, folder)))


def warning_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each unbroken run of hot readings of a sensor."""
    return episodes.warning_episodes(sensors.tag_threshold(sensors.readings(_feed(spark, folder))))


def union_to_topic(spark: SparkSession, folder: str, publish: bool = True) -> DataFrame:
    """Messages for the outbound topic: one per row of the union, no key.

    With ``publish`` they are written to a folder standing in for the topic,
    under a fresh run folder, and read from there; with a broker, pass the same
    messages to :func:`streamlens.sinks.writers.write_topic`.
    """
    union = sensors.union_streams(sensors.threshold_split(_feed(spark, folder)))
    messages = payloads.topic_messages(sensors.render_readings(union))
    if not publish:
        return messages
    topic = f"{new_run_folder(spark, 'topics')}/{payloads.OUTBOUND_TOPIC}"
    writers.write_folder_topic(messages, topic)
    return writers.read_folder_topic(spark, topic)


def status_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings for hot readings, health notes for the rest."""
    return sensors.status_feed(sensors.threshold_split(_feed(spark, folder)))


def document_sink(spark: SparkSession, folder: str, index: bool = True) -> DataFrame:
    """Search documents, one per reading, for index ``sensor``.

    With ``index`` they are written into a folder-backed index under a fresh
    run folder and read from there; a search cluster takes them through
    :func:`streamlens.sinks.writers.write_documents`.
    """
    documents = payloads.reading_documents(sensors.parse_readings(_feed(spark, folder)))
    if not index:
        return documents
    indexes = new_run_folder(spark, "indexes")
    writers.write_folder_index(documents, indexes)
    return writers.read_folder_index(spark, indexes, payloads.DOCUMENT_INDEX).select(documents.columns)


def _new_hash(spark: SparkSession) -> str:
    return f"{new_run_folder(spark, 'hashes')}/{payloads.HASH_NAME}"


def latest_value_sink(spark: SparkSession, folder: str, hash_folder: str | None = None) -> DataFrame:
    """Each sensor's last-arrived temperature, set as fields of a hash.

    ``hash_folder`` holds the hash as a table and defaults to a new one; a
    key-value server takes the fields through
    :func:`streamlens.sinks.writers.write_hash_fields`.
    """
    fields = checkpointed(payloads.latest_values(sensors.readings(_feed(spark, folder), distinct=False)))
    writers.update_table_hash(fields, hash_folder or _new_hash(spark))
    return fields


def latest_value_merge(spark: SparkSession, folder: str, hash_folder: str | None = None) -> DataFrame:
    """The hash after the feed's latest temperatures were set in it.

    A hash that does not exist yet starts with the fields of the prior table.
    """
    hash_folder = hash_folder or _new_hash(spark)
    if not writers.table_exists(spark, hash_folder):
        writers.update_table_hash(catalog.sensor_temp_prior(spark, folder), hash_folder)
    latest_value_sink(spark, folder, hash_folder)
    return writers.read_table_hash(spark, hash_folder)


def sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum temperature per sensor in 15 s windows sliding by 5 s, all readings counted."""
    return windows.sliding_min(sensors.readings(_feed(spark, folder), distinct=False, keep=()))


def watermarked(spark: SparkSession, folder: str, delay_seconds: int = 1) -> DataFrame:
    """Readings with their per-arrival watermark (see :mod:`streamlens.operators.windows`)."""
    return windows.with_watermark_column(_in_chunks(spark, folder, windows.WATERMARK_ROWS_PER_CHUNK), delay_seconds)


def bounded_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Event time and a watermark tolerating one second of disorder."""
    return watermarked(spark, folder, 1).select("partition", "offset", "id", "event_time", "watermark")


def ascending_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Event time and a watermark that assumes ordered input."""
    return watermarked(spark, folder, 0).select("partition", "offset", "id", "event_time", "watermark")


def sliding_min_closing(spark: SparkSession, folder: str, delay_seconds: int = 1) -> DataFrame:
    """Sliding minimum in which readings miss windows already closed for them."""
    return windows.sliding_min_closing(watermarked(spark, folder, delay_seconds))


def late_data_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the one second disorder bound leaves out of closed windows."""
    return windows.late_readings(watermarked(spark, folder, 1))


def late_readings_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, how many readings came too late for some or all of their windows."""
    return windows.late_readings_per_sensor(watermarked(spark, folder, 1))


def sensor_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures of each sensor per hour, over measurements counted once."""
    readings = sensors.readings(catalog.sensor_feed(spark, folder))
    return measurements.hourly(measurements.measurements(readings))


def disorder_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late readings arrive, to choose a disorder bound by."""
    return measurements.disorder(sensors.chunked_readings(catalog.sensor_feed(spark, folder)))


def print_sink(spark: SparkSession, folder: str, print_out: bool = True) -> DataFrame:
    """Printed tuple lines of the emitted window minima, printed on the executors."""
    lines = checkpointed(payloads.print_lines(sliding_min_closing(spark, folder, 1)))
    if print_out:
        writers.print_partitions(lines, ["line"])
    return lines


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, running temperature sum and stepped timestamp after each reading."""
    return stateful.rolling_reduce(_in_chunks(spark, folder))


def count_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, minimum temperature of the last three readings after each reading."""
    return stateful.count_window_min(_in_chunks(spark, folder))


# Reference SQL (DuckDB) ---------------------------------------------------------
# Each statement reads the tables registered as views under their own names
# and states the query's result independently of the Spark code, for tests.

PARSED_SENSOR_RECORDS_SQL = r"""
WITH records AS (
    SELECT DISTINCT "partition", "offset", ingest_time, value FROM sensor_feed
), fields AS (
    SELECT "partition", "offset", ingest_time, value,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM records
), typed AS (
    SELECT "partition", "offset", ingest_time, value, f1 AS id,
           CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS "timestamp",
           CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
                THEN TRY_CAST(f3 AS DOUBLE) END AS temperature
    FROM fields
)
SELECT *, coalesce(value IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL, false) AS ok
FROM typed
"""

READINGS_SQL = f"""
WITH parsed AS ({PARSED_SENSOR_RECORDS_SQL})
SELECT "partition", "offset", ingest_time, id, "timestamp", temperature, make_timestamp("timestamp" * 1000000) AS event_time
FROM parsed WHERE ok
"""

PARSE_READINGS_SQL = f"""
SELECT "partition", "offset", id, "timestamp", temperature, event_time FROM ({READINGS_SQL})
"""

READING_REJECTS_SQL = f"""
SELECT "partition", "offset", value FROM ({PARSED_SENSOR_RECORDS_SQL}) WHERE NOT ok
"""

THRESHOLD_SPLIT_SQL = f"""
SELECT "partition", "offset", id, "timestamp", temperature,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS tag
FROM ({READINGS_SQL})
"""

SELECT_HIGH_TAGS_SQL = f"SELECT * FROM ({THRESHOLD_SPLIT_SQL}) WHERE tag = 'high'"

PROJECT_READINGS_SQL = f"""SELECT "partition", "offset", id, temperature FROM ({READINGS_SQL})"""

STATUS_FEED_SQL = f"""
SELECT "partition", "offset", id,
       CASE WHEN tag = 'high' THEN temperature END AS temperature,
       CASE WHEN tag = 'high' THEN 'warning' ELSE 'healthy' END AS status
FROM ({THRESHOLD_SPLIT_SQL})
"""

UNION_STREAMS_SQL = f"""
WITH tagged AS ({THRESHOLD_SPLIT_SQL})
SELECT "partition", "offset", id, "timestamp", temperature FROM tagged WHERE tag = 'high'
UNION ALL SELECT "partition", "offset", id, "timestamp", temperature FROM tagged WHERE tag = 'low'
UNION ALL SELECT "partition", "offset", id, "timestamp", temperature FROM tagged
UNION ALL SELECT "partition", "offset", id, "timestamp", temperature FROM tagged WHERE tag = 'high'
"""


def watermark_sql(delay_seconds: int) -> str:
    """Readings with the greatest earlier event time, less the delay."""
    return f"""
SELECT *, max(event_time) OVER (ORDER BY ingest_time, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL {int(delay_seconds)} SECOND AS watermark
FROM ({READINGS_SQL})
"""


BOUNDED_WATERMARK_SQL = f"""SELECT "partition", "offset", id, event_time, watermark FROM ({watermark_sql(1)})"""
ASCENDING_WATERMARK_SQL = f"""SELECT "partition", "offset", id, event_time, watermark FROM ({watermark_sql(0)})"""


def sliding_min_sql(delay_seconds: int | None) -> str:
    """Window minima; with a delay, readings miss windows closed by their watermark."""
    source = READINGS_SQL if delay_seconds is None else watermark_sql(delay_seconds)
    keep = "" if delay_seconds is None else (
        "WHERE watermark IS NULL OR make_timestamp((window_start_s + 15) * 1000000) > watermark")
    return f"""
WITH slots AS (
    SELECT r.*, ("timestamp" - ((("timestamp" % 5) + 5) % 5)) - k * 5 AS window_start_s
    FROM ({source}) r, range(3) AS t(k)
)
SELECT id, make_timestamp(window_start_s * 1000000) AS window_start, make_timestamp((window_start_s + 15) * 1000000) AS window_end,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS min_temperature
FROM slots {keep}
GROUP BY id, window_start_s
"""


SLIDING_MIN_SQL = sliding_min_sql(None)

LATE_DATA_DROP_SQL = f"""
WITH marked AS ({watermark_sql(1)}),
counted AS (
    SELECT "partition", "offset", id, event_time, watermark,
           CAST((SELECT count(*) FROM range(3) AS t(k)
                 WHERE watermark IS NOT NULL
                   AND make_timestamp((("timestamp" - ((("timestamp" % 5) + 5) % 5)) - k * 5 + 15) * 1000000)
                       <= watermark)
                AS INTEGER) AS windows_missed
    FROM marked
)
SELECT * FROM counted WHERE windows_missed > 0
"""

LATE_READINGS_PER_SENSOR_SQL = f"""
SELECT r.id, count(*) AS readings, count(l.windows_missed) AS late_readings,
       count(*) FILTER (l.windows_missed = 3) AS lost_readings
FROM ({PARSE_READINGS_SQL}) r LEFT JOIN ({LATE_DATA_DROP_SQL}) l USING ("partition", "offset")
GROUP BY r.id
"""

WARNING_EPISODES_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", ingest_time, "partition", "offset") AS n,
           temperature > 30 AND NOT isnan(temperature) AS high
    FROM ({READINGS_SQL})
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY id ORDER BY n) AS run FROM placed WHERE high
)
SELECT id, arg_min("partition", n) AS start_partition, arg_min("offset", n) AS start_offset,
       min("timestamp") AS start_timestamp, max("timestamp") AS end_timestamp, count(*) AS readings,
       max(temperature) AS peak_temperature
FROM runs GROUP BY id, run
"""

COUNT_WINDOW_MIN_SQL = f"""
SELECT "partition", "offset", id,
       CASE WHEN bool_or(isnan(temperature)) OVER w THEN 'NaN'::DOUBLE ELSE min(temperature) OVER w END
           AS min_temperature
FROM ({READINGS_SQL})
WINDOW w AS (PARTITION BY id ORDER BY ingest_time, "partition", "offset" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
