"""The streaming jobs, from source to sinks.

Each job has two layers:

- a ``run_*`` function that streams from a landing folder, or from any
  streaming DataFrame of topic records such as a live topic read with
  :func:`streamlens.sources.read_topic`, with a checkpoint, processes
  everything available and stops. Running it again with the same
  checkpoint resumes from the saved progress, without losing or repeating
  output.
- a ``(spark, folder)`` function that replays a landed table through it in
  a fresh run folder under the session's checkpoint root, and returns the
  final result as a table.

Side outputs (typed tables, quarantine, the latest-value hash) are written
per micro-batch under the batch id, overwriting, so a batch that runs again
writes the same files.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from streamlens import catalog
from streamlens.operators import activity, logs, measurements, recovery, sensors, stateful, windows, words
from streamlens.plans import sensor_tables
from streamlens.schemas import TOPIC_RECORD
from streamlens.session import checkpointed, new_run_folder, scratch_folder
from streamlens.sinks import payloads
from streamlens.sinks.writers import print_partitions, read_table_hash, table_exists, update_table_hash
from streamlens.sources.topics import distinct_records
from streamlens.streaming import keyed_state, outages, replay, window_minima
from streamlens.streaming.progress import new_records

WINDOW_REPAIR_SQL = f"""
SELECT c.id, c.window_start, c.window_end, e.min_temperature AS emitted_min, c.min_temperature
FROM ({sensor_tables.SLIDING_MIN_SQL}) c LEFT JOIN ({sensor_tables.sliding_min_sql(1)}) e USING (id, window_start)
WHERE e.id IS NULL OR e.min_temperature <> c.min_temperature
"""
# Reference SQL (DuckDB) for the final results of the streaming jobs: a
# stream of every record, in arrival order, ends where the table forms do.
SLIDING_MIN_STREAM_SQL = sensor_tables.sliding_min_sql(1)
SLIDING_MIN_ASCENDING_SQL = sensor_tables.sliding_min_sql(0)
COUNT_WINDOW_MIN_STREAM_SQL = sensor_tables.COUNT_WINDOW_MIN_SQL
TOPIC_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word
      FROM (SELECT DISTINCT "partition", "offset", value FROM app_log_feed))
WHERE word <> '' GROUP BY word
"""
PRINTED_RECORDS_SQL = """SELECT DISTINCT "partition", "offset", value FROM app_log_feed"""

LINE_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])
WINDOW_MINIMA = "id string, window_start timestamp, window_end timestamp, min_temperature double"
REPLAY_SLICES = 4


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Number of state-store partitions for queries started in this block.

    A stateful query fixes this when it first starts; later runs read it
    from the checkpoint. The default is the cluster's parallelism.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of everything written under ``path/batch=*``; empty before the first micro-batch."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch bigint").parquet(path).drop("batch")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


@contextmanager
def _replayed(spark: SparkSession, records: DataFrame, name: str) -> Iterator[tuple[str, str]]:
    """A new run folder, and a landing folder of ``records`` that goes after the run."""
    with scratch_folder(spark, f"{name}-landing") as landing:
        replay.land_records(records, landing, REPLAY_SLICES)
        yield new_run_folder(spark, name), landing


def _records_stream(spark: SparkSession, source) -> DataFrame:
    """Topic records as a stream: ``source`` is a landing folder or a streaming DataFrame.

    A streaming DataFrame with the topic-record columns, such as
    :func:`streamlens.sources.read_topic` gives for a live topic, is used as
    it is.
    """
    if isinstance(source, DataFrame):
        return source
    return replay.stream_folder(spark, source, TOPIC_RECORD)


# Sliding minimum --------------------------------------------------------


def _run_watermarks(spark: SparkSession, source, run: str, delay: int,
                    also: Callable[[DataFrame, int], None] | None = None) -> None:
    """Land the readings of a stream with their watermark; ``also`` gets the new records of each micro-batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = new_records(batch, batch_id, f"{run}/offsets").persist()
        if also:
            also(batch, batch_id)
        readings = sensors.chunked_readings(batch, windows.WATERMARK_ROWS_PER_CHUNK)
        window_minima.write_watermarked(readings, f"{run}/watermarked", batch_id, delay)
        batch.unpersist()

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")


def _run_minima(spark: SparkSession, run: str, delay: int, print_windows: bool = False) -> dict[str, DataFrame]:
    """Minima of the landed readings: those of closed windows, ``emitted`` once each, and those still ``open``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{run}/emitted", batch_id)
        if print_windows:
            emitted = spark.read.schema(WINDOW_MINIMA).parquet(f"{run}/emitted/batch={batch_id}")
            print_partitions(payloads.print_lines(emitted), ["line"])

    minima = window_minima.open_minima(spark, f"{run}/watermarked", delay)
    with state_partitions(spark):
        replay.run_available(minima.writeStream.outputMode("append").foreachBatch(each), f"{run}/minima")
    return {"emitted": _read_batches(spark, f"{run}/emitted", WINDOW_MINIMA),
            "open": window_minima.still_open(spark, f"{run}/minima")}


def run_sliding_min(spark: SparkSession, source, run: str, delay: int = 1) -> DataFrame:
    """Stream sensor records; return the windows once input ends."""
    _run_watermarks(spark, source, run, delay)
    found = _run_minima(spark, run, delay)
    return found["emitted"].unionByName(found["open"])


def run_sliding_min_spark_watermark(spark: SparkSession, source, run: str, delay: int = 1) -> DataFrame:
    """The sliding minimum with Spark's per-batch watermark, appended to a Parquet sink.

    Windows still open when the input ends stay in the state store and are
    not emitted, as append mode promises.
    """
    readings = sensors.readings(_records_stream(spark, source), distinct=False, keep=())
    out = f"{run}/out"
    minima = windows.sliding_min_spark_watermark(readings, delay_seconds=delay)
    with state_partitions(spark):
        writer = minima.writeStream.format("parquet").option("path", out).outputMode("append")
        replay.run_available(writer, f"{run}/checkpoint")
    return spark.read.schema(WINDOW_MINIMA).parquet(out)


def sliding_min_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sliding minimum with a one second disorder bound."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "sliding-min") as (run, landing):
        return run_sliding_min(spark, landing, run, delay=1)


def sliding_min_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sliding minimum for input assumed to be in event-time order."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "sliding-min-ascending") as (run, landing):
        return run_sliding_min(spark, landing, run, delay=0)


def run_window_repair(spark: SparkSession, source, run: str) -> dict[str, DataFrame]:
    """Stream the sliding minima, then correct those that readings came too late for.

    Returns ``repairs``, the windows that the stream missed or got wrong, and
    ``windows``, the written minima after their correction. The readings that the
    stream landed are read again, not the topic.
    """
    run_sliding_min(spark, source, run).write.mode("overwrite").parquet(f"{run}/streamed")
    streamed = spark.read.schema(WINDOW_MINIMA).parquet(f"{run}/streamed")
    landed = spark.read.schema(window_minima.WATERMARKED).parquet(f"{run}/watermarked").where("id IS NOT NULL")
    repairs = windows.window_repairs(streamed, windows.sliding_min(landed))
    repairs.write.mode("overwrite").parquet(f"{run}/repairs")
    repairs = spark.read.schema(repairs.schema).parquet(f"{run}/repairs")
    windows.repaired(streamed, repairs).write.mode("overwrite").parquet(f"{run}/windows")
    return {"repairs": repairs, "windows": spark.read.schema(WINDOW_MINIMA).parquet(f"{run}/windows")}


def window_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose streamed minimum was missing or wrong, with the right one."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "window-repair") as (run, landing):
        return run_window_repair(spark, landing, run)["repairs"]


# Keyed state --------------------------------------------------------------


def _run_keyed(spark: SparkSession, source, run: str, write: Callable[[DataFrame, str, int], None], schema: str) -> DataFrame:
    """Write per-sensor rows for each micro-batch; return those that stand for a reading."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write(sensors.chunked_readings(new_records(batch, batch_id, f"{run}/offsets")), f"{run}/out", batch_id)

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")
    return _read_batches(spark, f"{run}/out", schema).where(F.col("partition") != keyed_state.CARRIED)


def run_rolling_reduce(spark: SparkSession, source, run: str) -> DataFrame:
    """Stream sensor records; per-sensor rolling reduce; return all output rows."""
    return stateful.rolled(_run_keyed(spark, source, run, keyed_state.write_rolling, keyed_state.ROLLING_ROWS))


def run_count_window_min(spark: SparkSession, source, run: str) -> DataFrame:
    """Stream sensor records; per-sensor count-window minimum; return all output rows."""
    return stateful.least_recent(_run_keyed(spark, source, run, keyed_state.write_recent, keyed_state.RECENT_ROWS))


def rolling_reduce_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming rolling reduce per sensor."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "rolling-reduce") as (run, landing):
        return run_rolling_reduce(spark, landing, run)


def count_window_min_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming minimum of the last three readings per sensor."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "count-window-min") as (run, landing):
        return run_count_window_min(spark, landing, run)


# Measurements and outages -------------------------------------------------


def run_sensor_history(spark: SparkSession, source, run: str) -> DataFrame:
    """Keep a table of measurements under ``run`` up to date with a stream of sensor records.

    Each micro-batch adds its own measurements; those that a later one sends again
    are merged when the table is written. Records seen before change nothing.
    """
    parts = f"{run}/parts"

    def each(batch: DataFrame, batch_id: int) -> None:
        readings = sensors.readings(new_records(batch, batch_id, f"{run}/offsets"), distinct=False)
        _write_batch(measurements.merged(measurements.observed(readings)), parts, batch_id)

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")
    found = measurements.merged(_read_batches(spark, parts, measurements.PARTS))
    measurements.as_table(found).write.mode("overwrite").parquet(f"{run}/measurements")
    return spark.read.schema(measurements.MEASUREMENT).parquet(f"{run}/measurements")


def sensor_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table of sensor measurements, stamps corrected and each counted once."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "sensor-history") as (run, landing):
        return run_sensor_history(spark, landing, run)


def run_sensor_outages(spark: SparkSession, source, run: str, silence_seconds: float = outages.SILENCE_SECONDS,
                       alert: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Report sensors that fall silent; return all outages, those that go on without ``back_at``.

    ``alert`` gets the sensors newly found silent after each micro-batch, for example to
    print them with :func:`streamlens.sinks.writers.print_partitions`.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        outages.write_outages(new_records(batch, batch_id, f"{run}/offsets"), run, batch_id, silence_seconds)
        if alert:
            alert(spark.read.schema("id string, last_seen timestamp").parquet(f"{run}/alerts/batch={batch_id}"))

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")
    ended = _read_batches(spark, f"{run}/ended", outages.OUTAGE)
    alerts = _read_batches(spark, f"{run}/alerts", "id string, last_seen timestamp")
    return ended.unionByName(alerts.join(ended, ["id", "last_seen"], "left_anti"), allowMissingColumns=True)


def sensor_outages_job(spark: SparkSession, folder: str, silence_seconds: float = outages.SILENCE_SECONDS) -> DataFrame:
    """Every time that a sensor was silent; alerts are printed while it is."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "sensor-outages") as (run, landing):
        return run_sensor_outages(spark, landing, run, silence_seconds, alert=print_partitions)


# Word count ---------------------------------------------------------------


def run_stream_word_count(spark: SparkSession, landing: str, run: str, print_updates: bool = True) -> DataFrame:
    """Running count per non-empty word; updates printed and kept per batch."""
    lines = replay.stream_folder(spark, landing, LINE_SCHEMA)
    return _run_count(spark, words.tokenize(lines, drop_empty=True), run, print_updates)


def run_topic_word_count(spark: SparkSession, source, run: str, print_updates: bool = True) -> DataFrame:
    """Running count per word of a topic's messages; words lie between spaces."""
    tokens = _records_stream(spark, source).select(F.explode(F.split("value", " ", -1)).alias("token"))
    return _run_count(spark, tokens.where("token != ''"), run, print_updates)


def _run_count(spark: SparkSession, tokens: DataFrame, run: str, print_updates: bool) -> DataFrame:
    counts = words.count_tokens(tokens)
    updates = f"{run}/updates"

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, updates, batch_id)
        if print_updates:
            print_partitions(batch, ["word", "count"])

    with state_partitions(spark):
        replay.run_available(counts.writeStream.outputMode("update").foreachBatch(each), f"{run}/checkpoint")
    # Counts only grow, so a word's latest update is its largest.
    return _read_batches(spark, updates, "word string, count bigint").groupBy("word").agg(
        F.max("count").alias("count")
    )


def stream_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole streaming word count over text lines replayed in line order."""
    with scratch_folder(spark, "stream-word-count-landing") as landing:
        replay.land_lines(catalog.text_lines(spark, folder), landing, REPLAY_SLICES)
        return run_stream_word_count(spark, landing, new_run_folder(spark, "stream-word-count"))


def topic_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole streaming word count over the app-log topic."""
    with _replayed(spark, catalog.app_log_feed(spark, folder), "topic-word-count") as (run, landing):
        return run_topic_word_count(spark, landing, run)


# Topic print ----------------------------------------------------------------


def run_topic_print(spark: SparkSession, landing: str, run: str, print_values: bool = True) -> DataFrame:
    """Print every message of the topic; keep what was printed per batch."""
    printed = f"{run}/printed"

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(new_records(batch, batch_id, f"{run}/offsets").select("partition", "offset", "value"), printed, batch_id)
        if print_values:
            print_partitions(spark.read.schema("value string").parquet(f"{printed}/batch={batch_id}"))

    replay.run_available(_records_stream(spark, landing).writeStream.foreachBatch(each), f"{run}/checkpoint")
    return _read_batches(spark, printed, "partition int, offset bigint, value string")


def topic_print_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the app-log topic from the earliest offset and print every message."""
    with _replayed(spark, catalog.app_log_feed(spark, folder), "topic-print") as (run, landing):
        return run_topic_print(spark, landing, run)


# Routed readings ------------------------------------------------------------


def _tagged(batch: DataFrame, batch_id: int, run: str) -> DataFrame:
    """The new readings of a micro-batch with their threshold tag."""
    records = new_records(batch, batch_id, f"{run}/offsets")
    return sensors.tag_threshold(sensors.readings(records, distinct=False, keep=("partition", "offset")))


def run_status_feed(spark: SparkSession, source, run: str) -> DataFrame:
    """Warnings and health notes on the stream, each emitted once."""
    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(sensors.status_feed(_tagged(batch, batch_id, run)), f"{run}/out", batch_id)

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")
    return _read_batches(spark, f"{run}/out", "partition int, offset bigint, id string, temperature double, status string")


def status_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The merged warning and health feed, computed on the sensor stream."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "status-feed") as (run, landing):
        return run_status_feed(spark, landing, run)


def run_sensor_routing(spark: SparkSession, source, run: str, print_lines: bool = True,
                       publish: Callable[[DataFrame], None] | None = None) -> dict[str, DataFrame]:
    """Route readings by temperature, print each route's lines and publish the union.

    Returns ``lines``, every routed line under its label, and ``topic``, the
    published messages. ``publish`` sends a micro-batch of messages to a
    broker, for example with :func:`streamlens.sinks.writers.write_topic`; a
    batch that runs again sends its own messages again and no others.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(sensors.routed_lines(_tagged(batch, batch_id, run)), f"{run}/lines", batch_id)
        lines = spark.read.parquet(f"{run}/lines/batch={batch_id}")
        if print_lines:
            print_partitions(lines.select(F.concat_ws("> ", "label", "line").alias("line")))
        messages = payloads.topic_messages(lines.where("label = 'union'"), "line")
        _write_batch(messages, f"{run}/{payloads.OUTBOUND_TOPIC}", batch_id)
        if publish:
            publish(messages)

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")
    return {
        "lines": _read_batches(spark, f"{run}/lines", "partition int, offset bigint, label string, line string"),
        "topic": _read_batches(spark, f"{run}/{payloads.OUTBOUND_TOPIC}", "value string"),
    }


def sensor_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole routing job; returns every routed line under its label."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "sensor-routing") as (run, landing):
        return run_sensor_routing(spark, landing, run)["lines"]


def union_to_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The union's messages, published from the sensor stream batch by batch."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "union-to-topic") as (run, landing):
        return run_sensor_routing(spark, landing, run, print_lines=False)["topic"]


# Search documents -----------------------------------------------------------

DOCUMENTS = "partition int, offset bigint, doc_id string, index string, doc_type string, source string"


def run_document_index(spark: SparkSession, source, run: str, index_folder: str | None = None,
                       deliver: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Index a document for each reading of the stream, under an id that names its record.

    A batch that runs again replaces its own documents, and the whole feed again
    writes the same ids. The index is kept in ``index_folder``; ``deliver`` also sends
    each batch to a search cluster, for example with
    :func:`streamlens.sinks.writers.write_documents` and ``id_column="doc_id"``.
    Returns the content of the index, the fields of each document as columns.
    """
    index_folder = index_folder or f"{run}/indexes"
    # Several streams can write to one index, each to its own part.
    own = f"{index_folder}/stream=s{zlib.crc32(run.encode()):08x}"

    def each(batch: DataFrame, batch_id: int) -> None:
        readings = sensors.readings(distinct_records(batch), distinct=False)
        documents = payloads.reading_documents(readings).withColumn("doc_id", payloads.document_id())
        _write_batch(documents, own, batch_id)
        if deliver:
            deliver(spark.read.schema(DOCUMENTS).parquet(f"{own}/batch={batch_id}"))

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")
    if not table_exists(spark, index_folder):
        written = spark.createDataFrame([], DOCUMENTS)
    else:
        written = spark.read.schema(f"{DOCUMENTS}, stream string, batch bigint").parquet(index_folder)
    fields = F.from_json("source", "sensor_id string, timestamp string, temperature string")
    return written.dropDuplicates(["doc_id"]).select("partition", "offset", "doc_id", fields.alias("_fields")).select(
        "partition", "offset", "doc_id", "_fields.*")


def document_sink_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """The search index after the sensor stream has written a document for each reading."""
    with _replayed(spark, catalog.sensor_feed(spark, folder), "document-index") as (run, landing):
        return run_document_index(spark, landing, run)


# Log cleaning ---------------------------------------------------------------

LOG_TABLES = ("heartbeat", "client", "web_page")
# Stands for a micro-batch in the part of a table that holds recovered messages.
RECOVERED = -1


def run_log_clean(spark: SparkSession, landing: str, run: str) -> dict[str, DataFrame]:
    """Clean app-log records into typed tables and quarantine, batch by batch.

    A record that the stream delivers again has no effect.
    Each micro-batch is classified once and kept in memory while the four
    tables and the outcome list are written from it.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        classified = logs.classify(new_records(batch, batch_id, f"{run}/offsets")).persist()
        for table in LOG_TABLES:
            rows = classified.where(F.col("outcome") == table).select("partition", "offset", f"{table}.*")
            _write_batch(rows, f"{run}/{table}", batch_id)
        _write_batch(logs.rejects(classified), f"{run}/rejects", batch_id)
        _write_batch(classified.select("partition", "offset", "outcome"), f"{run}/outcomes", batch_id)
        classified.unpersist()

    replay.run_available(_records_stream(spark, landing).writeStream.foreachBatch(each), f"{run}/checkpoint")
    return log_clean_outputs(spark, run)


def log_clean_outputs(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The tables written by :func:`run_log_clean` under ``run``."""
    def table(name: str) -> DataFrame:
        if not table_exists(spark, f"{run}/{name}"):
            return spark.createDataFrame([], "partition int, offset bigint")
        return spark.read.parquet(f"{run}/{name}").drop("batch")

    return {name: table(name) for name in (*LOG_TABLES, "rejects", "outcomes")}


def log_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole log-cleaning job; returns the outcome of every record."""
    with _replayed(spark, catalog.app_log_feed(spark, folder), "log-clean") as (run, landing):
        return run_log_clean(spark, landing, run)["outcomes"]


def run_log_recovery(spark: SparkSession, run: str) -> DataFrame:
    """Recover messages from the quarantine of :func:`run_log_clean` and add them to its tables.

    They form one part of each table, written anew each time, so running again adds
    nothing twice. Records without a recovered message are kept in ``lost``. Returns
    one row per recovered message.
    """
    rejects = log_clean_outputs(spark, run)["rejects"]
    found = checkpointed(recovery.recovered(rejects))
    for table in LOG_TABLES:
        rows = found.where(F.col("outcome") == table).select("partition", "offset", f"{table}.*")
        _write_batch(rows, f"{run}/{table}", RECOVERED)
    lost = rejects.join(found.select("partition", "offset").distinct(), ["partition", "offset"], "left_anti")
    lost.write.mode("overwrite").parquet(f"{run}/lost")
    return recovery.recovered_lines(found)


def log_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the app-log topic, then recover what cleaning lost; returns the recovered messages."""
    with _replayed(spark, catalog.app_log_feed(spark, folder), "log-recovery") as (run, landing):
        run_log_clean(spark, landing, run)
        return run_log_recovery(spark, run)


# Device registry --------------------------------------------------------------


def run_device_registry(spark: SparkSession, source, run: str, zone: str = "+08:00") -> DataFrame:
    """Keep a table of devices under ``run`` up to date with the heartbeats of a stream; return it.

    The table is kept in its last two versions, written in turn: a micro-batch merges its
    reports into the one before it, so running it again gives the same table.
    """
    def version(batch_id: int) -> str:
        return f"{run}/devices/version={batch_id % 2}"

    def each(batch: DataFrame, batch_id: int) -> None:
        reports = activity.device_reports(new_records(batch, batch_id, f"{run}/offsets"), zone)
        if batch_id > 0:
            reports = activity.merged_devices(reports.unionByName(spark.read.schema(reports.schema).parquet(version(batch_id - 1))))
        reports.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(version(batch_id))

    replay.run_available(_records_stream(spark, source).writeStream.foreachBatch(each), f"{run}/checkpoint")
    none = activity.device_reports(spark.createDataFrame([], TOPIC_RECORD), zone)
    devices = none
    if table_exists(spark, f"{run}/devices"):
        both = spark.read.schema(none.withColumn("batch", F.lit(0)).schema).parquet(f"{run}/devices")
        devices = both.where(F.col("batch") == F.lit(both.agg(F.max("batch")).first()[0]))
    return devices.select("guid", "first_seen", "last_seen", *[F.col(f"{name}.value").alias(name) for name in activity.DEVICE_ATTRIBUTES])


def device_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every device with the last known value of each attribute."""
    with _replayed(spark, catalog.app_log_feed(spark, folder), "device-registry") as (run, landing):
        return run_device_registry(spark, landing, run)


# Sensor monitor ---------------------------------------------------------------


def run_sensor_monitor(spark: SparkSession, source, run: str, prior: DataFrame,
                       print_windows: bool = True) -> dict[str, DataFrame]:
    """The sensor job over a stream of sensor records.

    Per micro-batch: quarantine unparsable messages with their raw text, set
    the latest temperature of each sensor in the hash, which starts as
    ``prior``, and fold the readings into the sliding minima; windows are printed
    as they are emitted.
    """
    hash_folder = f"{run}/hash"
    if not table_exists(spark, hash_folder):
        update_table_hash(prior, hash_folder)

    def also(batch: DataFrame, batch_id: int) -> None:
        _write_batch(sensors.reading_rejects(batch), f"{run}/quarantine", batch_id)
        update_table_hash(payloads.latest_values(sensors.readings(batch, distinct=False)), hash_folder)

    _run_watermarks(spark, source, run, 1, also)
    found = _run_minima(spark, run, 1, print_windows)
    return {
        "windows": found["emitted"].unionByName(found["open"]),
        "open_windows": found["open"],
        "quarantine": _read_batches(spark, f"{run}/quarantine", "partition int, offset bigint, value string"),
        "hash": read_table_hash(spark, hash_folder),
    }


def sensor_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole sensor job; returns the sliding-window minima it emitted.

    The input ends here, so the windows still open are printed as well.
    """
    with _replayed(spark, catalog.sensor_feed(spark, folder), "sensor-monitor") as (run, landing):
        prior = catalog.sensor_temp_prior(spark, folder)
        found = run_sensor_monitor(spark, landing, run, prior)
        print_partitions(payloads.print_lines(found["open_windows"]), ["line"])
        return found["windows"]
