"""Sensor readings: parse, tag by threshold, route, render.

Messages look like ``sensor_1, 1547718199, 35.8``: an id, epoch seconds and
a temperature. Everything here is a projection or a filter; nothing
shuffles except :func:`streamlens.sources.topics.distinct_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import java_trim, strict_decimal, strict_long, with_double_text
from streamlens.functions.stages import evaluate_once
from streamlens.operators import scan
from streamlens.schemas import ARRIVAL_ORDER, MAX_EPOCH_SECONDS
from streamlens.sources.topics import distinct_records

READING_COLUMNS = ("partition", "offset", "id", "timestamp", "temperature", "event_time")


RECORD_COLUMNS = ("partition", "offset", "ingest_time", "value")


def parse_attempts(records: DataFrame, keep: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Records with their parsed fields and an ``ok`` flag (no de-duplication).

    Fields are split on commas; trailing empty fields and fields after the
    third are ignored. Each field is trimmed of U+0000 to U+0020 and nothing
    else, so quotes stay. The timestamp is a strict 64-bit integer, the
    temperature a decimal literal or NaN / Infinity / -Infinity. ``ok`` is
    true exactly when every field parses. ``event_time`` is null where the
    timestamp lies outside the range of TIMESTAMP.

    ``keep`` names the record columns to carry along; the scan reads only
    those and ``value``. Texts are trimmed in one stage, numbers parsed in a
    second and checked in a third, so that each is evaluated once per row
    however many columns and filters read it.
    """
    fields = F.split(F.col("value"), ",", -1)
    texts = evaluate_once(records.select(
        *keep, *[java_trim(F.get(fields, F.lit(i))).alias(name) for i, name in enumerate(("id", "_timestamp", "_temperature"))],
    ))
    numbers = evaluate_once(texts.select(
        *keep, "id", strict_long("_timestamp").alias("timestamp"), strict_decimal("_temperature").alias("temperature"),
    ))
    ts = F.col("timestamp")
    return numbers.select(
        "*", F.when(ts.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(ts)).alias("event_time"),
        (ts.isNotNull() & F.col("temperature").isNotNull()).alias("ok"),
    )


def readings(records: DataFrame, distinct: bool = True,
             keep: tuple[str, ...] = ("partition", "offset", "ingest_time")) -> DataFrame:
    """Parsed readings with the record columns in ``keep``.

    Columns: ``keep`` (by default partition, offset, ingest_time), then id,
    timestamp, temperature, event_time. Parsing happens before
    de-duplication so that only the parsed columns are shuffled. With
    ``distinct=False`` copies of a record are kept, for callers that drop
    them inside their own sort or are not affected by them.
    """
    parsed = parse_attempts(records, keep).where("ok").drop("ok")
    return distinct_records(parsed) if distinct else parsed


def chunked_readings(records: DataFrame, rows_per_chunk: int = scan.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings in chunks of arrival order, for the ordered scans; copies of a record are kept.

    Messages are parsed once, after their records were dealt.
    """
    keep = ("partition", "offset", "ingest_time", scan.CHUNK)
    return scan.dealt(records, list(ARRIVAL_ORDER), rows_per_chunk, lambda rows: readings(rows, distinct=False, keep=keep))


def parse_readings(records: DataFrame) -> DataFrame:
    """One row per record whose message parses, with event time."""
    return readings(records).select(*READING_COLUMNS)


def reading_rejects(records: DataFrame) -> DataFrame:
    """One row per record whose message does not parse, raw text unchanged."""
    rejected = parse_attempts(records).where(~F.col("ok")).select("partition", "offset", "value")
    return distinct_records(rejected)


def tag_threshold(readings_df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Add ``tag``: ``high`` when temperature is strictly above the threshold.

    NaN is ``low`` (Spark orders NaN above every number, hence the guard);
    Infinity is ``high``.
    """
    t = F.col("temperature")
    return readings_df.withColumn(
        "tag", F.when((t > F.lit(threshold)) & ~F.isnan(t), F.lit("high")).otherwise(F.lit("low"))
    )


def threshold_split(records: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Readings with their threshold tag."""
    return tag_threshold(parse_readings(records), threshold).select(
        "partition", "offset", "id", "timestamp", "temperature", "tag"
    )


def select_tags(tagged: DataFrame, *tags: str) -> DataFrame:
    """Keep rows whose tag is among ``tags`` (default: ``high``)."""
    chosen = tags or ("high",)
    unknown = set(chosen) - {"high", "low"}
    if unknown:
        raise ValueError(f"unknown tags: {sorted(unknown)}")
    return tagged.where(F.col("tag").isin(list(chosen)))


def project_readings(readings_df: DataFrame) -> DataFrame:
    """Reduce readings to sensor id and temperature."""
    return readings_df.select("partition", "offset", "id", "temperature")


def render_message(temperature_text: Column) -> Column:
    """``SensorReading(id,timestamp,temperature)`` with no spaces added."""
    return F.concat(
        F.lit("SensorReading("), F.col("id"), F.lit(","), F.col("timestamp").cast("string"),
        F.lit(","), temperature_text, F.lit(")"),
    )


def render_readings(readings_df: DataFrame) -> DataFrame:
    """Outbound message text per reading."""
    texted = with_double_text(readings_df, "temperature", "_temperature_text")
    return texted.select("partition", "offset", render_message(F.col("_temperature_text")).alias("message"))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name, copies kept; works on streams too."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def union_streams(tagged: DataFrame) -> DataFrame:
    """Union of the high, low, all and high readings, copies kept.

    Equal to ``union_all(high, low, all, high)``: a high reading appears
    three times and a low one twice. It is computed as one pass that
    repeats each row by that multiplicity, so the input is scanned and
    parsed once rather than four times.
    """
    copies = F.when(F.col("tag") == "high", F.lit(3)).otherwise(F.lit(2))
    return tagged.select(
        "partition", "offset", "id", "timestamp", "temperature",
        F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy"),
    ).drop("_copy")


def status_feed(tagged: DataFrame) -> DataFrame:
    """Warnings for hot readings and health notes for the rest, in one feed.

    A high reading gives ``(id, temperature, 'warning')``; a low one
    ``(id, null, 'healthy')``. The two kinds are not matched by key.
    """
    high = F.col("tag") == "high"
    return tagged.select(
        "partition", "offset", "id",
        F.when(high, F.col("temperature")).cast("double").alias("temperature"),
        F.when(high, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"),
    )


def routed_lines(tagged: DataFrame) -> DataFrame:
    """Every line that the routes of a reading print: ``(partition, offset, label, line)``.

    Labels: ``high`` or ``low``, ``all``, ``coMap`` for the status feed, and
    ``union`` three times for a high reading and twice for a low one. All
    come from one pass over the readings.
    """
    high = F.col("tag") == "high"
    warning = F.concat(F.lit("("), F.col("id"), F.lit(","), F.col("_temperature_text"), F.lit(",warning)"))
    status = F.when(high, warning).otherwise(F.concat(F.lit("("), F.col("id"), F.lit(",healthy)")))
    both = [F.lit(x) for x in ("all", "coMap", "union", "union")]
    labels = F.when(high, F.array(F.col("tag"), *both, F.lit("union"))).otherwise(F.array(F.col("tag"), *both))
    routed = with_double_text(tagged, "temperature", "_temperature_text").select(
        "partition", "offset", render_message(F.col("_temperature_text")).alias("_message"),
        status.alias("_status"), F.explode(labels).alias("label"))
    line = F.when(F.col("label") == "coMap", F.col("_status")).otherwise(F.col("_message"))
    return routed.select("partition", "offset", "label", line.alias("line"))
