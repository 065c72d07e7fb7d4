"""Sensor operators against row-by-row references, on the test tables and golden rows."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import brute
import pytest
from helpers import data_dir, rows_of, same_double
from pyspark.sql import functions as F

from streamlens.operators import sensors, stateful
from streamlens.plans import sensor_tables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = str(data_dir() / request.param)
    feed = rows_of(spark.read.parquet(f"{folder}/sensor_feed.parquet"))
    return folder, brute.readings(feed), feed


def by_record(rows):
    return {(r["partition"], r["offset"]): r for r in rows}


def test_parse_readings_match_reference(spark, case):
    folder, expected, _ = case
    got = by_record(rows_of(sensor_tables.parse_readings(spark, folder)))
    assert set(got) == {(r["partition"], r["offset"]) for r in expected}
    for r in expected:
        g = got[(r["partition"], r["offset"])]
        assert g["id"] == r["id"] and g["timestamp"] == r["timestamp"]
        assert same_double(g["temperature"], r["temperature"])
        assert g["event_time"] == r["timestamp"] * 1_000_000


def test_rejects_and_readings_partition_the_records(spark, case):
    folder, expected, feed = case
    rejected = rows_of(sensor_tables.reading_rejects(spark, folder))
    accepted = {(r["partition"], r["offset"]) for r in expected}
    rejected_keys = {(r["partition"], r["offset"]) for r in rejected}
    assert len(rejected_keys) == len(rejected)
    assert not accepted & rejected_keys
    assert accepted | rejected_keys == {(r["partition"], r["offset"]) for r in feed}
    raw = {(r["partition"], r["offset"]): r["value"] for r in feed}
    assert all(r["value"] == raw[(r["partition"], r["offset"])] for r in rejected)


def test_tags_routes_and_unions(spark, case):
    folder, expected, _ = case
    tags = {k: r["tag"] for k, r in by_record(rows_of(sensor_tables.threshold_split(spark, folder))).items()}
    want = {(r["partition"], r["offset"]): ("high" if r["temperature"] > 30 else "low") for r in expected}
    assert tags == want
    high = sensor_tables.select_tags(spark, folder, ("high",)).count()
    low = sensor_tables.select_tags(spark, folder, ("low",)).count()
    both = sensor_tables.select_tags(spark, folder, ("high", "low")).count()
    assert high + low == both == len(expected)
    union = rows_of(sensor_tables.union_streams(spark, folder))
    assert len(union) == 3 * high + 2 * low
    counts = Counter((r["partition"], r["offset"]) for r in union)
    assert all(counts[k] == (3 if t == "high" else 2) for k, t in want.items())
    feed_rows = by_record(rows_of(sensor_tables.status_feed(spark, folder)))
    for k, t in want.items():
        status = feed_rows[k]
        assert status["status"] == ("warning" if t == "high" else "healthy")
        assert (status["temperature"] is None) == (t == "low")


def test_rendered_text(spark, case):
    folder, expected, _ = case
    got = {k: r["message"] for k, r in by_record(rows_of(sensor_tables.render_readings(spark, folder))).items()}
    for r in expected:
        text = f"SensorReading({r['id']},{r['timestamp']},{brute.double_text(r['temperature'])})"
        assert got[(r["partition"], r["offset"])] == text
    topic = Counter(r["value"] for r in rows_of(sensor_tables.union_to_topic(spark, folder)))
    union = Counter(
        f"SensorReading({r['id']},{r['timestamp']},{brute.double_text(r['temperature'])})"
        for r in expected for _ in range(3 if r["temperature"] > 30 else 2)
    )
    assert topic == union


def test_documents(spark, case):
    folder, expected, _ = case
    docs = by_record(rows_of(sensor_tables.document_sink(spark, folder)))
    for r in expected:
        d = docs[(r["partition"], r["offset"])]
        assert d["index"] == "sensor" and d["doc_type"] == "readingData"
        assert json.loads(d["source"]) == {
            "sensor_id": r["id"], "timestamp": str(r["timestamp"]), "temperature": brute.double_text(r["temperature"])
        }


@pytest.mark.parametrize("delay, query", [(1, "bounded_watermark"), (0, "ascending_watermark")])
def test_watermarks(spark, case, delay, query):
    folder, expected, _ = case
    got = by_record(rows_of(getattr(sensor_tables, query)(spark, folder)))
    marks = brute.watermarks(expected, delay)
    assert len(got) == len(expected)
    for r, mark in zip(expected, marks):
        g = got[(r["partition"], r["offset"])]
        assert g["watermark"] == (None if mark is None else mark * 1_000_000)


def _windows(rows):
    return {(r["id"], r["window_start"] // 1_000_000): r["min_temperature"] for r in rows}


def test_sliding_min(spark, case):
    folder, expected, _ = case
    rows = rows_of(sensor_tables.sliding_min(spark, folder))
    assert all(r["window_end"] - r["window_start"] == 15_000_000 for r in rows)
    got, want = _windows(rows), brute.sliding_min(expected)
    assert got.keys() == want.keys()
    assert all(same_double(got[k], want[k]) for k in want)


def test_sliding_min_closing_and_late_readings(spark, case):
    folder, expected, _ = case
    got = _windows(rows_of(sensor_tables.sliding_min_closing(spark, folder, 1)))
    want = brute.sliding_min(expected, delay=1)
    assert got.keys() == want.keys()
    assert all(same_double(got[k], want[k]) for k in want)
    late = by_record(rows_of(sensor_tables.late_data_drop(spark, folder)))
    marks = brute.watermarks(expected, 1)
    want_late = {}
    for r, mark in zip(expected, marks):
        missed = sum(1 for s in brute.window_starts(r["timestamp"]) if mark is not None and s + 15 <= mark)
        if missed:
            want_late[(r["partition"], r["offset"])] = missed
    assert {k: v["windows_missed"] for k, v in late.items()} == want_late


@pytest.mark.parametrize("rows_per_chunk", [stateful.scan.DEFAULT_ROWS_PER_CHUNK, 997])
def test_rolling_reduce_and_count_window(spark, case, rows_per_chunk):
    folder, expected, _ = case
    feed = spark.read.parquet(f"{folder}/sensor_feed.parquet")
    rs = sensors.readings(feed, distinct=False)
    rolled = by_record(rows_of(stateful.rolling_reduce(rs, rows_per_chunk=rows_per_chunk)))
    want = brute.rolling_reduce(expected)
    assert rolled.keys() == want.keys()
    exact = rows_per_chunk == stateful.scan.DEFAULT_ROWS_PER_CHUNK
    for k, (ts, temp) in want.items():
        assert rolled[k]["timestamp"] == ts
        assert same_double(rolled[k]["temperature"], temp, rel=0 if exact else 1e-9)
    mins = by_record(rows_of(stateful.count_window_min(rs, rows_per_chunk=rows_per_chunk)))
    want_min = brute.count_window_min(expected)
    assert mins.keys() == want_min.keys()
    assert all(same_double(mins[k]["min_temperature"], v) for k, v in want_min.items())


def test_latest_values_and_merge(spark, case):
    folder, expected, _ = case
    latest = {r["sensor_id"]: r["temperature"] for r in rows_of(sensor_tables.latest_value_sink(spark, folder))}
    assert latest == brute.latest_values(expected)
    prior = {r["sensor_id"]: r["temperature"] for r in rows_of(spark.read.parquet(f"{folder}/sensor_temp_prior.parquet"))}
    merged = {r["sensor_id"]: r["temperature"] for r in rows_of(sensor_tables.latest_value_merge(spark, folder))}
    assert merged == {**prior, **latest}


# Golden rows ------------------------------------------------------------------

# The sample readings that ship with the sensor job, one per line.
SAMPLE = [
    "sensor_1, 1547718199, 35.80018327300259",
    "sensor_6, 1547718201, 15.402984393403084",
    "sensor_1, 1547718202, 16.80018327300259",
    "sensor_7, 1547718202, 6.720945201171228",
    "sensor_7, 1547718204, 36.720945201174529",
    "sensor_10, 1547718205, 38.101067604893444",
]


def feed_of(spark, values):
    base = datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = [(0, i, base.replace(second=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, ingest_time timestamp, value string")


def test_odd_messages(spark):
    # Made-up messages covering each parsing rule.
    values = [
        "a, 100, 30", "b, 100, NaN", "\tc\t,\t100\t,\t1.5\t", "d, 100, 2, extra", "e, 100",
        "f, 1.0, 3", "g, 100, 3,,", "h,, 3", None, "", "i, +7, -Infinity", "j, 100, inf",
        "k, 100, 1e3", "l, 100, .5", "m, 9223372036854775808, 1", '"n", 100, 1', "o, 100, 1.0d",
    ]
    got = {r["offset"]: r for r in rows_of(sensors.threshold_split(feed_of(spark, values)))}
    accepted = {i for i, v in enumerate(values) if brute.parse_reading(v)}
    assert set(got) == accepted
    assert got[0]["tag"] == "low" and got[1]["tag"] == "low"
    assert got[2]["id"] == "c" and got[2]["temperature"] == 1.5
    assert got[15]["id"] == '"n"'
    seq = feed_of(spark, ["s, 1, 1", "s, 2, 5", "s, 3, 6", "s, 4, 7"])
    mins = rows_of(stateful.count_window_min(sensors.readings(seq, distinct=False)))
    assert [r["min_temperature"] for r in sorted(mins, key=lambda r: r["offset"])] == [1, 1, 1, 5]


def test_each_field_is_parsed_once(spark):
    records = spark.createDataFrame([], "partition int, offset bigint, ingest_time timestamp, value string")
    plan = sensors.readings(records, distinct=False)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") + plan.count("regexp") <= 2
