"""Streaming jobs agree with their table forms, across batch boundaries and restarts."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

import pytest
from helpers import data_dir, rows_of, same_double
from pyspark.sql import functions as F

from streamlens import catalog
from streamlens.operators import sensors, stateful
from streamlens.plans import log_tables, sensor_tables, stream_jobs, word_tables
from streamlens.schemas import TOPIC_RECORD
from streamlens.session import checkpoint_root
from streamlens.streaming import replay


def run_folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def land_in_two_parts(spark, records, landing, slices=3):
    """Land the first part of a feed (in arrival order), then return a function landing the rest."""
    micros = records.withColumn("_t", F.unix_micros("ingest_time"))
    cut = micros.approxQuantile("_t", [0.5], 0.0)[0]
    first = micros.where(F.col("_t") < cut).drop("_t")
    later = micros.where(F.col("_t") >= cut).drop("_t")
    replay.land_records(first, landing, slices)
    return lambda: replay.land_records(later, landing, slices)


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "odd")


def windows_of(df):
    return {(r["id"], r["window_start"]): r["min_temperature"] for r in rows_of(df)}


def assert_same_windows(got, want):
    assert got.keys() == want.keys()
    assert all(same_double(got[k], want[k]) for k in want)


def test_sliding_min_stream_survives_restart(spark, folder):
    run = run_folder(spark, "sliding")
    landing = f"{run}/landing"
    rest = land_in_two_parts(spark, catalog.sensor_feed(spark, folder), landing)
    stream_jobs.run_sliding_min(spark, landing, run, delay=1)
    rest()
    got = windows_of(stream_jobs.run_sliding_min(spark, landing, run, delay=1))
    assert_same_windows(got, windows_of(sensor_tables.sliding_min_closing(spark, folder, 1)))


def test_sliding_min_ascending(spark, folder):
    got = windows_of(stream_jobs.sliding_min_ascending(spark, folder))
    assert_same_windows(got, windows_of(sensor_tables.sliding_min_closing(spark, folder, 0)))


def test_repaired_windows_are_the_complete_ones(spark, folder):
    run = run_folder(spark, "repair")
    replay.land_records(catalog.sensor_feed(spark, folder), f"{run}/landing", 2)
    found = stream_jobs.run_window_repair(spark, f"{run}/landing", run)
    complete = windows_of(sensor_tables.sliding_min(spark, folder))
    assert_same_windows(windows_of(found["windows"]), complete)
    streamed = windows_of(sensor_tables.sliding_min_closing(spark, folder, 1))
    want = {k: (streamed.get(k), v) for k, v in complete.items() if k not in streamed or not same_double(streamed[k], v)}
    got = {(r["id"], r["window_start"]): (r["emitted_min"], r["min_temperature"]) for r in rows_of(found["repairs"])}
    assert got.keys() == want.keys() and len(want) > 0
    assert all(same_double(a, b) for k in want for a, b in zip(got[k], want[k], strict=True))


def test_documents_keep_their_ids_when_batches_repeat(spark, folder):
    run, index = run_folder(spark, "documents"), run_folder(spark, "index")
    rest = land_in_two_parts(spark, catalog.sensor_feed(spark, folder), f"{run}/landing")
    stream_jobs.run_document_index(spark, f"{run}/landing", run, index)
    rest()
    first = rows_of(stream_jobs.run_document_index(spark, f"{run}/landing", run, index))
    want = {(r["partition"], r["offset"]): json.loads(r["source"]) for r in rows_of(sensor_tables.document_sink(spark, folder))}
    assert {(r["partition"], r["offset"]): {k: r[k] for k in ("sensor_id", "timestamp", "temperature")} for r in first} == want
    assert len({r["doc_id"] for r in first}) == len(first) == len(want)
    # The whole feed again, by another stream in other batches.
    again = run_folder(spark, "documents-again")
    replay.land_records(catalog.sensor_feed(spark, folder), f"{again}/landing", 2)
    second = rows_of(stream_jobs.run_document_index(spark, f"{again}/landing", again, index))
    key = lambda r: r["doc_id"]
    assert sorted(second, key=key) == sorted(first, key=key)


@pytest.mark.parametrize("kind", ["rolling_reduce", "count_window_min"])
def test_keyed_state_survives_restart(spark, folder, kind):
    run = run_folder(spark, kind)
    landing = f"{run}/landing"
    rest = land_in_two_parts(spark, catalog.sensor_feed(spark, folder), landing)
    runner = getattr(stream_jobs, f"run_{kind}")
    runner(spark, landing, run)
    rest()
    got = rows_of(runner(spark, landing, run))
    want = {(r["partition"], r["offset"]): r for r in rows_of(getattr(sensor_tables, kind)(spark, folder))}
    assert len(got) == len(want)
    for r in got:
        w = want[(r["partition"], r["offset"])]
        for col, value in r.items():
            assert same_double(value, w[col]) if isinstance(value, float) else value == w[col]


def test_rolling_reduce_at_the_ends_of_the_range(spark):
    """Timestamps at both ends of 64 bits: tables and streams follow the recurrence, null where it leaves the range."""
    least, most = -(2**63), 2**63 - 1
    stamps = {"low": [5, least, least + 3, 7], "high": [most, most, most - 9, 0], "first": [least, 9, least]}
    values = [f"{name}, {t}, 1.5" for name, times in stamps.items() for t in times]
    feed = spark.createDataFrame(
        [(0, i, datetime(2024, 3, 4, tzinfo=timezone.utc), v) for i, v in enumerate(values)], TOPIC_RECORD)
    want = []
    for times in stamps.values():
        out = times[:1]
        for t in times[1:]:
            out.append(min(out[-1], t) + 5)
        want += [t if t <= most else None for t in out]
    run = run_folder(spark, "extremes")
    replay.land_records(feed, f"{run}/landing", 3)
    table = stateful.rolling_reduce(sensors.readings(feed), rows_per_chunk=2)
    for found in (table, stateful.rolling_reduce(sensors.readings(feed)), stream_jobs.run_rolling_reduce(spark, f"{run}/landing", run)):
        assert [r["timestamp"] for r in sorted(found.collect(), key=lambda r: r["offset"])] == want


def test_log_clean_job_tables(spark, folder):
    run = run_folder(spark, "logs")
    landing = f"{run}/landing"
    rest = land_in_two_parts(spark, catalog.app_log_feed(spark, folder), landing)
    stream_jobs.run_log_clean(spark, landing, run)
    rest()
    out = stream_jobs.run_log_clean(spark, landing, run)
    pairs = {
        "heartbeat": log_tables.heartbeat_logs, "client": log_tables.client_logs,
        "web_page": log_tables.web_page_logs, "rejects": log_tables.log_rejects,
    }
    for name, batch_query in pairs.items():
        want = batch_query(spark, folder)
        got = out[name].select(*want.columns)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0
    outcomes = rows_of(out["outcomes"])
    assert len({(r["partition"], r["offset"]) for r in outcomes}) == len(outcomes)
    counts = {r["outcome"]: r["records"] for r in rows_of(log_tables.log_route_counts(spark, folder))}
    got_counts = {}
    for r in outcomes:
        got_counts[r["outcome"]] = got_counts.get(r["outcome"], 0) + 1
    assert got_counts == counts


def test_jobs_take_a_stream_as_source(spark, folder):
    run = run_folder(spark, "stream-source")
    log_tables.topic_source(spark, folder).write.parquet(f"{run}/landing")
    source = spark.readStream.schema(TOPIC_RECORD).parquet(f"{run}/landing")
    out = stream_jobs.run_log_clean(spark, source, run)
    assert out["outcomes"].count() == log_tables.topic_source(spark, folder).count()


def test_each_slice_is_one_batch_of_many_files(spark, folder):
    run = run_folder(spark, "slices")
    landing = f"{run}/landing"
    feed = catalog.sensor_feed(spark, folder)
    assert replay.land_records(feed, landing, slices=3, files=5) == 3
    # Fewer records than files: the files are there all the same.
    assert replay.land_records(feed.limit(2), landing, slices=1, files=5) == 1
    spans = {}

    def each(batch, batch_id):
        row = batch.agg(F.min("ingest_time"), F.max("ingest_time"), F.count("*")).first()
        spans[batch_id] = (*row, len(batch.select(F.input_file_name()).distinct().collect()))

    stream = replay.stream_folder(spark, landing, TOPIC_RECORD, files_per_trigger=5)
    replay.run_available(stream.writeStream.foreachBatch(each), f"{run}/checkpoint")
    assert sorted(spans) == [0, 1, 2, 3]
    assert spans[0][1] <= spans[1][0] and spans[1][1] <= spans[2][0]
    assert all(spans[k][3] == 5 for k in range(3)) and spans[3][2] <= 2
    assert sum(spans[k][2] for k in range(3)) == feed.select("partition", "offset").distinct().count()


def test_sensor_routing_survives_restart(spark, folder):
    run = run_folder(spark, "routing")
    landing = f"{run}/landing"
    rest = land_in_two_parts(spark, catalog.sensor_feed(spark, folder), landing)
    stream_jobs.run_sensor_routing(spark, landing, run, print_lines=False)
    rest()
    out = stream_jobs.run_sensor_routing(spark, landing, run, print_lines=False)
    want = sensor_tables.union_to_topic(spark, folder, publish=False)
    for got in (out["topic"], out["lines"].where("label = 'union'").selectExpr("line AS value")):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    by_label = {r["label"]: r["count"] for r in out["lines"].groupBy("label").count().collect()}
    total = sensor_tables.parse_readings(spark, folder).count()
    assert by_label["all"] == by_label["coMap"] == by_label["high"] + by_label["low"] == total
    assert by_label["union"] == 2 * total + by_label["high"]


def test_routed_lines(spark):
    tagged = spark.createDataFrame(
        [(0, 1, "a", 5, 31.5, "high"), (0, 2, "b", 6, 30.0, "low")],
        "partition int, offset bigint, id string, timestamp bigint, temperature double, tag string")
    got = sorted((r["offset"], r["label"], r["line"]) for r in sensors.routed_lines(tagged).collect())
    a, b = "SensorReading(a,5,31.5)", "SensorReading(b,6,30.0)"
    assert got == [
        (1, "all", a), (1, "coMap", "(a,31.5,warning)"), (1, "high", a), *[(1, "union", a)] * 3,
        (2, "all", b), (2, "coMap", "(b,healthy)"), (2, "low", b), *[(2, "union", b)] * 2]


def test_topic_print_job(spark, folder):
    got = rows_of(stream_jobs.topic_print_job(spark, folder))
    want = rows_of(log_tables.topic_source(spark, folder).select("partition", "offset", "value"))
    key = lambda r: (r["partition"], r["offset"])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_stream_word_count_survives_restart(spark, folder):
    run = run_folder(spark, "words")
    landing = f"{run}/landing"
    lines = catalog.text_lines(spark, folder)
    replay.land_lines(lines.where(F.col("line_no") <= 3), landing, 2)
    stream_jobs.run_stream_word_count(spark, landing, run, print_updates=False)
    replay.land_lines(lines.where(F.col("line_no") > 3), landing, 2)
    got = {r["word"]: r["count"] for r in rows_of(stream_jobs.run_stream_word_count(spark, landing, run, False))}
    want = {r["word"]: r["count"] for r in rows_of(word_tables.word_count(spark, folder)) if r["word"] != ""}
    assert got == want


def test_sensor_monitor_side_outputs(spark, folder):
    run = run_folder(spark, "monitor")
    landing = f"{run}/landing"
    rest = land_in_two_parts(spark, catalog.sensor_feed(spark, folder), landing)
    prior = catalog.sensor_temp_prior(spark, folder)
    stream_jobs.run_sensor_monitor(spark, landing, run, prior, print_windows=False)
    rest()
    out = stream_jobs.run_sensor_monitor(spark, landing, run, prior, print_windows=False)
    assert_same_windows(windows_of(out["windows"]), windows_of(sensor_tables.sliding_min_closing(spark, folder, 1)))
    quarantine = out["quarantine"]
    want_q = sensor_tables.reading_rejects(spark, folder)
    assert quarantine.count() == want_q.count() and quarantine.exceptAll(want_q).count() == 0
    hash_rows = {r["sensor_id"]: r["temperature"] for r in rows_of(out["hash"])}
    assert hash_rows == {r["sensor_id"]: r["temperature"] for r in rows_of(sensor_tables.latest_value_merge(spark, folder))}
