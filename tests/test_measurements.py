"""Measurements, hourly summaries, disorder and outages against row-by-row references."""

from __future__ import annotations

import math
import statistics
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from helpers import rows_of, same_double

from streamlens import catalog
from streamlens.operators import measurements, sensors
from streamlens.plans import stream_jobs
from streamlens.schemas import TOPIC_RECORD
from streamlens.session import checkpoint_root
from streamlens.streaming import replay

HOUR = 3_600_000_000


def moment(stamp):
    micros = stamp * (1000 if stamp >= 10**11 else 10**6)
    return micros if -(2**63) <= micros < 2**63 else None


@pytest.fixture(scope="module", params=["odd", "made up"])
def feed(spark, request, odd):
    if request.param == "odd":
        return catalog.sensor_feed(spark, odd)
    # Made up for the test: resends in both units, equal zeros, temperatures at the ends of DOUBLE, stamps beyond TIMESTAMP.
    values = ["a, 1709510400, 1.5", "a, 1709510400000, 1.5", "a, 1709510400, 0.0", "a, 1709510400, -0.0", "a, 1709510401, NaN",
              "a, 1709510401000, NaN", "a, 1709510402, 1e308", "a, 1709510403, 1.1e308", "A, 1709513999, Infinity", "A, 1709514000, 3",
              "b, 9223372036854775807, 1", "b, 9223372036854775807, 1", "b, -9223372036854, 2", "b, 99999999999, 2", "b, 100000000000, 2",
              "nothing", "c, 1709510300, 4", "c, 1709510300500, 4", "a, 1709510400, 1.5"]
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = [(i % 2, i, start + timedelta(seconds=i * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame([*rows, *rows[:5]], TOPIC_RECORD)


@pytest.fixture(scope="module")
def readings(feed):
    return brute.readings(rows_of(feed))


@pytest.fixture(scope="module")
def history(readings):
    """Measurements by their first record."""
    groups = defaultdict(list)
    for r in readings:
        at, t = moment(r["timestamp"]), r["temperature"]
        same = (r["id"], at, "NaN" if math.isnan(t) else t) if at is not None else (r["partition"], r["offset"])
        groups[same].append({**r, "event_time": at})
    return {(g[0]["partition"], g[0]["offset"]): {**g[0], "copies": len(g)} for g in groups.values()}


def test_history_is_kept_by_a_stream(spark, feed, history):
    run = f"{checkpoint_root(spark)}/tests/history-{uuid.uuid4().hex[:8]}"
    replay.land_records(feed, f"{run}/landing", 2)
    stream_jobs.run_sensor_history(spark, f"{run}/landing", run)
    # The same records again.
    replay.land_records(feed, f"{run}/landing", 1)
    got = rows_of(stream_jobs.run_sensor_history(spark, f"{run}/landing", run))
    assert len(got) == len(history)
    for r in got:
        want = history[(r["partition"], r["offset"])]
        assert same_double(r["temperature"], want["temperature"])
        assert all(r[k] == want[k] for k in ("id", "event_time", "copies"))


def test_hourly(feed, history):
    groups = defaultdict(list)
    for m in history.values():
        if m["event_time"] is not None and m["event_time"] // HOUR * HOUR >= -(2**63):
            groups[(m["id"], m["event_time"] // HOUR * HOUR)].append(m["temperature"])
    got = rows_of(measurements.hourly(measurements.measurements(sensors.readings(feed))))
    assert {(r["id"], r["hour"]) for r in got} == groups.keys() and len(got) == len(groups)
    for r in got:
        temperatures = groups[(r["id"], r["hour"])]
        finite = sorted(t for t in temperatures if math.isfinite(t))
        assert r["measurements"] == len(temperatures)
        if not finite:
            assert [r[f"{k}_temperature"] for k in ("min", "max", "mean", "median")] == [None] * 4
            continue
        low, high = finite[(len(finite) - 1) // 2], finite[len(finite) // 2]
        assert (r["min_temperature"], r["max_temperature"]) == (finite[0], finite[-1])
        assert r["median_temperature"] == ((low + high) / 2 if math.isfinite(low + high) else low / 2 + high / 2)
        mean = float(statistics.mean(map(int, finite))) if max(map(abs, finite)) > 1e300 else math.fsum(finite) / len(finite)
        assert abs(r["mean_temperature"] - mean) <= 1e-9 * max(map(abs, finite))


@pytest.mark.parametrize("rows_per_chunk", [7, 4_000_000])
def test_disorder(feed, readings, rows_per_chunk):
    newest, late = None, Counter()
    for r in readings:
        at = moment(r["timestamp"])
        if at is None:
            continue
        late[max(0, -((at - newest) // 10**6)) if newest is not None else 0] += 1
        newest = at if newest is None else max(newest, at)
    if rows_per_chunk == 7 and len(readings) > 100:
        rows_per_chunk = len(readings) // 5
    got = rows_of(measurements.disorder(sensors.chunked_readings(feed, rows_per_chunk)))
    assert {r["lateness"]: r["readings"] for r in got} == late and len(got) == len(late)
    assert all(r["later"] == sum(n for k, n in late.items() if k > r["lateness"]) for r in got)


def test_outages(spark, feed, readings):
    silence = 60
    seen, want = {}, set()
    for r in readings:
        last = seen.get(r["id"])
        if last is not None and r["ingest_time"] - last > silence * 10**6:
            want.add((r["id"], last, r["ingest_time"]))
        seen[r["id"]] = r["ingest_time"]
    newest = max(r["ingest_time"] for r in rows_of(feed))
    want |= {(name, last, None) for name, last in seen.items() if newest - last > silence * 10**6}
    run = f"{checkpoint_root(spark)}/tests/outages-{uuid.uuid4().hex[:8]}"
    replay.land_records(feed, f"{run}/landing", 3)
    alerts = []
    found = stream_jobs.run_sensor_outages(spark, f"{run}/landing", run, silence, alert=lambda df: alerts.extend(rows_of(df)))
    got = [(r["id"], r["last_seen"], r["back_at"]) for r in rows_of(found)]
    assert set(got) == want and len(got) == len(want)
    # Every outage that goes on was reported, and none twice.
    reported = [(r["id"], r["last_seen"]) for r in alerts]
    assert len(set(reported)) == len(reported)
    assert {w[:2] for w in want if w[2] is None} <= set(reported) <= {w[:2] for w in want}
