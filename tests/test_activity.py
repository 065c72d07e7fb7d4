"""Actions with their device, sessions and frame moves, against row-by-row references.

All messages are made up for the tests.
"""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from helpers import rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.operators import activity
from streamlens.plans import log_tables, stream_jobs
from streamlens.schemas import CLIENT_FIELDS, HEARTBEAT_FIELDS, TOPIC_RECORD
from streamlens.session import checkpoint_root
from streamlens.streaming import replay

START = 1_709_510_400


def message(kind: str, at: int | str, **fields) -> str:
    if kind == "web_page":
        line = "|".join(["page_id=home", *[f"{name}={value}" for name, value in fields.items()]])
    else:
        line = "|".join(str(fields.get(name, "")) for name in (HEARTBEAT_FIELDS if kind == "heartbeat" else CLIENT_FIELDS))
    log_type, source = {"heartbeat": (1, 1), "client": (2, 1), "web_page": (2, 3)}[kind]
    return json.dumps({"logType": log_type, "source": source, "line": line, "sendTime": str(at)})


def feed_of(spark, messages):
    """Records in a random order of arrival, some landed twice."""
    rng = random.Random(1)
    base = datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = [(i % 3, i, base + timedelta(seconds=rng.randint(0, 50)), m) for i, m in enumerate(messages)]
    return spark.createDataFrame([*rows, *rows[::7]], TOPIC_RECORD).repartition(4)


@pytest.fixture(scope="module")
def feed(spark):
    rng = random.Random(6)
    messages = []
    for _ in range(900):
        # One busy device and user; few times, so that many are equal.
        busy = rng.random() < 0.4
        guid = "busy" if busy else rng.choice(["a", "b", "B", " b", "none", ""])
        user = 1000 if busy else rng.choice([1, 2, 3, -1, ""])
        at = START + 60 * rng.randint(0, 400) if rng.random() < 0.95 else rng.choice(["soon", 1])
        kind = rng.choice(["heartbeat", "client", "web_page"])
        if kind == "heartbeat":
            if guid != "none":
                messages.append(message(kind, at, user_id=user, guid=guid, client_version=rng.randint(1, 99), network=rng.choice(["wifi", ""])))
            continue
        frames = {name: rng.choice(["home", "Home", "quote ", ""]) for name in ("from_frameid", "to_frameid")}
        fields = {"user_id": user, "guid": guid, **frames}
        messages.append(message(kind, at, **({k: v for k, v in fields.items() if v != ""} if kind == "web_page" else fields)))
    return feed_of(spark, messages).cache()


@pytest.fixture(scope="module")
def typed(feed):
    common, frames = ("user_id", "guid"), ("from_frameid", "to_frameid")
    rows = rows_of(activity.typed_records(feed, common, of_actions=frames, of_heartbeats=activity.DEVICE_STATE, keep=("ingest_time",)))
    assert len(rows) == feed.select("partition", "offset").distinct().count()
    return rows


@pytest.mark.parametrize("span", [120, activity.DEVICE_SPAN_SECONDS, 10**9])
def test_device_state_matches_a_search_for_each_action(feed, typed, span):
    got = {(r["partition"], r["offset"]): r for r in rows_of(activity.with_device_state(feed, span_seconds=span))}
    actions = [r for r in typed if r["kind"] != "heartbeat"]
    assert len(got) == len(actions)
    found = 0
    for a in actions:
        earlier = [h for h in typed if h["kind"] == "heartbeat" and h["guid"] == a["guid"] != "" and a["event_time"] is not None
                   and h["event_time"] is not None and h["event_time"] <= a["event_time"]]
        best = max(earlier, key=lambda h: (h["event_time"], h["ingest_time"], h["partition"], h["offset"]), default=None)
        row = got[(a["partition"], a["offset"])]
        assert all(row[name] == a[name] for name in ("user_id", "guid", "event_time"))
        assert row["heartbeat_time"] == (best and best["event_time"])
        assert all(row[name] == (best and best[name]) for name in activity.DEVICE_STATE)
        found += best is not None
    assert found > 300


def sessions_of(typed, gap):
    times = {}
    for r in typed:
        if r["kind"] != "heartbeat" and r["user_id"] != -1 and r["event_time"] is not None:
            times.setdefault(r["user_id"], []).append(r["event_time"])
    out = []
    for user, stamps in times.items():
        session = []
        for at in sorted(stamps):
            if session and at - session[-1] > gap * 1_000_000:
                out.append((user, session[0], session[-1], len(session)))
                session = []
            session.append(at)
        out.append((user, session[0], session[-1], len(session)))
    return sorted(out)


@pytest.mark.parametrize("gap", [0, 60, 300, 1800])
def test_sessions_match_a_walk_over_sorted_actions(feed, typed, gap):
    got = [(r["user_id"], r["session_start"], r["session_end"], r["actions"]) for r in rows_of(activity.user_sessions(feed, gap))]
    assert sorted(got) == sessions_of(typed, gap)


def test_exactly_the_gap_stays_in_the_session(spark):
    stamps = [(START + x) * 1000 + y for x, y in ((0, 0), (1800, 0), (3600, 0), (5400, 1), (5400, 1))]
    feed = feed_of(spark, [message("client", at, user_id=5, guid="g") for at in stamps])
    got = sorted((r["session_start"], r["session_end"], r["actions"]) for r in rows_of(activity.user_sessions(feed)))
    assert got == [(stamps[0] * 1000, stamps[2] * 1000, 3), (stamps[3] * 1000, stamps[3] * 1000, 2)]


def test_moves_match_counts(feed, typed):
    rows = [r for r in typed if r["kind"] != "heartbeat" and r["from_frameid"] and r["to_frameid"]]
    moves = Counter((r["from_frameid"], r["to_frameid"]) for r in rows)
    users = {pair: len({r["user_id"] for r in rows if (r["from_frameid"], r["to_frameid"]) == pair} - {-1}) for pair in moves}
    got = {(r["from_frameid"], r["to_frameid"]): (r["moves"], r["users"]) for r in rows_of(activity.page_moves(feed))}
    assert got == {pair: (n, users[pair]) for pair, n in moves.items()}


def test_landed_feeds(spark, odd):
    """Every action keeps one row, and sessions and moves account for all of theirs."""
    actions = log_tables.client_logs(spark, odd).select("user_id", "from_frameid", "to_frameid").unionByName(
        log_tables.web_page_logs(spark, odd).select("user_id", "from_frameid", "to_frameid"))
    with_device = log_tables.action_device_job(spark, odd)
    assert with_device.count() == with_device.select("partition", "offset").distinct().count() == actions.count()
    timed = with_device.where("event_time IS NOT NULL AND user_id != -1").count()
    assert log_tables.user_sessions_job(spark, odd).agg(F.sum("actions")).first()[0] == timed
    moves = log_tables.page_moves(spark, odd).agg(F.sum("moves")).first()[0]
    assert moves == actions.where("from_frameid != '' AND to_frameid != ''").count()


def test_empty_feed(spark):
    empty = spark.createDataFrame([], TOPIC_RECORD)
    assert [f(empty).count() for f in (activity.with_device_state, activity.user_sessions, activity.page_moves)] == [0, 0, 0]


@pytest.fixture(scope="module")
def busy_days(spark):
    """Records of all kinds over three days, in several forms of time, with unknown users and devices."""
    rng = random.Random(9)
    messages = []
    for _ in range(700):
        kind = rng.choice(["heartbeat", "heartbeat", "client", "web_page"])
        at = START + 900 * rng.randint(0, 250)
        if rng.random() < 0.3:
            at = at * 1000 + rng.choice([0, 500])
        fields = {"user_id": rng.choice([1000, 1000, 1, 2, 3, -1]), "guid": rng.choice(["busy", "busy", "a", "A", " a", ""]),
                  "application": rng.choice(["x", "X", ""])}
        if kind == "heartbeat":
            fields |= {name: rng.choice(["", " ", f"{name}{rng.randint(1, 9)}"]) for name in activity.DEVICE_ATTRIBUTES[1:]}
        if kind == "web_page":  # These leave out what they do not know.
            fields = {k: v for k, v in fields.items() if v != ""}
        messages.append(message(kind, at if rng.random() < 0.97 else "soon", **fields))
    feed = feed_of(spark, messages).cache()
    rows = rows_of(activity.typed_records(feed, ("user_id", "guid", "application"), of_heartbeats=activity.DEVICE_ATTRIBUTES[1:], keep=("ingest_time",)))
    assert len(rows) == len(messages)
    return feed, [r for r in rows if r["event_time"] is not None]


@pytest.mark.parametrize("zone, hours", [("+08:00", 8), ("-03:30", -3.5)])
def test_active_users_match_sets(busy_days, zone, hours):
    feed, rows = busy_days
    ahead = int(hours * 3_600_000_000)
    want = {}
    for r in rows:
        for period, span in (("hour", 3_600_000_000), ("day", 86_400_000_000)):
            start = (r["event_time"] + ahead) // span * span - ahead
            for key in ((period, start, False, r["application"]), (period, start, True, "")):
                want.setdefault(key, []).append(r)
    got = {(r["period"], r["period_start"], r["total"], r["application"]): (r["records"], r["users"], r["devices"])
           for r in rows_of(activity.active_users(feed, zone))}
    assert got == {key: (len(rs), len({r["user_id"] for r in rs} - {-1}), len({r["guid"] for r in rs} - {""})) for key, rs in want.items()}


def test_device_registry_takes_each_attribute_from_the_latest_report(spark, busy_days):
    """Records arrive in an order of their own, and the feed is landed in parts and then once more."""
    feed, rows = busy_days
    want = {}
    for r in sorted(rows, key=lambda r: tuple(r[k] for k in ("event_time", "ingest_time", "partition", "offset"))):
        if r["kind"] == "heartbeat" and r["guid"]:
            device = want.setdefault(r["guid"], {"guid": r["guid"], "first_seen": r["event_time"], **dict.fromkeys(activity.DEVICE_ATTRIBUTES)})
            device["last_seen"] = r["event_time"]
            device.update({k: r[k] for k in activity.DEVICE_ATTRIBUTES if r[k] not in ("", -1)})
    run = f"{checkpoint_root(spark)}/tests/devices-{uuid.uuid4().hex[:8]}"
    # An offset names a record in its partition, and these rise with the time of arrival.
    ranked = feed.withColumn("offset", F.dense_rank().over(Window.partitionBy("partition").orderBy("ingest_time", "offset")).cast("bigint"))
    replay.land_records(ranked, f"{run}/landing", 3)
    first = rows_of(stream_jobs.run_device_registry(spark, f"{run}/landing", run))
    replay.land_records(ranked, f"{run}/landing", 1)
    again = rows_of(stream_jobs.run_device_registry(spark, f"{run}/landing", run))
    assert {r["guid"]: r for r in first} == {r["guid"]: r for r in again} == want and len(first) == len(again) == len(want)
