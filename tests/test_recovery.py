"""Messages recovered from rejected log records. All messages are made up for the tests."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from helpers import rows_of

from streamlens import catalog
from streamlens.operators import logs, recovery
from streamlens.plans import stream_jobs
from streamlens.schemas import CLIENT_FIELDS, TOPIC_RECORD
from streamlens.session import checkpoint_root
from streamlens.streaming import replay


def client(user, objects=""):
    line = "|".join({"user_id": str(user), "objects": objects}.get(name, "") for name in CLIENT_FIELDS)
    return {"logType": 2, "source": 1, "line": line, "sendTime": "1709510400"}


def test_each_way_of_losing_a_message(spark):
    page = {"LOGTYPE": "2", "logtype": "02", "source": 3, "line": "user_id=7|page_id=a&b", "sendTime": None}
    escaped = json.dumps(json.dumps(client(3, 'say "a&b"')))[1:-1]
    cases = [
        (json.dumps([client(1), 5, "x", None, client(2), [client(9)]]), [(0, "client", 1), (4, "client", 2)]),
        (escaped + "&v=1", [(0, "client", 3)]),
        (" \n" + json.dumps(page) + " and more {", [(0, "web_page", 7)]),
        (json.dumps(client(4))[:-1], []),
        (escaped + '"', []),
        ("\u00a0" + json.dumps([client(5)]), []),
        ('[{"logType": 2.0, "source": 1, "line": ""}]', []),
        ('[{"logType": NaN}]', []),
        ("[" * 100_000, []),
        ("[]", []), ("5", []), ("", []), (None, []),
    ]
    at = datetime(2024, 3, 4, tzinfo=timezone.utc)
    feed = spark.createDataFrame([(0, i, at, value) for i, (value, _) in enumerate(cases)], TOPIC_RECORD)
    rejects = logs.log_rejects(feed)
    assert rejects.count() == len(cases)
    got = rows_of(recovery.recovered_lines(recovery.recovered(rejects)))
    assert sorted((r["offset"], r["element"], r["kind"], r["user_id"]) for r in got) == [
        (i, *message) for i, (_, messages) in enumerate(cases) for message in messages]
    lines = {r["user_id"]: r["line"] for r in got}
    assert lines[3] == client(3, 'say "a&b"')["line"] and lines[7] == page["line"]


def test_recovered_messages_join_the_tables_once(spark, odd):
    run = f"{checkpoint_root(spark)}/tests/recovery-{uuid.uuid4().hex[:8]}"
    replay.land_records(catalog.app_log_feed(spark, odd), f"{run}/landing", 2)
    cleaned = {name: rows_of(df.select("partition", "offset")) for name, df in stream_jobs.run_log_clean(spark, f"{run}/landing", run).items()}
    for _ in range(2):
        found = rows_of(stream_jobs.run_log_recovery(spark, run))
        assert found
        tables = stream_jobs.log_clean_outputs(spark, run)
        for name in stream_jobs.LOG_TABLES:
            assert tables[name].count() == len(cleaned[name]) + sum(r["kind"] == name for r in found)
        records = {(r["partition"], r["offset"]) for r in found}
        assert records <= {(r["partition"], r["offset"]) for r in cleaned["rejects"]}
        assert spark.read.parquet(f"{run}/lost").count() == len(cleaned["rejects"]) - len(records)
