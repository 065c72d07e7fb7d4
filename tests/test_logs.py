"""App-log cleaning against a row-by-row reference, on the test tables and edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import brute
import pytest
from helpers import data_dir, rows_of
from pyspark.sql import functions as F

from streamlens.operators import logs
from streamlens.plans import log_tables, stream_jobs
from streamlens.schemas import (
    CLIENT_FIELDS,
    CLIENT_INTS,
    HEARTBEAT_FIELDS,
    HEARTBEAT_INTS,
    TOPIC_RECORD,
    WEB_PAGE_FIELDS,
    WEB_PAGE_INTS,
)
from streamlens.session import new_run_folder

LAYOUTS = {
    "app_heartbeat": (HEARTBEAT_FIELDS, HEARTBEAT_INTS, "heartbeat"),
    "client_action": (CLIENT_FIELDS, CLIENT_INTS, "client"),
    "embedded_web": (WEB_PAGE_FIELDS, WEB_PAGE_INTS, "web_page"),
}
TABLES = {"heartbeat": "heartbeat_logs", "client": "client_logs", "web_page": "web_page_logs"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = str(data_dir() / request.param)
    feed = brute.distinct_by_record(rows_of(spark.read.parquet(f"{folder}/app_log_feed.parquet")))
    expected = {(r["partition"], r["offset"]): (r, *brute.clean_log(r["value"], LAYOUTS)) for r in feed}
    return folder, expected


def keyed(rows):
    return {(r.pop("partition"), r.pop("offset")): r for r in rows}


def test_outcome_counts(spark, case):
    folder, expected = case
    got = {r["outcome"]: r["records"] for r in rows_of(log_tables.log_route_counts(spark, folder))}
    assert got == dict(Counter(outcome for _, outcome, _, _ in expected.values()))


@pytest.mark.parametrize("outcome", ["heartbeat", "client", "web_page"])
def test_typed_tables(spark, case, outcome):
    folder, expected = case
    got = keyed(rows_of(getattr(log_tables, TABLES[outcome])(spark, folder)))
    want = {k: row for k, (_, o, row, _) in expected.items() if o == outcome}
    assert got == want


def test_rejects(spark, case):
    folder, expected = case
    got = keyed(rows_of(log_tables.log_rejects(spark, folder)))
    want = {
        k: {"reject_reason": o, "value": raw["value"]}
        for k, (raw, o, _, _) in expected.items() if o not in TABLES
    }
    assert got == want


def test_stages(spark, case):
    folder, expected = case
    scrubbed = keyed(rows_of(log_tables.log_scrub(spark, folder)))
    assert scrubbed == {
        k: {"payload": None if raw["value"] is None else raw["value"].replace("\\", "").split("&", 1)[0]}
        for k, (raw, _, _, _) in expected.items()
    }
    pre = keyed(rows_of(log_tables.log_prefilter(spark, folder)))
    assert set(pre) == {k for k, v in scrubbed.items() if v["payload"] and not v["payload"].startswith("[")}
    env = keyed(rows_of(log_tables.log_envelope(spark, folder)))
    want_env = {k: x["env"] for k, (_, o, _, x) in expected.items() if "env" in x}
    assert set(env) == set(want_env)
    for k, e in want_env.items():
        g = env[k]
        assert (g["log_type"], g["source"], g["line"], g["send_time"]) == (
            e["logtype"], e["source"], e["line"], e["sendtime"])
        assert g["log_type_code"] == brute.strict_int(e["logtype"])
        assert g["source_code"] == brute.strict_int(e["source"])
    routes = keyed(rows_of(log_tables.log_route(spark, folder)))
    assert {k: r["route"] for k, r in routes.items()} == {
        k: x["route"] for k, (_, _, _, x) in expected.items() if "route" in x
    }
    attrs = keyed(rows_of(log_tables.web_attributes(spark, folder)))
    assert {k: r["attrs"] for k, r in attrs.items()} == {
        k: x["attrs"] for k, (_, _, _, x) in expected.items() if "attrs" in x
    }


def test_topic_source(spark, case):
    folder, expected = case
    everything = log_tables.topic_source(spark, folder)
    assert everything.count() == len(expected)
    start = "2024-03-04 12:00:00"
    later = keyed(rows_of(log_tables.topic_source(spark, folder, start)))
    cut = int(datetime(2024, 3, 4, 12, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert set(later) == {k for k, (raw, _, _, _) in expected.items() if raw["ingest_time"] >= cut}


# Edge cases -------------------------------------------------------------------

HB = "|".join(f"f{i}" if i not in (0, 21) else "7" for i in range(25))
CL = "|".join(f"c{i}" if i not in (0, 8, 9, 15) else "3" for i in range(22))


def envelope(log_type, source, line=None, send="1590125659", extra=""):
    parts = [f'"logType":{log_type}', f'"source":{source}']
    if line is not None:
        parts.append(f'"line":"{line}"')
    if send is not None:
        parts.append(f'"sendTime":"{send}"')
    return "{" + ",".join(parts) + extra + "}"


# Made-up messages, each changing one thing in a valid one.
CASES = [
    (envelope('"2"', '"3"', "user_id=7|page_id=home").replace('"', '\\"') + "&suffix", "web_page"),
    ("", "empty"), (None, "empty"), ("&x", "empty"), ("&&", "empty"),
    ("[" + envelope('"1"', '"1"', HB) + "]", "array_payload"),
    (envelope('"1"', '"1"', HB)[:-3], "bad_json"), ("10.0.0.1", "bad_json"),
    (envelope('"1"', '"1"', HB) + " trailing", "bad_json"),
    (envelope('"2"', '"3"', "ref=a&b"), "bad_json"),
    (envelope('"x"', '"1"', HB), "bad_route_code"), (envelope('" 2"', '"1"', CL), "bad_route_code"),
    ('{"source":"1","line":"%s"}' % HB, "bad_route_code"),
    (envelope('"02"', '"1"', CL), "client"), (envelope("2", '"1"', CL), "client"),
    (envelope('"9"', '"9"', HB), "unknown_route"),
    (envelope('"2"', '"2"', HB), "unparsed_route"), (envelope('"5"', '"4"', HB), "unparsed_route"),
    (envelope('"1"', '"1"'), "missing_line"),
    (envelope('"1"', '"2"', HB, send=None), "heartbeat"),
    (envelope('"1"', '"1"', HB.rsplit("|", 1)[0]), "too_few_fields"),
    (envelope('"2"', '"1"', CL.rsplit("|", 1)[0]), "too_few_fields"),
    (envelope('"1"', '"1"', HB + "|extra"), "heartbeat"), (envelope('"1"', '"1"', "|" * 24), "heartbeat"),
    (envelope('"1"', '"1"', "abc" + HB[1:]), "bad_int"), (envelope('"1"', '"1"', "1.0" + HB[1:]), "bad_int"),
    (envelope('"1"', '"1"', " 1" + HB[1:]), "bad_int"), (envelope('"1"', '"1"', "2147483648" + HB[1:]), "bad_int"),
    (envelope('"2"', '"3"', "user_id=1|color="), "bad_pair"), (envelope('"2"', '"3"', "user_id=1|color"), "bad_pair"),
    (envelope('"2"', '"3"', "user_id=1|"), "bad_pair"),
    (envelope('"2"', '"3"', "color=a=b"), "web_page"), (envelope('"2"', '"3"', "color=a|color=b"), "web_page"),
    (envelope('"2"', '"3"', "user_id==5"), "bad_int"), (envelope('"2"', '"3"', "user_id="), "bad_pair"),
    ('{"LogType":"2","SOURCE":"1","Line":"%s"}' % CL, "client"),
    ('{"logType":"9","logType":"2","source":"1","line":"%s"}' % CL, "client"),
    (envelope('"1"', '"1"', HB, extra=',"sdk":{"v":1},"ip":"10.0.0.1"'), "heartbeat"),
    ("{'logType':'1'}", "bad_json"), ('{"logType":NaN}', "bad_json"),
    ('{"logType":"1"}],[{"logType":"2"}', "bad_json"), ('{"logType":"1"},{"logType":"2"}', "bad_json"),
    ('  {"logType":"2","source":"1","line":"%s"}  ' % CL, "client"),
]


def test_edge_cases(spark):
    base = datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = [(0, i, base, v) for i, (v, _) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "partition int, offset bigint, ingest_time timestamp, value string")
    got = {r["offset"]: r["outcome"] for r in rows_of(logs.classify(feed).select("offset", "outcome"))}
    for i, (value, outcome) in enumerate(CASES):
        assert got[i] == outcome, (value, got[i])
        assert brute.clean_log(value, LAYOUTS)[0] == outcome, value
    web = rows_of(logs.typed_table(logs.classify(feed), "web_page"))
    first = next(r for r in web if r["offset"] == 0)
    assert first["user_id"] == 7 and first["page_id"] == "home" and first["logSentTime"] == "1590125659"
    assert first["guid"] == "" and first["task_id"] == -1
    colors = {r["offset"]: r["color"] for r in web}
    assert colors[31] == "a" and colors[32] == "b"
    hb = {r["offset"]: r for r in rows_of(logs.typed_table(logs.classify(feed), "heartbeat"))}
    assert hb[19]["logSentTime"] is None
    assert hb[23]["user_id"] == -1 and hb[23]["is_reload"] == -1 and hb[23]["guid"] == ""


def test_positional_layout_decides_by_number_of_fields(spark):
    # Made-up line: each field names its position, and the int fields hold theirs as a number.
    fields = [str(i) if name in CLIENT_INTS else f"f{i}" for i, name in enumerate([*CLIENT_FIELDS, "more"])]
    base = datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = [(0, i, base, envelope(f'"{i + 1}"', '"1"', "|".join(fields))) for i in range(2)]
    feed = spark.createDataFrame(rows, "partition int, offset bigint, ingest_time timestamp, value string")
    got = {r["offset"]: r["outcome"] for r in rows_of(logs.classify(feed).select("offset", "outcome"))}
    assert got == {0: "too_few_fields", 1: "client"}
    client = rows_of(logs.typed_table(logs.classify(feed), "client"))[0]
    assert [client[name] for name in CLIENT_FIELDS] == [int(f) if f.isdigit() else f for f in fields[:22]]


def test_no_shuffle_before_deduplication(spark, sf001):
    plan = log_tables.heartbeat_logs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1


def test_payload_that_closes_the_list_early_is_no_envelope(spark):
    """Broken payloads, made up for the test."""
    payloads = ['{"logType":1},{}]', '{"logType":1},{}] junk', '{"logType":1}', ' {"logType":1} ', '{"logType":1},{"logType":2}']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    found = df.select(logs.single_envelope(logs.envelope_list(F.col("payload"))).isNotNull()).collect()
    assert [r[0] for r in found] == [False, False, True, True, False]


def test_sent_at(spark):
    cases = {
        "1709510400123": 1709510400123000, "1709510400": 1709510400000000, "2024-03-04 08:00:00": 1709510400000000,
        "2024-02-30 08:00:00": None, "2024-13-01 08:00:00": None, "2024-03-04 24:00:00": None,
        "2024-03-04 08:00:60": None, "0000-03-04 08:00:00": None, " 1709510400": None, "+170951040": None,
        "1709510400\n": None, "170951040": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "text string")
    got = rows_of(rows.select("text", logs.sent_at(F.col("text")).alias("at")))
    assert {r["text"]: r["at"] for r in got} == cases


def test_every_typed_record_has_an_event_time_row(spark, odd):
    got = log_tables.log_event_time(spark, odd)
    for kind in ("heartbeat", "client", "web_page"):
        want = getattr(log_tables, f"{kind}_logs")(spark, odd).select("partition", "offset")
        own = got.where(F.col("kind") == kind).select("partition", "offset")
        assert own.exceptAll(want).count() == 0 and want.exceptAll(own).count() == 0
    assert got.where("event_time IS NOT NULL").count() > 0


def test_envelope_keeps_the_text_of_its_members(spark):
    payloads = [
        '{"logType":1e3,"source":2.50,"line":{"LogType":"x","n":[1.0, -0]},"sendTime":"at:5.0, 1e3"}',
        '{"LOGTYPE":"1","source":3,"logtype":"2","sendTime":-0.10}',
        '{"logType":01.5}', '{"logType":"1"},{}]', '{"logType":"1"},{}] junk', '{"logType":1.}',
    ]
    rows = [(0, i, None, p) for i, p in enumerate(payloads)]
    feed = spark.createDataFrame(rows, "partition int, offset bigint, ingest_time timestamp, value string")
    found = {r["offset"]: (r["log_type"], r["source"], r["line"], r["send_time"]) for r in logs.log_envelope(feed).collect()}
    assert found == {
        0: ("1e3", "2.50", '{"LogType":"x","n":[1.0,-0]}', "at:5.0, 1e3"),
        1: ("2", "3", None, "-0.10"),
    }


def test_stream_with_copies_gives_one_outcome_per_record(spark):
    # Made-up messages; the second file delivers a stretch of the first again.
    run = new_run_folder(spark, "copies")
    for numbers in (range(0, 8), range(5, 12), range(5, 12)):
        rows = [(0, i, datetime(2024, 3, 4, tzinfo=timezone.utc), '{"logType":"9"}') for i in numbers]
        feed = spark.createDataFrame(rows, TOPIC_RECORD)
        feed.coalesce(1).write.mode("append").parquet(f"{run}/landing")
    stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(f"{run}/landing")
    outcomes = stream_jobs.run_log_clean(spark, stream, run)["outcomes"]
    assert sorted(r["offset"] for r in outcomes.collect()) == list(range(12))
