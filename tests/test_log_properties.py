"""Randomized log messages: outcomes and typed rows agree with the row-by-row cleaner."""

from __future__ import annotations

from datetime import datetime, timezone

import brute
from helpers import rows_of
from hypothesis import given, settings
from hypothesis import strategies as st
from test_logs import LAYOUTS

from streamlens.operators import logs

# Made-up pieces of messages, valid and broken, drawn at random below.
codes = st.sampled_from(['"1"', '"2"', "2", '"02"', '" 2"', '"x"', '""', "null", '"3"', '"4"', '"5"', '"6"', '"9"'])
int_fields = st.sampled_from(["", "7", "-0", "+3", "12a", " 1", "2147483648", "1.0", "٣"])
text_fields = st.sampled_from(["", "a", "b c", "x=y", "中文", "&"])


@st.composite
def positional_line(draw):
    n = draw(st.integers(min_value=20, max_value=27))
    return "|".join(draw(int_fields) if i in (0, 8, 9, 15, 21) else draw(text_fields) for i in range(n))


@st.composite
def web_line(draw):
    keys = st.sampled_from(["user_id", "task_id", "color", "page_id", "", "Color"])
    segments = []
    for _ in range(draw(st.integers(min_value=1, max_value=6))):
        form = draw(st.sampled_from(["{k}={v}", "{k}={v}={v}", "{k}==", "{k}=", "{k}", "={v}", ""]))
        segments.append(form.format(k=draw(keys), v=draw(st.sampled_from(["5", "a", "", "-1", "x y"]))))
    return "|".join(segments)


@st.composite
def message(draw):
    members = []
    if draw(st.booleans()):
        members.append(f'"{draw(st.sampled_from(["logType", "LogType", "logtype"]))}":{draw(codes)}')
    members.append(f'"source":{draw(codes)}')
    if draw(st.integers(min_value=0, max_value=5)):
        line = draw(st.one_of(positional_line(), web_line()))
        members.append(f'"line":"{line}"')
    if draw(st.booleans()):
        members.append('"sendTime":"1709510440"')
    body = "{" + ",".join(draw(st.permutations(members))) + "}"
    wrap = draw(st.sampled_from(["plain", "escaped", "suffix", "array", "cut", "trailing"]))
    if wrap == "escaped":
        return body.replace('"', '\\"')
    if wrap == "suffix":
        return body + "&_t=1"
    if wrap == "array":
        return "[" + body + "]"
    if wrap == "cut":
        return body[: max(1, len(body) // 2)]
    if wrap == "trailing":
        return body + " x"
    return body


@settings(max_examples=6, deadline=None)
@given(st.lists(message(), min_size=20, max_size=60))
def test_random_messages(spark, values):
    base = datetime(2024, 3, 4, tzinfo=timezone.utc)
    feed = spark.createDataFrame(
        [(0, i, base, v) for i, v in enumerate(values)], "partition int, offset bigint, ingest_time timestamp, value string"
    )
    classified = logs.classify(feed)
    got = {r["offset"]: r["outcome"] for r in rows_of(classified.select("offset", "outcome"))}
    expected = {i: brute.clean_log(v, LAYOUTS) for i, v in enumerate(values)}
    assert got == {i: e[0] for i, e in expected.items()}
    for outcome in ("heartbeat", "client", "web_page"):
        rows = {r.pop("offset"): r for r in rows_of(logs.typed_table(classified, outcome))}
        for r in rows.values():
            r.pop("partition")
        assert rows == {i: e[1] for i, e in expected.items() if e[0] == outcome}
