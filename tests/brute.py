"""Row-by-row reference implementations, written from the rules alone.

Plain Python over lists of rows, sharing no code with the library, so that
tests can compare the Spark results with an independent reading of each
rule. They are meant for small inputs only.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

INT_TEXT = re.compile(r"[+-]?[0-9]+")
DECIMAL_TEXT = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity")
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def jvm_trim(s: str) -> str:
    return s.strip(CONTROL_AND_SPACE)


def strict_int(s, bits=32):
    if s is None or not INT_TEXT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def double_text(x: float) -> str:
    """The JVM's text for a double: shortest digits that read back."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if "." in text or "e" in text else text + ".0"
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    text = "".join(map(str, digits))
    exp10 = exponent + len(text) - 1
    text = text.rstrip("0") or "0"
    mantissa = text[0] + "." + (text[1:] or "0")
    return ("-" if sign else "") + mantissa + "E" + str(exp10)


# Sensor readings -----------------------------------------------------------


def parse_reading(value):
    """(id, timestamp, temperature) or None."""
    if value is None:
        return None
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 3:
        return None
    sensor_id, ts_text, t_text = (jvm_trim(p) for p in parts[:3])
    ts = strict_int(ts_text, bits=64)
    if ts is None or not DECIMAL_TEXT.fullmatch(t_text):
        return None
    return sensor_id, ts, float(t_text)


def distinct_by_record(rows):
    seen, out = set(), []
    for r in rows:
        key = (r["partition"], r["offset"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def arrival_sorted(rows):
    return sorted(rows, key=lambda r: (r["ingest_time"], r["partition"], r["offset"]))


def readings(feed_rows):
    """Parsed distinct readings in arrival order, as dicts."""
    out = []
    for r in arrival_sorted(distinct_by_record(feed_rows)):
        parsed = parse_reading(r["value"])
        if parsed:
            sensor_id, ts, temp = parsed
            out.append({**r, "id": sensor_id, "timestamp": ts, "temperature": temp})
    return out


def watermarks(rs, delay_seconds):
    """Per reading: greatest earlier event time (seconds) minus delay, or None."""
    out, best = [], None
    for r in rs:
        out.append(None if best is None else best - delay_seconds)
        best = r["timestamp"] if best is None else max(best, r["timestamp"])
    return out


def window_starts(ts, size=15, slide=5):
    last = ts - ts % slide
    return [last - k * slide for k in range(-(-size // slide)) if last - k * slide + size > ts]


def nan_min(values):
    return math.nan if any(math.isnan(v) for v in values) else min(values)


def sliding_min(rs, size=15, slide=5, delay=None):
    """{(id, window_start_s): min}; with ``delay``, closed windows drop late readings."""
    marks = watermarks(rs, delay) if delay is not None else [None] * len(rs)
    groups = {}
    for r, mark in zip(rs, marks):
        for start in window_starts(r["timestamp"], size, slide):
            if mark is None or start + size > mark:
                groups.setdefault((r["id"], start), []).append(r["temperature"])
    return {k: nan_min(v) for k, v in groups.items()}


def rolling_reduce(rs, step=5):
    state, out = {}, {}
    for r in rs:
        prev = state.get(r["id"])
        cur = (r["timestamp"], r["temperature"]) if prev is None else (
            min(prev[0], r["timestamp"]) + step, prev[1] + r["temperature"])
        state[r["id"]] = cur
        out[(r["partition"], r["offset"])] = cur
    return out


def count_window_min(rs, size=3):
    recent, out = {}, {}
    for r in rs:
        window = (recent.get(r["id"], []) + [r["temperature"]])[-size:]
        recent[r["id"]] = window
        out[(r["partition"], r["offset"])] = nan_min(window)
    return out


def latest_values(rs):
    out = {}
    for r in rs:
        out[r["id"]] = double_text(r["temperature"])
    return out


# App logs ------------------------------------------------------------------


class _Obj(list):
    pass


class _Num(str):
    pass


def _no_constants(name):
    raise ValueError(name)


def _json_text(v):
    if isinstance(v, _Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _json_text(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_json_text(x) for x in v) + "]"
    if isinstance(v, _Num):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False)


def open_envelope(payload):
    """dict of the four members, or None when payload is not one JSON object."""
    try:
        obj = json.loads(payload, object_pairs_hook=_Obj, parse_constant=_no_constants,
                         parse_float=_Num, parse_int=_Num)
    except ValueError:
        return None
    if not isinstance(obj, _Obj):
        return None
    members = {"logtype": None, "source": None, "line": None, "sendtime": None}
    for key, value in obj:
        if key.lower() in members:
            members[key.lower()] = None if value is None else (
                value if type(value) is str else _json_text(value))
    return members


ROUTES = {(1, 1): "app_heartbeat", (1, 2): "app_heartbeat", (2, 1): "client_action", (2, 2): "android_action",
          (2, 3): "embedded_web", (2, 4): "pc_action", (2, 5): "browser_action", (2, 6): "miniapp_action",
          (4, 6): "miniapp_heartbeat", (5, 4): "pc_heartbeat"}


def _positional(fields, names, ints):
    row = {}
    for i, name in enumerate(names):
        raw = fields[i]
        if name in ints:
            if raw == "":
                row[name] = -1
            else:
                v = strict_int(raw)
                if v is None:
                    return None
                row[name] = v
        else:
            row[name] = raw
    return row


def clean_log(value, layouts):
    """(outcome, typed row or None, extra) for one raw message."""
    payload = None if value is None else value.replace("\\", "").split("&", 1)[0]
    if payload is None or payload == "":
        return "empty", None, {}
    if payload.startswith("["):
        return "array_payload", None, {}
    env = open_envelope(payload)
    if env is None:
        return "bad_json", None, {}
    extra = {"env": env}
    lt, src = strict_int(env["logtype"]), strict_int(env["source"])
    if lt is None or src is None:
        return "bad_route_code", None, extra
    route = ROUTES.get((lt, src), "unknown")
    extra["route"] = route
    if route == "unknown":
        return "unknown_route", None, extra
    if route not in ("app_heartbeat", "client_action", "embedded_web"):
        return "unparsed_route", None, extra
    line = env["line"]
    if line is None:
        return "missing_line", None, extra
    if route in ("app_heartbeat", "client_action"):
        names, ints, outcome = layouts[route]
        fields = line.split("|")
        if len(fields) < len(names):
            return "too_few_fields", None, extra
        row = _positional(fields, names, ints)
        if row is None:
            return "bad_int", None, extra
        row["logSentTime"] = env["sendtime"]
        return outcome, row, extra
    attrs = {}
    for seg in line.split("|"):
        if not re.search("=[^=]", seg, re.S):
            return "bad_pair", None, extra
        attrs[seg.split("=", 1)[0]] = seg.split("=")[1]
    extra["attrs"] = attrs
    names, ints, outcome = layouts[route]
    row = {}
    for name in names:
        if name in ints:
            if name not in attrs:
                row[name] = -1
            else:
                v = strict_int(attrs[name])
                if v is None:
                    return "bad_int", None, extra
                row[name] = v
        else:
            row[name] = attrs.get(name, "")
    row["logSentTime"] = env["sendtime"]
    return outcome, row, extra


# Words -----------------------------------------------------------------------


def tokens(line):
    trimmed = line.rstrip(" ")
    if trimmed == "":
        return [""] if line == "" else []
    return trimmed.split(" ")
