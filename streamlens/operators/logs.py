"""App-log cleaning: scrub, open the JSON envelope, route, type, quarantine.

A raw message is a JSON envelope ``{"logType", "source", "line",
"sendTime"}``, possibly backslash-escaped and followed by ``&`` and a query
suffix. Cleaning is a chain of projections with no shuffle and no state:

1. scrub: delete every backslash, keep the text before the first ``&``;
2. prefilter: drop empty payloads and JSON arrays;
3. envelope: read the four members (names matched ignoring case, the last
   repeat winning) and the two route codes as strict ints;
4. route by ``(logType, source)``;
5. type the line: positional pipe-separated fields for heartbeats and
   client actions, ``key=value`` segments for embedded web pages.

Every record ends in exactly one typed table or in the rejects, with the
first reason that applies. :func:`classify` computes all of it in one pass;
the table functions are projections of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import strict_int
from streamlens.functions.stages import evaluate_once
from streamlens.schemas import (
    CLIENT_FIELDS,
    CLIENT_INTS,
    HEARTBEAT_FIELDS,
    HEARTBEAT_INTS,
    LOG_ROUTES,
    PARSED_ROUTES,
    UNKNOWN_ROUTE,
    WEB_PAGE_FIELDS,
    WEB_PAGE_INTS,
)
from streamlens.sources.topics import distinct_records

# Column of each envelope member.
ENVELOPE_MEMBERS = {"logType": "log_type", "source": "source", "line": "line", "sendTime": "send_time"}
_ENVELOPE_LIST_SCHEMA = "array<map<string,string>>"
# Strict JSON: no single quotes, no NaN or Infinity tokens.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
# A JSON number, and a sign that a payload holds one whose text a parser would change.
_NUMBER = r"(?<![^\s:,\[])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![^\s,}\]])"
_CHANGING_NUMBER = r"[:,\[]\s*-?(?:[0-9]+[.eE]|0)"


def scrub(value: Column) -> Column:
    """Delete every backslash, then cut before the first ``&``.

    Deleting is not unescaping: ``\\n`` becomes ``n``. Null stays null.
    """
    return F.substring_index(F.replace(value, F.lit("\\"), F.lit("")), "&", 1)


def log_scrub(records: DataFrame) -> DataFrame:
    """One row per record with its scrubbed payload."""
    return distinct_records(records.select("partition", "offset", scrub(F.col("value")).alias("payload")))


def passes_prefilter(payload: Column) -> Column:
    """Not null, not empty, and not starting with ``[``; nothing is trimmed."""
    return payload.isNotNull() & (payload != "") & ~payload.startswith("[")


def log_prefilter(records: DataFrame) -> DataFrame:
    """Scrubbed payloads that are worth opening."""
    return log_scrub(records).where(passes_prefilter(F.col("payload")))


def _numbers_as_text(payload: Column) -> Column:
    """Turn the payload's numbers into strings between ampersands.

    A parser would give ``1e3`` as ``1000.0`` and ``2.50`` as ``2.5``. Scrubbed
    payloads hold no backslashes, so every second part between quotes lies
    outside strings, and no ampersands, so the marks can be told apart.
    """
    marked = F.transform(F.split(payload, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, _NUMBER, '"&$0&"')).otherwise(part))
    return F.when(payload.rlike(_CHANGING_NUMBER), F.array_join(marked, '"')).otherwise(payload)


def envelope_list(payload: Column) -> Column:
    """The payload parsed as the first item of a list with an end mark.

    The list has exactly two items, the second being the mark, when the
    payload is one JSON object. Trailing text fails the parse; a second value
    adds an item; a payload that closes the list early lacks the mark, which
    holds an ampersand and so cannot occur in a scrubbed payload.
    """
    wrapped = F.concat(F.lit("["), _numbers_as_text(payload), F.lit(',{"end":"&"}]'))
    return F.from_json(wrapped, _ENVELOPE_LIST_SCHEMA, _JSON_OPTIONS)


def single_envelope(parsed: Column) -> Column:
    """The envelope's members when the payload was exactly one object, else null."""
    return F.when((F.size(parsed) == 2) & (F.try_element_at(F.get(parsed, 1), F.lit("end")) == "&"), F.get(parsed, 0))


def envelope_member(envelope: Column, name: str) -> Column:
    """A member's text: of a JSON string its content, of any other value its JSON text.

    Letter case of the name is ignored, and the last repeat wins.
    """
    named = F.filter(F.map_entries(envelope), lambda e: F.lower(e["key"]) == name.lower())
    text = F.try_element_at(named, F.lit(-1))["value"]
    return F.when(text.contains("&"), F.regexp_replace(text, '"?&([^&"]*)&"?', "$1")).otherwise(text)


def route_of(log_type_code: Column, source_code: Column) -> Column:
    """Route name of a pair of codes; ``unknown`` for any other pair."""
    expr = None
    for (log_type, source), name in LOG_ROUTES:
        cond = (log_type_code == log_type) & (source_code == source)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_ROUTE))


def _positional(fields: Column, names, ints) -> tuple[list[Column], Column]:
    """Typed columns of a positional line and a flag for a bad int field."""
    cols, bad = [], F.lit(False)
    for i, name in enumerate(names):
        raw = F.get(fields, i)
        if name in ints:
            value = F.when(raw == "", F.lit(-1)).otherwise(strict_int(raw))
            bad = bad | (raw.isNotNull() & (raw != "") & strict_int(raw).isNull())
            cols.append(value.alias(name))
        else:
            cols.append(raw.alias(name))
    return cols, bad


def web_segments(line: Column) -> dict[str, Column]:
    """Keys, values and validity of the ``key=value`` segments of a web line.

    Segments are split on ``|`` with empty ones kept. A segment is valid
    when some ``=`` in it is directly followed by another character than
    ``=``. The key is the text before the first ``=``; the value runs from
    there to the next ``=`` or the end. Keys are case-sensitive; an empty
    key is kept.
    """
    # Whole-line patterns instead of one lambda call per segment. A segment
    # is invalid exactly when it is some non-'=' text followed by nothing but
    # '=' characters; every valid segment yields one key and one value.
    return {
        "_keys": F.regexp_extract_all(line, F.lit(r"(?:\A|\|)([^=|]*)="), F.lit(1)),
        "_values": F.regexp_extract_all(line, F.lit(r"(?:\A|\|)[^=|]*=([^=|]*)"), F.lit(1)),
        "_pairs_ok": ~line.rlike(r"(?:\A|\|)[^=|]*=*(?:\||\z)"),
    }


def last_wins_map(keys: Column, values: Column) -> Column:
    """A map from parallel key and value arrays where a later repeat of a key wins.

    Lines rarely repeat a key, so the element-wise filter only runs for
    those that do. ``keys`` and ``values`` should be plain columns (already
    evaluated): they are read once per element.
    """
    n = F.size(keys)

    def is_last(i: Column) -> Column:
        # The last occurrence of the key at i is at n - (its first position in the reversed keys).
        return (n - F.array_position(F.reverse(keys), F.get(keys, i))) == i

    deduplicated = F.map_from_arrays(
        F.filter(keys, lambda k, i: is_last(i)),
        F.filter(values, lambda v, i: is_last(i)),
    )
    return F.when(F.size(F.array_distinct(keys)) == n, F.map_from_arrays(keys, values)).otherwise(deduplicated)


def _web_page_columns(attrs: Column) -> tuple[list[Column], Column]:
    cols, bad = [], F.lit(False)
    for name in WEB_PAGE_FIELDS:
        raw = F.try_element_at(attrs, F.lit(name))
        if name in WEB_PAGE_INTS:
            cols.append(F.when(raw.isNull(), F.lit(-1)).otherwise(strict_int(raw)).alias(name))
            bad = bad | (raw.isNotNull() & strict_int(raw).isNull())
        else:
            cols.append(F.coalesce(raw, F.lit("")).alias(name))
    return cols, bad


def open_envelopes(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with payload, envelope members and route codes, one parse each.

    Columns: partition, offset, those in ``keep``, value, payload, prefilter_ok, json_ok,
    log_type, source, line, send_time, log_type_code, source_code. Copies of
    a record are kept; callers drop them after narrowing their columns.
    """
    payload = scrub(F.col("value"))
    scrubbed = records.select("partition", "offset", *keep, "value", payload.alias("payload"))
    ok = passes_prefilter(F.col("payload"))
    opened = evaluate_once(
        scrubbed.select("*", ok.alias("prefilter_ok"), F.when(ok, envelope_list(F.col("payload"))).alias("_envs"))
    )
    members = evaluate_once(
        opened.withColumn("_env", single_envelope(F.col("_envs"))).select(
            "partition", "offset", *keep, "value", "payload", "prefilter_ok", F.col("_env").isNotNull().alias("json_ok"),
            *[envelope_member(F.col("_env"), name).alias(column) for name, column in ENVELOPE_MEMBERS.items()])
    )
    return with_codes(members)


def with_codes(opened: DataFrame) -> DataFrame:
    """Add the route codes of opened envelopes, null where a member is no int."""
    return opened.select(
        "*", strict_int(F.col("log_type")).alias("log_type_code"), strict_int(F.col("source")).alias("source_code"))


def classify(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its outcome and typed columns, and the record columns in ``keep``.

    ``outcome`` is ``heartbeat``, ``client``, ``web_page`` or a reject
    reason. ``heartbeat``, ``client`` and ``web_page`` are structs holding
    the typed row for records with that outcome (null otherwise); ``attrs``
    is the web-page map. Copies of a record are kept.

    Three stages, each evaluated once per row: the envelope; the route with
    the split line or the attribute map; then the typed columns and the
    outcome, which only index into what the earlier stages built.
    """
    return typed(open_envelopes(records, keep), keep)


def typed(opened: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The last two stages of :func:`classify`, for opened envelopes."""
    route = F.when(
        F.col("log_type_code").isNotNull() & F.col("source_code").isNotNull(),
        route_of(F.col("log_type_code"), F.col("source_code")),
    )
    routed = opened.select("*", route.alias("route"))
    positional = F.col("route").isin("app_heartbeat", "client_action")
    web = F.col("route") == "embedded_web"
    segmented = evaluate_once(
        routed.select(
            "*",
            F.when(positional, F.split(F.col("line"), r"\|", -1)).alias("_fields"),
            *[F.when(web, expr).alias(name) for name, expr in web_segments(F.col("line")).items()],
        )
    )
    staged = evaluate_once(
        segmented.select(
            "*", F.when(F.col("_pairs_ok"), last_wins_map(F.col("_keys"), F.col("_values"))).alias("attrs")
        ).drop("_keys", "_values")
    )
    fields = F.col("_fields")
    hb_cols, hb_bad = _positional(fields, HEARTBEAT_FIELDS, HEARTBEAT_INTS)
    cl_cols, cl_bad = _positional(fields, CLIENT_FIELDS, CLIENT_INTS)
    web_cols, web_bad = _web_page_columns(F.col("attrs"))
    route_c = F.col("route")
    n_fields = F.size(fields)
    outcome = (
        F.when(F.col("payload").isNull() | (F.col("payload") == ""), F.lit("empty"))
        .when(F.col("payload").startswith("["), F.lit("array_payload"))
        .when(~F.col("json_ok"), F.lit("bad_json"))
        .when(route_c.isNull(), F.lit("bad_route_code"))
        .when(route_c == UNKNOWN_ROUTE, F.lit("unknown_route"))
        .when(~route_c.isin(list(PARSED_ROUTES)), F.lit("unparsed_route"))
        .when(F.col("line").isNull(), F.lit("missing_line"))
        .when((route_c == "app_heartbeat") & (n_fields < len(HEARTBEAT_FIELDS)), F.lit("too_few_fields"))
        .when((route_c == "client_action") & (n_fields < len(CLIENT_FIELDS)), F.lit("too_few_fields"))
        .when((route_c == "embedded_web") & ~F.col("_pairs_ok"), F.lit("bad_pair"))
        .when((route_c == "app_heartbeat") & hb_bad, F.lit("bad_int"))
        .when((route_c == "client_action") & cl_bad, F.lit("bad_int"))
        .when((route_c == "embedded_web") & web_bad, F.lit("bad_int"))
        .otherwise(
            F.when(route_c == "app_heartbeat", F.lit("heartbeat"))
            .when(route_c == "client_action", F.lit("client"))
            .otherwise(F.lit("web_page"))
        )
    )
    sent = F.col("send_time").alias("logSentTime")
    return staged.select(
        "partition", "offset", *keep, "value", "log_type", "source", "line", "send_time",
        "log_type_code", "source_code", "route", "attrs", outcome.alias("outcome"),
        F.struct(*hb_cols, sent).alias("heartbeat"),
        F.struct(*cl_cols, sent).alias("client"),
        F.struct(*web_cols, sent).alias("web_page"),
    )


def log_envelope(records: DataFrame) -> DataFrame:
    """Opened envelopes: one row per prefiltered record holding one JSON object."""
    opened = open_envelopes(records).where(F.col("prefilter_ok") & F.col("json_ok"))
    return distinct_records(
        opened.select("partition", "offset", "log_type", "source", "line", "send_time",
                      "log_type_code", "source_code")
    )


def log_route(records: DataFrame) -> DataFrame:
    """Route of every opened envelope whose two codes are ints."""
    opened = open_envelopes(records).where(
        F.col("prefilter_ok") & F.col("json_ok")
        & F.col("log_type_code").isNotNull() & F.col("source_code").isNotNull()
    )
    routed = opened.select(
        "partition", "offset", "log_type_code", "source_code",
        route_of(F.col("log_type_code"), F.col("source_code")).alias("route"),
    )
    return distinct_records(routed)


def typed_table(classified: DataFrame, outcome: str) -> DataFrame:
    """The typed rows of one outcome: ``heartbeat``, ``client`` or ``web_page``."""
    rows = classified.where(F.col("outcome") == outcome).select("partition", "offset", f"{outcome}.*")
    return distinct_records(rows)


def heartbeat_logs(records: DataFrame) -> DataFrame:
    """App heartbeats as a 26-column device table."""
    return typed_table(classify(records), "heartbeat")


def client_logs(records: DataFrame) -> DataFrame:
    """Client actions as a 23-column action table."""
    return typed_table(classify(records), "client")


def web_page_logs(records: DataFrame) -> DataFrame:
    """Embedded web pages as a 26-column page table."""
    return typed_table(classify(records), "web_page")


def web_attributes(records: DataFrame) -> DataFrame:
    """The ``key=value`` map of every embedded web record whose segments are valid."""
    classified = classify(records)
    rows = classified.where(
        (F.col("route") == "embedded_web") & F.col("line").isNotNull()
        & F.col("outcome").isin("web_page", "bad_int")
    ).select("partition", "offset", "attrs")
    return distinct_records(rows)


def rejects(classified: DataFrame) -> DataFrame:
    """Records in no typed table, with their reject reason and raw text."""
    rows = classified.where(~F.col("outcome").isin(list(PARSED_ROUTES.values()))).select(
        "partition", "offset", F.col("outcome").alias("reject_reason"), "value"
    )
    return distinct_records(rows)


def log_rejects(records: DataFrame) -> DataFrame:
    """Quarantine: every record that reaches no typed table."""
    return rejects(classify(records))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Number of distinct records per outcome.

    Records are made distinct on ``(outcome, partition, offset)``: copies
    share their outcome, and only these three columns are shuffled.
    """
    return (
        classified.select("outcome", "partition", "offset").distinct()
        .groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
    )


def log_route_counts(records: DataFrame) -> DataFrame:
    """Record counts per cleaning outcome."""
    return outcome_counts(classify(records))


def sent_at(text: Column, zone: str = "+08:00") -> Column:
    """The moment that a sender's time text names, null for any other text.

    13 digits are milliseconds and 10 digits seconds after the epoch;
    ``YYYY-MM-DD HH:MM:SS`` is local time at the offset ``zone``.
    """
    local = F.try_to_timestamp(F.concat(text, F.lit(zone)), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return (
        F.when(text.rlike(r"\A[0-9]{13}\z"), F.timestamp_millis(text.try_cast("bigint")))
        .when(text.rlike(r"\A[0-9]{10}\z"), F.timestamp_seconds(text.try_cast("bigint")))
        .when(text.rlike(r"\A(?!0000)[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}\z"), local)
    )


def log_event_time(records: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Every typed record with its kind and the event time that its sender gave."""
    typed = classify(records).where(F.col("outcome").isin(list(PARSED_ROUTES.values())))
    return distinct_records(typed.select(
        "partition", "offset", F.col("outcome").alias("kind"), sent_at(F.col("send_time"), zone).alias("event_time")))
