"""Record layouts and the log route table, as data.

The column names, their order, the int columns and the route codes are the
layout of the app-log tables; downstream consumers read them by name, so
the spellings (including ``deveice_token`` and ``Type``) are kept as the
producers emit them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landed topic records: one row per consumed message.
TOPIC_RECORD = StructType(
    [
        StructField("partition", IntegerType(), False),
        StructField("offset", LongType(), False),
        StructField("ingest_time", TimestampType(), False),
        StructField("value", StringType(), True),
    ]
)

# Arrival order of topic records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("ingest_time", "partition", "offset")

# Identity of a topic record.
RECORD_KEY = ("partition", "offset")

# Heartbeat lines: pipe-separated fields, by position.
HEARTBEAT_FIELDS = (
    "user_id", "guid", "access_time", "offline_time", "download_channel",
    "client_version", "phone_model", "phone_system", "system_version",
    "operator", "network", "resolution", "screen_height", "screen_width",
    "mac", "imei", "iccid", "meid", "uuid", "application", "deveice_token",
    "is_reload", "android_id", "idfa", "oaid",
)
HEARTBEAT_INTS = ("user_id", "is_reload")

# Client action lines: pipe-separated fields, by position.
CLIENT_FIELDS = (
    "user_id", "guid", "application", "version", "platform", "start_object",
    "objects", "createtime", "action_type", "is_fanhui", "scode_id",
    "market_id", "screen_direction", "color", "frameid", "Type", "qs_id",
    "from_frameid", "from_object", "from_resourceid", "to_frameid",
    "to_resourceid",
)
CLIENT_INTS = ("user_id", "action_type", "is_fanhui", "Type")

# Embedded web-page lines: key=value segments, looked up by name.
WEB_PAGE_FIELDS = (
    "user_id", "guid", "application", "version", "platform", "page_id",
    "objects", "createtime", "opentime", "action_type", "is_fanhui",
    "scode_id", "market_id", "screen_direction", "color", "frameid",
    "task_id", "from_frameid", "from_object", "from_resourceid",
    "to_frameid", "to_resourceid", "to_scode", "order_id", "activity_id",
)
WEB_PAGE_INTS = ("user_id", "action_type", "is_fanhui", "task_id")

# Route of a log message by its (logType, source) codes; any other pair is
# "unknown". Only three routes have a typed table.
LOG_ROUTES = (
    ((1, 1), "app_heartbeat"),
    ((1, 2), "app_heartbeat"),
    ((2, 1), "client_action"),
    ((2, 2), "android_action"),
    ((2, 3), "embedded_web"),
    ((2, 4), "pc_action"),
    ((2, 5), "browser_action"),
    ((2, 6), "miniapp_action"),
    ((4, 6), "miniapp_heartbeat"),
    ((5, 4), "pc_heartbeat"),
)
UNKNOWN_ROUTE = "unknown"
PARSED_ROUTES = {"app_heartbeat": "heartbeat", "client_action": "client", "embedded_web": "web_page"}

# Reject reasons, in the order in which they are tested.
REJECT_REASONS = (
    "empty", "array_payload", "bad_json", "bad_route_code", "unknown_route",
    "unparsed_route", "missing_line", "too_few_fields", "bad_pair", "bad_int",
)


def string_int_schema(fields, ints) -> StructType:
    """A flat schema with ``ints`` as INT columns and the rest as STRING."""
    return StructType(
        [StructField(name, IntegerType() if name in ints else StringType(), True) for name in fields]
    )

# Largest epoch-second magnitude whose microseconds fit a 64-bit timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854
