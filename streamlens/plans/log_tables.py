"""App-log cleaning queries over a landed app-log feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens import catalog
from streamlens.operators import activity, log_fields, logs
from streamlens.sources import topics


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.app_log_feed(spark, folder)


def topic_source(spark: SparkSession, folder: str, start: str = "earliest") -> DataFrame:
    """Records of the app-log topic, once each, from ``start``."""
    return topics.topic_records(_feed(spark, folder), start)


def log_scrub(spark: SparkSession, folder: str) -> DataFrame:
    """Scrubbed payload per record."""
    return logs.log_scrub(_feed(spark, folder))


def log_prefilter(spark: SparkSession, folder: str) -> DataFrame:
    """Scrubbed payloads that are neither empty nor JSON arrays."""
    return logs.log_prefilter(_feed(spark, folder))


def log_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope members and route codes per opened payload."""
    return logs.log_envelope(_feed(spark, folder))


def log_route(spark: SparkSession, folder: str) -> DataFrame:
    """Route per envelope with two int codes."""
    return logs.log_route(_feed(spark, folder))


def log_event_time(spark: SparkSession, folder: str, zone: str = "+08:00") -> DataFrame:
    """Kind and event time of every typed log record; ``zone`` is the offset of local times."""
    return logs.log_event_time(_feed(spark, folder), zone)


def heartbeat_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat device table."""
    return logs.heartbeat_logs(_feed(spark, folder))


def client_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Client action table."""
    return logs.client_logs(_feed(spark, folder))


def web_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute map per embedded web record."""
    return logs.web_attributes(_feed(spark, folder))


def web_page_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded web-page table."""
    return logs.web_page_logs(_feed(spark, folder))


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records with reason and raw text."""
    return logs.log_rejects(_feed(spark, folder))


def log_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per cleaning outcome."""
    return logs.log_route_counts(_feed(spark, folder))


def action_device_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every app and web-page action with the last known state of its device."""
    return activity.with_device_state(_feed(spark, folder))


def user_sessions_job(spark: SparkSession, folder: str, gap_seconds: int = activity.SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each user's actions, separated by inactivity."""
    return activity.user_sessions(_feed(spark, folder), gap_seconds)


def page_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between app frames, with the number of users that made them."""
    return activity.page_moves(_feed(spark, folder))


def active_users_job(spark: SparkSession, folder: str, zone: str = "+08:00") -> DataFrame:
    """Active users and devices per hour and day, for each application and in total."""
    return activity.active_users(_feed(spark, folder), zone)


def log_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each field of each kind of log line holds."""
    return log_fields.field_profile(_feed(spark, folder))


# Reference SQL (DuckDB) ---------------------------------------------------------

TOPIC_RECORDS_SQL = """SELECT DISTINCT "partition", "offset", ingest_time, value FROM app_log_feed"""

LOG_SCRUB_SQL = """
SELECT DISTINCT "partition", "offset", split_part(replace(value, '\\', ''), '&', 1) AS payload FROM app_log_feed
"""

LOG_PREFILTER_SQL = f"""
SELECT * FROM ({LOG_SCRUB_SQL}) WHERE payload IS NOT NULL AND payload <> '' AND NOT starts_with(payload, '[')
"""
