"""What users do in the app: actions with their device, sessions, moves between frames, activity per hour and day.

Actions are client actions and embedded web pages; heartbeats report the state
of a device. One user or device may have a large share of all records, so no
step here brings all records of one together: stretches of time are handled
apart, and only a row for each of them is carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import logs, scan
from streamlens.schemas import ARRIVAL_ORDER, PARSED_ROUTES
from streamlens.session import checkpointed
from streamlens.sources.topics import distinct_records

UNKNOWN_USER = -1
SESSION_GAP_SECONDS = 30 * 60
# Records of one device within this time are sorted by one task.
DEVICE_SPAN_SECONDS = 600
DEVICE_ATTRIBUTES = ("user_id", "client_version", "phone_model", "phone_system", "operator", "network")
DEVICE_STATE = ("client_version", "phone_model", "phone_system", "network")


def _of_kind(name: str, kinds: tuple[str, ...]) -> Column:
    """A field of the typed row; null for records of other kinds."""
    value = F.when(F.col("outcome") == kinds[0], F.col(f"{kinds[0]}.{name}"))
    for kind in kinds[1:]:
        value = value.when(F.col("outcome") == kind, F.col(f"{kind}.{name}"))
    return value.alias(name)


def typed_records(records: DataFrame, common: tuple[str, ...], zone: str = "+08:00", of_actions: tuple[str, ...] = (),
                  of_heartbeats: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Every typed log record once: its key, ``keep``, ``kind``, ``event_time`` and the named fields.

    ``common`` names fields that all three tables have, ``of_actions`` those of
    client actions and web pages, ``of_heartbeats`` those of heartbeats.
    """
    kinds = tuple(PARSED_ROUTES.values())
    typed = logs.classify(records, keep).where(F.col("outcome").isin(list(kinds)))
    return distinct_records(typed.select(
        "partition", "offset", *keep, F.col("outcome").alias("kind"), logs.sent_at(F.col("send_time"), zone).alias("event_time"),
        *[_of_kind(name, kinds) for name in common],
        *[_of_kind(name, ("client", "web_page")) for name in of_actions],
        *[_of_kind(name, ("heartbeat",)) for name in of_heartbeats]))


def with_device_state(records: DataFrame, zone: str = "+08:00", span_seconds: int = DEVICE_SPAN_SECONDS) -> DataFrame:
    """Every action with the state of its device as last reported by a heartbeat.

    The heartbeat is the latest one of the same guid at or before the action's
    time; of several at that time, the last to arrive. Actions without a guid or
    a time, and those before the first heartbeat, have nulls in its place.

    Time is cut into stretches of ``span_seconds``. Within one, the records of a
    guid are read in order; each stretch passes its last heartbeat on to the later
    ones. So a busy device costs a row for each stretch in a single task.
    """
    rows = checkpointed(typed_records(records, ("user_id", "guid"), zone, of_heartbeats=DEVICE_STATE, keep=("ingest_time",)))
    is_action = F.col("kind") != "heartbeat"
    placed = (F.col("guid") != "") & F.col("event_time").isNotNull()
    state = F.struct(F.col("event_time").alias("heartbeat_time"), *DEVICE_STATE)
    placed_rows = rows.where(placed).select(
        "partition", "offset", "ingest_time", "user_id", "guid", "event_time", is_action.alias("_is_action"),
        F.when(~is_action, state).alias("_state"),
        scan.stretch_of(F.unix_seconds("event_time"), span_seconds).alias(scan.CHUNK))
    # Heartbeats come before actions of the same time.
    in_order = scan.chunk_window(["guid"], ["event_time", "_is_action", *ARRIVAL_ORDER])
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed_rows.withColumn("_latest", F.last("_state", ignorenulls=True).over(so_far)).where("_is_action")
    reported = placed_rows.where("NOT _is_action").groupBy("guid", scan.CHUNK).agg(
        F.max_by("_state", F.struct("event_time", *ARRIVAL_ORDER)).alias("_state"))
    stretches = reported.unionByName(local.select("guid", scan.CHUNK).distinct(), allowMissingColumns=True)
    carried = stretches.groupBy("guid", scan.CHUNK).agg(F.first("_state", ignorenulls=True).alias("_state")).select(
        "guid", scan.CHUNK, F.last("_state", ignorenulls=True).over(scan.earlier(["guid"])).alias("_carried"))
    found = local.join(carried, ["guid", scan.CHUNK], "left").withColumn("_found", F.coalesce("_latest", "_carried"))
    action = ("partition", "offset", "user_id", "guid", "event_time")
    return found.select(*action, "_found.*").unionByName(
        rows.where(is_action & ~F.coalesce(placed, F.lit(False))).select(*action), allowMissingColumns=True)


def user_sessions(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, zone: str = "+08:00") -> DataFrame:
    """Actions of each user in sessions: an action more than the gap after the one before starts a new one.

    Actions within one stretch of ``gap_seconds`` are in one session whatever
    their number, so they are counted first, on the side of the readers; a user has
    one row for each such stretch in the task that joins them. Actions of an
    unknown user or without a time are left out.
    """
    gap = max(int(gap_seconds * 1_000_000), 0)
    actions = typed_records(records, ("user_id",), zone).where(
        (F.col("kind") != "heartbeat") & (F.col("user_id") != UNKNOWN_USER) & F.col("event_time").isNotNull())
    at = F.unix_micros("event_time")
    stretches = actions.groupBy("user_id", scan.stretch_of(at, max(gap, 1)).alias("_stretch")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("actions"))
    by_user = Window.partitionBy("user_id").orderBy("_first")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(by_user) > gap, F.lit(True))
    numbered = stretches.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(by_user))
    return numbered.groupBy("user_id", "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"), F.timestamp_micros(F.max("_last")).alias("session_end"),
        F.sum("actions").alias("actions")).drop("_session")


def page_moves(records: DataFrame) -> DataFrame:
    """How often users moved from one app frame to another, and how many users did.

    Actions that lack either frame are left out; an unknown user's moves count,
    but not as a user. Moves are counted for each user first, which splits a
    frequent pair of frames over many tasks.
    """
    moves = typed_records(records, ("user_id",), of_actions=("from_frameid", "to_frameid")).where(
        "from_frameid != '' AND to_frameid != ''")
    by_user = moves.groupBy("from_frameid", "to_frameid", "user_id").agg(F.count(F.lit(1)).alias("moves"))
    return by_user.groupBy("from_frameid", "to_frameid").agg(
        F.sum("moves").alias("moves"), F.count_if(F.col("user_id") != UNKNOWN_USER).alias("users"))


def active_users(records: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Records, users and devices per hour and per day of ``zone``, for each application and for all together.

    Users and devices are counted exactly; unknown ones count as records only. A
    user's records of an hour are first reduced to one row, so frequent users cost
    as much as others in the counts that follow.
    """
    rows = typed_records(records, ("user_id", "guid", "application"), zone).where("event_time IS NOT NULL")
    at = F.unix_micros("event_time")
    ahead = F.unix_micros(F.from_utc_timestamp("event_time", zone)) - at

    def start_of(micros: int) -> Column:
        return F.timestamp_micros(at - F.pmod(at + ahead, F.lit(micros)))

    by_hour = rows.groupBy("user_id", "guid", "application", start_of(3_600_000_000).alias("hour"), start_of(86_400_000_000).alias("day")).agg(
        F.count(F.lit(1)).alias("_n"))
    places = [F.struct(F.lit(period).alias("period"), F.col(period).alias("period_start"), F.lit(total).alias("total"),
                       (F.lit("") if total else F.col("application")).alias("application"))
              for period in ("hour", "day") for total in (False, True)]
    counted = by_hour.select("user_id", "guid", "_n", F.inline(F.array(*places)))
    return counted.groupBy("period", "period_start", "total", "application").agg(
        F.sum("_n").alias("records"), F.count_distinct(F.when(F.col("user_id") != UNKNOWN_USER, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(F.col("guid") != "", F.col("guid"))).alias("devices"))


def device_reports(records: DataFrame, zone: str = "+08:00") -> DataFrame:
    """What the heartbeats among ``records`` say of each device, for :func:`merged_devices`.

    An attribute is a struct of its value and of the heartbeat that gave it, null where no
    heartbeat knows it.
    """
    rows = typed_records(records, ("user_id", "guid"), zone, of_heartbeats=DEVICE_ATTRIBUTES[1:], keep=("ingest_time",))
    beats = rows.where("kind = 'heartbeat' AND guid != '' AND event_time IS NOT NULL")
    known = {name: F.col(name) != (UNKNOWN_USER if name == "user_id" else "") for name in DEVICE_ATTRIBUTES}
    return merged_devices(beats.select("guid", F.col("event_time").alias("first_seen"), F.col("event_time").alias("last_seen"), *[
        F.when(known[name], F.struct("event_time", *ARRIVAL_ORDER, F.col(name).alias("value"))).alias(name) for name in DEVICE_ATTRIBUTES]))


def merged_devices(reports: DataFrame) -> DataFrame:
    """One row per device, each attribute as the latest heartbeat that knows it gave it.

    The order in which reports are merged does not matter.
    """
    return reports.groupBy("guid").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *[F.max(name).alias(name) for name in DEVICE_ATTRIBUTES])
