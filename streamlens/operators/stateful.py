"""Per-sensor results that depend on arrival order, for tables.

Both operators emit one row per reading:

- :func:`rolling_reduce`: a key's first reading passes unchanged; after that
  ``timestamp = min(previous timestamp, own timestamp) + step`` and
  ``temperature = previous temperature + own temperature``.
- :func:`count_window_min`: the least temperature of the reading and the up
  to two readings of the same sensor that arrived just before it.

The rolling timestamp is a recurrence, but it unrolls into a running
minimum: with ``i`` the 1-based position of a reading within its key,
``T(n) = step * n + min over i <= n of (t(i) - step * max(i - 1, 1))``.
So both operators are running aggregates, computed with the two-level
chunked scan (:mod:`streamlens.operators.scan`) so that a busy sensor is
spread over many tasks. Counts, minima and the last-three windows are
exact under any split; a running floating-point sum adds each chunk's
carry once, so a key spread over several chunks may differ from a strict
left-to-right sum in the last bits. Inputs that fit one chunk are summed
strictly left to right.

The streaming forms are in :mod:`streamlens.streaming.keyed_state`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import scan
from streamlens.schemas import ARRIVAL_ORDER

ROLLING_STEP = 5
COUNT_WINDOW = 3


def _drop_copies(chunked: DataFrame, window) -> DataFrame:
    previous = F.lag(F.struct("partition", "offset"), 1).over(window)
    return (
        chunked.withColumn("_previous", previous)
        .where(F.col("_previous").isNull() | (F.col("_previous") != F.struct("partition", "offset")))
        .drop("_previous")
    )


def _last(values, n: int):
    """The last ``n`` elements of an array (all of them when it is shorter)."""
    return F.slice(values, F.greatest(F.size(values) - (n - 1), F.lit(1)), n)


def rolling_reduce(readings: DataFrame, step: int = ROLLING_STEP,
                   rows_per_chunk: int = scan.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running reduce per sensor in arrival order.

    Input: readings with copies allowed (see
    :func:`streamlens.operators.sensors.readings`). Output columns:
    partition, offset, id, timestamp, temperature. An output timestamp that does
    not fit 64 bits is null; the next ones are not affected.
    """
    return rolled(rolling_rows(readings, step, rows_per_chunk))


def rolled(rows: DataFrame) -> DataFrame:
    """The columns of :func:`rolling_reduce` from those of :func:`rolling_rows`."""
    return rows.select("partition", "offset", "id", F.col("timestamp").try_cast("bigint").alias("timestamp"), "temperature")


def rolling_rows(readings: DataFrame, step: int = ROLLING_STEP,
                 rows_per_chunk: int = scan.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The running reduce with the ingest time, and timestamps as decimals that can exceed 64 bits."""
    keys, order = ["id"], list(ARRIVAL_ORDER)
    w = scan.chunk_window(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _drop_copies(scan.with_chunks(readings, order, rows_per_chunk), w).withColumn("_j", F.row_number().over(w))

    # With ``before`` readings of the key in earlier chunks, i = before + j: the
    # chunk's own minimum uses j and is lowered by step * before afterwards. Its
    # first reading is kept apart, since it may be the key's first.
    # Near the ends of the 64-bit range the terms leave it.
    stamp = F.col("timestamp").cast("decimal(20,0)")
    later = F.when(F.col("_j") > 1, stamp - F.lit(step) * (F.col("_j") - 1))
    first = F.when(F.col("_j") == 1, stamp)
    local = rows.select(
        "*",
        F.sum("temperature").over(running).alias("_local_sum"),
        F.min(later).over(running).alias("_later_min"),
        F.min(first).over(running).alias("_first"),
    )

    def least_term() -> Column:
        head = F.col("_first") - F.when(F.col("_before") == 0, F.lit(step)).otherwise(0)
        return F.least(head, F.col("_later_min")) - F.lit(step) * F.col("_before")

    carried = scan.carry_from_earlier_chunks(
        local, keys,
        chunk_totals={
            "_rows": F.count(F.lit(1)), "_chunk_sum": F.max_by("_local_sum", "_j"),
            "_later_min": F.min("_later_min"), "_first": F.min("_first"),
        },
        carries={
            "_before": F.coalesce(F.sum("_rows").over(scan.earlier(keys)), F.lit(0)),
            "_sum_before": F.sum("_chunk_sum").over(scan.earlier(keys)),
            "_chunk_min": least_term(),
            "_min_before": F.min("_chunk_min").over(scan.earlier(keys)),
        },
    )
    i = F.col("_before") + F.col("_j")
    timestamp = F.when(i == 1, F.col("timestamp").cast("decimal(20,0)")).otherwise(
        F.lit(step) * i + F.least(least_term(), F.col("_min_before")))
    temperature = F.when(F.col("_sum_before").isNull(), F.col("_local_sum")).otherwise(
        F.col("_sum_before") + F.col("_local_sum")
    )
    return carried.select(
        *ARRIVAL_ORDER, "id", timestamp.cast("decimal(20,0)").alias("timestamp"), temperature.alias("temperature"))


def count_window_min(readings: DataFrame, size: int = COUNT_WINDOW,
                     rows_per_chunk: int = scan.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Least temperature of each reading and the ``size - 1`` before it, per sensor.

    NaN when any of those temperatures is NaN. A sensor's first readings use
    the readings so far. Output columns: partition, offset, id,
    min_temperature.
    """
    return least_recent(recent_temperatures(readings, size, rows_per_chunk))


def least_recent(rows: DataFrame) -> DataFrame:
    """The columns of :func:`count_window_min` from those of :func:`recent_temperatures`."""
    has_nan = F.exists("recent", lambda x: F.isnan(x))
    least = F.when(has_nan, F.lit(float("nan"))).otherwise(F.array_min("recent"))
    return rows.select("partition", "offset", "id", least.alias("min_temperature"))


def recent_temperatures(readings: DataFrame, size: int = COUNT_WINDOW,
                        rows_per_chunk: int = scan.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each reading with ``recent``: its temperature and those of up to ``size - 1`` before it, oldest first."""
    keys, order = ["id"], list(ARRIVAL_ORDER)
    w = scan.chunk_window(keys, order)
    rows = _drop_copies(scan.with_chunks(readings, order, rows_per_chunk), w)
    local = rows.select(
        "*",
        F.collect_list("temperature").over(w.rowsBetween(-(size - 1), Window.currentRow)).alias("_recent"),
    )
    # Each chunk's last size-1 temperatures; the chunks just before a chunk
    # hold at least size-1 readings between them, so looking back size-1
    # chunks is enough.
    tail = _last(F.col("_recent"), size - 1)
    last_of_chunk = F.max_by(tail, F.col("_recent_rank"))
    local = local.withColumn("_recent_rank", F.row_number().over(w))
    carried = scan.carry_from_earlier_chunks(
        local, keys,
        chunk_totals={"_chunk_tail": last_of_chunk},
        carries={
            "_carry": F.flatten(F.collect_list("_chunk_tail").over(
                Window.partitionBy(*keys).orderBy(scan.CHUNK).rowsBetween(-(size - 1), -1)
            )),
        },
    )
    window_values = _last(
        F.concat(F.coalesce(F.col("_carry"), F.array().cast("array<double>")), F.col("_recent")), size
    )
    return carried.select(*ARRIVAL_ORDER, "id", window_values.alias("recent"))
