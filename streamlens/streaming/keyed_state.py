"""Per-sensor results that depend on arrival order, across micro-batches.

Both operators go on from little: the rolling reduce from a sensor's last output
row, the count window from its last temperatures. So a micro-batch takes these from
what the one before wrote, places them in front of its own readings and runs the
table form on all of it. A busy sensor is spread over many tasks there. What is
written for a batch holds a row for every sensor seen so far; a batch that runs again
replaces its own rows.

Running sums are strictly left to right as long as a micro-batch is one chunk of the
table form; see :mod:`streamlens.operators.stateful`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import scan, stateful
from streamlens.schemas import ARRIVAL_ORDER

ROLLING_ROWS = "ingest_time timestamp, partition int, offset bigint, id string, timestamp decimal(20,0), temperature double"
RECENT_ROWS = "ingest_time timestamp, partition int, offset bigint, id string, recent array<double>"
# No topic has this partition. Rows without an ingest time come first in arrival order.
CARRIED = -1


def _write(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _after(readings: DataFrame, folder: str, batch_id: int, schema: str, state: str, place: str) -> DataFrame:
    """Readings of a micro-batch behind rows that carry on the ``state`` of each sensor.

    ``place`` is SQL for the position and the values of those rows.
    """
    if batch_id == 0:
        return readings
    before = readings.sparkSession.read.schema(schema).parquet(f"{folder}/batch={batch_id - 1}")
    last = before.groupBy("id").agg(F.max_by(F.expr(state), F.struct(*ARRIVAL_ORDER)).alias("state"))
    carried = last.selectExpr("id", place).withColumns({
        "ingest_time": F.lit(None).cast("timestamp"), "partition": F.lit(CARRIED), scan.CHUNK: F.lit(0)})
    return readings.select(*carried.columns).unionByName(carried)


def write_rolling(readings: DataFrame, folder: str, batch_id: int) -> None:
    """Write the rolling reduce of one micro-batch of chunked readings."""
    # The last output stands in for the sensor's first reading, which passes unchanged.
    rows = _after(readings, folder, batch_id, ROLLING_ROWS, "struct(timestamp, temperature)",
                  "inline(array(struct(0L AS offset, state.timestamp, state.temperature)))")
    _write(stateful.rolling_rows(rows), folder, batch_id)


def write_recent(readings: DataFrame, folder: str, batch_id: int) -> None:
    """Write the last temperatures at each reading of one micro-batch of chunked readings."""
    tail = f"slice(recent, greatest(size(recent) - {stateful.COUNT_WINDOW - 2}, 1), {stateful.COUNT_WINDOW - 1})"
    rows = _after(readings, folder, batch_id, RECENT_ROWS, tail,
                  "inline(transform(state, (t, i) -> struct(bigint(i) AS offset, t AS temperature)))")
    _write(stateful.recent_temperatures(rows), folder, batch_id)
