"""Per-sensor streams where one sensor spans chunks and micro-batches deliver records again."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from helpers import rows_of, same_double

from streamlens.operators import sensors, stateful
from streamlens.schemas import TOPIC_RECORD
from streamlens.session import checkpoint_root
from streamlens.streaming import keyed_state


@pytest.fixture(scope="module")
def records():
    """Readings made up for the test: a busy sensor, and some that are silent for whole micro-batches."""
    rng = random.Random(4)
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    names = ["busy"] * 20 + ["a", "b", "c"]
    return [(0, i, start + timedelta(seconds=i), f"{rng.choice(names)}, {1000 + rng.randint(-50, 50)}, {rng.choice([1.5, 2.25, 'NaN'] + [4.0] * 40)}")
            for i in range(300)]


@pytest.mark.parametrize("write, schema, finish, table", [
    (keyed_state.write_rolling, keyed_state.ROLLING_ROWS, stateful.rolled, stateful.rolling_reduce),
    (keyed_state.write_recent, keyed_state.RECENT_ROWS, stateful.least_recent, stateful.count_window_min),
])
def test_batches_equal_the_table(spark, records, write, schema, finish, table):
    folder = f"{checkpoint_root(spark)}/tests/keyed-{uuid.uuid4().hex[:8]}"
    for batch_id, (start, end) in enumerate([(0, 90), (90, 91), (91, 91), (91, 300)]):
        batch = spark.createDataFrame(records[start:end], TOPIC_RECORD)
        # A batch that fails is run again; 40 rows a chunk split the busy sensor.
        for _ in range(2 if batch_id == 1 else 1):
            write(sensors.chunked_readings(batch, rows_per_chunk=40), folder, batch_id)
    written = spark.read.schema(schema + ", batch int").parquet(folder)
    got = {r["offset"]: r for r in rows_of(finish(written.where(f"partition != {keyed_state.CARRIED}")))}
    want = rows_of(table(sensors.readings(spark.createDataFrame(records, TOPIC_RECORD))))
    assert len(got) == len(want) == len(records)
    for row in want:
        assert all(same_double(got[row["offset"]][k], v) if isinstance(v, float) else got[row["offset"]][k] == v for k, v in row.items())
