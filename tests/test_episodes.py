"""Warning episodes against a walk over each sensor's readings, over stretches of several lengths."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from streamlens.operators.episodes import warning_episodes

SCHEMA = ("partition int, offset bigint, ingest_time timestamp, id string, timestamp bigint, temperature double, tag string")
EXTREMES = (-(2**63), 2**63 - 1)


def readings(n=1500):
    """Made-up readings: long hot spells, many equal timestamps, one busy sensor, extreme timestamps."""
    rng, base, hot, rows = random.Random(8), datetime(2024, 3, 4, tzinfo=timezone.utc), {}, []
    for i in range(n):
        sensor = rng.choice(["busy", "busy", "a", "A", ""])
        hot[sensor] = hot.get(sensor, False) ^ (rng.random() < 0.1)
        stamp = rng.choice(EXTREMES) if rng.random() < 0.01 else i // 3 * 7 - 900
        value = 30.5 + rng.randint(0, 9) if hot[sensor] else 12.0
        rows.append((i % 4, i, base + timedelta(seconds=rng.randint(0, 9)), sensor, stamp, value, "high" if hot[sensor] else "low"))
    return rows


def walked(rows):
    found, last = [], {}
    for partition, offset, _, sensor, stamp, value, tag in sorted(rows, key=lambda r: (r[3], r[4], r[2], r[0], r[1])):
        if tag == "low":
            last.pop(sensor, None)
        elif sensor in last:
            episode = last[sensor]
            episode[4], episode[5], episode[6] = stamp, episode[5] + 1, max(episode[6], value)
        else:
            last[sensor] = [sensor, partition, offset, stamp, stamp, 1, value]
            found.append(last[sensor])
    return sorted(map(tuple, found))


@pytest.mark.parametrize("span", [1, 20, 300, 10**6])
def test_episodes_match_a_walk(spark, span):
    rows = readings()
    got = sorted(tuple(r) for r in warning_episodes(spark.createDataFrame(rows, SCHEMA).repartition(5), span).collect())
    assert got == walked(rows)
    assert max(r[5] for r in got) > 20


def test_no_readings(spark):
    assert warning_episodes(spark.createDataFrame([], SCHEMA)).count() == 0
