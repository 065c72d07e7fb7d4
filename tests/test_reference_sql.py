"""Queries against their reference SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest
from helpers import data_dir, rows_of

from streamlens.plans import log_tables, sensor_tables, stream_jobs, word_tables

TABLES = ("sensor_feed", "app_log_feed", "text_lines", "sensor_temp_prior")

CASES = {
    "log_scrub": (log_tables.log_scrub, log_tables.LOG_SCRUB_SQL),
    "log_prefilter": (log_tables.log_prefilter, log_tables.LOG_PREFILTER_SQL),
    "topic_source": (log_tables.topic_source, log_tables.TOPIC_RECORDS_SQL),
    "parse_readings": (sensor_tables.parse_readings, sensor_tables.PARSE_READINGS_SQL),
    "reading_rejects": (sensor_tables.reading_rejects, sensor_tables.READING_REJECTS_SQL),
    "threshold_split": (sensor_tables.threshold_split, sensor_tables.THRESHOLD_SPLIT_SQL),
    "select_tags": (sensor_tables.select_tags, sensor_tables.SELECT_HIGH_TAGS_SQL),
    "project_readings": (sensor_tables.project_readings, sensor_tables.PROJECT_READINGS_SQL),
    "status_feed": (sensor_tables.status_feed, sensor_tables.STATUS_FEED_SQL),
    "union_streams": (sensor_tables.union_streams, sensor_tables.UNION_STREAMS_SQL),
    "bounded_watermark": (sensor_tables.bounded_watermark, sensor_tables.BOUNDED_WATERMARK_SQL),
    "ascending_watermark": (sensor_tables.ascending_watermark, sensor_tables.ASCENDING_WATERMARK_SQL),
    "sliding_min": (sensor_tables.sliding_min, sensor_tables.SLIDING_MIN_SQL),
    "sliding_min_closing": (sensor_tables.sliding_min_closing, stream_jobs.SLIDING_MIN_STREAM_SQL),
    "late_data_drop": (sensor_tables.late_data_drop, sensor_tables.LATE_DATA_DROP_SQL),
    "late_readings_per_sensor": (sensor_tables.late_readings_per_sensor, sensor_tables.LATE_READINGS_PER_SENSOR_SQL),
    "status_feed_stream": (stream_jobs.status_feed_stream, sensor_tables.STATUS_FEED_SQL),
    "topic_word_count_job": (stream_jobs.topic_word_count_job, stream_jobs.TOPIC_WORD_COUNT_SQL),
    "warning_episodes_job": (sensor_tables.warning_episodes_job, sensor_tables.WARNING_EPISODES_SQL),
    "count_window_min": (sensor_tables.count_window_min, sensor_tables.COUNT_WINDOW_MIN_SQL),
    "text_scan": (word_tables.text_scan, word_tables.TEXT_LINES_SQL),
    "tokenize": (word_tables.tokenize, word_tables.TOKENIZE_SQL),
    "word_count": (word_tables.word_count, word_tables.WORD_COUNT_SQL),
    "running_word_count": (word_tables.running_word_count, word_tables.RUNNING_WORD_COUNT_SQL),
}


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    relation = con.sql(sql)
    cols = []
    for name, kind in zip(relation.columns, relation.dtypes):
        quoted = f'"{name}"'
        cols.append(f"epoch_us({quoted}) AS {quoted}" if "TIMESTAMP" in str(kind).upper() else quoted)
    wrapped = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})")
    return [dict(zip(wrapped.columns, row)) for row in wrapped.fetchall()]


def normalized(rows):
    def value(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v
    return Counter(tuple(sorted((k, value(v)) for k, v in r.items())) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, which):
    folder = str(data_dir() / which)
    query, sql = CASES[name]
    got = rows_of(query(spark, folder))
    want = duck_rows(folder, sql)
    assert normalized(got) == normalized(want)
