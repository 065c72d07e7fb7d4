"""Writers with folder-backed clients, and late readings across micro-batches."""

from __future__ import annotations

import glob
import json
import os
import sys
import uuid
from datetime import datetime, timedelta, timezone

from helpers import data_dir
from pyspark import cloudpickle
from streamlens.plans import sensor_tables
from streamlens.session import new_run_folder
from streamlens.sinks.writers import print_lines, print_partitions, read_table_hash

# Executors cannot import the test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = datetime(2024, 3, 4, tzinfo=timezone.utc)


class FolderHash:
    """A hash kept as files: one JSON object of fields per written batch.

    Stands in for a key-value server where none is reachable. Reading the
    files in name order and letting later fields win gives the hash.
    """

    def __init__(self, folder: str, name: str):
        self.folder = folder
        self.name = name

    def __call__(self):
        return self

    def hset_many(self, fields: dict[str, str]) -> None:
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"{self.name}-{uuid.uuid4().hex}.json")
        with open(path, "w", encoding="utf-8") as out:
            json.dump(fields, out, ensure_ascii=False)


class FolderDocumentIndex:
    """A search index kept as newline-delimited JSON bulk files."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return self

    def bulk(self, actions: list[tuple[dict, str]]) -> None:
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"bulk-{uuid.uuid4().hex}.ndjson")
        with open(path, "w", encoding="utf-8") as out:
            for meta, source in actions:
                out.write(json.dumps({"index": meta}, ensure_ascii=False) + "\n")
                out.write(source + "\n")


def feed_of(spark, values, start=0):
    rows = [(0, start + i, BASE + timedelta(seconds=start + i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, ingest_time timestamp, value string")


def read_hash(folder):
    fields = {}
    for path in sorted(glob.glob(f"{folder}/*.json")):
        with open(path, encoding="utf-8") as f:
            fields.update(json.load(f))
    return fields


def test_hash_is_updated_in_place(spark):
    tables, hash_folder = str(data_dir() / "sf0.01"), f"{new_run_folder(spark, 'hash')}/sensor_temp"
    first = {tuple(r) for r in sensor_tables.latest_value_merge(spark, tables, hash_folder).collect()}
    written = spark.read.parquet(hash_folder).count()
    again = {tuple(r) for r in sensor_tables.latest_value_merge(spark, tables, hash_folder).collect()}
    assert again == first and spark.read.parquet(hash_folder).count() == written
    assert {tuple(r) for r in read_table_hash(spark, hash_folder).collect()} == first


def test_topic_and_index_hold_what_was_written(spark):
    """A sensor id with a line break, made up for the test, stays one message and one document."""
    tables = new_run_folder(spark, "tables")
    feed_of(spark, ["a\nb, 1, 31.5", "c, 2, 3.0"]).write.parquet(f"{tables}/sensor_feed.parquet")
    messages = sorted(r["value"] for r in sensor_tables.union_to_topic(spark, tables).collect())
    assert messages == ["SensorReading(a\nb,1,31.5)"] * 3 + ["SensorReading(c,2,3.0)"] * 2
    documents = sensor_tables.document_sink(spark, tables)
    assert documents.columns == ["partition", "offset", "index", "doc_type", "source"]
    assert sorted(json.loads(r["source"])["sensor_id"] for r in documents.collect()) == ["a\nb", "c"]


def test_lines_are_printed_in_blocks(monkeypatch):
    """A write for each line would make printing the slowest step of a job."""
    written = []
    monkeypatch.setattr("sys.stdout", type("Out", (), {"write": staticmethod(written.append)}))
    print_lines(("x", i) if i % 2 else None for i in range(1000))
    monkeypatch.undo()
    assert "".join(written).splitlines() == [str(("x", i) if i % 2 else None) for i in range(1000)]
    assert len(written) < 50


def test_printed_rows_keep_their_python_values(spark, tmp_path):
    printed = str(tmp_path / "printed")

    def write(value):
        with open(printed, "a", encoding="utf-8") as out:
            out.write(f"{value!r}\n")

    rows = spark.sql("SELECT 'a' AS word, 1L AS n, 0.5D AS x, CAST(NULL AS STRING) AS none, TIMESTAMP_SECONDS(0) AS at")
    print_partitions(rows, ["word", "n", "x", "none"], write)
    print_partitions(rows, ["at"], write)
    with open(printed, encoding="utf-8") as f:
        assert f.read().splitlines() == ["('a', 1, 0.5, None)", repr(rows.first()["at"])]
