"""Writers that deliver payloads from executors.

Each writer takes a *client factory*: a picklable callable that returns a
client on the executor. Real clients (a Redis or Elasticsearch library)
are imported lazily by their factories. Where no server is reachable, a
table in shared storage can take the payloads instead.

Delivery is at least once, as with any ``foreachPartition`` writer: a
retried task sends its rows again. Hash fields and documents with a fixed
id are idempotent under replay; topic messages are not.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Functions here run on executors; ship them by value so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines that go out in one write; short ones then stay whole where several workers print.
LINES_PER_PRINT = 64
# Types that Arrow batches hand to Python as rows do, but faster; times, for one, differ.
SAME_IN_ARROW = ("string", "boolean", "integer", "long", "double")

_HASH_SCHEMA = "sensor_id string, temperature string, version bigint"


def print_lines(values: Iterable[object]) -> None:
    """Print one line for each value, in blocks: Python workers do not buffer what they print."""
    values = iter(values)
    while block := list(islice(values, LINES_PER_PRINT)):
        sys.stdout.write("".join(f"{value}\n" for value in block))


def print_partitions(df: DataFrame, columns: list[str] | None = None, write: Callable[[object], None] | None = None) -> None:
    """Print every row on the executor that holds it, like a stream's print sink.

    A row of one column is printed as its value, any other as a tuple. ``write``
    takes the place of printing and gets one row at a time, for example to log them.
    """
    chosen = df.select(*(columns or df.columns))

    def _print(values):
        if write is None:
            print_lines(values)
        else:
            for value in values:
                write(value)

    def _print_rows(rows):
        _print(row[0] if len(row) == 1 else tuple(row) for row in rows)

    def _print_batches(batches):
        for batch in batches:
            values = [column.to_pylist() for column in batch.columns]
            _print(values[0] if len(values) == 1 else zip(*values, strict=True))
        yield from ()

    if all(field.dataType.typeName() in SAME_IN_ARROW for field in chosen.schema):
        chosen.mapInArrow(_print_batches, chosen.schema).write.format("noop").mode("overwrite").save()
    else:
        chosen.foreachPartition(_print_rows)


def table_exists(spark: SparkSession, folder: str) -> bool:
    """Whether anything was written to ``folder`` yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_table_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of a hash kept as a table: each field with its latest value."""
    written = spark.read.schema(_HASH_SCHEMA).parquet(folder)
    latest = F.max_by("temperature", F.struct("version", "temperature"))
    return written.groupBy("sensor_id").agg(latest.alias("temperature"))


def update_table_hash(fields: DataFrame, folder: str) -> None:
    """Set fields of the hash kept in ``folder``; the first call creates it.

    Fields whose value changes are added under a new version, so other fields
    keep theirs and writing the same fields again adds nothing.
    """
    spark, version = fields.sparkSession, 0
    fields = fields.select("sensor_id", "temperature")
    if table_exists(spark, folder):
        version = 1 + (spark.read.schema(_HASH_SCHEMA).parquet(folder).agg(F.max("version")).first()[0] or 0)
        fields = fields.subtract(read_table_hash(spark, folder))
    fields.withColumn("version", F.lit(version).cast("bigint")).write.mode("append").parquet(folder)


def write_folder_index(documents: DataFrame, folder: str) -> None:
    """Index documents into a folder standing in for a search server, one subfolder per index."""
    documents.write.mode("append").partitionBy("index").parquet(folder)


def read_folder_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """The documents of one index, with the columns that were written."""
    return spark.read.parquet(folder).where(F.col("index") == index)


def write_folder_topic(messages: DataFrame, folder: str) -> None:
    """Publish messages into a folder standing in for a topic, one row each."""
    messages.select("value").write.mode("append").parquet(folder)


def read_folder_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The messages published into ``folder``, whatever characters they hold."""
    return spark.read.schema("value string").parquet(folder)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column to a Kafka topic, without keys.

    Needs the Spark Kafka connector on the classpath.
    """
    (
        messages.select("value").write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def write_hash_fields(fields: DataFrame, client_factory, key: str = "sensor_id",
                      value: str = "temperature", batch_size: int = 1000) -> None:
    """``HSET`` every ``(key, value)`` row, batched per partition.

    ``fields`` should hold one row per key (see
    :func:`streamlens.sinks.payloads.latest_values`), which makes the write
    idempotent: replaying it leaves the hash unchanged.
    """

    def _write(rows):
        client = client_factory()
        pending: dict[str, str] = {}
        for row in rows:
            pending[row[key]] = row[value]
            if len(pending) >= batch_size:
                client.hset_many(pending)
                pending = {}
        if pending:
            client.hset_many(pending)

    fields.select(key, value).foreachPartition(_write)


def write_documents(documents: DataFrame, client_factory, id_column: str | None = None,
                    batch_size: int = 500) -> None:
    """Index documents in bulk requests, one client per partition.

    ``documents`` has ``index``, ``doc_type`` and ``source`` (JSON text).
    With ``id_column`` each document gets that id, so a replayed batch
    overwrites instead of adding copies.
    """
    cols = ["index", "doc_type", "source"] + ([id_column] if id_column else [])

    def _write(rows):
        client = client_factory()
        actions = []
        for row in rows:
            meta = {"_index": row["index"], "_type": row["doc_type"]}
            if id_column:
                meta["_id"] = str(row[id_column])
            actions.append((meta, row["source"]))
            if len(actions) >= batch_size:
                client.bulk(actions)
                actions = []
        if actions:
            client.bulk(actions)

    documents.select(*cols).foreachPartition(_write)
