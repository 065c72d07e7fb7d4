"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import checkpointed, new_run_folder

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class Scratch:
    """A fresh run folder for intermediate Parquet tables, removed on exit.

    ``keep`` writes a table and reads it back, so that a lost executor costs
    its running tasks and not the work before. ``result`` ends a run: it
    checkpoints the final table, which then no longer reads the folder.

    During the run, a Python function gets at most ``batch_bytes`` of rows at
    once (or a single larger row), and at most ``batch_rows`` where that is given.
    """

    def __init__(self, spark: SparkSession, name: str, batch_rows: int | None = None, batch_bytes: int = 1 << 20):
        self.spark = spark
        self.folder = new_run_folder(spark, name)
        self.settings = {BATCH_BYTES: batch_bytes} | ({BATCH_ROWS: batch_rows} if batch_rows else {})

    def __enter__(self) -> Scratch:
        self.before = {key: self.spark.conf.get(key, None) for key in self.settings}
        for key, value in self.settings.items():
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *_) -> None:
        for key, value in self.before.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def result(self, df: DataFrame) -> DataFrame:
        return checkpointed(df)
