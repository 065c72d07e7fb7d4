"""Locations of the input tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it has fewer splits than cores.

    Parquet splits at row-group boundaries, so a small table written as one
    row group is read by a single task. Large inputs have many splits and
    pass through unchanged; only small ones pay for a round-robin shuffle.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the scan as it is.
        return df
    return df.repartition(parallelism) if splits < parallelism else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spread(spark.read.parquet(table_path(folder, name)))


def sensor_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records of the sensor topic."""
    return read_table(spark, folder, "sensor_feed")


def app_log_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records of the app-log topic."""
    return read_table(spark, folder, "app_log_feed")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of plain-text files: ``(file, line_no, line)``."""
    return read_table(spark, folder, "text_lines")


def sensor_temp_prior(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-temperature hash before a run: ``(sensor_id, temperature)``."""
    return read_table(spark, folder, "sensor_temp_prior")
