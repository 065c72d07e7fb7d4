"""Session settings and the shared scratch folder.

Jobs that cut lineage or keep streaming state write into the folder the
cluster names in ``spark.checkpoint.dir``; they never fall back to a
machine-local temporary folder, which other executors could not see.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Lets Spark delete a checkpoint once no DataFrame refers to it.
CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"

# Settings every job expects: UTC session time, adaptive execution with
# skew handling, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    CLEAN_CHECKPOINTS: "true",
}


def build_session(master: str | None = None, app_name: str = "streamlens",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for streaming state and written intermediate tables.

    The folder named by ``spark.checkpoint.dir``; when the session names
    none, its default streaming checkpoint location. A session on a single
    machine may fall back to its warehouse folder; on a cluster a missing
    folder is an error. With ``required=False`` only the checkpoint folder is
    consulted.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
        if not root and spark.sparkContext.master.split("[")[0] == "local":
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            root = f"{warehouse.rstrip('/')}/_streamlens" if warehouse else None
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming state and intermediate "
            "tables need a shared folder that every executor can reach"
        )
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/streamlens/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh run folder for intermediate files, removed on leaving the block."""
    folder = new_run_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a checkpoint in the shared folder.

    Its files go once nothing refers to the result any more.
    """
    context = df.sparkSession.sparkContext
    # Sessions that were not built here may lack the setting; Spark reads it with each checkpoint.
    context._jsc.sc().conf().set(CLEAN_CHECKPOINTS, "true")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
