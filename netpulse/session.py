"""Spark session settings and shared-folder helpers.

All times in this library are UTC: slot keys, folder names and day boundaries are computed
in UTC, so every job pins the session time zone before it builds a plan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "netpulse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; slot and day keys are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets its own
    folder; a cluster session without the setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    context = spark.sparkContext
    configured = context.getCheckpointDir() or context.getConf().get(CHECKPOINT_CONF)
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="netpulse-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for a table written by this run."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and return what was written."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
