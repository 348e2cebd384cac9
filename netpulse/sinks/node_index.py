"""A KPI store laid out for looking up nodes: files sorted by node name, and a table of the names that each holds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators.kpistore import STORE_KEY
from netpulse.operators.util import small_side

NODE = "node_key"
ROWS_PER_PART = 1_000_000


def node_key(name: str) -> Column:
    return F.upper(F.trim(name))


def write_sorted_store(records: DataFrame, path: str, parts: int | None = None) -> None:
    """Write store records, each key once, in parts of successive node names.

    A router's interfaces begin with its name, so they lie in the same part or the next one.
    """
    rows = records.dropDuplicates(STORE_KEY).withColumn(NODE, node_key("nodename"))
    parts = parts or rows.count() // ROWS_PER_PART + 1
    ordered = rows.repartitionByRange(parts, NODE).withColumn("part", F.spark_partition_id())
    ordered.sortWithinPartitions("part", NODE, "timestamp").write.partitionBy("part").parquet(os.path.join(path, "records"))
    written = records.sparkSession.read.parquet(os.path.join(path, "records"))
    written.groupBy("part").agg(F.min(NODE).alias("first"), F.max(NODE).alias("last")).coalesce(1).write.parquet(os.path.join(path, "ranges"))


def scan_nodes(spark: SparkSession, path: str, nodes: DataFrame) -> DataFrame:
    """Store records of the nodes in ``nodes`` (node), read only from parts whose range of names holds one of them."""
    wanted = nodes.select(node_key("node").alias(NODE)).where(F.col(NODE).isNotNull()).distinct()
    ranges = spark.read.parquet(os.path.join(path, "ranges"))
    # One row per part of the store: the list is compared with the ranges in every task.
    hit = wanted.join(F.broadcast(ranges), F.col(NODE).between(F.col("first"), F.col("last"))).select("part").distinct()
    folders = [os.path.join(path, "records", f"part={r['part']}") for r in hit.collect()]
    schema = spark.read.parquet(os.path.join(path, "records")).drop("part").schema
    found = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return found.join(small_side(wanted), NODE, "left_semi").drop(NODE)
