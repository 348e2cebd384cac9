"""Streaming jobs equal their batch queries, across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from netpulse.operators import ingest
from netpulse.sources.tables import SCHEMAS, read_stream_table, read_table
from netpulse.streaming import telemetry


def split_table(spark, src_root, name, parts, order_col):
    """Copy a table into a folder of ``parts`` files, later files holding later rows."""
    root = tempfile.mkdtemp(prefix="netpulse-stream-test-")
    df = read_table(spark, src_root, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(root, name + ".parquet", f"p{i:02d}"))
    return root


def flat_stream(spark, root, name):
    """The table's files as a stream, one file per micro-batch."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(os.path.join(root, name + ".parquet")))


def rounded(rows):
    return sorted((tuple(float(f"{x:.9g}") if isinstance(x, float) else x for x in r) for r in rows), key=repr)


def test_stream_counter_delta_equals_batch_with_late_lines(spark, sf_small):
    # Lines arrive in reverse path order, so many previous slots land after their successors.
    root = split_table(spark, sf_small, "snmp_lines", 4, F.col("source_path").desc())
    base = tempfile.mkdtemp(prefix="netpulse-stream-out-")
    catalog = read_table(spark, sf_small, "counter_catalog")
    for _ in range(2):  # the second run restarts from the checkpoint and must change nothing
        q = telemetry.start_counter_delta(flat_stream(spark, root, "snmp_lines"), catalog, base, base + "/_ckpt")
        q.awaitTermination()
    streamed = telemetry.current_deltas(spark, base)
    batch = ingest.counter_delta(ingest.collapse_samples(ingest.ingest_snmp_json(read_table(spark, sf_small, "snmp_lines"))), catalog)
    cols = ["vendor", "category", "entity", "slot_start", "counter", "value", "is_delta"]
    a = rounded(streamed.select(*cols).collect())
    b = rounded(batch.select(*cols).collect())
    assert len(a) == len(b)
    diff = [x for x in a if x not in set(b)][:3]
    assert not diff, diff


def test_landing_restart_neither_loses_nor_repeats(spark, sf_small):
    base = tempfile.mkdtemp(prefix="netpulse-landing-")
    path, ckpt = base + "/table", base + "/_ckpt"
    for _ in range(2):
        telemetry.start_landing(read_stream_table(spark, sf_small, "snmp_lines"), path, ckpt).awaitTermination()
    landed = telemetry.read_landed(spark, path)
    batch = telemetry.landed_rows(read_table(spark, sf_small, "snmp_lines"))
    assert landed.count() == batch.count()
    assert landed.groupBy("date", "time").count().count() == batch.groupBy("date", "time").count().count()
