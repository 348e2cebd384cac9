"""Streaming telemetry: landing into event-time folders, slot bundles, slot replacement and
continuous counter deltas.

Every query is checkpointed, so a restart resumes from the last committed micro-batch. Sinks
that revise earlier output are written per epoch (``batch=<id>`` folders overwritten on
replay), which makes a replayed epoch idempotent; readers take the newest version of a key.
"""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import FIVE_MINUTE_SECONDS, QUARTER_SECONDS, floor_seconds, path_vendor, shift_seconds
from netpulse.operators import ingest, quality

LANDED_SCHEMA = "vendor string, raw string, slot_start timestamp, date string, time string"


def landed_rows(lines: DataFrame) -> DataFrame:
    """Valid telemetry lines with vendor and their five-minute event-time folder."""
    good = ingest.whole_lines(lines)
    slot = floor_seconds(F.timestamp_seconds("epoch"), FIVE_MINUTE_SECONDS)
    return good.select(
        path_vendor("source_path").alias("vendor"), "raw", slot.alias("slot_start"),
        F.date_format(slot, "yyyyMMdd").alias("date"), F.date_format(slot, "HHmm").alias("time"),
    )


def start_landing(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  period: str = "5 minutes"):
    """Append valid lines to ``path`` partitioned by event-time date and time (file sink)."""
    writer = (
        landed_rows(stream).writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint).partitionBy("date", "time").outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def _epoch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id}")


def start_slot_replace(stream: DataFrame, path: str, checkpoint: str):
    """Each micro-batch overwrites the five-minute event-time slots it touches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = landed_rows(batch)
        (rows.repartition("date", "time").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "time").parquet(path))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


BUNDLE_SCHEMA = "value string, vendor string, slot bigint"


def start_bundles(stream: DataFrame, base: str, checkpoint: str):
    """One gzip JSON-lines bundle per vendor and quarter-hour slot.

    The lines of each batch are stored by slot. Then only the slots that the batch touches are read
    back and their bundles rebuilt, one file per vendor and slot, each replacing the one before.
    """
    store = os.path.join(base, "lines")
    bundles = os.path.join(base, "bundles")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = _epoch_path(store, batch_id)
        landed_rows(batch).select(
            "vendor", "raw", F.unix_seconds(floor_seconds("slot_start", QUARTER_SECONDS)).alias("slot")
        ).write.mode("overwrite").partitionBy("slot", "vendor").parquet(path)
        lines = spark.read.schema("raw string, slot bigint, vendor string").option("basePath", store)
        touched = [r[0] for r in lines.parquet(path).select("slot").distinct().collect()]
        if touched:
            (lines.parquet(store).filter(F.col("slot").isin(*touched))
             .select(F.col("raw").alias("value"), "vendor", "slot").repartition("vendor", "slot")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
             .partitionBy("vendor", "slot").text(bundles))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def bundle_summary(spark: SparkSession, bundles: str) -> DataFrame:
    """Lines and raw bytes per bundle, read back from the gzip files."""
    rows = spark.read.schema(BUNDLE_SCHEMA).text(bundles)
    return rows.groupBy("vendor", F.timestamp_seconds("slot").alias("slot_start")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.octet_length("value")).cast("bigint").alias("bytes_raw")
    )


SAMPLE_STORE_SCHEMA = "vendor string, category string, entity string, slot_start timestamp, counter string, value double, text string"
DELTA_VERSION_SCHEMA = (
    "vendor string, category string, entity string, slot_start timestamp, counter string, value double, "
    "is_delta boolean, present boolean, batch bigint"
)
KEY = ["vendor", "category", "entity", "slot_start", "counter"]


def start_counter_delta(stream: DataFrame, catalog: DataFrame, base: str, checkpoint: str):
    """Counter deltas kept current as lines arrive, late ones included.

    Each epoch stores its samples. Then the slots it touched, those before and those after are read back in
    one pass, and the deltas that a sample of this epoch changes (its own and the next one) are written
    as a new version; a delta that no longer exists is marked as not present.
    """
    samples_path = os.path.join(base, "samples")
    versions = os.path.join(base, "versions")
    catalog = catalog.cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        samples = ingest.ingest_snmp_json(batch).select(*SAMPLE_STORE_SCHEMA_COLS).withColumn(
            "date", F.date_format("slot_start", "yyyyMMdd")
        )
        samples.write.mode("overwrite").partitionBy("date").parquet(_epoch_path(samples_path, batch_id))
        stored = spark.read.schema(SAMPLE_STORE_SCHEMA + ", batch bigint, date string").option("basePath", samples_path)
        touched = [r[0] for r in stored.parquet(_epoch_path(samples_path, batch_id)).select(F.unix_seconds("slot_start")).distinct().collect()]
        slots = sorted({t + step for t in touched for step in (-QUARTER_SECONDS, 0, QUARTER_SECONDS) if t + step <= ingest.MAX_EPOCH})
        days = {datetime.fromtimestamp(t, timezone.utc).strftime("%Y%m%d") for t in slots}
        near = stored.parquet(samples_path).filter(F.col("date").isin(*days) & F.unix_seconds("slot_start").isin(*slots))
        gathered = ingest.gather_by_entity(near.drop("date"), near)
        states = ingest.delta_states(ingest.collapse_samples(gathered), catalog).filter(F.col("batch") == batch_id)
        states.select(*KEY, "value", "is_delta", "present").write.mode("overwrite").parquet(_epoch_path(versions, batch_id))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


SAMPLE_STORE_SCHEMA_COLS = ["vendor", "category", "entity", "slot_start", "counter", "value", "text"]


def current_deltas(spark: SparkSession, base: str) -> DataFrame:
    """The delta table: the newest version of each key, tombstones removed."""
    v = spark.read.schema(DELTA_VERSION_SCHEMA).parquet(os.path.join(base, "versions"))
    newest = v.withColumn("newest", F.max("batch").over(Window.partitionBy(*KEY))).filter(F.col("batch") == F.col("newest"))
    return newest.filter("present").select(*KEY, "value", "is_delta")


PROGRESS_SCHEMA = "batch bigint, started timestamp, input_rows bigint, input_bytes bigint, duration_ms bigint, preview array<string>"


def start_monitor(stream: DataFrame, path: str, checkpoint: str, preview_rows: int = 5):
    """Record the size, duration and first source paths of every micro-batch as a row of a table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        rows, size = batch.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("raw")), F.lit(0))).first()
        preview = [r[0] for r in batch.select("source_path").limit(preview_rows).collect()]
        row = (batch_id, datetime.fromtimestamp(started, timezone.utc), rows, size, int(1000 * (time.time() - started)), preview)
        batch.sparkSession.createDataFrame([row], PROGRESS_SCHEMA).drop("batch").coalesce(1).write.mode("overwrite").parquet(
            _epoch_path(path, batch_id))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row per micro-batch that ever ran."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).withColumnRenamed("batch", "batch_id")


def start_heard_slots(stream: DataFrame, path: str, checkpoint: str):
    """Add every quarter hour in which a source has a valid line to ``path``, once, however often and late it comes.

    The state store keeps the slots seen so far, so no batch reads the table back.
    """
    heard = quality.line_entities(ingest.accepted_lines(stream)).select(
        "vendor", F.upper(F.trim("entity")).alias("entity_key"), "slot_start").dropDuplicates(["vendor", "entity_key", "slot_start"])
    return heard.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append").trigger(
        availableNow=True).start()


def silent_spells(heard: DataFrame) -> DataFrame:
    """The longest runs of unheard quarter hours of each source, after its first heard one and up to the latest of all."""
    latest = heard.agg(F.max("slot_start").alias("latest"))
    following = F.lead("slot_start").over(Window.partitionBy("vendor", "entity_key").orderBy("slot_start"))
    missed = F.expr(f"(unix_seconds(coalesce(heard_again, timestampadd(SECOND, {QUARTER_SECONDS}, latest))) - unix_seconds(slot_start)) div {QUARTER_SECONDS} - 1")
    return heard.withColumn("heard_again", following).join(F.broadcast(latest)).select(
        "vendor", "entity_key", shift_seconds("slot_start", QUARTER_SECONDS).alias("silent_from"), "heard_again",
        missed.alias("missed_slots")).where("missed_slots > 0")
