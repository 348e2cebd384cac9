"""Jobs that write tables: the quarter-hour and hourly KPI jobs, the alert jobs and single outputs.

A job takes a base folder on shared storage and writes every output below it. Outputs are partitioned
by hour, and a run covers whole hours, so running a slot again replaces what was there before; in the audit and the
alarm table a run rewrites only the parts that it changes. The query functions run a job in
a fresh folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.columns import QUARTER_SECONDS, path_arrival_slot, shift_seconds
from netpulse.operators import aggregate, alarms, alerts, ingest, optical, topology
from netpulse.operators.util import BROADCAST_BYTE_LIMIT, stored_bytes
from netpulse.plans import alarms as alarm_plans
from netpulse.plans import alerts as alert_plans
from netpulse.plans import kpis as kpi_plans
from netpulse.plans import pipeline as p
from netpulse.plans import quality as quality_plans
from netpulse.session import new_table_path, path_exists, stored
from netpulse.sinks import kpi_store, lake
from netpulse.sinks.keyed_table import KeyedTable

SLOT_LAYOUT = ["date", "hour"]
STORE_LAYOUT = ["frequency", "datalevel", *SLOT_LAYOUT]


def _in_range(slot: str, start: str | None, end: str | None) -> Column:
    """Slots in [start, end); either end may be open."""
    found = F.lit(True)
    if start:
        found = found & (F.col(slot) >= F.lit(start).cast("timestamp"))
    if end:
        found = found & (F.col(slot) < F.lit(end).cast("timestamp"))
    return found


def _whole_hours(start: str | None, end: str | None) -> tuple[str | None, str | None]:
    """The range widened to full hours."""
    hour = dt.timedelta(hours=1)
    floor = lambda t: t.replace(minute=0, second=0, microsecond=0)
    first = start and str(floor(dt.datetime.fromisoformat(start)))
    last = end and dt.datetime.fromisoformat(end)
    return first, last and str(floor(last) + (hour if last != floor(last) else 0 * hour))


def _by_slot(df: DataFrame, slot: str) -> DataFrame:
    return df.withColumns({"date": F.date_format(slot, "yyyyMMdd"), "hour": F.date_format(slot, "HH")})


def _written(df: DataFrame, path: str, layout: list[str], slot: str, start: str | None, end: str | None) -> DataFrame:
    """Write ``df``, replacing the slots it holds, and return the range as it now stands."""
    kpi_store.write_partitioned(df, path, layout)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    if start:
        found = found.filter(F.col("date") >= F.date_format(F.lit(start).cast("timestamp"), "yyyyMMdd"))
    return found.filter(_in_range(slot, start, end))


def audit_table(spark: SparkSession, root: str, base: str) -> KeyedTable:
    """The processing audit kept under ``base``; it begins with the landed one."""
    landed = p.table(spark, root, "processing_audit")
    table = KeyedTable(spark, os.path.join(base, "processing_audit"), landed.schema, dict.fromkeys(quality_plans.AUDIT_KEY), buckets=16)
    if not table.version:
        table.upsert(landed)
    return table


def alarm_table(spark: SparkSession, root: str, base: str) -> KeyedTable:
    """The alarm table kept under ``base``; it begins with the landed one."""
    table = alarm_plans.alarm_table(spark, os.path.join(base, "alarm_state"))
    if not table.version:
        table.upsert(p.table(spark, root, "alarm_state"))
    return table


def _kpi_outputs(spark: SparkSession, root: str, base: str, counters: DataFrame, frequency: str,
                 start: str | None, end: str | None, feed: tuple[str, str] = ("IP", "SNMP")) -> DataFrame:
    """Evaluate the formulas, write values and store records, record the run and return the KPI rows.

    ``feed`` is the technology and the kind of management system that the audit names.
    """
    values = _by_slot(kpi_plans.kpi_maps(spark, root, counters), "slot_start").withColumn("frequency", F.lit(frequency))
    values = _written(values, os.path.join(base, "kpi_values"), ["frequency", *SLOT_LAYOUT], "slot_start", start, end).filter(
        F.col("frequency") == frequency)
    records = kpi_store.pack_kpi_records(values, p.inventory(spark, root), frequency)
    # The values just read lie by hour. Only an inventory too large to broadcast scatters them again.
    scattered = stored_bytes(p.table(spark, root, "network_elements")) > BROADCAST_BYTE_LIMIT
    kpi_store.write_partitioned(records.withColumn("hour", F.date_format("timestamp", "HH")), os.path.join(base, "kpi_store"),
                                STORE_LAYOUT, gather=scattered)
    audit_table(spark, root, base).upsert(values.groupBy("slot_start", "vendor").agg(F.count("*").cast("int").alias("processed")).select(
        F.col("slot_start").alias("audit_time"), F.lit(frequency).alias("data_level"), F.lit("TRANSPORT").alias("domain"),
        "vendor", F.lit(feed[0]).alias("technology"), F.lit("KPI").alias("module"), F.lit(feed[1]).alias("ems_type"), "processed"))
    return values.select("vendor", "level", "node", "slot_start", F.explode("kpis").alias("kpi_code", "value"))


def quarter_hour_job(spark: SparkSession, root: str, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The quarter-hour job for the slots in [start, end): raw lines to KPIs and every table beside them.

    Writes quarantined lines, collapsed samples, the counter lake, KPI values and store records,
    integrity records and the audit. A line never arrives before its slot begins, so earlier arrivals
    are not parsed. Deltas of the first slot read the samples that the run before it left. Returns the
    KPI rows of the range.
    """
    at = lambda name: os.path.join(base, name)
    wanted = _in_range("slot_start", start, end)
    start, end = _whole_hours(start, end)
    lines = p.table(spark, root, "snmp_lines").withColumn("arrival", path_arrival_slot("source_path"))
    if start:
        lines = lines.filter(F.col("arrival").isNull() | (F.col("arrival") >= F.lit(start).cast("timestamp")))
    bad = ingest.quarantine_bad_lines(lines).withColumn("arrival", path_arrival_slot("source_path"))
    kpi_store.write_partitioned(_by_slot(bad, "arrival"), at("quarantine"), SLOT_LAYOUT)
    catalog, inventory = p.table(spark, root, "counter_catalog"), p.inventory(spark, root)
    samples = ingest.ingest_snmp_json(lines, gather=True).filter(_in_range("slot_start", start, end))
    current = _written(_by_slot(ingest.collapse_samples(samples).drop("shard"), "slot_start"), at("samples"), SLOT_LAYOUT, "slot_start", start, end)
    known = current
    if start:  # the first delta needs the slot before its own
        before = shift_seconds(F.lit(start).cast("timestamp"), -QUARTER_SECONDS)
        known = current.unionByName(spark.read.schema(current.schema).parquet(at("samples")).filter(
            (F.col("date") == F.date_format(before, "yyyyMMdd")) & (F.col("hour") == F.date_format(before, "HH"))
            & (F.col("slot_start") == before)))
    known = ingest.gather_by_entity(known.drop("date", "hour"), known)
    lake.write_counter_lake(lake.lake_rows(known, catalog).filter(_in_range("slot_start", start, end)), at("counter_lake"))
    deltas = ingest.counter_delta(known, catalog).filter(_in_range("slot_start", start, end))
    entities = aggregate.aggregate_entity(topology.enrich_counters(deltas, inventory), catalog)
    integrity = quality_plans.integrity_rows(lines, inventory).filter(_in_range("slot_start", start, end))
    kpi_store.write_partitioned(_by_slot(integrity, "slot_start"), at("integrity"), SLOT_LAYOUT)
    return _kpi_outputs(spark, root, base, kpi_plans.level_counters(entities), "15 MIN", start, end).filter(wanted)


def hourly_job(spark: SparkSession, root: str, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The hourly job for the hours in [start, end): KPIs from the quarter-hour counter lake under ``base``.

    Reads only the lake partitions of those hours. Each counter is aggregated over nodes per quarter
    hour, then over the hour, and the formulas come last. Returns the KPI rows of the range.
    """
    catalog = p.table(spark, root, "counter_catalog")
    samples = lake.lake_samples(lake.scan_lake(spark, os.path.join(base, "counter_lake"), start, end), catalog)
    entities = aggregate.aggregate_entity(topology.enrich_counters(samples, p.inventory(spark, root)), catalog)
    hourly = kpi_plans.hourly_counters(entities)
    return _kpi_outputs(spark, root, base, hourly, "HOURLY", start, end)


def optical_job(spark: SparkSession, root: str, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The quarter-hour job of optical equipment for the slots in [start, end).

    Sets lines that can't be parsed aside, and writes KPI values, store records and the audit. Give it a
    folder of its own: a run replaces all that the hours it covers held. Returns the KPI rows of the range.
    """
    wanted = _in_range("slot_start", start, end)
    start, end = _whole_hours(start, end)
    lines = p.table(spark, root, "csv_lines")
    bad = ingest.quarantine_optical_lines(lines).withColumn("file", F.xxhash64("source_path") % 64)
    kpi_store.write_partitioned(bad, os.path.join(base, "quarantine"), ["file"])
    samples = optical.optical_samples(lines, p.table(spark, root, "counter_catalog")).filter(_in_range("slot_start", start, end))
    counters = optical.optical_levels(samples, p.inventory(spark, root))
    return _kpi_outputs(spark, root, base, counters, "15 MIN", start, end, ("OPTICAL", "NMS")).filter(wanted)


def optical_kpi_job(spark: SparkSession, root: str) -> DataFrame:
    """The optical job over all landed exports."""
    return optical_job(spark, root, new_table_path(spark, "optical-job"))


def monitoring_run(spark: SparkSession, root: str, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """From raw telemetry to alarms: KPIs of the slots in [start, end), events of rules over them, alarm episodes.

    The quarter-hour job writes the KPI store under ``base``; opening and closure rules are evaluated over all element
    records there, since they read the slots before their own. Events not published before go out as one
    JSON message each, in gzip files. The episodes of every alarm with new events are rebuilt and replaced in the
    alarm table, which is returned whole.
    """
    quarter_hour_job(spark, root, base, start, end)
    records = spark.read.parquet(os.path.join(base, "kpi_store")).where("datalevel = 'MO' and frequency = '15 MIN'")
    path = os.path.join(base, "alarm_events")
    events = stored(alert_plans.rule_events(spark, root, records), "rule-events")
    new = events
    if path_exists(spark, path):
        new = events.join(spark.read.schema(events.schema).parquet(path), ALERT_KEY, "left_anti").select(*events.columns)
    new = stored(new, "new-events")
    changed = events.join(new.select("alarm_external_id").distinct(), "alarm_external_id", "left_semi")
    episodes = stored(alarms.rule_alarm_episodes(changed), "episodes")
    table = KeyedTable(spark, os.path.join(base, "alarms"), episodes.schema, {"alarm_external_id": None})
    table.upsert(episodes)
    # Last, so that a run which fails before this point publishes its events when it is run again.
    alerts.alarm_messages(new).write.mode("append").json(os.path.join(base, "alarm_messages"), compression="gzip")
    new.write.mode("append").parquet(path)
    return table.read()


def telemetry_to_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Alarm episodes found in all landed telemetry."""
    return monitoring_run(spark, root, new_table_path(spark, "monitoring-run"))


def quarter_hour_kpi_job(spark: SparkSession, root: str) -> DataFrame:
    """The quarter-hour job over all landed lines."""
    return quarter_hour_job(spark, root, new_table_path(spark, "quarter-hour-job"))


def hourly_kpi_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly job over a counter lake of all landed lines."""
    base = new_table_path(spark, "hourly-job")
    lake.write_counter_lake(lake.lake_rows(p.collapsed(spark, root), p.table(spark, root, "counter_catalog")), os.path.join(base, "counter_lake"))
    return hourly_job(spark, root, base)


def write_counter_lake(spark: SparkSession, root: str) -> DataFrame:
    """The wide counter lake: catalogued counters at positions C1, C2, ... per entity and slot."""
    path = new_table_path(spark, "counter-lake")
    lake.write_counter_lake(lake.lake_rows(p.collapsed(spark, root), p.table(spark, root, "counter_catalog")), path)
    return lake.scan_lake(spark, path)


def write_kpi_store(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-hour KPIs packed into KPI store records with element metadata."""
    # Packing reads the maps twice, so they are written first.
    maps = stored(kpi_plans.kpi_maps(spark, root, kpi_plans.level_counters(p.entity_rows(spark, root))), "kpi-maps")
    return stored(kpi_store.pack_kpi_records(maps, p.inventory(spark, root), "15 MIN"), "kpi-store", ["frequency", "datalevel", "date"])


def write_inventory_snapshot(spark: SparkSession, root: str, snapshot_date: str = "2024-03-01") -> DataFrame:
    """The daily inventory snapshot of one date."""
    return stored(topology.inventory_snapshot(p.inventory(spark, root, keep_extra=True), snapshot_date), "inventory", ["date"])


def run_open_alerts(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Publish an event for each open breach as a JSON message, unless it was published before.

    Returns the events of this run.
    """
    events = alert_plans.open_alerts(spark, root)
    path = os.path.join(base, "open_events")
    if path_exists(spark, path):
        events = events.join(spark.read.schema(events.schema).parquet(path), ALERT_KEY, "left_anti").select(*events.columns)
    run = stored(events, "open-alert-run")
    alerts.alarm_messages(run).write.mode("append").json(os.path.join(base, "open_messages"))
    run.write.mode("append").parquet(path)
    return run


ALERT_KEY = ["alarm_external_id", "alarm_code", "event_time", "severity"]


def run_close_alerts(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Publish a cleared event for each open alarm whose closure rule holds, and close those alarms.

    Only the parts of the alarm table with closed alarms are written; a second run finds nothing open to
    clear. Returns the events of this run.
    """
    table = alarm_table(spark, root, base)
    is_open = table.read().filter(F.col("alarm_status") == "OPEN")
    run = stored(alert_plans.close_alerts(spark, root, is_open), "close-alert-run")
    alerts.alarm_messages(run).write.mode("append").json(os.path.join(base, "close_messages"))
    table.upsert(stored(alarms.close_matching(is_open, run).filter(F.col("alarm_status") != "OPEN"), "closed-alarms"))
    return run


def open_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """The events that the open alert job publishes."""
    return run_open_alerts(spark, root, new_table_path(spark, "open-alert-job"))


def close_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleared events that the closure job publishes."""
    return run_close_alerts(spark, root, new_table_path(spark, "close-alert-job"))
