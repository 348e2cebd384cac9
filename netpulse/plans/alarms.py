"""Fault-stream queries: parsed events, episodes, alarm table updates and floods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import alarms, identity, topology
from netpulse.operators.util import small_side
from netpulse.plans import pipeline as p
from netpulse.session import new_table_path, stored
from netpulse.sinks.keyed_table import KeyedTable
from netpulse.sources.tables import SCHEMAS


def events(spark: SparkSession, root: str) -> DataFrame:
    good, _ = alarms.parse_messages(p.table(spark, root, "alarm_messages"))
    return good


def parse_alarm_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed alarm events, one per distinct broker record with a valid payload."""
    return events(spark, root)


def quarantined_alarm_messages(spark: SparkSession, root: str) -> DataFrame:
    """Broker records whose payload is unparseable or incomplete, with coordinates and reason."""
    _, bad = alarms.parse_messages(p.table(spark, root, "alarm_messages"))
    return stored(bad, "alarm-quarantine")


def alarm_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every alarm episode rebuilt from the whole event history."""
    return alarms.alarm_episodes(events(spark, root))


def open_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The alarm table after applying open events."""
    return stored(alarms.open_alarms(p.table(spark, root, "alarm_state"), events(spark, root)), "alarm-state")


def close_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The alarm table after applying clear events."""
    return stored(alarms.close_alarms(p.table(spark, root, "alarm_state"), events(spark, root)), "alarm-state")


def alarm_state_job(spark: SparkSession, root: str) -> DataFrame:
    """The alarm table after applying the whole event history in time order."""
    return stored(alarms.apply_history(p.table(spark, root, "alarm_state"), events(spark, root)), "alarm-state")


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """The inventory element of every fault event, with the link of the chain that found it."""
    found = identity.event_elements(events(spark, root), p.inventory(spark, root))
    return found.select(*alarms.COORDS, "matched_by", *[F.col(f"element.{c}").alias(c) for c in ("ne_id", "ne_name", "ne_type", "parent_ne_id")],
                        *identity.masked_tiers())


def alarm_table(spark: SparkSession, path: str) -> KeyedTable:
    """The alarm table kept under ``path``, by alarm key."""
    state = spark.createDataFrame([], SCHEMAS["alarm_state"]).schema
    key = {k: F.coalesce("subentity", F.lit("")) if k == "subentity" else None for k in alarms.KEY}
    return KeyedTable(spark, path, state, key)


def run_alarm_table(table: KeyedTable, evts: DataFrame, buckets: list[int] | None = None) -> tuple[int, int, int]:
    """Apply events to the alarm table and write the parts that hold changed alarms.

    Returns how many rows are new, how many others have changed, and by how much the number of open alarms grew.
    """
    buckets = table.buckets_of(evts) if buckets is None else buckets
    changed = alarms.apply_history(table.read(buckets), evts, changed_only=True).cache()
    sums = changed.groupBy(table.bucket().alias("bucket")).agg(F.sum("inserted"), F.count(F.lit(1)), F.sum("opened")).collect()
    table.upsert(changed.select(*alarms.STATE_COLUMNS), [r["bucket"] for r in sums])
    changed.unpersist()
    inserted, rows, opened = (sum(r[i] for r in sums) for i in (1, 2, 3))
    return inserted, rows - inserted, opened


def alarm_table_runs(spark: SparkSession, root: str) -> DataFrame:
    """Keep the alarm table by one run for each hour with events; per run, what it changed and how many alarms are open."""
    table = alarm_table(spark, new_table_path(spark, "alarm-table"))
    table.upsert(p.table(spark, root, "alarm_state"))
    size, is_open = table.read().agg(F.count(F.lit(1)), F.count_if(F.col("alarm_status") == "OPEN")).first()
    hourly = stored(events(spark, root).withColumn("run_start", F.date_trunc("hour", "event_time")), "hourly-events", ["run_start"])
    hours = hourly.groupBy("run_start").agg(F.collect_set(table.bucket()).alias("buckets")).orderBy("run_start").collect()
    runs = []
    for hour in hours:
        inserted, updated, opened = run_alarm_table(table, hourly.where(F.col("run_start") == hour["run_start"]), hour["buckets"])
        size, is_open = size + inserted, is_open + opened
        runs.append((hour["run_start"], inserted, updated, size - inserted - updated, is_open))
    return spark.createDataFrame(runs, "run_start timestamp, inserted bigint, updated bigint, unchanged bigint, open_alarms bigint")


def alarm_floods(spark: SparkSession, root: str, window_s: int = 600, threshold: int = 50) -> DataFrame:
    """Sources blacklisted for reaching the event threshold in a tumbling window."""
    return alarms.alarm_floods(events(spark, root), window_s, threshold)


def enrich_alarm_events(evts: DataFrame, library: DataFrame, inventory: DataFrame) -> DataFrame:
    """Events with alarm library attributes and the element's type and geography (left joins)."""
    sev = F.upper(F.trim("default_severity"))
    lib = library.select(
        F.col("alarm_identifier").alias("alarm_code"), "classification", "alarm_group",
        (F.col("service_affecting") == 1).alias("service_affecting"),
        F.when(sev == "EMERGENCY", F.lit("CRITICAL")).otherwise(sev).alias("default_severity"),
    )
    inv = inventory.select(F.col("ne_id").alias("entity_id"), "ne_type", "l1_name", "l2_name", "l3_name", "l4_name")
    return evts.join(small_side(lib), "alarm_code", "left").join(inv, "entity_id", "left").select(
        "kafka_offset", "topic", "kafka_partition", "alarm_external_id", "alarm_code", "entity_id", "severity",
        "event_time", "classification", "alarm_group", "service_affecting", "default_severity",
        "ne_type", "l1_name", "l2_name", "l3_name", "l4_name",
    )


def stream_alarm_enrich_batch(spark: SparkSession, root: str) -> DataFrame:
    """The enriched fault events in batch; the stream writes the same rows as records arrive."""
    return enrich_alarm_events(events(spark, root), p.table(spark, root, "alarm_library"),
                               topology.build_inventory(p.table(spark, root, "network_elements"),
                                                        p.table(spark, root, "geographies")))
