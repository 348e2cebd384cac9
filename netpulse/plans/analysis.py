"""Analyses across tables: thresholds on reports, traffic, late data, outages and radio cells."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import QUARTER_SECONDS, finite_number, floor_seconds, utc_date
from netpulse.operators import aggregate, ingest, kpistore, reports, topology
from netpulse.operators.alerts import change_pct_exact
from netpulse.operators.reports import BandRule
from netpulse.operators.util import keep_where
from netpulse.plans import alarms as alarm_plans
from netpulse.plans import kpis as kpi_plans
from netpulse.plans import pipeline as p
from netpulse.plans import store
from netpulse.session import new_table_path, stored
from netpulse.sinks import kpi_store, lake
from netpulse.sinks.reports import reported

KPI_KEY = ["vendor", "level", "node", "slot_start", "kpi_code"]
SAME = 1e-6  # relative difference up to which two computed values count as equal

# (KPI code, condition, how it is joined to the next one).
DEFAULT_EXCEPTIONS = [("JU_IN_UTIL", BandRule(">=", 80, ""), "OR"), ("JU_ERR_RATE", BandRule("between", 60, "", 90), "AND"),
                      ("JU_IN_MBPS", BandRule("<", 40, ""), "AND")]
DEFAULT_MASKS = [("JU_IN_MBPS", BandRule(">=", 20, "")), ("JU_IN_MBPS", BandRule("<=", 60, "")), ("JU_ERR_RATE", BandRule(">", 30, ""))]


def exception_report(spark: SparkSession, root: str, terms: list[tuple[str, BandRule, str]] | None = None) -> DataFrame:
    """Metric report rows that meet KPI thresholds, with the element's attributes and coordinates."""
    terms = DEFAULT_EXCEPTIONS if terms is None else terms
    rows = reports.exception_filter(reports.metric_report(store.records(spark, root), store.REPORT_CODES),
                                    [(code, rule) for code, rule, _ in terms], [join for _, _, join in terms])
    rows = rows.withColumns({"node_id": F.col("metajson")["NEID"], "node_name": F.col("metajson")["NAM"]})
    elements = p.table(spark, root, "network_elements").select("ne_id", "pm_emsid", "ne_status", "latitude", "longitude")
    number = F.when(F.trim("node_id").rlike("^[0-9]+$"), F.trim("node_id").try_cast("bigint"))
    return reported(rows.join(elements, number == F.col("ne_id"), "left").select(
        "nodename", "date", "time", "node_id", "node_name", *store.REPORT_CODES, "pm_emsid", "ne_status", "latitude", "longitude"),
        "exception-report")


def mask_trend_cells(spark: SparkSession, root: str, conditions: list[tuple[str, BandRule]] | None = None) -> DataFrame:
    """The trend report with only those hours in which a KPI meets all of its conditions."""
    rows = store.trend_report(spark, root)
    return reported(reports.mask_hours(rows, DEFAULT_MASKS if conditions is None else conditions), "masked-trend-report")


def unknown_entities(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry sources that the live inventory doesn't know, whose samples the KPI jobs drop."""
    key = F.upper(F.trim("entity"))
    sources = p.snmp_samples(spark, root).groupBy("vendor", key.alias("entity_key")).agg(
        F.count("*").alias("samples"), F.min("slot_start").alias("first_slot"), F.max("slot_start").alias("last_slot"))
    live = p.inventory(spark, root).select("name_key").distinct()
    gone = p.table(spark, root, "network_elements").filter("deleted <> 0").select(
        F.upper(F.trim("ne_name")).alias("entity_key"), F.lit("DELETED").alias("reason")).distinct()
    unknown = sources.join(live, F.col("entity_key") == F.col("name_key"), "left_anti").join(gone, "entity_key", "left")
    parents = live.withColumnRenamed("name_key", "parent_key")
    return unknown.join(parents, F.substring_index("entity_key", "_", 1) == F.col("parent_key"), "left").select(
        "vendor", "entity_key", "samples", "first_slot", "last_slot", F.coalesce("reason", F.lit("UNKNOWN")).alias("reason"),
        F.col("parent_key").isNotNull().alias("parent_known"))


def scan_inventory(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Inventory snapshots of the days from ``first_day`` to ``last_day`` (yyyyMMdd), and no others."""
    found = spark.read.parquet(path).withColumn("date", F.col("date").cast("string"))
    return found.filter(F.col("date").between(first_day, last_day))


def traffic_by_snapshot(deltas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Daily octets per vendor and area, each sample placed by the inventory of its own day."""
    rows = deltas.filter((F.col("category") == "INTERFACE") & F.col("counter").isin("ifHCInOctets", "ifHCOutOctets")).select(
        "vendor", utc_date("slot_start").alias("day"), F.date_format("slot_start", "yyyyMMdd").alias("date"),
        F.upper(F.trim("entity")).alias("key"), "counter", "value")
    placed = rows.join(snapshots.select("date", F.upper("nam").alias("key"), "neid", "l4"), ["date", "key"])
    octets = lambda name: F.sum(F.when(F.col("counter") == name, F.col("value")))
    return placed.groupBy("day", "vendor", F.coalesce("l4", F.lit("-")).alias("area")).agg(
        octets("ifHCInOctets").alias("in_octets"), octets("ifHCOutOctets").alias("out_octets"),
        F.count_distinct("neid").alias("elements"))


def _kpis_of(spark: SparkSession, root: str, samples: DataFrame) -> DataFrame:
    catalog = p.table(spark, root, "counter_catalog")
    deltas = ingest.counter_delta(ingest.collapse_samples(samples, cluster_by_series=True), catalog)
    entities = aggregate.aggregate_entity(topology.enrich_counters(deltas, p.inventory(spark, root)), catalog)
    return kpi_plans.kpi_maps(spark, root, kpi_plans.level_counters(entities))


def _paired(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """KPI values of two computations side by side, and whether they agree."""
    a, b = (df.select(*KPI_KEY, F.col("value").alias(name)) for df, name in zip((left, right), names))
    x, y = map(F.col, names)
    agrees = x.isNotNull() & y.isNotNull() & (F.abs(x - y) <= SAME * F.greatest(F.abs(x), F.abs(y)))
    return a.join(b, KPI_KEY, "full").withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def _long(values: DataFrame) -> DataFrame:
    return values.select("vendor", "level", "node", "slot_start", F.explode("kpis").alias("kpi_code", "value"))


def correct_late_data(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Bring the KPI values stored under ``base`` up to date with all lines; return what changed.

    A second run finds nothing to correct.
    """
    path = os.path.join(base, "kpi_values")
    final = stored(_kpis_of(spark, root, p.snmp_samples(spark, root, gather=True)).withColumn("date", F.date_format("slot_start", "yyyyMMdd")), "final-kpis")
    before = spark.read.schema(final.schema).parquet(path)
    changed = stored(_paired(_long(before), _long(final), ("first_value", "final_value")).filter("not agrees").drop("agrees"), "corrections")
    touched = changed.select(F.date_format("slot_start", "yyyyMMdd").alias("date")).distinct()
    kpi_store.write_partitioned(final.join(F.broadcast(touched), "date", "left_semi"), path, ["date"])
    return changed


def late_data_corrections(spark: SparkSession, root: str) -> DataFrame:
    """KPI values that late telemetry changes: stored from the lines that were on time, then corrected."""
    base = new_table_path(spark, "late-data")
    on_time = F.unix_seconds("arrival_slot") <= F.unix_seconds("slot_start") + QUARTER_SECONDS
    first = _kpis_of(spark, root, keep_where(p.snmp_samples(spark, root, gather=True), on_time))
    kpi_store.write_partitioned(first.withColumn("date", F.date_format("slot_start", "yyyyMMdd")), os.path.join(base, "kpi_values"), ["date"])
    return correct_late_data(spark, root, base)


def hourly_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """Hourly KPIs from the stored counter lake beside those from raw telemetry."""
    from netpulse.plans import jobs

    catalog = p.table(spark, root, "counter_catalog")
    samples = lake.lake_samples(jobs.write_counter_lake(spark, root), catalog)
    entities = aggregate.aggregate_entity(topology.enrich_counters(samples, p.inventory(spark, root)), catalog)
    sides = [kpi_plans.kpi_rows(spark, root, kpi_plans.hourly_counters(rows))
             for rows in (entities, p.entity_rows(spark, root))]
    return _paired(*sides, ("lake_value", "raw_value"))


def busy_hour_report(spark: SparkSession, root: str) -> DataFrame:
    """The busiest hour of every interface and day, with its throughput and utilisation."""
    part = lambda name: F.when(F.col("counter") == name, F.col("value"))
    hours = p.enriched(spark, root).filter(F.col("category") == "INTERFACE").groupBy(
        "ne_id", "l4_name", F.date_trunc("hour", "slot_start").alias("busy_hour")).agg(
        F.greatest(F.sum(part("ifHCInOctets")), F.sum(part("ifHCOutOctets"))).alias("octets"), F.max(part("ifSpeed")).alias("speed"))
    best = hours.filter("octets is not null").groupBy("ne_id", utc_date("busy_hour").alias("day")).agg(
        F.max(F.struct("octets", (-F.unix_seconds("busy_hour")).alias("back"), "speed", "l4_name")).alias("b"))
    mbps = F.col("b.octets") * 8 / 3600 / 1_000_000
    return best.select("ne_id", "day", "b.l4_name", F.timestamp_seconds(-F.col("b.back")).alias("busy_hour"), "b.octets",
                       mbps.alias("mbps"), "b.speed", F.try_divide(100 * mbps * 1_000_000, F.col("b.speed")).alias("utilisation_pct"))


def _lasting(spark: SparkSession, root: str) -> DataFrame:
    """Alarm episodes with ``until``, the end of the episode or the last moment known."""
    last = alarm_plans.events(spark, root).agg(F.max("event_time")).first()[0]
    return alarm_plans.alarm_episodes(spark, root).withColumn("until", F.coalesce("close_time", F.lit(last).cast("timestamp")))


def alarm_outage_report(spark: SparkSession, root: str) -> DataFrame:
    """Seconds under alarm and availability of every router and day; overlapping episodes count once."""
    seconds = lambda t: F.unix_micros(t) / 1e6
    days = F.sequence(utc_date("open_time"), F.greatest(utc_date("until"), utc_date("open_time")))
    rows = _lasting(spark, root).filter("entity_name is not null and open_time is not null").select(
        F.upper("entity_name").alias("router"), seconds("open_time").alias("a"), seconds("until").alias("b"), F.explode(days).alias("day"))
    midnight = F.unix_date("day") * 86400.0
    rows = rows.select("router", "day", F.greatest("a", midnight).alias("a"), F.least("b", midnight + 86400).alias("b"))
    before = F.max("b").over(Window.partitionBy("router", "day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1))
    own = F.greatest(F.col("b") - F.greatest(F.col("a"), F.coalesce(before, F.col("a"))), F.lit(0.0))
    return rows.withColumn("own", own).groupBy("router", "day").agg(
        F.sum("own").alias("outage_seconds"), F.count("*").alias("episodes")).withColumn(
        "availability_pct", 100 * (1 - F.col("outage_seconds") / 86400))


def alarm_kpi_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each KPI of an alarmed element during every episode and in the hour before it."""
    episodes = alarm_plans.alarm_episodes(spark, root)
    own = [c for c in episodes.columns if c in ("alarm_external_id", "alarm_code", "subentity", "entity_id", "entity_name", "domain",
                                                "vendor", "technology", "episode")]
    node = F.when(F.coalesce("subentity", F.lit("")) == "", F.col("entity_name")).otherwise(F.concat_ws("_", "entity_name", "subentity"))
    spans = episodes.select(F.struct(*own).alias("e"), node.alias("nodename"), "close_time",
                            floor_seconds("open_time", QUARTER_SECONDS).alias("s"))
    values = kpistore.kpi_values(kpistore.store_rows(store.records(spark, root), "15 MIN"), rounded=False).select(
        "nodename", "timestamp", "kpi_code", "value")
    met = values.join(spans, "nodename").filter(
        (F.unix_seconds("timestamp") >= F.unix_seconds("s") - 3600) & (F.col("close_time").isNull() | (F.col("timestamp") <= F.col("close_time"))
                                                                         | (F.col("timestamp") < F.col("s"))))
    early = F.col("timestamp") < F.col("s")
    means = met.groupBy("e", "kpi_code").agg(F.avg(F.when(early, F.col("value"))).alias("before"),
                                             F.avg(F.when(~early, F.col("value"))).alias("during"))
    return means.select("e.*", "kpi_code", "before", "during", change_pct_exact(F.col("during"), F.col("before")).alias("change_pct"))


def derive_cell_counters(spark: SparkSession, root: str) -> DataFrame:
    """Hourly radio cell counters with the cell's name and, for handovers, the neighbour cell's.

    Cells are read from the distinguished name; a neighbour's number is station * 256 + cell.
    """
    cells = p.table(spark, root, "radio_cells").select("pmemsid", F.trim("cell_name").alias("name"))
    rows = p.table(spark, root, "cell_counters").dropDuplicates(["category", "meas_obj", "end_time"])
    number = F.regexp_extract("meas_obj", r"HANDOVER_ADJACENT_CELL=[^,]*/ECI-([0-9]+)(?:,|$)", 1).try_cast("bigint")
    rows = rows.select(
        "category", F.concat_ws("_", F.regexp_extract("meas_obj", "/LNBTS-([0-9]+)", 1), F.regexp_extract("meas_obj", "/LNCEL-([0-9]+)", 1)).alias("cell"),
        F.when(number.isNotNull(), F.concat_ws("_", F.floor(number / 256).cast("string"), (number % 256).cast("string"))).alias("neighbour"),
        "end_time", F.explode("counters").alias("counter", "text")).withColumn("value", finite_number("text")).filter("value is not null")
    named = rows.join(cells.toDF("cell", "cell_name"), "cell", "left").join(cells.toDF("neighbour", "neighbour_name"), "neighbour", "left")
    return named.select("category", "cell", "cell_name", "neighbour", "neighbour_name",
                        F.timestamp_seconds(F.unix_seconds("end_time") - 3600).alias("hour_start"), F.lit(3600).alias("granularity"), "counter", "value")
