"""Counter queries: ingestion, deltas, topology and rollups, each a function of (spark, root).

``root`` is the folder holding the landed tables. Each function returns a lazy DataFrame with
the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.columns import utc_date
from netpulse.operators import aggregate, ingest, topology
from netpulse.plans import pipeline as p
from netpulse.session import stored

ERROR_COUNTERS = ["ifInErrors", "ifOutErrors"]
PACKET_COUNTERS = ["ifInUcastPkts", "ifInErrors"]


def ingest_snmp_json(spark: SparkSession, root: str) -> DataFrame:
    """SNMP lines to long samples: one row per valid line and non-null field."""
    return p.snmp_samples(spark, root)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected telemetry lines with the first failing reason."""
    return stored(ingest.quarantine_bad_lines(p.table(spark, root, "snmp_lines")), "quarantine")


def count_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry records per reporting host."""
    return ingest.count_by_host(p.table(spark, root, "snmp_lines"))


def collapse_samples(spark: SparkSession, root: str) -> DataFrame:
    """Repeated samples of one entity, counter and slot collapsed to one value."""
    return p.collapsed(spark, root).drop("shard")


def counter_delta(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot deltas of cumulative counters; gauges pass through."""
    return p.deltas(spark, root).drop("shard")


def build_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The flat element dimension."""
    return p.inventory(spark, root)


def enrich_counters(spark: SparkSession, root: str) -> DataFrame:
    """Deltas with inventory attached; unknown entities dropped."""
    return p.enriched(spark, root).select(
        "vendor", "category", "entity", "slot_start", "counter", "value", "ne_id", "parent_ne_id",
        "parent_name", "ne_type", "band", "ne_status", "l1_name", "l2_name", "l3_name", "l4_name",
    )


def aggregate_entity(spark: SparkSession, root: str) -> DataFrame:
    """First-stage aggregate per element, slot and counter."""
    return p.entity_rows(spark, root).select(
        "ne_id", "slot_start", "counter", "vendor", "category", "kind", "value", "s", "c",
        "parent_ne_id", "band", "ne_status", "l1_name", "l2_name", "l3_name", "l4_name",
    )


def aggregate_exclude_zero(spark: SparkSession, root: str) -> DataFrame:
    """Mean of non-zero BGP-down-peer counts per area and slot."""
    return aggregate.aggregate_exclude_zero(p.enriched_numeric(spark, root))


def rollup_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Element counters rolled up to their parent router per slot."""
    return aggregate.rollup_nodes(p.entity_rows(spark, root)).select(
        "parent_ne_id", "slot_start", "counter", "kind", "value", "s", "c", "members"
    )


def rollup_geography(spark: SparkSession, root: str) -> DataFrame:
    """Element counters rolled up from area to whole network per vendor and slot."""
    return aggregate.rollup_geography(p.entity_rows(spark, root)).select(
        "vendor", "level", "area", "slot_start", "counter", "kind", "value", "members"
    )


def rollup_subgroups(spark: SparkSession, root: str) -> DataFrame:
    """Network totals per slot by band, on-air status and both."""
    return aggregate.rollup_subgroups(p.entity_rows(spark, root)).select(
        "vendor", "grouping", "band", "onair", "slot_start", "counter", "value"
    )


def rollup_time(spark: SparkSession, root: str, grain: str = "DAY") -> DataFrame:
    """Element counters per hour, day, ISO week or month bucket."""
    return aggregate.rollup_time(p.entity_rows(spark, root), grain)


def aggregate_node_then_time(spark: SparkSession, root: str, node_override: str | None = None,
                             time_override: str | None = None) -> DataFrame:
    """Router per slot, then per day, each with its own aggregation."""
    catalog = p.table(spark, root, "counter_catalog")
    if node_override:
        catalog = aggregate.override_kinds(catalog, node_override)
    ents = aggregate.aggregate_entity(p.enriched(spark, root), catalog)
    return aggregate.aggregate_node_then_time(aggregate.rollup_nodes(ents), time_override)


DEFAULT_GROUP = ["172.16.0.1", "10.0.0.1", "10.0.0.2"]


def aggregate_custom_group(spark: SparkSession, root: str, names: list[str] | None = None,
                           group_name: str = "CUSTOM_GROUP") -> DataFrame:
    """A user's router list aggregated as one named entity per slot."""
    out = aggregate.aggregate_custom_group(p.entity_rows(spark, root), names or DEFAULT_GROUP, group_name)
    return out.select("group_name", "slot_start", "counter", "value", "members")


def daily_area_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily interface error rate per vendor for every area, zone and the whole network.

    Error and packet deltas are summed per level first and the ratio is taken last, so ratios
    are never averaged. All levels come from one exploded aggregation (one shuffle).
    """
    rows = p.enriched(spark, root).filter(
        (F.col("category") == "INTERFACE") & F.col("counter").isin(*set(ERROR_COUNTERS + PACKET_COUNTERS))
    )
    rows = rows.select(
        "vendor",
        utc_date("slot_start").alias("day"),
        F.when(F.col("counter").isin(*ERROR_COUNTERS), F.col("value")).otherwise(F.lit(0.0)).alias("err"),
        F.when(F.col("counter").isin(*PACKET_COUNTERS), F.col("value")).otherwise(F.lit(0.0)).alias("pkt"),
        F.explode(aggregate.geography_levels()).alias("lvl"),
    )
    rows = rows.filter(F.col("lvl.area").isNotNull())
    out = rows.groupBy("vendor", F.col("lvl.level").alias("level"), F.col("lvl.area").alias("area"), "day").agg(
        F.sum("err").alias("errors"), F.sum("pkt").alias("packets")
    )
    return out.withColumn("error_rate", F.try_divide(F.col("errors") * 100.0, F.col("packets")))


def ingest_five_minute_json(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry lines for the five-minute feed."""
    return ingest.ingest_five_minute_json(p.table(spark, root, "snmp_lines"))


def resample_5_to_15(spark: SparkSession, root: str, vendor: str = "JUNIPER") -> DataFrame:
    """Five-minute rows of one vendor's feed rolled up to quarter hours."""
    from netpulse.functions.columns import QUARTER_SECONDS, finite_number, floor_seconds, path_vendor
    from netpulse.operators.util import small_side

    lines = p.table(spark, root, "snmp_lines").filter(path_vendor("source_path") == vendor.upper())
    # The rows of an entity come together before their counters are spread out, so each is aggregated where it lies.
    five = ingest.ingest_five_minute_json(lines).repartition(ingest.gather_parts(lines), "category", "entity")
    vals = five.select(
        "category", "entity", floor_seconds("slot_start", QUARTER_SECONDS).alias("quarter"),
        F.explode("counters").alias("counter", "text"),
    ).withColumn("value", finite_number("text")).filter(F.col("value").isNotNull())
    cat = p.table(spark, root, "counter_catalog").filter(F.upper("vendor") == vendor.upper()).select(
        F.col("category_name").alias("cat_key"), F.col("raw_file_counter_id").alias("counter"),
        F.coalesce(F.upper("time_aggregation"), F.lit("AVG")).alias("catalog_kind"),
    )
    cat_key = F.when(F.upper("category") == "SNMP", F.lit("DEVICE")).otherwise(F.upper("category"))
    joined = vals.withColumn("cat_key", cat_key).join(small_side(cat), ["cat_key", "counter"], "left")
    joined = joined.withColumn("time_kind", F.coalesce("catalog_kind", F.lit("AVG")))
    return aggregate.over_time(joined, ["category", "entity", "quarter", "counter"]).select(
        "category", "entity", "quarter", "counter", "value"
    )


def ingest_long_csv(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-delimited optical exports to samples."""
    return ingest.ingest_long_csv(p.table(spark, root, "csv_lines"))


def ingest_wide_csv(spark: SparkSession, root: str) -> DataFrame:
    """Wide optical exports to long samples."""
    return ingest.ingest_wide_csv(p.table(spark, root, "csv_lines"))


def select_scope(spark: SparkSession, root: str, l1=None, l2=None, l3=None, l4=None, nodes=None,
                 ne_types=None) -> DataFrame:
    """Live elements inside the selection lists."""
    return topology.select_scope(p.inventory(spark, root), l1, l2, l3, l4, nodes, ne_types).select(
        "ne_id", "ne_name", "ne_type", "parent_name"
    )


def expand_geography(spark: SparkSession, root: str, roots: list[int] | None = None, to_tier: int = 4) -> DataFrame:
    """Descendant areas of the chosen areas at a target tier."""
    return topology.expand_geography(p.table(spark, root, "geographies"), roots or [101], to_tier).select(
        "root_id", "geo_id", "geo_name", "tier"
    )


def expand_children(spark: SparkSession, root: str, nodes: list[str] | None = None) -> DataFrame:
    """Live children of the chosen nodes."""
    return topology.expand_children(p.inventory(spark, root), nodes or ["172.16.0.1"])
