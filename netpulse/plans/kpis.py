"""KPI queries and the quarter-hour and hourly KPI jobs.

The jobs compute counters at every level (element, router, L4..L1 areas and the L0 network),
union them into one long frame, pivot once per (vendor, level, node, slot) and evaluate the
catalog formulas on the pivoted rows, so ratios are always taken after the rollup.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import QUARTER_SECONDS
from netpulse.operators import aggregate, kpi
from netpulse.operators.ingest import shard_keys
from netpulse.plans import pipeline as p

log = logging.getLogger(__name__)

ELEMENT_KEYS = ["ne_id", "slot_start", "vendor"]
LEVEL_KEYS = ["vendor", "level", "node", "node_id", "slot_start"]


def catalog_ids(spark: SparkSession, root: str) -> list[int]:
    cat = p.table(spark, root, "counter_catalog").filter(F.col("attribute") == 0)
    return [int(r[0]) for r in cat.select("counter_id").distinct().collect()]


def _defs(spark: SparkSession, root: str) -> list[kpi.KpiDef]:
    return kpi.load_kpi_defs(p.table(spark, root, "kpi_formulas"))


def compute_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Counter-only vendor formulas per element and slot."""
    defs = kpi.vendor_defs(_defs(spark, root), counters_only=True)
    out, _ = kpi.compute_kpis(p.entity_rows(spark, root), ELEMENT_KEYS, defs, catalog_ids(spark, root))
    return out.select("ne_id", "slot_start", "kpi_code", "value")


def nested_kpis_wide(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], dict[str, str]]:
    defs = kpi.vendor_defs(_defs(spark, root))
    wide = kpi.pivot_counters(p.entity_rows(spark, root), ELEMENT_KEYS, catalog_ids(spark, root))
    ev, codes, rejected = kpi.evaluate_kpis(wide, defs)
    for code, why in sorted(rejected.items()):
        log.warning("KPI formula %s rejected: %s", code, why)
    return ev, codes, rejected


def compute_nested_kpis(spark: SparkSession, root: str) -> DataFrame:
    """All live vendor formulas per element and slot, KPI references to any depth."""
    ev, codes, _ = nested_kpis_wide(spark, root)
    return kpi.kpis_long(ev, ELEMENT_KEYS, codes).select("ne_id", "slot_start", "kpi_code", "value")


# Changes of a KPI against its own past: over an hour, the change of that change, and the worst of two slots.
SHIFTED_FORMULAS = {
    "IN_CHANGE": "KPI#JU_IN_MBPS-(KPI#JU_IN_MBPS).TimeShift(4)",
    "IN_SWING": "KPI#IN_CHANGE-(KPI#IN_CHANGE).TimeShift(4)",
    "CPU_WORST": "MAX(KPI#JU_CPU_PEAK,(KPI#JU_CPU_PEAK).TimeShift(1))",
}


def time_shifted_formulas(spark: SparkSession, root: str, formulas: dict[str, str] | None = None, vendor: str = "JUNIPER") -> DataFrame:
    """Formulas that compare KPIs with earlier values, by code, per element and slot.

    They may read all formulas of the catalog and one another. Only what they need is evaluated.
    """
    formulas = formulas or SHIFTED_FORMULAS
    added = [kpi.define_kpi(code, text, vendor) for code, text in formulas.items()]
    catalog = [d for d in kpi.vendor_defs(_defs(spark, root)) if d.code not in formulas]
    defs = kpi.needed_defs(added + catalog, list(formulas))
    counters = kpi.needed_counters(defs)
    rows = p.entity_rows(spark, root)
    wide = kpi.pivot_counters(rows, ELEMENT_KEYS, counters)
    ev, codes, rejected = kpi.evaluate_kpis(wide, defs, series=["ne_id", "vendor"])
    for code, why in sorted(rejected.items()):
        log.warning("KPI formula %s rejected: %s", code, why)
    return kpi.kpis_long(ev, ELEMENT_KEYS, [c for c in codes if c in formulas]).select("ne_id", "slot_start", "kpi_code", "value")


def rejected_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Formulas that were not evaluated, with the reason (a reference cycle or a syntax error)."""
    defs = kpi.vendor_defs(_defs(spark, root))
    graph = {d.code: set(d.parsed.kpis) for d in defs if d.parsed is not None}
    from netpulse.functions.formula import cycle_members

    rows = [(c, "reference cycle") for c in sorted(cycle_members(graph))]
    rows += [(d.code, d.error) for d in defs if d.parsed is None]
    return spark.createDataFrame(rows, "kpi_code string, reason string")


def generic_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Vendor KPIs republished under generic codes."""
    ev, codes, _ = nested_kpis_wide(spark, root)
    long = kpi.kpis_long(ev, ELEMENT_KEYS, codes)
    out = kpi.generic_kpis(long, ev, ELEMENT_KEYS, _defs(spark, root))
    return out.select("ne_id", "slot_start", "generic_code", "value", "source_code")


def kpi_time_shift(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Each KPI value beside the same KPI's value n slots earlier (NULL when that slot is absent)."""
    rows = compute_nested_kpis(spark, root)
    w = (
        Window.partitionBy("ne_id", "kpi_code")
        .orderBy(F.unix_seconds("slot_start"))
        .rangeBetween(-n * QUARTER_SECONDS, -n * QUARTER_SECONDS)
    )
    return rows.withColumn("shifted_value", F.first("value").over(w))


def resolve_kpi_counters(spark: SparkSession, root: str, requested: list[str] | None = None) -> DataFrame:
    """Counters each KPI needs through its sub-KPIs."""
    return kpi.resolve_kpi_counters(
        p.table(spark, root, "kpi_formulas"), p.table(spark, root, "counter_catalog"), requested
    )


# ------------------------------------------------------------------ level counters and jobs


def level_counters(entity_rows: DataFrame, period: str | None = None) -> DataFrame:
    """Counters of every level in one long frame: (vendor, level, node, node_id, slot_start, ...).

    MO is the element itself, ROUTER its parent, and L4..L0 the geography of the vendor. Each
    first-stage row is fanned out to all its levels and merged in one aggregation, so the
    counter chain runs once. Rows gathered by entity are merged within their shard first, and all counters
    of a node and slot then travel as one row; they stay together, so pivoting them needs no shuffle. With a ``period``, as
    ``hour``, rows also have its ``period_start``, and all slots of a node and period stay together.
    """
    null_id = F.lit(None).cast("bigint")
    levels = F.array(
        F.struct(F.lit("MO").alias("level"), F.col("ne_name").alias("node"), F.col("ne_id").alias("node_id")),
        F.struct(F.lit("ROUTER").alias("level"), F.col("parent_name").alias("node"), F.col("parent_ne_id").alias("node_id")),
        *[F.struct(F.lit(f"L{i}").alias("level"), F.col(f"l{i}_name").alias("node"), null_id.alias("node_id")) for i in (4, 3, 2, 1)],
        F.struct(F.lit("L0").alias("level"), F.lit("ALL").alias("node"), null_id.alias("node_id")),
    )
    fanned = entity_rows.select(
        "vendor", "slot_start", "counter_id", "kind", "time_kind", "value", "s", "c", *shard_keys(entity_rows),
        F.explode(levels).alias("lv"),
    ).select(*shard_keys(entity_rows), "vendor", F.col("lv.level").alias("level"), F.col("lv.node").alias("node"),
             F.col("lv.node_id").alias("node_id"), "slot_start", "counter_id", "kind", "time_kind", "value", "s", "c")
    fanned = fanned.filter(
        (F.col("level") == "MO") | ((F.col("level") == "ROUTER") & F.col("node_id").isNotNull())
        | (F.col("level").startswith("L") & F.col("node").isNotNull())
    )
    merged = aggregate.merge_slots(fanned, [k for k in LEVEL_KEYS if k != "slot_start"], period)
    # Elements and routers count samples, which merging keeps in c; areas count members.
    value = F.when(F.col("level").isin("MO", "ROUTER") & (F.col("kind") == "COUNT"), F.col("c").cast("double")).otherwise(F.col("value"))
    return merged.select("vendor", "level", "node", "node_id", *(["period_start"] if period else []), "slot_start", "counter_id", "kind",
                         "time_kind", value.alias("value"))


def evaluated(spark: SparkSession, root: str, counters: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per level, node and slot with a column for each KPI code, and the codes."""
    defs = kpi.vendor_defs(_defs(spark, root))
    wide = kpi.pivot_counters(counters, LEVEL_KEYS, catalog_ids(spark, root))
    ev, codes, rejected = kpi.evaluate_kpis(wide, defs)
    for code, why in sorted(rejected.items()):
        log.warning("KPI formula %s rejected: %s", code, why)
    return ev, codes


def kpi_maps(spark: SparkSession, root: str, counters: DataFrame) -> DataFrame:
    """Level keys with ``kpis``, a map of every KPI code to its value where it has one."""
    ev, codes = evaluated(spark, root, counters)
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(kpi.kpi_column(c)).alias("v")) for c in codes])
    found = F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))
    return ev.select(*LEVEL_KEYS, found.alias("kpis")).filter(F.size("kpis") > 0)


def kpi_rows(spark: SparkSession, root: str, counters: DataFrame) -> DataFrame:
    """One row per (vendor, level, node, slot_start, kpi_code) with a value, at full precision."""
    ev, codes = evaluated(spark, root, counters)
    return kpi.kpis_long(ev, LEVEL_KEYS, codes)


def quarter_hour_kpis(spark: SparkSession, root: str) -> DataFrame:
    """KPI rows at every level per quarter hour, with the node id kept for metadata."""
    return kpi_rows(spark, root, level_counters(p.entity_rows(spark, root)))


def hourly_counters(entity_rows: DataFrame) -> DataFrame:
    """Counters of every level (see ``level_counters``) brought to the hour with each counter's time aggregation."""
    rows = level_counters(entity_rows, "hour").withColumn("slot_start", F.col("period_start"))
    out = aggregate.over_time(rows, LEVEL_KEYS + ["counter_id"])
    return out.select(*LEVEL_KEYS, "counter_id", "value")
