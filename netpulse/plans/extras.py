"""Alert rules and reports on counters that are aggregated on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.columns import round4
from netpulse.operators import aggregate, alerts, kpi, radio, topology
from netpulse.operators.aggregate import CLUBBED, INDIVIDUAL, LevelChoice
from netpulse.plans import kpis as kpi_plans
from netpulse.plans import pipeline as p

GRAIN_TRUNC = {"QUARTER": None, "HOUR": "hour", "DAY": "day", "WEEK": "week", "MONTH": "month"}
KEYS = ["vendor", "level", "node", "slot_start"]
TIERS = ("l1", "l2", "l3", "l4")


def _values(spark: SparkSession, root: str, counters: DataFrame, codes: set[str] | None = None) -> DataFrame:
    """KEYS with ``kv``: KPI codes and ``COUNTER#<id>`` to their values, KPIs computed from the counters."""
    ids = kpi_plans.catalog_ids(spark, root)
    defs = [d for d in kpi.vendor_defs(kpi.load_kpi_defs(p.table(spark, root, "kpi_formulas"))) if codes is None or d.code in codes]
    wide, found, _ = kpi.evaluate_kpis(kpi.pivot_counters(counters, KEYS, ids), defs)
    cells = [(code, round4(F.col(kpi.kpi_column(code)))) for code in found]
    cells += [(f"COUNTER#{i}", F.col(kpi.counter_column(i))) for i in ids]
    pairs = F.array(*[F.struct(F.lit(name).alias("k"), value.alias("v")) for name, value in cells])
    return wide.select(*KEYS, F.map_from_entries(F.filter(pairs, lambda x: x["v"].isNotNull())).alias("kv"))


def rule_choice(config) -> LevelChoice:
    """The level choice of a decoded rule configuration."""
    def tier(values: list[str] | None) -> str | tuple[str, ...]:
        values = values or [CLUBBED]
        return values[0] if values[0] in (CLUBBED, INDIVIDUAL) else tuple(values)

    nodes = config["node"] or [CLUBBED]
    group = tuple(nodes[1:]) if nodes[0] == CLUBBED else ()
    return LevelChoice(*[tier(config[f"geography_{t}"]) for t in TIERS], node=tier(nodes), cells=tier(config["cells"]), group=group)


def counter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Slots in which rules over raw counters and KPIs fire, each at the level its configuration names.

    All levels come from one aggregation. Consistency settings count slots as for stored KPIs.
    """
    table = p.table(spark, root, "counter_rules")
    rules = alerts.load_rules(alerts.select_rules(table, p.table(spark, root, "alarm_library"), "15 MIN", "open"))
    config = F.from_json("configuration", alerts.RULE_CONFIG_SCHEMA, {"allowSingleQuotes": "true"})
    chosen = {r["alertid"]: rule_choice(r["c"]) for r in table.select("alertid", config.alias("c")).collect()}
    choices = list(dict.fromkeys(chosen[r.alertid] for r in rules)) or [LevelChoice()]
    rows = p.entity_rows(spark, root, [name for choice in choices for name in choice.attributes()])
    values = _values(spark, root, aggregate.rollup_choices(rows, choices))
    rows = values.select("vendor", F.col("node").alias("nodename"), F.concat_ws(" ", "vendor", "level").alias("datalevel"),
                         F.col("slot_start").alias("timestamp"), F.create_map().cast("map<string,string>").alias("metajson"), "kv")
    own = spark.createDataFrame([(r.alertid, str(choices.index(chosen[r.alertid]))) for r in rules], "alertid bigint, level string")
    fired = alerts.evaluate_rules(rows, rules).withColumn("level", F.substring_index("datalevel", " ", -1))
    return fired.join(F.broadcast(own), ["alertid", "level"]).select(
        "alertid", F.col("nodename").alias("node"), F.col("timestamp").alias("slot_start"), "breaches")


def otf_report(
    spark: SparkSession, root: str, choice: LevelChoice = LevelChoice(node=INDIVIDUAL), grain: str = "HOUR",
    start: str | None = None, end: str | None = None, codes: list[str] | None = None, counters: list[int] | None = None,
    l1: list[str] | None = None, l2: list[str] | None = None, l3: list[str] | None = None,
    l4: list[str] | None = None, nodes: list[str] | None = None,
) -> DataFrame:
    """KPIs and counters on demand: chosen level, time grain, scope and inclusive time range.

    Node aggregation runs per quarter hour, the time aggregation per bucket, and the formulas last.
    ``codes`` limits the KPIs (all by default), ``counters`` adds raw counters as ``COUNTER#<id>``.
    Returns (vendor, node, bucket_start, code, value).
    """
    rows = p.entity_rows(spark, root, choice.attributes())
    if any([l1, l2, l3, l4, nodes]):
        rows = rows.join(topology.select_scope(p.inventory(spark, root), l1, l2, l3, l4, nodes).select("ne_id"), "ne_id", "left_semi")
    if start:
        rows = rows.filter(F.col("slot_start") >= F.to_timestamp(F.lit(start)))
    if end:
        rows = rows.filter(F.col("slot_start") <= F.to_timestamp(F.lit(end)))
    trunc = GRAIN_TRUNC[grain.upper()]
    merged = aggregate.rollup_choices(rows, [choice], trunc)
    if trunc:
        merged = aggregate.over_time(merged.withColumn("slot_start", F.col("period_start")), [*KEYS, "counter_id"])
    needed = None
    if codes:
        reads = {d.code: d.parsed.kpis for d in kpi.load_kpi_defs(p.table(spark, root, "kpi_formulas")) if d.parsed}
        needed, left = set(), list(codes)
        while left:  # a KPI may read others to any depth
            code = left.pop()
            if code not in needed:
                needed.add(code)
                left += reads.get(code, ())
    long = _values(spark, root, merged, needed).select("vendor", "node", F.col("slot_start").alias("bucket_start"),
                                                       F.explode("kv").alias("code", "value"))
    raw = F.col("code").startswith("COUNTER#")
    wanted = F.col("code").isin(*codes) if codes else ~raw
    return long.filter(wanted | F.col("code").isin(*[f"COUNTER#{i}" for i in counters or []]))


# Traffic of all interfaces, of the 10G ones, of the fast ones on air, and the utilisation of those on air.
TRAFFIC_VARIABLES = {
    "IN_ALL": aggregate.CounterVariable("ifHCInOctets"),
    "IN_10G": aggregate.CounterVariable("ifHCInOctets", (("band", ("10G",)),)),
    "IN_FAST_ONAIR": aggregate.CounterVariable("ifHCInOctets", (("band", ("10G", "100G")), ("ne_status", ("ONAIR",)))),
    "UTIL_ONAIR": aggregate.CounterVariable("ifInUtil", (("band", ("Individual",)), ("ne_status", ("ONAIR",)))),
}


def filter_subcategories(spark: SparkSession, root: str, variables: dict[str, aggregate.CounterVariable] | None = None) -> DataFrame:
    """Counter variables restricted to elements with given attributes, per router and slot."""
    return aggregate.filter_subcategories(p.entity_rows(spark, root), variables or TRAFFIC_VARIABLES).select(
        "parent_ne_id", "slot_start", "variable", "value", "members")


def handover_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily handover success from every radio cell to each neighbour."""
    return radio.handover_report(p.table(spark, root, "cell_counters"), p.table(spark, root, "radio_cells"))
