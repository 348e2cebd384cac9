"""Aggregation kinds, rollup laws and formula evaluation on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netpulse.functions import formula as fx
from netpulse.operators import aggregate, kpi
from netpulse.plans import kpis

S0 = dt.datetime(2024, 3, 1, 0, 0)
ENTITY_SCHEMA = (
    "ne_id long, slot_start timestamp, counter string, counter_id long, kind string, time_kind string, value double, "
    "s double, c long, vendor string, category string, parent_ne_id long, parent_name string, band string, "
    "ne_status string, l1_name string, l2_name string, l3_name string, l4_name string, ne_name string"
)


def ent(ne_id, value, s, c, kind="AVG", slot=S0, parent=1, l1="Z1", l4="A1", band="1G", status="ONAIR", time_kind="MAX"):
    return (ne_id, slot, "x", 7, kind, time_kind, value, s, c, "V", "INTERFACE", parent, "r1", band, status, l1, None, None, l4, f"e{ne_id}")


def test_weighted_average_rollup(spark):
    # MO a = {10, 20}, MO b = {60}: 30, not 37.5.
    rows = spark.createDataFrame([ent(1, 15.0, 30.0, 2), ent(2, 60.0, 60.0, 1)], ENTITY_SCHEMA)
    r = aggregate.rollup_nodes(rows).collect()[0]
    assert r.value == 30.0 and r.members == 2 and r.s == 90.0 and r.c == 3


def test_router_counts_samples_and_area_counts_members(spark):
    rows = spark.createDataFrame([ent(1, 2.0, 30.0, 2, "COUNT"), ent(2, 1.0, 60.0, 1, "COUNT")], ENTITY_SCHEMA)
    assert aggregate.rollup_nodes(rows).collect()[0].value == 3.0
    assert {r.value for r in aggregate.rollup_geography(rows).collect()} == {2.0}
    levels = {r.level: r.value for r in kpis.level_counters(rows).collect() if r.level in ("ROUTER", "L0")}
    assert levels == {"ROUTER": 3.0, "L0": 2.0}


def test_exclude_zero_first_stage(spark):
    rows = [("V", "DEVICE", "e", S0, "bgpDownPeers", v, 1, None, "r", "t", "b", "s", "L1", None, None, "A") for v in (0.0, 4.0, 8.0)]
    rows += [("V", "DEVICE", "f", S0, "bgpDownPeers", 0.0, 2, None, "r", "t", "b", "s", "L1", None, None, "B")] * 2
    df = spark.createDataFrame(rows, "vendor string, category string, entity string, slot_start timestamp, counter string, value double, ne_id long, parent_ne_id long, parent_name string, ne_type string, band string, ne_status string, l1_name string, l2_name string, l3_name string, l4_name string")
    got = {r.l4_name: (r.value, r.members) for r in aggregate.aggregate_exclude_zero(df).collect()}
    assert got == {"A": (6.0, 3), "B": (None, 2)}


def test_node_then_time(spark):
    # a = (1, 9), b = (8, 2); SUM over nodes then MAX over time gives 11, not 17.
    s1 = S0 + dt.timedelta(minutes=15)
    rows = [ent(1, 1.0, 1.0, 1, "SUM"), ent(1, 9.0, 9.0, 1, "SUM", s1), ent(2, 8.0, 8.0, 1, "SUM"), ent(2, 2.0, 2.0, 1, "SUM", s1)]
    df = spark.createDataFrame(rows, ENTITY_SCHEMA)
    out = aggregate.aggregate_node_then_time(aggregate.rollup_nodes(df)).collect()
    assert [r.value for r in out] == [11.0]


def test_geography_levels_law(spark):
    rows = [ent(1, 5.0, 5.0, 1, "SUM", l1="Z1"), ent(2, 7.0, 7.0, 1, "SUM", l1="Z2"), ent(3, 11.0, 11.0, 1, "SUM", l1=None, l4=None)]
    out = aggregate.rollup_geography(spark.createDataFrame(rows, ENTITY_SCHEMA)).collect()
    by = {(r.level, r.area): r.value for r in out}
    assert by[("L0", "ALL")] == by[("L1", "Z1")] + by[("L1", "Z2")] + 11.0
    assert ("L4", None) not in by


def test_subgroups_skip_null_band(spark):
    rows = [ent(1, 5.0, 5.0, 1, "SUM", band=None, status=None), ent(2, 7.0, 7.0, 1, "SUM", band="1G")]
    out = {(r.grouping, r.band, r.onair): r.value for r in aggregate.rollup_subgroups(spark.createDataFrame(rows, ENTITY_SCHEMA)).collect()}
    assert out == {("BAND", "1G", None): 7.0, ("STATUS", None, False): 5.0, ("STATUS", None, True): 7.0, ("BAND_STATUS", "1G", True): 7.0}


def evaluate(spark, text, values, schema="a double, b double"):
    f = fx.parse(text)
    df = spark.createDataFrame([values], schema)

    def resolve(kind, ref):
        return F.col({"1": "a", "2": "b", "12": "a"}.get(ref, "a")) if kind == "counter" else F.lit(None).cast("double")

    return df.select(fx.as_number(fx.to_column(f, resolve)).alias("v")).first().v


@pytest.mark.parametrize(
    "text,values,expected",
    [
        ("COUNTER#1 / COUNTER#2", (5.0, 0.0), None),
        ("NVL(COUNTER#2, 0) + 1", (1.0, None), 1.0),
        ("IF(COUNTER#2 > 1, 10, 20)", (1.0, None), 20.0),
        ("MAX(COUNTER#1, COUNTER#2)", (3.0, None), 3.0),
        ("MIN(COUNTER#1, COUNTER#2)", (3.0, 2.0), 2.0),
        ("ROUND(COUNTER#1, 0)", (-2.5, 0.0), -3.0),
        ("ROUND(COUNTER#1 - COUNTER#2, 2)", (2.675, 0.0), 2.68),
        ("COUNTER#1 > 1 && COUNTER#2 < 1", (2.0, 0.0), 1.0),
        ("COUNTER#1 > 5 || COUNTER#2 < 1", (2.0, 0.0), 1.0),
        ("COUNTER#1 == 2", (2.0, 0.0), 1.0),
        ("COUNTER#1 + COUNTER#2", (1.0, None), None),
    ],
)
def test_formula_semantics(spark, text, values, expected):
    assert evaluate(spark, text, values) == expected


def test_whole_tokens_and_references():
    f = fx.parse("COUNTER#1012 + COUNTER#101 * KPI#AB_1 - KPI#AB")
    assert f.counters == (1012, 101)
    assert f.kpis == ("AB_1", "AB")


def test_cycles_rejected_dependents_evaluated():
    layers, rejected = fx.dependency_layers({"A": {"B"}, "B": {"A"}, "C": {"A"}, "D": set(), "E": {"D", "X"}})
    assert rejected == {"A", "B"}
    order = [c for layer in layers for c in layer]
    assert set(order) == {"C", "D", "E"} and order.index("D") < order.index("E")


def test_nested_kpis_and_vendor_guard(spark):
    defs = [
        kpi.KpiDef("K1", "V", "VENDOR", False, "COUNTER#7 * 2", fx.parse("COUNTER#7 * 2"), None),
        kpi.KpiDef("K2", "V", "VENDOR", False, "KPI#K1 + 1", fx.parse("KPI#K1 + 1"), None),
        kpi.KpiDef("K3", "V", "VENDOR", False, "KPI#W1 + 1", fx.parse("KPI#W1 + 1"), None),
        kpi.KpiDef("W1", "W", "VENDOR", False, "COUNTER#7", fx.parse("COUNTER#7"), None),
        kpi.KpiDef("C1", "V", "VENDOR", False, "KPI#C2", fx.parse("KPI#C2"), None),
        kpi.KpiDef("C2", "V", "VENDOR", False, "KPI#C1", fx.parse("KPI#C1"), None),
    ]
    rows = spark.createDataFrame([(1, "V", 7, 3.0), (2, "W", 7, 4.0)], "ne_id long, vendor string, counter_id long, value double")
    out, rejected = kpi.compute_kpis(rows, ["ne_id", "vendor"], defs, [7])
    got = {(r.ne_id, r.kpi_code): r.value for r in out.collect()}
    assert got == {(1, "K1"): 6.0, (1, "K2"): 7.0, (2, "W1"): 4.0}
    assert set(rejected) == {"C1", "C2"}


def test_text_and_attribute_functions(spark):
    df = spark.createDataFrame([(255.0, "ROUTER", "ff.7")], "a double, net string, h string")

    def resolve(kind, ref):
        return {"counter": F.col("a"), "attribute": F.col(ref)}.get(kind, F.lit(None))

    def ev(text):
        return df.select(fx.to_column(fx.parse(text), resolve).alias("v")).first().v

    assert ev("LEN(COUNTER#1)") == 3
    assert ev("LEFT(COUNTER#1, 2)") == "25" and ev("RIGHT(COUNTER#1, 1)") == "5"
    assert ev("DECTOHEX(COUNTER#1)") == "FF"
    assert ev("HEXTODEC(#h#)") == 255.0
    assert ev("IF(EQUALS(#net#, 'ROUTER'), 1, 0)") == 1.0
    assert ev("IF(NOT_EQUALS(#$net$#, 'ROUTER'), 1, 0)") == 0.0


def test_rollup_time_grains(spark):
    # Sunday 2024-03-03 23:45 and Monday 2024-03-04 00:00 fall in different ISO weeks, same month.
    sun, mon = dt.datetime(2024, 3, 3, 23, 45), dt.datetime(2024, 3, 4, 0, 0)
    rows = [ent(1, 4.0, 4.0, 1, "SUM", slot=sun, time_kind="SUM"), ent(1, 6.0, 6.0, 1, "SUM", slot=mon, time_kind="SUM"),
            ent(2, 0.0, 0.0, 1, "AVG", slot=sun, time_kind="EXCLUDE_ZERO_AVG"),
            ent(2, 8.0, 8.0, 1, "AVG", slot=mon, time_kind="EXCLUDE_ZERO_AVG")]
    df = spark.createDataFrame(rows, ENTITY_SCHEMA)

    def got(grain):
        return sorted((r.ne_id, r.bucket_start, r.value, r.slots) for r in aggregate.rollup_time(df, grain).collect())

    assert got("WEEK") == [(1, dt.datetime(2024, 2, 26), 4.0, 1), (1, dt.datetime(2024, 3, 4), 6.0, 1),
                           (2, dt.datetime(2024, 2, 26), None, 1), (2, dt.datetime(2024, 3, 4), 8.0, 1)]
    assert got("MONTH") == [(1, dt.datetime(2024, 3, 1), 10.0, 2), (2, dt.datetime(2024, 3, 1), 8.0, 2)]
    assert [r[1].hour for r in got("HOUR")] == [23, 0, 23, 0]
