"""Formulas that read earlier values of KPIs, also through other formulas."""

from __future__ import annotations

import datetime as dt

from netpulse.functions import formula as fx
from netpulse.operators import kpi
from netpulse.plans import kpis

S0 = dt.datetime(2024, 3, 1)
HOUR, Q = dt.timedelta(hours=1), dt.timedelta(minutes=15)


def evaluated(spark, slots, formulas):
    """KPI values by (element, slot, code) from (element, slot, counter 1)."""
    wide = spark.createDataFrame([(*r[:2], "V", r[2]) for r in slots], "ne_id long, slot_start timestamp, vendor string, c1 double")
    defs = [kpi.define_kpi(code, text, "V") for code, text in formulas.items()]
    ev, codes, rejected = kpi.evaluate_kpis(wide, defs, series=["ne_id", "vendor"])
    rows = kpi.kpis_long(ev, ["ne_id", "slot_start"], codes).collect()
    return {(r.ne_id, r.slot_start, r.kpi_code): r.value for r in rows}, rejected


def test_change_and_change_of_change(spark):
    slots = [(1, S0, 10.0), (1, S0 + HOUR, 16.0), (1, S0 + 2 * HOUR, 19.0), (2, S0 + HOUR, 5.0), (2, S0 + 2 * HOUR + Q, 1.0)]
    got, _ = evaluated(spark, slots, {
        "MBPS": "COUNTER#1", "CHANGE": "KPI#MBPS-(KPI#MBPS).TimeShift(4)", "SWING": "KPI#CHANGE-(KPI#CHANGE).TimeShift(4)"})
    assert {k[1:]: v for k, v in got.items() if k[0] == 1 and k[2] != "MBPS"} == {
        (S0 + HOUR, "CHANGE"): 6.0, (S0 + 2 * HOUR, "CHANGE"): 3.0, (S0 + 2 * HOUR, "SWING"): -3.0}
    assert {k[2] for k in got if k[0] == 2} == {"MBPS"}  # an older slot never stands in


def test_missing_past_and_null_past_are_skipped_by_max(spark):
    got, _ = evaluated(spark, [(1, S0, 4.0), (1, S0 + Q, 2.0), (1, S0 + 2 * Q, None), (1, S0 + 3 * Q, 1.0)],
                       {"P": "COUNTER#1", "WORST": "MAX(KPI#P,(KPI#P).TimeShift(1))"})
    assert [got.get((1, S0 + i * Q, "WORST")) for i in range(4)] == [4.0, 4.0, 2.0, 1.0]


def test_a_formula_may_not_reach_itself_through_a_shift(spark):
    got, rejected = evaluated(spark, [(1, S0, 1.0)], {"A": "(KPI#B).TimeShift(1)+1", "B": "KPI#A", "C": "COUNTER#1", "D": "NVL(KPI#A,7)"})
    assert set(rejected) == {"A", "B"} and got == {(1, S0, "C"): 1.0, (1, S0, "D"): 7.0}


def test_unreadable_shifts_are_reported():
    for text in ("(COUNTER#1).TimeShift(1)", "(KPI#A).TimeShift(KPI#B)", "(KPI#A).TimeShift(-1)", "(KPI#A+1).TimeShift(1)"):
        assert kpi.define_kpi("X", text, "V").error
    assert fx.parse("(KPI#A).TimeShift(2)*2").shifts == (("A", 2),)


def test_shifted_formulas_of_the_catalog_agree_with_a_join(spark, data_root):
    root = f"{data_root}/sf0.01"
    plain = {(r.ne_id, r.slot_start): r.value for r in kpis.compute_nested_kpis(spark, root).where("kpi_code = 'JU_IN_MBPS'").collect()}
    change = {k: v - plain[k[0], k[1] - HOUR] for k, v in plain.items() if (k[0], k[1] - HOUR) in plain}
    got = kpis.time_shifted_formulas(spark, root).where("kpi_code = 'IN_CHANGE'").collect()
    assert change and {(r.ne_id, r.slot_start): round(r.value, 6) for r in got} == {k: round(v, 6) for k, v in change.items()}
