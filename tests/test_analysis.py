"""Outages, busy hours, daily inventories and late data on small tables; alarms here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from netpulse.operators.aggregate import CLUBBED, INDIVIDUAL, LevelChoice
from netpulse.plans import analysis, extras
from netpulse.sources.tables import SCHEMAS


def _messages(spark, events) -> str:
    """A folder with an alarm_messages table of (alarm, severity, time of day or more)."""
    rows = []
    for i, (alarm, severity, minutes) in enumerate(events):
        at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
        body = {"alarmExternalId": alarm, "alarmCode": "C", "subentity": "", "entityId": "1", "entityName": "r1", "domain": "T",
                "vendor": "V", "technology": "IP", "severity": severity, "eventTime": int(at.timestamp() * 1000)}
        rows.append((i, 0, "t", at, json.dumps(body)))
    root = tempfile.mkdtemp(prefix="netpulse-alarm-test-")
    spark.createDataFrame(rows, SCHEMAS["alarm_messages"]).write.parquet(os.path.join(root, "alarm_messages.parquet"))
    return root


def test_overlapping_outages_count_once_and_split_at_midnight(spark):
    root = _messages(spark, [("a", "MAJOR", 600), ("a", "CLEARED", 660), ("b", "MAJOR", 630), ("b", "CLEARED", 720),
                             ("c", "MAJOR", 780), ("c", "CLEARED", 780), ("d", "MAJOR", 1380), ("d", "CLEARED", 1500)])
    got = {r.day.day: (r.outage_seconds, r.episodes) for r in analysis.alarm_outage_report(spark, root).collect()}
    assert got == {1: (7200.0 + 3600.0, 4), 2: (3600.0, 1)}


def test_traffic_uses_the_inventory_of_its_own_day(spark):
    shape = "vendor string, category string, entity string, slot_start timestamp, counter string, value double"
    rows = [("V", "INTERFACE", " r1_x ", dt.datetime(2024, 3, day, 5), "ifHCInOctets", float(day)) for day in (1, 2, 3)]
    snapshots = spark.createDataFrame([("20240301", "R1_x", 1, "A"), ("20240302", "r1_X", 1, None)], "date string, nam string, neid long, l4 string")
    got = analysis.traffic_by_snapshot(spark.createDataFrame(rows, shape), snapshots).collect()
    assert {(r.day.day, r.area, r.in_octets, r.out_octets, r.elements) for r in got} == {(1, "A", 1.0, None, 1), (2, "-", 2.0, None, 1)}


def test_level_choices(spark):
    row = spark.createDataFrame([("A", "B", None, "D", "r1", "r1_x")], "l1_name string, l2_name string, l3_name string, l4_name string, parent_name string, ne_name string")
    label = lambda **c: row.select(LevelChoice(**c).label()).first()[0]
    assert label() == "ALL" and label(node=INDIVIDUAL) == "r1" and label(l1=INDIVIDUAL, cells=INDIVIDUAL) == "A/r1_x"
    assert label(l3=INDIVIDUAL) is None and label(l4=("d ", "e")) == "D" and label(l4=("e",)) is None
    assert label(group=("R1", "r2")) == "GROUP" and label(group=("r2",)) is None
    assert extras.rule_choice({"node": [CLUBBED, "r1"], "cells": [CLUBBED], **{f"geography_l{i}": [INDIVIDUAL] for i in (1, 2, 3, 4)}}) == LevelChoice(
        *[INDIVIDUAL] * 4, group=("r1",))


def test_counter_rules_fire_on_counters(spark, sf_small):
    found = extras.counter_alerts(spark, sf_small)
    report = extras.otf_report(spark, sf_small, LevelChoice(cells=INDIVIDUAL), "QUARTER", codes=["JU_IN_MBPS"], counters=[1012])
    high = report.filter("code = 'COUNTER#1012' and value > 60").select("node", F.col("bucket_start").alias("slot_start"))
    rules = spark.read.parquet(sf_small + "/counter_rules.parquet").filter("expression = 'COUNTER#1012 > 60'").select("alertid")
    fired = found.join(rules, "alertid").select("node", "slot_start")
    assert fired.exceptAll(high).isEmpty() and report.filter("code = 'JU_IN_MBPS'").count() > 0
