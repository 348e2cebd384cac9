"""Optical counters on made-up export lines, and the run from telemetry to alarms."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from netpulse.operators import ingest, optical
from netpulse.plans import jobs

ADVA, TEJAS = "sftp://nms-adva/out/pm.csv", "sftp://nms-tejas/out/PMReport_OTU_1.csv"
HALF = "2024-03-01 12:00:00"


def test_optical_counters_by_level(spark):
    # Export lines made up for this test.
    def long(number, counter, port, period, value, node="N1"):
        return ADVA, number, f"a|b|{counter}|c|d|{node}|{port}|{period}|{value}"

    lines = [(ADVA, 1, "# made up"), long(2, "Errored Seconds (ES)", "P1", "20240302160000", 10), long(2, "Errored Seconds (ES)", "P1", "20240302160000", 10),
             long(3, "errored seconds es", "P1", "20240302160500", 20), long(4, "Errored Seconds (ES)", "P2", "20240302160000", 0),
             long(5, "Errored Seconds (ES)", "P1", "20240302160000", 7, "N2"), long(6, "Loss", "P1", "20240302160000", 5),
             long(7, "Loss", "P2", "20240302160000", 9), long(8, "Power", "P1", "20240302160000", 4), long(9, "Power", "P2", "20240302160000", 0),
             long(10, "Unknown", "P1", "20240302160000", 1), long(11, "Power", "P1", "someday", 4), (ADVA, 12, "a|b|c"),
             (TEJAS, 1, "Node IP,Object Name,End Time,BBE"), (TEJAS, 2, "10.0.0.1,OTU-1,02-03-2024 16:00:00,6"), (TEJAS, 3, "10.0.0.1,OTU-1,late,6")]
    csv_lines = spark.createDataFrame(lines, "source_path string, line_no int, raw string")
    catalog = spark.createDataFrame(
        [(1, "ADVA", "OTN_PM", "Errored Seconds (ES)", "SUM"), (2, "ADVA", "OTN_PM", "LOSS", "COUNT"), (3, "ADVA", "OTN_PM", "Power", "EXCLUDE_ZERO_AVG"),
         (4, "TEJAS", "OTU", "bbe", None)],
        "counter_id bigint, vendor string, category_name string, raw_file_counter_id string, node_aggregation string",
    ).selectExpr("*", "0 as attribute", "'SUM' as time_aggregation")
    inventory = spark.createDataFrame([(9, "N1", None, "A2", "A3", "other"), (5, "N1", "A1", None, "A3", "A4"), (6, "N1_P1", "A1", None, None, None)],
                                      "ne_id bigint, name_key string, l1_name string, l2_name string, l3_name string, l4_name string")
    got = optical.optical_levels(optical.optical_samples(csv_lines, catalog), inventory).collect()
    assert {str(r.slot_start) for r in got} == {"2024-03-02 10:30:00"}
    values = {(r.counter_id, r.level, r.node): r.value for r in got}
    areas = [("L1", "A1"), ("L3", "A3"), ("L4", "A4")]
    want = {(1, "MO", "N1_P1"): 15, (1, "MO", "N1_P2"): 0, (1, "MO", "N2_P1"): 7, (1, "NODE", "N1"): 15, (1, "NODE", "N2"): 7, (1, "L0", "ALL"): 22,
            (2, "MO", "N1_P1"): 5, (2, "MO", "N1_P2"): 9, (2, "NODE", "N1"): 2, (2, "L0", "ALL"): 2,
            (3, "MO", "N1_P1"): 4, (3, "MO", "N1_P2"): 0, (3, "NODE", "N1"): 4, (3, "L0", "ALL"): 4,
            (4, "MO", "10.0.0.1_OTU-1"): 6, (4, "NODE", "10.0.0.1"): 6, (4, "L0", "ALL"): 6}
    want |= {(1, *a): 15 for a in areas} | {(2, *a): 2 for a in areas} | {(3, *a): 4 for a in areas}
    assert values == want and len(got) == len(want)
    assert {r.node_id for r in got if r.node in ("N1_P1", "N1")} == {5, 6}
    bad = ingest.quarantine_optical_lines(csv_lines).collect()
    assert {(r.source_path, r.line_no, r.reason) for r in bad} == {
        (ADVA, 11, "period end"), (ADVA, 12, "number of fields"), (TEJAS, 3, "period end")}


def _episodes(events) -> set:
    """A walk through each alarm's events in plain Python."""
    points, found = defaultdict(set), set()
    for e in events:
        points[e.alarm_external_id].add((e.event_time, e.severity == "CLEARED"))
    for alarm, own in points.items():
        number, opened, times = 0, None, 0
        for time, clear in sorted(own):
            if not clear:
                number, opened, times = (number, opened, times + 1) if opened else (number + 1, time, 1)
            elif opened:
                found.add((alarm, number, "CLOSED", opened, time, times))
                opened = None
        if opened:
            found.add((alarm, number, "OPEN", opened, None, times))
    return found


def test_alarms_from_telemetry_slot_by_slot(spark, sf_small):
    def alarms(df):
        return {(r.alarm_external_id, r.episode, r.status, r.open_time, r.close_time, r.occurrences) for r in df.collect()}

    base = tempfile.mkdtemp(prefix="netpulse-monitoring-test-")
    jobs.monitoring_run(spark, sf_small, base, None, HALF)
    by_halves = alarms(jobs.monitoring_run(spark, sf_small, base, HALF, None))
    events = spark.read.parquet(os.path.join(base, "alarm_events")).collect()
    messages = spark.read.json(os.path.join(base, "alarm_messages")).count()
    assert messages == len(events) > 0
    assert by_halves == _episodes(events) == alarms(jobs.telemetry_to_alarms(spark, sf_small))
    assert alarms(jobs.monitoring_run(spark, sf_small, base, HALF, None)) == by_halves
    assert spark.read.json(os.path.join(base, "alarm_messages")).count() == messages
