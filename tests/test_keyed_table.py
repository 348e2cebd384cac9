"""Upserts into a keyed table touch only the buckets of their keys, and appear all at once or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netpulse.operators import alarms as operators
from netpulse.plans import alarms

SCHEMA = "id long, part string, value string"


def test_hourly_alarm_runs_end_in_the_table_of_the_whole_history(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    runs = alarms.alarm_table_runs(spark, root).orderBy("run_start").collect()
    final = alarms.alarm_state_job(spark, root)
    last = runs[-1]
    assert last.inserted + last.updated + last.unchanged == final.count()
    assert last.open_alarms == final.where("alarm_status = 'OPEN'").count()
    table = alarms.alarm_table(spark, str(tmp_path / "alarms"))
    table.upsert(spark.read.parquet(root + "/alarm_state.parquet"))
    evts = alarms.events(spark, root)
    for late in (False, True):
        alarms.run_alarm_table(table, evts.where((F.hour("event_time") >= 12) == late))
    every = alarms.run_alarm_table(table, evts.where(F.hour("event_time") >= 12))
    assert every == (0, 0, 0)
    assert set(table.read().columns) == set(operators.STATE_COLUMNS)
