"""Jobs write every output, can be run again, and a run by slots equals the run over everything."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from netpulse.plans import jobs, kpis

MORNING, NOON = "2024-03-01 06:00:00", "2024-03-01 12:00:00"


def rows(df):
    return sorted((r.vendor, r.level, r.node, r.slot_start, r.kpi_code, round(r.value, 6)) for r in df.collect())


@pytest.fixture(scope="module")
def base(spark, sf_small) -> str:
    """A folder in which the quarter-hour job ran for two successive ranges."""
    folder = tempfile.mkdtemp(prefix="netpulse-job-test-")
    jobs.quarter_hour_job(spark, sf_small, folder, "2024-03-01 00:00:00", MORNING)
    jobs.quarter_hour_job(spark, sf_small, folder, MORNING, NOON)
    return folder


def test_a_later_run_continues_the_deltas_of_the_one_before(spark, sf_small, base):
    whole = jobs.quarter_hour_kpi_job(spark, sf_small).filter(
        (F.col("slot_start") >= F.lit(MORNING).cast("timestamp")) & (F.col("slot_start") < F.lit(NOON).cast("timestamp")))
    again = jobs.quarter_hour_job(spark, sf_small, base, MORNING, NOON)
    assert rows(again) == rows(whole) != []


def test_running_a_slot_again_leaves_all_outputs_as_they_were(spark, sf_small, base):
    outputs = ["quarantine", "samples", "counter_lake", "kpi_values", "kpi_store", "integrity"]

    def content():
        found = {name: spark.read.parquet(os.path.join(base, name)) for name in outputs}
        audit = jobs.audit_table(spark, sf_small, base).read()
        return {name: sorted(str(r) for r in df.select(*sorted(df.columns)).collect()) for name, df in {**found, "audit": audit}.items()}

    before = content()
    jobs.quarter_hour_job(spark, sf_small, base, MORNING, NOON)
    after = content()
    assert all(before.values()) and [name for name in before if before[name] != after[name]] == []


def test_alert_jobs_publish_once(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="netpulse-alert-test-")
    first = jobs.run_open_alerts(spark, sf_small, folder).count()
    assert first > 0 and jobs.run_open_alerts(spark, sf_small, folder).count() == 0
    assert spark.read.json(folder + "/open_messages").count() == first
    cleared = jobs.run_close_alerts(spark, sf_small, folder)
    table = jobs.alarm_table(spark, sf_small, folder)
    state, landed = table.read(), spark.read.parquet(sf_small + "/alarm_state.parquet")
    assert state.count() == landed.count() and table.version <= 2 and jobs.run_close_alerts(spark, sf_small, folder).count() == 0
    key = ["alarm_code", "entity_name"]
    assert state.filter("alarm_status = 'OPEN'").join(cleared, key, "left_semi").join(
        cleared.withColumnRenamed("subentity", "sub"), key).filter("subentity = sub and event_time >= open_time").isEmpty()


def test_store_records_hold_every_kpi_value_of_all_vendors(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    values = {(r.vendor, r.datalevel, r.nodename, r.timestamp): r.kpijson for r in jobs.write_kpi_store(spark, root).collect()}
    rows = kpis.quarter_hour_kpis(spark, root).collect()
    assert len({r.vendor for r in rows}) > 1 and sum(map(len, values.values())) == len(rows)
    for r in rows:
        assert abs(float(values[r.vendor, r.level, r.node, r.slot_start][r.kpi_code]) - r.value) <= 0.5001e-4
