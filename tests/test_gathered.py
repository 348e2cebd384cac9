"""Samples gathered by entity give the same results as others and are not shuffled again. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from netpulse.operators import aggregate, ingest
from netpulse.plans import counters, extras, kpis
from netpulse.plans import pipeline as p
from netpulse.sources.tables import SCHEMAS, read_table

START = dt.datetime(2024, 3, 1)
CATALOG = [(1, "JUNIPER", "IP", "DEVICE", "up", "Up", 1, 0, 1, "SUM", "SUM"), (2, "JUNIPER", "IP", "DEVICE", "load", "Load", 2, 0, 0, "AVG", "AVG")]


def _tables(spark) -> str:
    root = tempfile.mkdtemp(prefix="netpulse-gathered-test-")
    stamp = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    lines = [(f"s3a://b/juniper/20240301/0{i}00/r.json", i, json.dumps(
        {"name": "snmp", "tags": {"agent_host": "r1"}, "fields": {"up": 10 * i, "load": i}, "timestamp": stamp + 900 * i})) for i in range(4)]
    element = (7, "R1", "ROUTER", "ONAIR", None, "e", "T", "JUNIPER", "IP", None, None, None, None, None, None, None, None, 0)
    tables = {"snmp_lines": lines, "network_elements": [element], "geographies": [(1, "A", 1, None)], "counter_catalog": CATALOG}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


KINDS = ["SUM", "MIN", "MAX", "COUNT", "AVG", "EXCLUDE_ZERO_AVG"]


def _first_stage(spark):
    """Two slots of an hour and one of the next, for interfaces of three routers and counters of every kind."""
    rows = [("V", f"r{i % 3}_x{i}", f"r{i % 3}", i % 3, f"a{i % 2}", START + dt.timedelta(minutes=m), k, kind, "SUM", None if i == 4 else float(i + m), float(i), i % 4)
            for i in range(12) for m in (0, 15, 60) for k, kind in enumerate(KINDS)]
    return spark.createDataFrame(rows, "vendor string, ne_name string, parent_name string, parent_ne_id long, l4_name string, slot_start timestamp,"
                                       "counter_id long, kind string, time_kind string, value double, s double, c long").withColumns(
        {"ne_id": F.xxhash64("ne_name"), **{f"l{i}_name": F.lit(None).cast("string") for i in (1, 2, 3)}})


def _keys_shuffled(df) -> list[str]:
    return re.findall(r"hashpartitioning\((\w+)#", df._jdf.queryExecution().executedPlan().toString())


def test_counters_are_aggregated_where_their_router_lies(spark):
    root = _tables(spark)
    rows = p.entity_rows(spark, root)
    assert "shard" in _keys_shuffled(rows) and "ne_id" not in _keys_shuffled(rows)
    assert sorted((r.counter, r.value) for r in rows.collect()) == [("load", float(i)) for i in range(4)] + [("up", 10.0)] * 3


def test_five_minute_rows_are_shuffled_before_their_counters_are_spread(spark):
    plan = counters.resample_5_to_15(spark, _tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode(counters") < plan.index("hashpartitioning(category")


def test_merging_by_shard_equals_merging_at_once(spark):
    kinds = ["SUM", "MIN", "MAX", "COUNT", "AVG", "EXCLUDE_ZERO_AVG"]
    rows = [("V", f"r{i % 3}_x{i}", f"r{i % 3}", i % 3, f"a{i % 2}", START, k, kind, "SUM", None if i == 4 else float(i), float(i), i % 4)
            for i in range(12) for k, kind in enumerate(kinds)]
    plain = spark.createDataFrame(rows, "vendor string, ne_name string, parent_name string, parent_ne_id long, l4_name string, slot_start timestamp,"
                                        "counter_id long, kind string, time_kind string, value double, s double, c long").withColumns(
        {"ne_id": F.xxhash64("ne_name"), **{f"l{i}_name": F.lit(None).cast("string") for i in (1, 2, 3)}})
    one, two = (sorted(map(str, kpis.level_counters(df).collect())) for df in (plain, plain.withColumn("shard", ingest.entity_shard("ne_name", 5))))
    assert one == two and len(one) == len(kinds) * (12 + 3 + 2 + 1)


def test_a_late_sample_changes_its_own_delta_and_the_next(spark):
    shape = "vendor string, category string, entity string, slot_start timestamp, counter string, value double, text string, batch long"
    rows = [("JUNIPER", "DEVICE", "r1", START + dt.timedelta(minutes=15 * i), "up", v, None, b) for i, v, b in ((0, 1.0, 0), (1, 9.0, 1), (2, 5.0, 0), (3, 6.0, 0))]
    catalog = spark.createDataFrame(CATALOG, SCHEMAS["counter_catalog"])
    states = ingest.delta_states(ingest.collapse_samples(spark.createDataFrame(rows, shape)), catalog).orderBy("slot_start").collect()
    assert [(r.present, r.batch) for r in states] == [(False, 0), (True, 1), (False, 1), (True, 0)]


def _last_shuffle(df) -> str:
    return re.search(r"hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())[1]


def test_slots_of_an_hour_are_merged_where_their_counters_lie(spark):
    plain = _first_stage(spark)
    hourly = [kpis.hourly_counters(df) for df in (plain, plain.withColumn("shard", ingest.entity_shard("ne_name", 5)))]
    one, two = (sorted(map(str, df.collect())) for df in hourly)
    assert one == two and len(one) == 2 * len(KINDS) * (12 + 3 + 2 + 1)
    assert "period_start" in _last_shuffle(hourly[1]) and "counter_id" not in _last_shuffle(hourly[1])


def test_chosen_levels_send_all_counters_of_a_slot_as_one_row(spark):
    plain = _first_stage(spark)
    choices = [aggregate.LevelChoice(), aggregate.LevelChoice(l4=aggregate.INDIVIDUAL), aggregate.LevelChoice(node=("R1",))]
    merged = [aggregate.rollup_choices(df, choices).select("level", "node", "slot_start", "counter_id", "value")
              for df in (plain, plain.withColumn("shard", ingest.entity_shard("ne_name", 5)))]
    one, two = (sorted(map(str, df.collect())) for df in merged)
    assert one == two and len(one) == 3 * len(KINDS) * (1 + 2 + 1)
    assert "counter_id" not in _last_shuffle(merged[1])


def test_interfaces_of_a_large_router_are_spread(spark):
    rows = spark.range(400).select(F.concat(F.lit("r1_x"), F.col("id") % 40).alias("entity"))
    found = ingest.gather_by_entity(rows, rows).select("entity", F.spark_partition_id().alias("part")).distinct().collect()
    assert len(found) == 40 and len({r["part"] for r in found}) > 1


def test_a_scan_that_keeps_most_cores_busy_is_not_shuffled(spark):
    root = tempfile.mkdtemp(prefix="netpulse-spread-test-")
    rows = spark.createDataFrame([("s3a://b/juniper/20240301/0000/r.json", i, "{}") for i in range(9)], SCHEMAS["snmp_lines"])
    cores = spark.sparkContext.defaultParallelism
    for name, files in (("most", cores - 1), ("one", 1)):
        rows.repartition(files).write.parquet(os.path.join(root, name, "snmp_lines.parquet"))
    assert read_table(spark, os.path.join(root, "most"), "snmp_lines").rdd.getNumPartitions() == cores - 1
    assert read_table(spark, os.path.join(root, "one"), "snmp_lines").rdd.getNumPartitions() == cores


def test_packed_lines_give_the_same_deltas(spark, tmp_path):
    """Lines made up for the test: a slot with two lines, one with a text value, a gap and a reset."""
    def line(minute: int, fields: str) -> str:
        return f'{{"name":"interface","tags":{{"agent_host":"r1","ifDescr":"x, up"}},"fields":{fields},"timestamp":{1709251200 + 60 * minute}}}'

    raw = [line(0, '{"up":10,"gauge":1}'), line(15, '{"up":14,"gauge":3}'), line(16, '{"up":"18","gauge":null}'), line(30, '{"up":"-","gauge":5}'),
           line(45, '{"up":30}'), line(60, '{"up":20,"up":24}'), line(75, '{"up":25}'), "{", '{"tags":{},"fields":{"up":1},"timestamp":1}']
    path = str(tmp_path / "lines.parquet")
    spark.createDataFrame([("s3://b/v/x", i, r) for i, r in enumerate(raw)], "source_path string, line_no int, raw string").write.parquet(path)
    lines = spark.read.parquet(path)
    catalog = spark.createDataFrame([("V", "INTERFACE", "up", 1)], "vendor string, category_name string, raw_file_counter_id string, delta int")
    long, packed = (ingest.counter_delta(ingest.collapse_samples(ingest.ingest_snmp_json(lines, gather=True, pack=pack)), catalog) for pack in (False, True))
    got = sorted((r.slot_start.minute + 60 * r.slot_start.hour, r.counter, r.value) for r in packed.collect())
    assert got == [(0, "gauge", 1.0), (15, "gauge", 3.0), (15, "up", 6.0), (30, "gauge", 5.0), (75, "up", 3.0)]
    assert sorted(map(tuple, long.select(packed.columns).collect())) == sorted(map(tuple, packed.collect()))


def test_each_line_is_parsed_once(spark, sf_small):
    report = extras.otf_report(spark, sf_small)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
