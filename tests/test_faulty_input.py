"""Odd values and late records; every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from netpulse.functions.columns import finite_number
from netpulse.operators import aggregate, ingest
from netpulse.sources.tables import SCHEMAS
from netpulse.streaming import telemetry

PATH = "s3a://bucket/juniper/20240301/1000/f.json"


def lines(spark, *raws):
    return spark.createDataFrame([(PATH, i, r) for i, r in enumerate(raws)], SCHEMAS["snmp_lines"])


def test_only_numbers_are_numbers(spark):
    texts = ["5d", "5f", "0x1p3", "NaN", "Infinity", "1e400", "", "-", " 7 ", "1e30", "1e-12", "-.5", "3."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(finite_number("t").alias("n")).collect()]
    assert got == [None] * 8 + [7.0, 1e30, 1e-12, -0.5, 3.0]


def test_lines_without_host_or_values(spark):
    df = lines(
        spark, '{"name":"snmp","tags":{},"fields":{"a":1},"timestamp":1709287200}',
        '{"name":"snmp","tags":{"agent_host":"r1"},"fields":{"a":null},"timestamp":1709287200}',
        '{"name":"snmp","tags":{"agent_host":"r1"},"fields":{"a":"5d"},"timestamp":"1709287200"}',
        '{"name":"snmp","tags":{"agent_host":"r1"},"timestamp":1709287200}', '{"name":"snmp","tags":{')
    assert telemetry.landed_rows(df).count() == 3
    five = {r.entity: r.counters for r in ingest.ingest_five_minute_json(df.filter("line_no < 2")).collect()}
    assert five == {"r1": {"agent_host": "r1"}}
    assert [(r.counter, r.value, r.text) for r in ingest.ingest_snmp_json(df).collect()] == [("a", None, "5d")]


def _entities(spark, rows):
    shape = ("vendor string, category string, counter string, ne_id long, slot_start timestamp, value double, entity string, "
             "element_name string, parent_ne_id long, parent_name string, band string, ne_status string, "
             "l1_name string, l2_name string, l3_name string, l4_name string")
    at = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(v, "DEVICE", "c", n, at, x, f"e{n}", f"e{n}", n % 10, f"r{n % 10}", *[None] * 6) for v, n, x in rows], shape)


def test_groups_and_overrides(spark):
    catalog = spark.createDataFrame([(i, v, "IP", "DEVICE", "c", "c", 1, 0, 0, "AVG", "AVG") for i, v in ((1, "J"), (2, "K"))],
                                    SCHEMAS["counter_catalog"])
    both = aggregate.aggregate_entity(_entities(spark, [("J", 11, 2.0), ("K", 22, 4.0)]), catalog)
    group = aggregate.aggregate_custom_group(both, ["r1", "R2 "]).collect()
    assert [(r.counter, r.value, r.members) for r in group] == [("c", 3.0, 2)]
    zeros = _entities(spark, [("J", 11, 0.0), ("J", 21, 8.0)])
    for kind, want in ((None, 4.0), ("EXCLUDE_ZERO_AVG", 8.0)):
        chosen = aggregate.override_kinds(catalog, kind) if kind else catalog
        nodes = aggregate.rollup_nodes(aggregate.aggregate_entity(zeros, chosen))
        assert [r.value for r in aggregate.aggregate_node_then_time(nodes).collect()] == [want]


def test_bundles_read_only_touched_slots_and_progress_keeps_every_batch(spark):
    folder = tempfile.mkdtemp(prefix="netpulse-bundle-test-")
    line = '{"name":"snmp","tags":{},"fields":{"a":%d},"timestamp":%d}'
    for i, second in enumerate((1709287200, 1709290800, 1709287260)):
        lines(spark, line % (i, second)).coalesce(1).write.parquet(f"{folder}/in/{i}")

    def stream():
        return (spark.readStream.schema(SCHEMAS["snmp_lines"]).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(folder + "/in"))

    telemetry.start_bundles(stream(), folder + "/b", folder + "/c1").awaitTermination()
    times = {os.path.basename(os.path.dirname(f)): os.path.getmtime(f) for f in glob.glob(folder + "/b/bundles/vendor=JUNIPER/slot=*/part-*")}
    assert len(times) == 2 and times["slot=1709287200"] > times["slot=1709290800"]
    assert sorted(r.line_count for r in telemetry.bundle_summary(spark, folder + "/b/bundles").collect()) == [1, 2]
    telemetry.start_monitor(stream(), folder + "/m", folder + "/c2").awaitTermination()
    assert [(r.batch_id, r.input_rows) for r in telemetry.read_progress(spark, folder + "/m").orderBy("batch_id").collect()] == [(0, 1), (1, 1), (2, 1)]
