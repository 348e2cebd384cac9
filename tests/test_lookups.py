"""Finding nodes and elements: sorted store files, fallback chains, attribute filters and silent sources."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from netpulse.operators import aggregate, identity
from netpulse.sinks import node_index
from netpulse.streaming import telemetry

S0 = dt.datetime(2024, 3, 1, 10, 0)
Q = dt.timedelta(minutes=15)


def test_a_long_list_of_nodes_opens_few_parts(spark, tmp_path):
    rows = [(f"10.0.{r}.1_if{i}", "INTERFACE", "15 MIN", S0 + n * Q, {"K": "1"}) for r in range(100, 200) for i in range(10) for n in range(2)]
    records = spark.createDataFrame(rows + rows[:50], "nodename string, datalevel string, frequency string, timestamp timestamp, kpijson map<string,string>")
    node_index.write_sorted_store(records, str(tmp_path / "s"), parts=20)
    names = [f" 10.0.{r}.1_IF{i}" for r in (120, 121, 180) for i in range(10)] + ["unknown", None, "10.0.120.1_if1"]
    found = node_index.scan_nodes(spark, str(tmp_path / "s"), spark.createDataFrame([(n,) for n in names], "node string"))
    assert found.count() == 60 and found.columns == records.columns
    files = {f.rpartition("/part=")[2].split("/")[0] for f in found.inputFiles() if "/part=" in f}
    assert 1 <= len(files) <= 5
    assert node_index.scan_nodes(spark, str(tmp_path / "s"), spark.createDataFrame([("zzz",)], "node string")).count() == 0


def test_every_link_of_the_identity_chain(spark):
    elements = [(7, "R1_ET-0", "r1_et-0", "INTERFACE", 1, "Z", None, "C", "D"), (1, "R1", "r1", "ROUTER", None, "Z", "B", "C", "D"),
                (5, "R2", "r2", "ROUTER", None, None, "B", None, "D"), (4, "R2", "r2 ", "ROUTER", None, "Z", "B", None, "D")]
    inventory = spark.createDataFrame(elements, "ne_id long, name_key string, ne_name string, ne_type string, parent_ne_id long, "
                                                "l1_name string, l2_name string, l3_name string, l4_name string")
    events = [(0, " r1", " ET-0 ", 5), (1, "r1", "other", 5), (2, "r2", "", 99), (3, "r2", None, None), (4, "none", "x", None), (5, None, None, None), (5, None, None, None)]
    got = identity.event_elements(spark.createDataFrame(events, "n int, entity_name string, subentity string, entity_id long"), inventory)
    rows = [(r.n, r.matched_by, r.ne_id, r.l1 + r.l2 + r.l3 + r.l4)
            for r in got.select("n", "matched_by", "element.ne_id", *identity.masked_tiers()).orderBy("n").collect()]
    assert rows == [(0, "CHILD", 7, "Z--D"), (1, "ID", 5, "----"), (2, "NAME", 4, "ZB--"), (3, "NAME", 4, "ZB--"),
                    (4, "NONE", None, "----"), (5, "NONE", None, "----"), (5, "NONE", None, "----")]


def test_variables_over_one_counter_give_different_sums(spark):
    rows = [(1, S0, "x", 1, "SUM", "SUM", 5.0, 5.0, 1, "1G", "ONAIR"), (1, S0, "x", 1, "SUM", "SUM", 7.0, 7.0, 1, "10G", None),
            (None, S0, "x", 1, "SUM", "SUM", 9.0, 9.0, 1, "10G", "ONAIR"), (1, S0, "y", 2, "SUM", "SUM", 3.0, 3.0, 1, None, "ONAIR")]
    data = spark.createDataFrame(rows, "parent_ne_id long, slot_start timestamp, counter string, counter_id long, kind string, time_kind string, "
                                       "value double, s double, c long, band string, ne_status string")
    var = aggregate.CounterVariable
    variables = {"ALL": var("x"), "FAST": var("x", (("band", ("10G", "100G")),)), "ON": var("x", (("ne_status", ("ONAIR",)), ("band", ("Individual",)))),
                 "Y": var("y", (("band", ("Individual",)),)), "NONE": var("y", (("band", ("1G",)),))}
    got = {r.variable: (r.value, r.members) for r in aggregate.filter_subcategories(data, variables).collect()}
    assert got == {"ALL": (12.0, 2), "FAST": (7.0, 1), "ON": (5.0, 1), "Y": (3.0, 1)}


def test_silent_spells_with_late_lines_and_a_restart(spark, tmp_path):
    """Made-up telemetry lines of two routers in three landings; the second brings a late line and a repeat."""
    def land(name, heard):
        lines = [(f"s3a://b/juniper/20240301/1000/{name}", i, json.dumps({"name": "snmp", "tags": {"agent_host": host}, "fields": {"x": "1"},
                                                                          "timestamp": int((S0 + n * Q).replace(tzinfo=dt.timezone.utc).timestamp()) + 5}))
                 for i, (host, n) in enumerate(heard)]
        spark.createDataFrame(lines, "source_path string, line_no int, raw string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("source_path string, line_no int, raw string").parquet(str(tmp_path / "in"))
        telemetry.start_heard_slots(stream, str(tmp_path / "heard"), str(tmp_path / "ckpt")).awaitTermination()
        heard_slots = spark.read.parquet(str(tmp_path / "heard"))
        assert heard_slots.count() == heard_slots.distinct().count()
        spells = telemetry.silent_spells(heard_slots).where("entity_key = 'R1'").select(
            F.col("silent_from").cast("string"), F.col("heard_again").cast("string"), "missed_slots").orderBy("silent_from")
        return [(r[0][11:16], r[1] and r[1][11:16], r[2]) for r in spells.collect()]

    assert land("a", [("r1", 0), ("r1", 1), ("r1", 4), ("r2", 6)]) == [("10:30", "11:00", 2), ("11:15", None, 2)]
    assert land("b", [("r1", 2), ("r1", 4)]) == [("10:45", "11:00", 1), ("11:15", None, 2)]
    assert land("c", [("r1", 3), ("r1", 6)]) == [("11:15", "11:30", 1)]
