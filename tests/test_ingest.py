"""Telemetry parsing, slot rules, collapsing and deltas on rows built here."""

from __future__ import annotations

import datetime as dt
import json

from netpulse.operators import ingest

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def epoch(s: str) -> int:
    return int(ts(s).timestamp())


def line(host_tag="agent_host", host="192.0.2.1", descr="eth0, uplink", fields=None, stamp=None, name="interface"):
    # Made-up telemetry line for the test.
    obj = {"name": name, "tags": {host_tag: host, "ifDescr": descr}, "fields": fields or {"ifInErrors": 30}}
    if stamp is not None:
        obj["timestamp"] = stamp
    return json.dumps(obj)


PATH = "s3a://pm-landing/juniper/20240301/0015/f.json"


def test_quarantine_reasons_in_order(spark):
    rows = [
        (PATH, 1, "   "),
        (PATH, 2, '{"name":"interface","tags":{"agent_host":"h"'),
        (PATH, 3, line(host_tag="other", stamp=1709251200)),
        (PATH, 4, line(stamp="17x")),
        (PATH, 5, line(stamp=1709251200, fields={"a": None})),
        (PATH, 6, line(stamp="1709251200")),
        (PATH, 7, line(stamp=1709251200)),
        (PATH, 8, line()),
    ]
    df = spark.createDataFrame(rows, "source_path string, line_no int, raw string")
    got = {r.line_no: r.reason for r in ingest.quarantine_bad_lines(df).collect()}
    assert got == {1: "empty", 2: "malformed", 3: "no_host", 4: "no_timestamp", 5: "no_fields", 8: "no_timestamp"}


def test_samples_entity_value_text_and_slots(spark):
    fields = {"ifInErrors": "31", "ifSpeed": "-", "ifPhysAddress": "00:00:5e", "bad": None, "n": 2.5}
    rows = [
        (PATH, 1, line(descr="ge-0/0/1 , remark, more", fields=fields, stamp=epoch("2024-03-01T10:14:59"))),
        ("s3a://pm-landing/cisco/date=20240301/time=1030/x.json", 2,
         line(host_tag="router_ip", host="10.0.0.9", fields={"cpuUtil": 5}, stamp=epoch("2024-03-01T10:15:00"), name="snmp")),
    ]
    df = spark.createDataFrame(rows, "source_path string, line_no int, raw string")
    out = {(r.entity, r.counter): r for r in ingest.ingest_snmp_json(df).collect()}
    assert len(out) == 5  # the JSON null field gives no row
    r = out[("192.0.2.1_ge-0/0/1", "ifInErrors")]
    assert (r.vendor, r.category, r.value, r.text) == ("JUNIPER", "INTERFACE", 31.0, None)
    assert r.slot_start == dt.datetime(2024, 3, 1, 10, 0)
    assert out[("192.0.2.1_ge-0/0/1", "ifSpeed")].text is None
    assert out[("192.0.2.1_ge-0/0/1", "ifPhysAddress")].text == "00:00:5e"
    dev = out[("10.0.0.9_eth0", "cpuUtil")]
    assert dev.category == "DEVICE" and dev.vendor == "CISCO"
    assert dev.arrival_slot.strftime("%H%M") == "1030"


def test_five_minute_rounding(spark):
    rows = [(PATH, 1, line(stamp=epoch("2024-03-01T10:04:29"))), (PATH, 2, line(stamp=epoch("2024-03-01T10:04:30")))]
    df = spark.createDataFrame(rows, "source_path string, line_no int, raw string")
    got = sorted(r.slot_start.strftime("%H:%M") for r in ingest.ingest_five_minute_json(df).collect())
    assert got == ["10:00", "10:05"]


def test_counter_delta_resets_and_gaps(spark):
    # 100, 130, 20, 20, gap, 50 on one cumulative series.
    start = ts("2024-03-01T00:00:00")
    values = [(0, 100.0), (1, 130.0), (2, 20.0), (3, 20.0), (5, 50.0)]
    rows = [("JUNIPER", "INTERFACE", "e1", start + dt.timedelta(minutes=15 * i), "ifInErrors", v, None, 1) for i, v in values]
    rows.append(("JUNIPER", "INTERFACE", "e1", start, "ifInUtil", 7.0, None, 1))
    collapsed = spark.createDataFrame(
        rows, "vendor string, category string, entity string, slot_start timestamp, counter string, value double, text string, sample_count long"
    )
    catalog = spark.createDataFrame(
        [("JUNIPER", "INTERFACE", "ifInErrors", 1), ("JUNIPER", "INTERFACE", "ifInUtil", 0)],
        "vendor string, category_name string, raw_file_counter_id string, delta int",
    )
    out = ingest.counter_delta(collapsed, catalog).orderBy("counter", "slot_start").collect()
    deltas = [(r.slot_start, r.value) for r in out if r.counter == "ifInErrors"]
    assert [v for _, v in deltas] == [30.0, 0.0]
    assert [r.value for r in out if r.counter == "ifInUtil"] == [7.0]


def test_collapse_mean_and_text(spark):
    s = ts("2024-03-01T00:00:00")
    rows = [("J", "I", "e", s, "c", 1.0, None), ("J", "I", "e", s, "c", 3.0, None), ("J", "I", "e", s, "t", None, "x"),
            ("J", "I", "e", s, "t", None, None)]
    df = spark.createDataFrame(rows, "vendor string, category string, entity string, slot_start timestamp, counter string, value double, text string")
    got = {r.counter: r for r in ingest.collapse_samples(df).collect()}
    assert (got["c"].value, got["c"].text, got["c"].sample_count) == (2.0, None, 2)
    assert (got["t"].value, got["t"].text, got["t"].sample_count) == (None, "x", 2)


def test_long_and_wide_csv(spark):
    adva = "sftp://nms-adva/pm/20240301/0015/PM_N1_202403010015.csv"
    tejas = "sftp://nms-tejas/pm/PMReport_OTU_01_03_2024_05_45_00_x.csv"
    rows = [
        (adva, 1, "# export"), (adva, 2, ""), (adva, 3, "Connection|Granularity|Type|Unit|Aggregation|NE|Entity|Period|Value"),
        (adva, 4, "NA|15|Errored Seconds (ES)||other|node1|OM-1-2-C1-x2|20240301054500|12.5000"),
        (adva, 5, "NA|15|ES||other|node1|OM-1|20240301054500|"),
        (adva, 6, "NA|15|ES||other|node1|OM-1|bad|1"),
        (adva, 7, "NA|15|too|few"),
        (tejas, 1, "Node IP,Object Name,End Time,BBE,ES"),
        (tejas, 2, "192.0.2.2,OTU-1-1,Fri Mar 01 05:45:00 IST 2024,4,"),
        (tejas, 3, "192.0.2.2,OTU-1-2,01-03-2024 05:45:00,NA,7"),
        (tejas, 4, "192.0.2.2,OTU-1-3,sometime,1,1"),
        (tejas, 5, "192.0.2.2"),
        (tejas, 6, "192.0.2.2,OTU-1-4,01-03-2024 05:45:00,5"),
    ]
    df = spark.createDataFrame(rows, "source_path string, line_no int, raw string")
    long = ingest.ingest_long_csv(df).collect()
    assert len(long) == 2
    first = [r for r in long if r.value is not None][0]
    assert (first.entity, first.counter, first.category) == ("NODE1_OM-1-2-C1", "ERRORED SECONDS ES", "OTN_PM")
    assert first.period_end.strftime("%Y-%m-%d %H:%M") == "2024-03-01 00:15"
    wide = sorted((r.entity, r.counter, r.value, r.period_end.strftime("%H:%M")) for r in ingest.ingest_wide_csv(df).collect())
    assert wide == [("192.0.2.2_OTU-1-1", "BBE", 4.0, "00:15"), ("192.0.2.2_OTU-1-2", "ES", 7.0, "00:15"),
                    ("192.0.2.2_OTU-1-4", "BBE", 5.0, "00:15")]
    cats = {r.category for r in ingest.ingest_wide_csv(df).collect()}
    assert cats == {"OTU"}


def test_count_by_host_includes_unparsed(spark):
    rows = [(PATH, 1, line(stamp=1)), (PATH, 1, line(stamp=1)), (PATH, 2, "not json")]
    df = spark.createDataFrame(rows, "source_path string, line_no int, raw string")
    got = {r.host: r.records for r in ingest.count_by_host(df).collect()}
    assert got == {"192.0.2.1": 2, None: 1}


def test_out_of_range_timestamp_is_quarantined(spark):
    rows = [(PATH, 1, line(stamp=1e30)), (PATH, 2, line(stamp="99999999999999999999")), (PATH, 3, line(stamp=1709251200))]
    df = spark.createDataFrame(rows, "source_path string, line_no int, raw string")
    got = {r.line_no: r.reason for r in ingest.quarantine_bad_lines(df).collect()}
    assert got == {1: "no_timestamp", 2: "no_timestamp"}
    assert {r.counter for r in ingest.ingest_snmp_json(df).collect()} == {"ifInErrors"}
