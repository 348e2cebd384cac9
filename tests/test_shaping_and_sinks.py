"""Slot alignment, metadata maps, report masks and the partitioned writers."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from netpulse.functions.columns import align_slot, parse_metadata
from netpulse.operators import ingest, reports
from netpulse.operators.reports import BandRule
from netpulse.operators.util import union_batches


def test_align_slot_modes(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 0, 20),), (dt.datetime(2024, 3, 1, 10, 4, 30),)], "ts timestamp")
    r = df.select(
        align_slot("ts", 900, "floor").alias("f"), align_slot("ts", 900, "ceil_minute").alias("cm"),
        align_slot("ts", 900, "ceil").alias("c"), align_slot("ts", 300, "nearest_minute").alias("n"),
    ).collect()
    assert [x.strftime("%H:%M") for x in (r[0].f, r[0].cm, r[0].c, r[0].n)] == ["10:00", "10:00", "10:15", "10:00"]
    assert r[1].n.strftime("%H:%M") == "10:05"


def test_parse_metadata(spark):
    df = spark.createDataFrame([("NEID@7##NAM@r1##H1@null##L4@##BND@1G",)], "m string")
    assert df.select(parse_metadata("m").alias("x")).first().x == {"NEID": "7", "NAM": "r1", "BND": "1G"}


def test_mask_and_exception_filter(spark):
    df = spark.createDataFrame([("a", 90.0, 0.5), ("b", 40.0, 2.0), ("c", None, 3.0)], "n string, u double, e double")
    trend = spark.createDataFrame([("a", "K", 90.0, 40.0), ("b", "J", 90.0, None)], "nodename string, kpi_code string, h00 double, h01 double")
    masked = [tuple(r)[2:] for r in reports.mask_hours(trend, [("K", BandRule(">", 50, "x"))]).orderBy("nodename").collect()]
    assert masked == [(90.0, None), (90.0, None)]
    terms = [("u", BandRule(">", 50, "")), ("e", BandRule("<", 1, "")), ("e", BandRule("between", 2.5, "", 3.5))]
    kept = {r.n for r in reports.exception_filter(df, terms, ["AND", "OR"]).collect()}
    assert kept == {"a", "c"}
    assert reports.exception_filter(df, [], []).count() == 3


def test_union_and_dn_attributes(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted(map(tuple, union_batches([a, b]).collect())) == [(1, "x"), (2, None)]
    dn = spark.createDataFrame([("MRBTS-12/LNBTS-3/LNCEL=7,eci=4097",)], "dn string")
    r = ingest.extract_dn_attributes(dn, "dn", ["LNCEL", "LNBTS", "eci"]).first()
    assert (r.LNCEL, r.LNBTS, r.eci) == ("7", "3", "4097")
