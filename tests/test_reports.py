"""Report labels, colour bands and pages on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from netpulse.operators import reports
from netpulse.operators.reports import BandRule


def test_iso_week_label(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 0, 0),), (dt.datetime(2024, 3, 1, 20, 0),)], "t timestamp")
    out = {r.t.day: r for r in reports.period_labels(df, 0).collect()}
    assert out[30].week_label == "W01-2025" and out[30].week_range == "30/12/2024 - 05/01/2025"
    assert out[1].month_label == "Mar-2024" and out[1].date_label == "01/03/2024"
    shifted = reports.period_labels(df, 330).collect()
    assert {r.time_label for r in shifted} == {"05:30", "01:30"}


def test_first_matching_band(spark):
    rules = [BandRule(">=", 80, "RED"), BandRule("between", 50, "AMBER", 80), BandRule("<", 50, "GREEN")]
    df = spark.createDataFrame([(90.0,), (80.0,), (50.0,), (10.0,), (None,)], "x double")
    got = [r.c for r in df.select(reports.rag_colour(F.col("x"), rules).alias("c")).collect()]
    assert got == ["RED", "RED", "AMBER", "GREEN", None]


def test_pages(spark):
    df = spark.createDataFrame([(i % 7, f"n{i:03d}") for i in range(23)], "t int, nodename string").repartition(5)
    out = reports.paginate(df, ["t", "nodename"], 10).orderBy("rank").collect()
    assert [r.rank for r in out] == list(range(1, 24))
    assert [r.page for r in out].count(1) == 10 and out[-1].page == 3 and out[-1].row_in_page == 3
    keys = [(r.t, r.nodename) for r in out]
    assert keys == sorted(keys)
