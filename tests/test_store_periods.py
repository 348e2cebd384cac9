"""Trailing-period selection bounds on a small KPI store built here."""

from __future__ import annotations

import datetime as dt
import tempfile

from netpulse.plans import store
from netpulse.sources.tables import SCHEMAS


def test_trailing_period_bounds(spark):
    end = dt.datetime(2024, 3, 31, 12, 0)
    stamps = [end, end - dt.timedelta(hours=1), end - dt.timedelta(days=1), end - dt.timedelta(days=7),
              dt.datetime(2024, 2, 29, 12, 0), dt.datetime(2024, 2, 29, 11, 45)]
    rows = [(f"n{i}", "T", "V", "IP", "INTERFACE", "15 MIN", t.strftime("%Y%m%d"), t, "X", {"K": "1"}, {}) for i, t in enumerate(stamps)]
    rows.append(("n0", "T", "V", "IP", "INTERFACE", "15 MIN", "20240331", end, "X", {"K": "1"}, {}))  # an exported copy
    rows.append(("h", "T", "V", "IP", "INTERFACE", "HOURLY", "20240401", dt.datetime(2024, 4, 1), "X", {}, {}))
    root = tempfile.mkdtemp(prefix="netpulse-store-test-")
    spark.createDataFrame(rows, SCHEMAS["kpi_records"]).write.parquet(root + "/kpi_records.parquet")

    def nodes(unit, n=1):
        return sorted(r.nodename for r in store.select_trailing_period(spark, root, "15 MIN", unit, n).collect())

    assert nodes("HOUR") == ["n0"]
    assert nodes("DAY") == ["n0", "n1"]
    assert nodes("WEEK") == ["n0", "n1", "n2", "n3"]
    assert nodes("MONTH") == ["n0", "n1", "n2", "n3", "n4"]
