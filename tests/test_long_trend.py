"""Blocks of a long trend side by side are the plain table with a column per time."""

from __future__ import annotations

import csv
import datetime as dt
import random

from netpulse.operators import long_trend

S0 = dt.datetime(2024, 3, 1)
SCHEMA = "nodename string, datalevel string, frequency string, timestamp timestamp, kpijson map<string,string>"


def made_up_records():
    """Three nodes at scattered minutes; values may be missing, not numeric or listed twice."""
    rng, rows = random.Random(3), []
    for node in ("a", 'b "x", y', "c"):
        for i in sorted(rng.sample(range(500), 60 if node != "c" else 2)):
            rows.append((node, "INTERFACE", "1 MIN", S0 + dt.timedelta(minutes=i), {"K": rng.choice(["1.5", "-", "22", None]), "other": "1"}))
    return rows + rows[:9] + [("a", "ROUTER", "1 MIN", S0 - dt.timedelta(days=1), {"K": "7"})]


def test_blocks_and_csv_equal_a_plain_pivot(spark, tmp_path):
    data = made_up_records()
    rows = long_trend.base_rows(spark.createDataFrame(data, SCHEMA), "1 MIN", "INTERFACE")
    axis = long_trend.time_axis(rows).cache()
    report = long_trend.trend_blocks(rows, axis, ["K", "L"]).cache()
    own = [r for r in data if r[1] == "INTERFACE"]
    times = sorted({r[3] for r in own})
    blocks = -(-len(times) // 24)
    assert blocks > 3 and report.count() == 3 * blocks
    value = {(r[0], r[3]): float(r[4]["K"]) if r[4]["K"] not in ("-", None) else None for r in own}
    for r in report.collect():
        at = times[(r.block - 1) * 24: r.block * 24]
        assert r.first_time == at[0]
        assert list(r[4:]) == [value.get((r.nodename, t)) for t in at] + [None] * (24 - len(at))
    long_trend.csv_blocks(report, axis, lines_per_file=2).write.partitionBy("block", "part").text(str(tmp_path / "csv"))
    found = {}
    for file in (tmp_path / "csv").glob("block=*/part=*/*.txt"):
        with open(file) as lines:
            head, *body = csv.reader(lines, escapechar="\\")
        for line in body:
            found |= {(line[0], t): float(x) if x else None for t, x in zip(head[2:], line[2:]) if t}
    assert found == {(n, str(t)): value.get((n, t)) for n in ("a", 'b "x", y', "c") for t in times}


def test_range_is_inclusive_and_no_rows_give_no_blocks(spark):
    records = spark.createDataFrame(made_up_records(), SCHEMA)
    last = max(r[3] for r in made_up_records())
    assert long_trend.base_rows(records, "1 MIN", "INTERFACE", str(last), str(last)).count() == 1
    none = long_trend.base_rows(records, "5 MIN", "INTERFACE")
    assert long_trend.trend_blocks(none, long_trend.time_axis(none), ["K"]).count() == 0
