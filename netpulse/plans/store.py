"""Queries over the KPI store: attribute averages, completeness, trailing periods and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import kpistore, long_trend, reports, topology
from netpulse.operators.reports import BandRule
from netpulse.plans import pipeline as p
from netpulse.session import new_table_path, stored
from netpulse.sinks import node_index
from netpulse.sinks.reports import reported, write_pages

EXPECTED_SLOTS = {"15 MIN": 96, "HOURLY": 24, "5 MIN": 288, "DAILY": 1}
REPORT_CODES = ["JU_IN_MBPS", "JU_IN_UTIL", "JU_ERR_RATE"]
# Default colour rules per KPI, applied in this order.
DEFAULT_BANDS = {
    "JU_IN_UTIL": [BandRule(">=", 80, "RED"), BandRule("between", 50, "AMBER", 80), BandRule("<", 50, "GREEN")],
    "JU_ERR_RATE": [BandRule(">", 1, "RED"), BandRule("<=", 1, "GREEN")],
    "JU_IN_MBPS": [],
}


def records(spark: SparkSession, root: str) -> DataFrame:
    return p.table(spark, root, "kpi_records")


def aggregate_by_attributes(spark: SparkSession, root: str, group_keys: list[str] | None = None,
                            filters: dict[str, str] | None = None) -> DataFrame:
    """Mean of stored KPI values per day, grouped by element attributes after attribute filters."""
    group_keys = group_keys or ["BND"]
    filters = {"NS": "ONAIR"} if filters is None else filters
    rows = kpistore.store_rows(records(spark, root), "15 MIN")
    for key, value in filters.items():
        rows = rows.filter(F.coalesce(F.col("metajson")[key] == value, F.lit(False)))
    vals = kpistore.kpi_values(rows, rounded=False)
    keys = [F.coalesce(F.col("metajson")[k], F.lit("")).alias(k.lower()) for k in group_keys]
    return vals.groupBy(*keys, "date", "kpi_code").agg(
        F.avg("value").alias("value"), F.count("value").alias("samples")
    )


def kpi_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Slots present per node, level, frequency and day against the slots expected."""
    from netpulse.functions.columns import finite_number

    rows = kpistore.store_rows(records(spark, root), None)
    empty = F.size(F.map_filter("kpijson", lambda k, v: finite_number(v).isNull()))
    expected = F.create_map(*[x for k, v in EXPECTED_SLOTS.items() for x in (F.lit(k), F.lit(v))])[F.col("frequency")]
    out = rows.groupBy("nodename", "datalevel", "frequency", "date").agg(
        F.count_distinct("timestamp").alias("present"), F.sum(empty).alias("empty_values")
    )
    return out.select(
        "nodename", "datalevel", "frequency", "date", expected.cast("int").alias("expected"), "present",
        F.try_divide(F.col("present") * 100.0, expected).alias("complete_pct"), "empty_values",
    )


def select_trailing_period(spark: SparkSession, root: str, frequency: str = "15 MIN", unit: str = "DAY",
                           n: int = 1) -> DataFrame:
    """Store rows in the last n hours, days, weeks or months up to the latest slot of the frequency."""
    rows = records(spark, root).filter(F.col("frequency") == frequency)
    end = rows.agg(F.max("timestamp")).first()[0]
    if end is None:
        return rows.limit(0)
    end_col = F.lit(end).cast("timestamp")
    unit = unit.upper()
    if unit in ("HOUR", "DAY"):
        start = end_col - F.expr(f"INTERVAL {int(n)} {unit}")
        kept = rows.filter((F.col("timestamp") > start) & (F.col("timestamp") <= end_col))
    elif unit == "WEEK":
        start = end_col - F.expr(f"INTERVAL {7 * int(n)} DAY")
        kept = rows.filter((F.col("timestamp") >= start) & (F.col("timestamp") <= end_col))
    elif unit == "MONTH":
        start = F.add_months(end_col, -int(n))
        start = F.timestamp_seconds(
            F.unix_seconds(F.to_timestamp(start)) + (F.unix_seconds(end_col) % 86400)
        )
        kept = rows.filter((F.col("timestamp") >= start) & (F.col("timestamp") <= end_col))
    else:
        raise ValueError(f"unknown unit {unit}")
    return kept.dropDuplicates(kpistore.STORE_KEY)


def trend_report(spark: SparkSession, root: str, day: str = "2024-03-01",
                 codes: list[str] | None = None) -> DataFrame:
    """Per node, the day's hourly KPI values as columns h00..h23."""
    return reported(reports.trend_report(records(spark, root), day, codes or ["JU_IN_MBPS", "JU_ERR_RATE"]), "trend-report")


def long_trend_report(spark: SparkSession, root: str, frequency: str = "15 MIN", datalevel: str = "INTERFACE",
                      codes: list[str] | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """KPI values of every node over any range of times, in numbered blocks of 24 time columns, also written as CSV."""
    rows = long_trend.base_rows(records(spark, root), frequency, datalevel, start, end)
    axis = stored(long_trend.time_axis(rows), "trend-axis")
    report = stored(long_trend.trend_blocks(rows, axis, codes or ["JU_IN_MBPS", "JU_ERR_RATE"]), "long-trend-report")
    long_trend.csv_blocks(report, axis).write.partitionBy("block", "part").text(new_table_path(spark, "long-trend-report-csv"))
    return report


def period_labels(spark: SparkSession, root: str, utc_offset: int = 330) -> DataFrame:
    """Day, time, ISO week, month and year labels of every stored timestamp, in local time."""
    ts = records(spark, root).select(F.col("timestamp").alias("t")).distinct()
    return reports.period_labels(ts, utc_offset)


def metric_report(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Quarter-hour interface records with chosen KPIs as columns."""
    return reports.metric_report(records(spark, root), codes or REPORT_CODES)


def rag_bands(spark: SparkSession, root: str, rules: dict | None = None) -> DataFrame:
    """Colour of each metric-report cell from the per-KPI rules."""
    rep = metric_report(spark, root, REPORT_CODES)
    return reports.rag_bands(rep, rules or DEFAULT_BANDS, REPORT_CODES, ["nodename", "date", "time"])


def paginate_report(spark: SparkSession, root: str, rows_per_page: int = 50000) -> DataFrame:
    """Metric-report rows in (timestamp, nodename) order split into pages."""
    rep = metric_report(spark, root).select("nodename", "timestamp", "date", "time")
    pages = reports.paginate(rep, ["timestamp", "nodename"], rows_per_page).select(
        "nodename", "date", "time", "page", "row_in_page"
    )
    write_pages(pages, new_table_path(spark, "report-pages"))
    return pages


def alarmed_nodes(spark: SparkSession, root: str) -> DataFrame:
    """(node): every entity with an open alarm, and its children."""
    alarmed = p.table(spark, root, "alarm_state").where("alarm_status = 'OPEN'").select(F.col("entity_name").alias("node")).distinct()
    return alarmed.union(topology.children_of(p.inventory(spark, root), alarmed).select("child_name"))


def scan_kpis(spark: SparkSession, root: str, nodes: DataFrame | None = None, frequency: str = "15 MIN", vendor: str = "ALL",
              start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored KPI records of a list of nodes, looked up in a store that is sorted by node."""
    path = new_table_path(spark, "sorted-kpi-store")
    node_index.write_sorted_store(records(spark, root), path)
    found = node_index.scan_nodes(spark, path, alarmed_nodes(spark, root) if nodes is None else nodes).where(F.col("frequency") == frequency)
    if vendor.upper() != "ALL":
        found = found.where(F.upper("vendor") == vendor.upper())
    if start:
        found = found.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end:
        found = found.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    return found


def copy_kpi_store(spark: SparkSession, root: str) -> DataFrame:
    """The content of an empty target store after copying the KPI store into it."""
    from netpulse.sinks.kpi_store import merge_into_store

    src = records(spark, root)
    empty = src.limit(0)
    return stored(merge_into_store(empty, src), "kpi-store-copy")
