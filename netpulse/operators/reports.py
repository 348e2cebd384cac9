"""Report operators: metric rows, trend pivots, period labels, colour bands and pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.operators.kpistore import kpi_values, store_rows


def metric_report(records: DataFrame, codes: list[str], frequency: str = "15 MIN",
                  datalevel: str | None = "INTERFACE") -> DataFrame:
    """One row per record with date (dd/MM/yyyy), time (HH:mm) and one column per KPI code.

    Values are finite numbers rounded to four places; anything else is NULL.
    """
    rows = store_rows(records, frequency)
    if datalevel:
        rows = rows.filter(F.col("datalevel") == datalevel)
    from netpulse.functions.columns import finite_number, round4

    cols = [round4(finite_number(F.col("kpijson")[c])).alias(c) for c in codes]
    return rows.select(
        "nodename", "timestamp",
        F.date_format("timestamp", "dd/MM/yyyy").alias("date"),
        F.date_format("timestamp", "HH:mm").alias("time"),
        F.col("metajson"), *cols,
    )


def trend_report(records: DataFrame, day: str, codes: list[str], frequency: str = "HOURLY",
                 datalevel: str = "INTERFACE") -> DataFrame:
    """KPIs as rows and the day's hours as columns h00..h23, per node."""
    rows = store_rows(records, frequency).filter(F.col("datalevel") == datalevel)
    start = F.to_timestamp(F.lit(day))
    rows = rows.filter((F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr("INTERVAL 1 DAY")))
    entries = rows.select("nodename", "timestamp", F.explode("kpijson").alias("kpi_code", "text")).filter(
        F.col("kpi_code").isin(*codes)
    )
    from netpulse.functions.columns import finite_number, round4

    entries = entries.withColumn("value", round4(finite_number("text"))).withColumn("hour", F.hour("timestamp"))
    wide = entries.groupBy("nodename", "kpi_code").pivot("hour", list(range(24))).agg(F.max("value"))
    return wide.select("nodename", "kpi_code", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def period_labels(timestamps: DataFrame, utc_offset_minutes: int = 330, ts_col: str = "t") -> DataFrame:
    """Local labels for each timestamp: day, time, ISO week with its range, month and year."""
    local = F.timestamp_seconds(F.unix_seconds(F.col(ts_col)) + F.lit(utc_offset_minutes * 60))
    d = F.to_date(local)
    iso_dow = F.pmod(F.dayofweek(d) + 5, 7) + 1
    monday = F.date_sub(d, (iso_dow - 1).cast("int"))
    thursday = F.date_add(monday, 3)
    return timestamps.select(
        F.col(ts_col).alias("t"),
        F.date_format(local, "dd/MM/yyyy").alias("date_label"),
        F.date_format(local, "HH:mm").alias("time_label"),
        F.format_string("W%02d-%d", F.weekofyear(d), F.year(thursday)).alias("week_label"),
        F.concat_ws(" - ", F.date_format(monday, "dd/MM/yyyy"), F.date_format(F.date_add(monday, 6), "dd/MM/yyyy")).alias("week_range"),
        F.date_format(local, "MMM-yyyy").alias("month_label"),
        F.date_format(local, "yyyy").alias("year_label"),
    )


@dataclass(frozen=True)
class BandRule:
    """One colour rule: ``op`` is =, !=, <, <=, >, >= or 'between' (inclusive ``value`` to ``high``)."""

    op: str
    value: float
    colour: str
    high: float | None = None

    def test(self, x: Column) -> Column:
        ops = {
            "=": x == self.value, "!=": x != self.value, "<": x < self.value, "<=": x <= self.value,
            ">": x > self.value, ">=": x >= self.value,
        }
        if self.op == "between":
            return x.between(self.value, self.high)
        return ops[self.op]


def rag_colour(x: Column, rules: list[BandRule]) -> Column:
    """Colour of the first rule that matches, in declared order; NULL when none does."""
    out = None
    for r in rules:
        out = F.when(r.test(x), F.lit(r.colour)) if out is None else out.when(r.test(x), F.lit(r.colour))
    return out if out is not None else F.lit(None).cast("string")


def rag_bands(report: DataFrame, rules: dict[str, list[BandRule]], codes: list[str], keys: list[str]) -> DataFrame:
    return report.select(*keys, *[rag_colour(F.col(c), rules.get(c, [])).alias(f"{c}_colour") for c in codes])


def paginate(report: DataFrame, order: list[str], rows_per_page: int, partitions: int | None = None) -> DataFrame:
    """Position, page and row-in-page of each row in the given order.

    The report is range-partitioned and sorted within partitions, then checkpointed to the
    shared checkpoint folder so the range bounds are fixed. A row's position is its partition's
    offset (one count per partition, a few numbers on the driver) plus its index within the
    partition, read from ``monotonically_increasing_id``. No task holds more than its partition
    and no row leaves the JVM.
    """
    spark = report.sparkSession
    from netpulse.session import shared_dir

    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = report.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    with_id = ordered.withColumn("_pid", F.shiftright(mid, 33)).withColumn(
        "_idx", mid.bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = sorted((r["_pid"], r["n"]) for r in with_id.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    offset_df = spark.createDataFrame(offsets, "_pid long, _offset long")
    ranked = with_id.join(F.broadcast(offset_df), "_pid").withColumn("rank", F.col("_offset") + F.col("_idx") + 1)
    size = F.lit(rows_per_page)
    return ranked.drop("_pid", "_idx", "_offset").withColumn(
        "page", (F.floor((F.col("rank") - 1) / size) + 1).cast("int")
    ).withColumn("row_in_page", (F.pmod(F.col("rank") - 1, size) + 1).cast("int"))


def shift_to_local(df: DataFrame, offset_minutes: int, ts_col: str = "timestamp") -> DataFrame:
    """Move timestamps by a fixed offset (after any UTC range filter has been applied)."""
    return df.withColumn(ts_col, F.timestamp_seconds(F.unix_seconds(ts_col) + F.lit(offset_minutes * 60)))


def mask_hours(report: DataFrame, conditions: list[tuple[str, BandRule]]) -> DataFrame:
    """Blank each hour cell of a trend report unless it meets every condition on its row's KPI; rows stay."""
    def kept(cell: str) -> Column:
        good = F.lit(True)
        for code, rule in conditions:
            good = good & ((F.col("kpi_code") != code) | F.coalesce(rule.test(F.col(cell)), F.lit(False)))
        return F.when(good, F.col(cell)).alias(cell)

    return report.select(*[kept(c) if c.startswith("h") else F.col(c) for c in report.columns])


def exception_filter(report: DataFrame, terms: list[tuple[str, BandRule]], connectors: list[str]) -> DataFrame:
    """Rows meeting KPI conditions joined by AND/OR (AND binds tighter); no terms keeps all rows."""
    if not terms:
        return report
    groups, current = [], None
    for i, (column, rule) in enumerate(terms):
        t = F.coalesce(rule.test(F.col(column)), F.lit(False))
        current = t if current is None else current & t
        if i == len(terms) - 1 or connectors[i].upper() == "OR":
            groups.append(current)
            current = None
    cond = groups[0]
    for g in groups[1:]:
        cond = cond | g
    return report.filter(cond)
