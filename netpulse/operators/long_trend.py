"""Trend tables over any number of times: the time axis is cut into numbered blocks of columns.

A table with a column per time fails at some tens of thousands of times. Here every block is a row
of its own with the same columns, so any range and frequency has the same schema, and the blocks of a
series side by side are its row in the wide table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import finite_number, round4
from netpulse.operators.kpistore import store_rows
from netpulse.operators.util import small_side

BLOCK_TIMES = 24
CELLS = [f"c{i:02d}" for i in range(1, BLOCK_TIMES + 1)]


def time_axis(rows: DataFrame) -> DataFrame:
    """(timestamp, block, place) of the distinct times in order, ``BLOCK_TIMES`` to a block.

    They are the slots of a calendar: a few hundred thousand even for years of minutes, so one task numbers them.
    """
    number = F.row_number().over(Window.orderBy("timestamp")) - 1
    return rows.select("timestamp").where("timestamp is not null").distinct().select(
        "timestamp", (F.floor(number / BLOCK_TIMES) + 1).cast("int").alias("block"), (number % BLOCK_TIMES + 1).alias("place"))


def base_rows(records: DataFrame, frequency: str, datalevel: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Store records of one frequency and level with times from ``start`` to ``end``, both included."""
    wanted = F.col("datalevel") == datalevel
    if start:
        wanted = wanted & (F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end:
        wanted = wanted & (F.col("timestamp") <= F.lit(end).cast("timestamp"))
    return store_rows(records.where(wanted), frequency)


def trend_blocks(rows: DataFrame, axis: DataFrame, codes: list[str]) -> DataFrame:
    """(nodename, kpi_code, block, first_time, c01..c24): every series in every block of ``axis``.

    A series is a node and one of ``codes`` that some row of it holds. One shuffle by series serves
    the cells, the blocks and the gaps between them; a series is never longer than the axis.
    """
    held = F.explode(F.map_filter("kpijson", lambda code, _: code.isin(*codes)))
    cells = rows.select("nodename", "timestamp", held.alias("kpi_code", "text")).join(small_side(axis), "timestamp")
    series = ["nodename", "kpi_code"]
    blocks = cells.repartition(*series).groupBy(*series, "block").agg(
        *[F.max(F.when(F.col("place") == i, round4(finite_number("text")))).alias(c) for i, c in enumerate(CELLS, 1)])
    firsts = F.broadcast(axis.where("place = 1").select(F.col("block").alias("shown"), F.col("timestamp").alias("first_time")))
    last = F.broadcast(axis.agg(F.max("block").alias("last")))
    order = Window.partitionBy(*series).orderBy("block")
    # Each block also stands for the empty ones up to the next, the first one for those before it.
    begin = F.when(F.lag("block").over(order).isNull(), F.lit(1)).otherwise(F.col("block"))
    full = blocks.select("*", begin.alias("begin"), F.lead("block").over(order).alias("next")).join(last).select(
        *series, "block", *CELLS, F.explode(F.sequence("begin", F.coalesce(F.col("next") - 1, "last"))).alias("shown")).join(firsts, "shown")
    return full.select(*series, F.col("shown").alias("block"), "first_time",
                       *[F.when(F.col("shown") == F.col("block"), F.col(c)).alias(c) for c in CELLS])


def _csv_line(columns: list[Column]) -> Column:
    return F.to_csv(F.struct(*columns))


def csv_blocks(report: DataFrame, axis: DataFrame, lines_per_file: int = 500_000) -> DataFrame:
    """The report as lines of CSV (block, part, value), sorted, with the times of the block as headers.

    Every part of a block begins with the header line, so each is a whole CSV file.
    """
    parts = F.broadcast(report.groupBy("block").count().select("block", F.ceil(F.col("count") / lines_per_file).cast("int").alias("parts")))
    times = axis.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("place", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss")))).alias("times"))
    names = [F.coalesce(F.try_element_at("times", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(CELLS, 1)]
    header = times.join(parts, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit("").alias("nodename"), F.lit("").alias("kpi_code"),
        F.lit(0).alias("row"), _csv_line([F.lit("nodename").alias("nodename"), F.lit("kpi_code").alias("kpi_code"), *names]).alias("value"))
    body = report.join(parts, "block").select(
        "block", F.pmod(F.hash("nodename", "kpi_code"), F.col("parts")).alias("part"), "nodename", "kpi_code", F.lit(1).alias("row"),
        _csv_line([F.col("nodename"), F.col("kpi_code"), *[F.col(c) for c in CELLS]]).alias("value"))
    return header.union(body).repartition("block", "part").sortWithinPartitions("block", "part", "row", "nodename", "kpi_code").select(
        "block", "part", "value")
