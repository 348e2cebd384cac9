"""Report and event writers: CSV reports, paged reports and alarm messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.session import new_table_path, stored


def write_csv_report(df: DataFrame, path: str, delimiter: str = ",", codec: str | None = None,
                     single_file: bool = False, order_by: list[str] | None = None) -> None:
    """CSV with header and quoting. One file only when asked (it funnels the report through one
    task); otherwise one part per partition. ``order_by`` sorts the output globally."""
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite").option("header", "true").option("sep", delimiter).option("quoteAll", "false")
    if codec:
        writer = writer.option("compression", codec)
    writer.csv(path)


def write_pages(paged: DataFrame, path: str, fmt: str = "csv") -> None:
    """One output folder per page (``page=<n>``), each holding one file in row order."""
    (paged.repartition("page").sortWithinPartitions("page", "row_in_page")
     .write.mode("overwrite").partitionBy("page").option("header", "true").format(fmt).save(path))


def publish_alarms(messages: DataFrame, topic: str | None = None, brokers: str | None = None,
                   path: str | None = None) -> None:
    """Send (key, value) alarm messages to a Kafka topic, or append them as JSON files."""
    if brokers and topic:
        (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save())
    elif path:
        messages.write.mode("append").json(path)
    else:
        raise ValueError("give brokers and topic, or a path")


def reported(df: DataFrame, name: str) -> DataFrame:
    """Write a report as CSV with header in a new folder; return its rows, which are computed once."""
    rows = stored(df, name)
    write_csv_report(rows, new_table_path(df.sparkSession, f"{name}-csv"))
    return rows
