"""Reading the KPI store: de-duplicated records and their KPI values.

A record is keyed by (nodename, datalevel, frequency, timestamp); exported copies share that key
and count once. KPI values are text in ``kpijson``; only finite numbers are values, rounded to
four places as the alert and report stages compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.columns import finite_number, round4

STORE_KEY = ["nodename", "datalevel", "frequency", "timestamp"]


def store_rows(records: DataFrame, frequency: str | None = "15 MIN") -> DataFrame:
    """Records of one frequency (all when None), one per store key."""
    rows = records if frequency is None else records.filter(F.col("frequency") == frequency)
    return rows.dropDuplicates(STORE_KEY)


def kpi_values(rows: DataFrame, codes: list[str] | None = None, rounded: bool = True) -> DataFrame:
    """Long KPI values: (record columns..., kpi_code, value) for finite numeric entries only."""
    entries = rows.select("*", F.explode("kpijson").alias("kpi_code", "text"))
    if codes is not None:
        entries = entries.filter(F.col("kpi_code").isin(*codes))
    value = finite_number("text")
    return entries.withColumn("value", round4(value) if rounded else value).filter(F.col("value").isNotNull())


def kpi_value_map(rows: DataFrame, rounded: bool = True) -> DataFrame:
    """Records with ``kv``: a map of KPI code to its numeric value (missing entries left out)."""
    value = (lambda v: round4(finite_number(v))) if rounded else finite_number
    kv = F.map_filter(F.transform_values("kpijson", lambda k, v: value(v)), lambda k, v: v.isNotNull())
    return rows.withColumn("kv", kv)
