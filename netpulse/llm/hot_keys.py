"""Joins in which one key may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_hot_keys(rows: DataFrame, table: DataFrame, keys: list[str], hot: Column) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each key once.

    The rows of ``table`` for which ``hot`` holds go to every task, so that no task gets all rows of such a
    key; the caller's condition must bound their number. The others meet in a shuffle.
    Both inputs are read twice and should be stored.
    """
    values = [c for c in table.columns if c not in keys]
    known = F.broadcast(table.where(hot).select(*keys, F.struct(*values).alias("_hot")))
    marked = rows.join(known, keys, "left").select(*rows.columns, "_hot")
    others = marked.where("_hot is null").drop("_hot").join(table.where(~hot), keys)
    return marked.where("_hot is not null").select(*rows.columns, "_hot.*").union(others.select(*rows.columns, *values))
