"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size bound (bytes, as estimated by Spark for the optimized plan) under which a dimension or
# catalog side is broadcast to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` when Spark's size estimate of its plan is within ``max_bytes``.

    The estimate comes from the file sizes of the scanned tables through the optimized plan, so
    checking it runs no job. A side over the bound is returned as it is and the join falls back
    to a shuffle join (which AQE may still convert from runtime statistics).
    """
    if stored_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def stored_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of ``df``, from the files it reads."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def keep_where(df: DataFrame, cond) -> DataFrame:
    """Rows where ``cond`` holds, evaluated after the columns it reads are computed.

    A plain ``filter`` on a parsed column is pushed below the projection that parses it, and the
    parse is then repeated inside the predicate for every field it reads. Expressing the test as
    a generator (one row when true, none otherwise) keeps it above that projection, so each input
    is parsed once.
    """
    return df.select("*", F.explode(F.when(cond, F.array(F.lit(1)))).alias("_keep")).drop("_keep")


def union_batches(frames: list[DataFrame], by_name: bool = True) -> DataFrame:
    """Bag union of frames, by name with missing columns as NULL, or by position."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True) if by_name else out.union(f)
    return out
