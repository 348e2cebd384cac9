"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.text import forget_powers
from netpulse.session import new_table_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: lineage ends there and lost executors cost nothing."""
    spark: SparkSession = df.sparkSession
    path = new_table_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def expect_long_texts(spark: SparkSession) -> None:
    """Hand rows to Python 500 at a time, so that a batch of whole texts stays small on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def return_free_memory() -> None:
    """Give the memory that a finished task needs no more back to the machine, since its worker stays for other work."""
    forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node it is linked to.

    Alternates two steps until the edges stay as they are: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each round at least halves long
    chains, so the number of rounds grows with the logarithm of their length. Edges only ever
    move as rows; a node with very many neighbours is a skewed join, which Spark splits.
    Duplicate edges and loops are allowed; an empty graph gives no rows.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a > b").distinct())
        edges = written(small, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
