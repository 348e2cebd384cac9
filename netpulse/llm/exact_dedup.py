"""Exact duplicate documents by radix partitioning, most significant digit first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm.components import written
from netpulse.llm.text import WHITE_SPACE

# Bytes of the first digit, and how much wider each following digit is.
FIRST_DIGIT = 256
WIDENING = 32


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the rows whose texts are equal once every run of ASCII white space is one space.

    Documents are split by length and first bytes, each group of two or more again by its next
    bytes, and so on until a group is a single document or its texts have ended: what is then
    left together is equal byte for byte, without any digest. Digits widen, so even the longest
    text takes a few rounds, and only texts that still have company are carried on. Groups are
    counted map-side and met again through a join, so a group with a third of all rows is a
    skewed join that Spark splits.

    Returns one row per row of ``docs``: the id, ``keep_id`` (smallest id among equal texts),
    ``group_size``, ``kept`` (true for one row of each group, also if its id is repeated) and
    ``text_sha256`` (of the normalised text, for the reader; not used for grouping). Null text
    counts as empty. Null ids are allowed and stay only where a group has no other; other columns
    of ``docs`` are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.encode(text, "UTF-8").alias("rest")).select(
        "doc_id", F.sha2("rest", 256).alias("text_sha256"), F.octet_length("rest").alias("part"),
        F.substring("rest", 1, FIRST_DIGIT).alias("digit"), _after(FIRST_DIGIT).alias("rest"))
    shared = written(rows.groupBy("part", "digit").agg(F.count("*").alias("n")).where("n > 1")
                     .select("part", "digit", F.monotonically_increasing_id().alias("next")), "equal-starts")
    alone = F.col("next").isNull()
    state = written(rows.join(shared, ["part", "digit"], "left").select(
        "doc_id", "text_sha256", F.monotonically_increasing_id().alias("row"), F.col("next").alias("part"),
        F.when(alone, F.col("doc_id")).alias("keep_id"), F.when(alone, F.lit(1).cast("bigint")).alias("group_size"),
        F.when(alone, F.lit(True)).alias("kept"), F.when(~alone, F.col("rest")).alias("rest")), "radix")
    result = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    settled = state.where("rest is null").select(result)
    width = FIRST_DIGIT
    while not (state := state.where("rest is not null")).isEmpty():
        width *= WIDENING
        state = state.select("doc_id", "text_sha256", "row", "part", F.substring("rest", 1, width).alias("digit"),
                             _after(width).alias("rest"))
        # Texts of a group are equally long, so they end together.
        groups = written(state.groupBy("part", "digit").agg(
            F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"),
            F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first"),
            (F.max(F.octet_length("rest")) == 0).alias("ended"))
            .withColumn("next", F.monotonically_increasing_id()), "radix-groups")
        state = written(state.join(groups, ["part", "digit"]).select(
            "doc_id", "text_sha256", "row", F.col("next").alias("part"), "keep_id", "group_size",
            (F.col("row") == F.col("first")).alias("kept"),
            F.when((F.col("group_size") > 1) & ~F.col("ended"), F.col("rest")).alias("rest")), "radix")
        settled = settled.union(state.where("rest is null").select(result))
    return settled.withColumnRenamed("doc_id", id_column)


def _after(width: int) -> Column:
    return F.expr(f"substring(rest, {width + 1}, 2147483647)")
