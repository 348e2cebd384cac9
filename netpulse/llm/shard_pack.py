"""Dealing a corpus into shards of equal size by vector bin packing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.components import written
from netpulse.llm.text import WORD
from netpulse.operators.util import small_side

# Groups above this part of a shard are placed one by one; the others are pooled into so many bundles.
LARGE_PART = 1 / 64
BUNDLES_PER_SHARD = 512
# Rows numbered together within a shard.
SLOT_RUN = 50_000


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``sizes`` (items x resources, the first of which must fit best).

    Items go from large to small. Each goes where the dot product of its vector with the shard's
    residual capacity is highest, among the shards with the most room for the first resource.
    """
    total = np.maximum(sizes.sum(axis=0), 1)
    share = sizes / total * shards  # a shard's capacity is 1 in every resource
    room = np.ones((shards, sizes.shape[1]))
    place = np.zeros(len(sizes), np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -share[:, 0])):
        item = share[i]
        fits = room[:, 0] >= max(item[0], room[:, 0].max() - item[0])
        score = np.where(fits, room @ item, -np.inf) if fits.any() else room[:, 0]
        place[i] = int(score.argmax())
        room[place[i]] -= item
    return place


def balance_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards with nearly equal bytes.

    Bytes, words and rows are balanced jointly, bytes first. Equal texts form a group that stays in
    one shard; only a group with more bytes than a whole shard holds is cut, into pieces of at
    most half a shard. Large groups are placed one by one, small ones pooled by hash into bundles, so what the
    packing sees is bounded by the number of shards and not by the corpus.

    Returns one row per row of ``docs``: the id, ``size`` (UTF-8 bytes plus one), ``text_crc32`` (unsigned), ``shard`` and
    ``slot`` (0, 1, ... without gaps in each shard). Null text has no bytes; rows with equal ids are
    separate rows; null ids are allowed; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group")).withColumn("spot", F.xxhash64("doc_id", F.monotonically_increasing_id())), "rows-to-shard")
    measures = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("n")]
    total = rows.agg(*measures).first()
    if not total["n"]:
        return rows.select(F.col("doc_id").alias(id_column), "size", "text_crc32", F.lit(0).alias("shard"),
                           F.lit(0).cast("bigint").alias("slot"))
    capacity = total["size"] / shards
    groups = rows.groupBy("group").agg(*measures)
    large = written(groups.where(F.col("size") > capacity * LARGE_PART).select(
        "group", "size", F.when(F.col("size") > capacity, F.ceil(F.col("size") / (capacity / 2)))
        .otherwise(1).cast("int").alias("pieces")), "large-groups")
    # A bundle is named by a negative number, a piece of a large group by its own two columns.
    tagged = rows.join(small_side(large.select("group", "pieces")), "group", "left").select(
        "doc_id", "size", "words", "text_crc32", "spot",
        F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(shards * BUNDLES_PER_SHARD))).otherwise(F.col("group")).alias("item"),
        F.when(F.col("pieces").isNull(), -1).otherwise(F.pmod("spot", F.col("pieces")).cast("int")).alias("piece"))
    items = tagged.groupBy("item", "piece").agg(*measures).orderBy("item", "piece").toPandas()
    items["shard"] = pack(items[["size", "words", "n"]].to_numpy(np.float64), shards)
    placed = docs.sparkSession.createDataFrame(items[["item", "piece", "shard"]], "item bigint, piece int, shard int")
    dealt = written(tagged.join(F.broadcast(placed), ["item", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", "spot",
        F.pmod(F.shiftright("spot", 8), F.lit(total["n"] // SLOT_RUN + 1)).alias("run")), "sharded-rows")
    runs = dealt.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("shard", "run", F.coalesce(before, F.lit(0)).alias("before"))
    at = F.row_number().over(Window.partitionBy("shard", "run").orderBy("spot")) - 1
    return dealt.withColumn("at", at).join(small_side(runs), ["shard", "run"]).select(
        F.col("doc_id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("at")).alias("slot"))
